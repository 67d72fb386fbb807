"""Near-duplicate text detection using SimHash and a self-join on a binary trie of fingerprints.

The join traverses pairs of trie nodes from the root and prunes a pair once the Hamming distance between
its prefixes exceeds the threshold. Spark expands the top of the trie, a few bits per pass, while either
node of a pair contains too many fingerprints. Tasks then traverse the remaining subtrie pairs down to the
leaves. Skewed branches are split further in Spark, so no task runs out of memory. Identical fingerprints
share a leaf, and no match within the threshold is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lower,
    lpad,
    shiftrightunsigned,
    struct,
)

from wedgework.functions.literals import literal_table
from wedgework.llm.blocks import elementwise_udf, ship_package
from wedgework.llm.linking import duplicate_groups, union_components
from wedgework.llm.rows import pack_and_join, deduplicate_by_id, unpack_rows
from wedgework.llm.text import null_to_empty
from wedgework.plans.joins import (
    with_join_hint,
    lookup,
    max_shard_rows,
    shuffle_partitions,
)
from wedgework.plans.scratch import (
    MaterializedTable,
    ScratchScope,
    SizedTable,
    materialize,
)
from wedgework.plans.shapes import union_by_name
from wedgework.validation import require_positive

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 65_536
_BITS_PER_PASS = 4
_NODE_PAIR_BATCH_SIZE = 65_536
# Larger subtries produce fewer pairs, so on a large corpus a subtrie may grow to this many shards.
_MAX_SUBTRIE_SHARDS = 25


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    The text is split on ASCII whitespace, with A-Z lowercased. A bit is 1 if it is set in more than half of
    the XXH64 shingle hashes, including duplicates. Text with fewer than ``shingle_words`` words forms a
    single shingle. Null or blank text has the fingerprint 0.
    """
    require_positive(shingle_words=shingle_words)
    return elementwise_udf(partial(_simhash, width=shingle_words), "long")(
        null_to_empty(text).cast("binary")
    )


def _simhash(text: bytes, width: int) -> int:
    if not (words := text.lower().split()):
        return 0
    width = min(width, len(words))
    n_shingles = len(words) - width + 1
    shingles = map(
        b" ".join,
        zip(*(islice(words, start, None) for start in range(width)), strict=False),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    while batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    id_column: str = "doc_id",
    text: Column | str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest id in the connected component. Null and empty texts share a fingerprint and form one
    group. Rows with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    Empty input returns no rows.
    """
    hashed = deduplicate_by_id(docs, id_column).select(
        id_column, fingerprint(text, shingle_words)
    )
    hex_digest = lower(lpad(F.hex("vertex"), 16, "0")).alias("fingerprint")
    return _assign_components(hashed, max_distance).select(
        col("id").alias(id_column), hex_digest, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    id_column: str = "doc_id",
    text: Column | str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each of the :func:`near_duplicate_groups`, with all columns."""
    docs = deduplicate_by_id(docs, id_column)
    with ScratchScope() as scratch:
        groups = _assign_components(
            docs.select(id_column, fingerprint(text, shingle_words)), max_distance
        )
        duplicate_ids = materialize(
            groups.filter("id <> component_id").selectExpr("id AS key")
        )
        scratch.sweep(duplicate_ids)
    return unpack_rows(pack_and_join(docs, id_column, duplicate_ids, "anti"))


def _assign_components(hashed: DataFrame, max_distance: int) -> DataFrame:
    """Return ``id, vertex, component_id`` for input rows containing a unique id and a fingerprint."""
    if not 0 <= max_distance < _BITS:
        raise ValueError(
            f"max_distance must be from 0 to {_BITS - 1}, got {max_distance}"
        )
    with ScratchScope() as scratch:
        fingerprints = materialize(hashed.toDF("id", "vertex"))
        aggregates = [F.min("id").alias("first_id"), count("*").alias("n_rows")]
        leaves = materialize(fingerprints.rows.groupBy("vertex").agg(*aggregates))
        groups = duplicate_groups(leaves.rows, find_trie_links(leaves, max_distance))
        scratch.sweep(fingerprints, groups)
    joined = lookup(fingerprints.rows, groups, ["vertex"], "left")
    return joined.withColumn("component_id", coalesce("component_id", "id"))


def find_trie_links(leaves: SizedTable, max_distance: int) -> DataFrame:
    """Return ``src, dst`` edges over distinct ``vertex`` values with the same connectivity as all close pairs."""
    spark = leaves.rows.sparkSession
    n_tasks = shuffle_partitions(spark)
    capacity = max_shard_rows(spark) * min(
        1 + leaves.size // (n_tasks * max_shard_rows(spark)), _MAX_SUBTRIE_SHARDS
    )
    too_large = col("host_size") > capacity

    vertices = leaves.rows.select("vertex")
    pending_pairs = literal_table(spark, [(0, 0)], "host long, guest long")
    task_inputs = []
    for depth in range(_BITS_PER_PASS, _BITS + 1, _BITS_PER_PASS):
        vertices = vertices.select(
            "vertex", shiftrightunsigned("vertex", _BITS - depth).alias("node")
        )
        nodes = materialize(vertices.groupBy("node").agg(count("*").alias("size")))
        pairs = materialize(
            _expand_child_pairs(pending_pairs, nodes, max_distance),
            n_large=count_if(too_large),
        )
        small_nodes = SizedTable(nodes.rows.filter(col("size") <= capacity), nodes.size)
        subtries = (
            vertices.join(with_join_hint(small_nodes), "node", "semi")
            .groupBy("node")
            .agg(collect_list("vertex"))
        )
        # Only the smaller subtrie (the guest) is replicated for each pair in the shuffle.
        ready_pairs = pairs.rows.filter(~too_large).join(
            subtries.toDF("guest", "guests").hint("merge"), "guest"
        )
        hosts = subtries.toDF("host", "hosts").hint("merge")
        task_inputs.append(
            ready_pairs.repartition(n_tasks, "host")
            .join(hosts, "host")
            .select("hosts", "guests")
        )
        if not pairs.metrics["n_large"]:
            break
        pending_pairs = pairs.rows.filter(too_large)
        frontier = pending_pairs.select(
            explode(array("host", "guest")).alias("node")
        ).distinct()
        vertices = materialize(
            vertices.join(
                with_join_hint(SizedTable(frontier, nodes.size)), "node", "semi"
            )
        ).rows
    ship_package(spark)
    return union_by_name(task_inputs).mapInArrow(
        partial(_link_subtries, max_distance=max_distance), "src long, dst long"
    )


def _expand_child_pairs(
    pairs: DataFrame, nodes: MaterializedTable, max_distance: int
) -> DataFrame:
    """Expand ``pairs`` to pairs of child ``nodes`` within ``max_distance``, as ``host, host_size, guest``."""
    for side in ("host", "guest"):
        parent = shiftrightunsigned("node", _BITS_PER_PASS).alias(side)
        children = nodes.rows.select(
            parent, struct("size", "node").alias(f"{side}_child")
        )
        pairs = pairs.join(with_join_hint(SizedTable(children, nodes.size)), side)
    close_pairs = pairs.filter(
        f"bit_count(host_child.node ^ guest_child.node) <= {max_distance}"
    )
    larger = greatest("host_child", "guest_child")
    smaller = least("host_child", "guest_child")
    return close_pairs.filter("host <> guest OR host_child >= guest_child").select(
        larger["node"].alias("host"),
        larger["size"].alias("host_size"),
        smaller["node"].alias("guest"),
    )


def _link_subtries(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(*batch.columns, strict=True):
            left, right = (
                np.sort(side.values.to_numpy().view(np.uint64)) for side in pair
            )
            leaves = np.union1d(left, right)
            roots = np.arange(len(leaves))
            for matches in find_close_pairs(left, right, max_distance):
                union_components(
                    roots, *(np.searchsorted(leaves, side) for side in matches)
                )
            non_root = roots != np.arange(len(leaves))
            endpoints = leaves[non_root], leaves[roots[non_root]]
            yield pa.record_batch(
                [endpoint.view(np.int64) for endpoint in endpoints], ["src", "dst"]
            )


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs within ``max_distance`` from two disjoint or identical subtries, as parallel arrays.

    A subtrie is a sorted array of unsigned fingerprints, and a node is an index range. Node pairs are batched
    as matrix columns and expanded one bit at a time. Traversal is depth-first to bound the pending pairs.
    """
    is_self_join = left[0] == right[0]
    stack = [
        (_BITS - 1, np.array([[0], [len(left)], [0], [len(right)], [0]], np.int32))
    ]
    while stack:
        bit, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left_leaves = left[pairs[0, is_leaf_pair]]
        right_leaves = right[pairs[2, is_leaf_pair]]
        if (
            is_close := (np.bitwise_count(left_leaves ^ right_leaves) <= max_distance)
            & (left_leaves != right_leaves)
        ).any():
            yield left_leaves[is_close], right_leaves[is_close]
        if is_leaf_pair.all():
            continue
        left_start, left_end, right_start, right_end, distances = pairs.compress(
            ~is_leaf_pair, axis=1
        )
        left_bounds = left_start, _find_split_indices(left, left_start, bit), left_end
        right_bounds = (
            right_start,
            _find_split_indices(right, right_start, bit),
            right_end,
        )
        children = []
        for left_bit, right_bit in ((0, 0), (0, 1), (1, 0), (1, 1)):
            ranges = (
                *left_bounds[left_bit : left_bit + 2],
                *right_bounds[right_bit : right_bit + 2],
            )
            child = np.array([*ranges, distances + (left_bit ^ right_bit)])
            is_valid = (
                (child[0] < child[1])
                & (child[2] < child[3])
                & (child[4] <= max_distance)
            )
            children.append(
                child.compress(
                    is_valid & (child[0] <= child[2]) if is_self_join else is_valid,
                    axis=1,
                )
            )
        pairs = np.hstack(children)
        for start in range(0, pairs.shape[1], _NODE_PAIR_BATCH_SIZE):
            stack.append((bit - 1, pairs[:, start : start + _NODE_PAIR_BATCH_SIZE]))


def _find_split_indices(
    subtrie: np.ndarray, starts: np.ndarray, bit: int
) -> np.ndarray:
    """Return the indices where the nodes at ``starts`` split into children with ``bit`` clear and set."""
    return np.searchsorted(subtrie, (subtrie[starts] >> bit | 1) << bit).astype(
        np.int32
    )
