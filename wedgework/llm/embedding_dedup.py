"""Embedding deduplication with random-hyperplane LSH, exact cosine similarity and connected components.

A vector's signature has one sign bit for each of 256 random hyperplanes; two vectors differ in a bit with
probability angle / pi (Charikar 2002). Each hash table buckets the vectors by a subset of these bits. A pair
becomes a candidate in the first table where it collides, provided its full signatures pass a Hamming
distance prefilter, and is linked if its exact cosine similarity meets the threshold.

Identical vectors are hashed once. Only signatures are replicated to every table; full vectors are joined
only to buckets where they have a candidate. Large buckets are split into blocks and each pair of blocks is
compared in a task, except within a dense cluster (:mod:`.crowds`), whose links are counted analytically.
Pairs are never materialized as rows: a task returns a link count and one spanning edge per vector.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
)

from wedgework.functions.hashing import mixed_hash
from wedgework.llm.blocks import block_udf
from wedgework.llm.crowds import DenseClusters
from wedgework.llm.linking import duplicate_groups, union_components
from wedgework.llm.rows import deduplicate_by_id
from wedgework.llm.vectors import (
    Vectors,
    as_lists,
    as_matrix,
    rescale_vectors,
    group_vectors_by_dimension,
)
from wedgework.plans.joins import lookup, shuffle_partitions
from wedgework.plans.scratch import (
    MaterializedTable,
    ScratchScope,
    SizedTable,
    materialize,
)
from wedgework.validation import require_positive

_SIGNATURE_WORDS = 4
_NUM_HYPERPLANES = 64 * _SIGNATURE_WORDS
_VECTORS_PER_BUCKET = 256
_MIN_BITS = 4
# Maximum fraction of pairs at the threshold that the Hamming distance prefilter may reject.
_PREFILTER_MISS_RATE = 1e-6

_TILE_COLUMNS = ["table", "bucket", "low_block", "high_block"]
_MEMBER_COLUMNS = [*_TILE_COLUMNS, "block", "vertex"]


class HyperplaneTables:
    """LSH tables sized to keep buckets small for ``n_vectors``, with enough tables to reach ``recall``."""

    def __init__(
        self,
        n_vectors: int,
        dimensions: int,
        threshold: float,
        recall: float,
        seed: int,
    ):
        rng = np.random.default_rng(seed)
        self._planes = rng.standard_normal((dimensions, _NUM_HYPERPLANES))
        n_bits = max(
            math.ceil(math.log2(max(n_vectors, 1) / _VECTORS_PER_BUCKET)), _MIN_BITS
        )
        self.max_distance, self.n_tables = _compute_lsh_params(
            threshold, recall, n_bits
        )
        sampled_bits = [
            rng.permutation(_NUM_HYPERPLANES) < n_bits for _ in range(self.n_tables)
        ]
        self._masks = _pack_bits(np.array(sampled_bits))

    def signatures(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's sign-bit signature as a list of 64-bit words."""
        return as_lists(_pack_bits(rescale_vectors(vectors) @ self._planes > 0))

    def buckets(self, signature_column: str) -> Column:
        """Return an array with the signature's bucket in each table."""
        hash_template = (
            "hash("
            + ", ".join(
                f"{signature_column}[{i}] & {{}}L" for i in range(_SIGNATURE_WORDS)
            )
            + ")"
        )
        return array(
            *[expr(hash_template.format(*mask)) for mask in self._masks.tolist()]
        )

    def candidates(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of a tile's candidate pairs. Each pair is verified in only one tile."""
        table_idx, low_block, high_block = (
            tile[name][0].as_py() for name in ("table", "low_block", "high_block")
        )
        blocks = tile["block"].to_numpy()
        words = as_matrix(tile["signature"], np.uint64).T
        low_idx = np.flatnonzero(blocks == low_block)
        high_idx = np.flatnonzero(blocks == high_block)
        distances = np.zeros((len(low_idx), len(high_idx)), np.uint16)
        for word in words:
            distances += np.bitwise_count(word[low_idx, None] ^ word[high_idx])
        cluster_ids = tile["crowd"].fill_null(-1).to_numpy()
        same_cluster = (cluster_ids[low_idx, None] == cluster_ids[high_idx]) & (
            cluster_ids[high_idx] >= 0
        )
        left, right = np.nonzero((distances <= self.max_distance) & ~same_cluster)
        is_unique_pair = (left < right) | (low_block != high_block)
        left = low_idx[left[is_unique_pair]]
        right = high_idx[right[is_unique_pair]]
        for mask in self._masks[:table_idx].view(np.uint64):
            if not len(left):
                break
            no_collision = ((words[:, left] ^ words[:, right]) & mask[:, None]).any(
                axis=0
            )
            left = left[no_collision]
            right = right[no_collision]
        return left, right


def _compute_lsh_params(
    threshold: float, recall: float, n_bits: int
) -> tuple[int, int]:
    """Return the Hamming distance cutoff and number of tables needed to reach ``recall`` at ``threshold``."""
    p_flip = math.acos(threshold) / math.pi
    distances = range(_NUM_HYPERPLANES + 1)
    pmf = [
        math.comb(_NUM_HYPERPLANES, d)
        * p_flip**d
        * (1 - p_flip) ** (_NUM_HYPERPLANES - d)
        for d in distances
    ]
    miss_probs = [
        1
        - math.comb(_NUM_HYPERPLANES - d, n_bits) / math.comb(_NUM_HYPERPLANES, n_bits)
        for d in distances
    ]
    max_distance = next(
        d for d, cdf in enumerate(accumulate(pmf)) if cdf > 1 - _PREFILTER_MISS_RATE
    )

    def compute_miss_rate(n_tables: int) -> float:
        return sum(pmf[d] * miss_probs[d] ** n_tables for d in range(max_distance + 1))

    return max_distance, next(
        n_tables for n_tables in count(1) if compute_miss_rate(n_tables) <= 1 - recall
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.int64)


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    id_column: str = "vec_id",
    vector: str = "embedding",
    block_size: int = 768,
    sample_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Group near duplicates, returning each vector's integer id, ``n_links``, ``component_id`` and ``kept``.

    A pair with cosine similarity exactly ``threshold`` is found with probability ``recall``. More similar
    pairs are more likely to be found, and identical vectors always are; pairs below the threshold are never
    linked. ``n_links`` counts directly linked vectors, ``component_id`` is the smallest id in the connected
    component, and ``kept`` marks the vector with that id. Each task compares two blocks of about
    ``block_size`` vectors. Dense clusters are detected from a sample of ``sample_size`` vectors.

    Only vectors of the same dimension are compared. Null or zero vectors, and those with null or non-finite
    components, are never linked. Rows with a null id are dropped, rows are deduplicated by id, and other
    columns are ignored. Empty input returns no rows.
    """
    require_positive(block_size=block_size, sample_size=sample_size)
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            f"need 0 < threshold <= 1 and 0 < recall < 1, got {threshold} and {recall}"
        )
    embeddings = deduplicate_by_id(embeddings, id_column)
    linked_by_dimension = [
        _find_linked_vectors(
            vectors, threshold, recall, block_size, sample_size, seed
        ).rows
        for vectors in group_vectors_by_dimension(embeddings, id_column, vector)
    ]
    component_id = coalesce("component_id", "id")
    ids = embeddings.select(col(id_column).cast("long").alias("id"))
    return ids.join(
        reduce(DataFrame.unionByName, linked_by_dimension), "id", "left"
    ).select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
    )


def _find_linked_vectors(
    vectors: Vectors,
    threshold: float,
    recall: float,
    block_size: int,
    sample_size: int,
    seed: int,
) -> MaterializedTable:
    """Return ``id, n_links, component_id`` for each vector with at least one link."""
    lsh_tables = HyperplaneTables(
        vectors.size, vectors.dimensions, threshold, recall, seed
    )
    clusters = DenseClusters(vectors, threshold, sample_size, seed)
    with ScratchScope() as scratch:
        distinct_vectors = _deduplicate_vectors(vectors, lsh_tables, clusters)
        verified_links = _find_verified_links(
            distinct_vectors, lsh_tables, threshold, block_size
        )
        links = materialize(
            verified_links.union(_link_within_clusters(distinct_vectors.rows, clusters))
        ).rows
        groups = duplicate_groups(
            distinct_vectors.rows, links.selectExpr("vertex AS src", "root AS dst")
        )
        neighbor_counts = links.groupBy("vertex").agg(
            F.sum("n_partners").alias("n_partners")
        )
        joined = distinct_vectors.rows.join(groups.rows, "vertex").join(
            neighbor_counts, "vertex", "left"
        )
        n_links = expr("n_rows - 1 + ifnull(n_partners, 0)").alias("n_links")
        link_stats = joined.select("content", n_links, "component_id")
        members = lookup(
            vectors.rows.select("id", _vector_hash()),
            SizedTable(link_stats, groups.size),
            ["content"],
        )
        linked = materialize(members.drop("content"))
        scratch.sweep(linked)
    return linked


def _vector_hash() -> Column:
    """Return a 128-bit content hash of the ``vector`` column."""
    return struct(
        *[mixed_hash(half, "vector").alias(half) for half in ("high", "low")]
    ).alias("content")


def _deduplicate_vectors(
    vectors: Vectors, lsh_tables: HyperplaneTables, clusters: DenseClusters
) -> MaterializedTable:
    """Return one row per distinct vector, using its smallest id as ``vertex``."""
    distinct_vectors = vectors.rows.groupBy(_vector_hash()).agg(
        F.min("id").alias("first_id"),
        F.count("*").alias("n_rows"),
        first("vector").alias("vector"),
    )
    derived_columns = {
        "vertex": col("first_id"),
        "signature": block_udf(lsh_tables.signatures, "array<long>")("vector"),
        "crowd": block_udf(clusters.of, "int")("vector"),
    }
    return materialize(distinct_vectors.withColumns(derived_columns))


def _link_within_clusters(
    distinct_vectors: DataFrame, clusters: DenseClusters
) -> DataFrame:
    """Return ``vertex, root, n_partners``, treating each dense cluster as a clique."""
    totals = distinct_vectors.groupBy("crowd").agg(
        F.min("vertex").alias("root"), F.sum("n_rows").alias("n_members")
    )
    members = lookup(
        distinct_vectors, SizedTable(totals, len(clusters.centers) + 1), ["crowd"]
    )
    return members.selectExpr("vertex", "root", "n_members - n_rows AS n_partners")


def _find_verified_links(
    distinct_vectors: MaterializedTable,
    lsh_tables: HyperplaneTables,
    threshold: float,
    block_size: int,
) -> DataFrame:
    """Return ``vertex, root, n_partners``: each linked vector's local root and neighbor count per tile."""

    def select_candidate_rows(tile: pa.Table) -> pa.Table:
        return tile.take(np.union1d(*lsh_tables.candidates(tile))).select(
            _MEMBER_COLUMNS
        )

    def verify_candidates(tile: pa.Table) -> pa.Table:
        left, right = lsh_tables.candidates(tile)
        matrix = rescale_vectors(tile["vector"])
        norms = np.linalg.norm(matrix, axis=1)
        is_similar = (matrix @ matrix.T)[left, right] / (
            norms[left] * norms[right]
        ) >= threshold
        left, right = left[is_similar], right[is_similar]
        vertices = tile["vertex"].to_numpy()
        n_rows = tile["n_rows"].to_numpy()
        roots = np.arange(len(matrix))
        union_components(roots, left, right)
        n_neighbors = np.bincount(
            np.r_[left, right], n_rows[np.r_[right, left]], len(matrix)
        ).astype(np.int64)
        links = pa.table(
            {"vertex": vertices, "root": vertices[roots], "n_partners": n_neighbors}
        )
        return links.filter(n_neighbors > 0)

    n_partitions = shuffle_partitions(distinct_vectors.rows.sparkSession)
    tiles = _assign_tiles(distinct_vectors.rows, lsh_tables, block_size).repartition(
        n_partitions, *_TILE_COLUMNS
    )
    candidates = tiles.groupBy(_TILE_COLUMNS).applyInArrow(
        select_candidate_rows, tiles.select(_MEMBER_COLUMNS).schema
    )
    candidate_vectors = candidates.join(
        distinct_vectors.rows.drop("content", "first_id"), "vertex"
    )
    grouped = candidate_vectors.repartition(n_partitions, *_TILE_COLUMNS).groupBy(
        _TILE_COLUMNS
    )
    return grouped.applyInArrow(
        verify_candidates, "vertex long, root long, n_partners long"
    )


def _assign_tiles(
    distinct_vectors: DataFrame, lsh_tables: HyperplaneTables, block_size: int
) -> DataFrame:
    """Replicate each signature to its tiles. A tile pairs a block with itself or another in its bucket."""
    buckets = posexplode(lsh_tables.buckets("signature")).alias("table", "bucket")
    bucketed = distinct_vectors.select("vertex", "signature", "crowd", buckets)
    with_block_counts = lookup(
        bucketed,
        _find_oversized_buckets(bucketed, block_size),
        ["table", "bucket"],
        "left",
    )
    n_mixed, n_blocks = (coalesce(name, lit(1)) for name in ("n_mixed", "n_blocks"))
    in_largest_cluster = col("crowd") == col("largest_crowd")
    salt = F.hash("vertex")
    block = when(
        in_largest_cluster, n_mixed + pmod(salt, n_blocks - n_mixed)
    ).otherwise(pmod(salt, n_mixed))
    n_paired_blocks = when(in_largest_cluster, n_mixed).otherwise(n_blocks)
    salted = with_block_counts.filter(n_paired_blocks > 0).withColumn("block", block)
    paired = salted.withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
    block_columns = {
        "low_block": least("block", "other"),
        "high_block": greatest("block", "other"),
    }
    return paired.withColumns(block_columns).select(
        *_MEMBER_COLUMNS, "signature", "crowd"
    )


def _find_oversized_buckets(bucketed: DataFrame, block_size: int) -> MaterializedTable:
    """Return buckets with ``n_blocks`` > 1. Blocks from index ``n_mixed`` hold the largest dense cluster."""
    cluster_sizes = (
        bucketed.groupBy("table", "bucket", "crowd").count().groupBy("table", "bucket")
    )
    largest_cluster = F.max(when(isnotnull("crowd"), struct("count", "crowd")))
    largest_cluster_size = coalesce(largest_cluster["count"], lit(0))
    n_mixed = ceil((F.sum("count") - largest_cluster_size) / block_size)
    buckets = cluster_sizes.agg(
        F.sum("count").alias("size"),
        largest_cluster["crowd"].alias("largest_crowd"),
        n_mixed.cast("int").alias("n_mixed"),
        (n_mixed + ceil(largest_cluster_size / block_size))
        .cast("int")
        .alias("n_blocks"),
    )
    return materialize(buckets.filter(col("size") > block_size).drop("size"))
