"""Approximate nearest neighbor search by inner product, using an inverted multi-index.

The two halves of a vector are quantized separately, and the pair of centroids identifies its cell. A query
probes cells in order of summed distance to both centroids, using a heap to avoid enumerating all pairs,
until it has enough candidates (Babenko and Lempitsky 2012). The candidates are then reranked by exact
score. Distance here is the negative inner product.

The required search depth (number of candidates) depends on the data, so it is calibrated against brute
force. Entries are ordered by cell and split into equal-sized shards. A large cell therefore spans many
shards, and a query is routed only to the shards that contain the cells it probes.
"""

from __future__ import annotations

import heapq
import logging
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
)

from wedgework.functions.hashing import mixed_hash
from wedgework.functions.numeric import floor_divide
from wedgework.llm.blocks import block_udf, elementwise_udf
from wedgework.llm.rows import bounded_sample, deduplicate_by_id
from wedgework.llm.vectors import (
    Vectors,
    as_matrix,
    filter_valid_vectors,
    group_vectors_by_dimension,
)
from wedgework.plans.joins import lookup, shuffle_partitions
from wedgework.plans.scratch import SizedTable, materialize
from wedgework.plans.shapes import top_k
from wedgework.validation import require_positive

log = logging.getLogger(__name__)

_ENTRIES_PER_CELL = 48
_MAX_CENTROIDS = 1000
_LLOYD_STEPS = 12
_MIN_SHARD_SIZE = 1024
_QUERIES_PER_TILE = 4096
_QUERIES_AT_ONCE = 256

_PROBES = "array<struct<shard: long, cells: array<long>>>"
_NEIGHBORS = "query_id long, id long, cell long, score double"


class _Cells:
    """The centroids of both vector halves and the mapping from cells to shards."""

    def __init__(self, centroids: list[np.ndarray], sizes: np.ndarray, shard_size: int):
        self.centroids = centroids
        self.sizes = sizes
        self.shard_size = shard_size
        self.starts = np.cumsum(sizes) - sizes

    def with_shards(self, entries: DataFrame) -> DataFrame:
        """Add a ``shard`` column by hashing each entry's id to a position within its ``cell``."""
        layout = pa.table(
            {
                "cell": np.arange(len(self.sizes)),
                "start": self.starts,
                "size": self.sizes,
            }
        )
        joined = lookup(
            entries,
            SizedTable(entries.sparkSession.createDataFrame(layout), len(layout)),
            ["cell"],
        )
        position = col("start") + pmod(mixed_hash("place", "id"), "size")
        return joined.select(
            *entries.columns, floor_divide(position, self.shard_size).alias("shard")
        )

    def nearest_first(self, query: list[float]) -> Iterator[tuple[int, int]]:
        """Yield non-empty cells and their sizes in ascending order of summed distance from ``query``."""
        distances = [
            -products for products in map(np.dot, self.centroids, _halves(query))
        ]
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_distances, column_distances = (np.sort(half).tolist() for half in distances)
        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            if size := self.sizes.item(
                cell := rows[row] * len(columns) + columns[column]
            ):
                yield cell, size
            if column + 1 < len(columns):
                heapq.heappush(
                    heap,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    heap, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )

    def probes(self, query: list[float], depth: int) -> list[tuple[int, list[int]]]:
        """Return the nearest whole cells that together hold at least ``depth`` entries, grouped by shard."""
        cells_by_shard = defaultdict(list)
        n_candidates = 0
        for cell, size in self.nearest_first(query):
            start = self.starts.item(cell)
            for shard in range(
                start // self.shard_size, (start + size - 1) // self.shard_size + 1
            ):
                cells_by_shard[shard].append(cell)
            if (n_candidates := n_candidates + size) >= depth:
                break
        return list(cells_by_shard.items())

    def depths(self, vector: list[float], cells: list[int]) -> list[int]:
        """Return the minimum search depth at which a query probes each of ``cells``."""
        target_cells = set(cells)
        depth_by_cell = {}
        n_candidates = 0
        for cell, size in self.nearest_first(vector):
            if cell in target_cells:
                depth_by_cell[cell] = n_candidates + 1
            if len(depth_by_cell) == len(target_cells):
                break
            n_candidates += size
        return [depth_by_cell[cell] for cell in cells]


class MultiIndex:
    """An inverted multi-index over a table of embeddings with integer ids.

    Vectors are indexed separately by dimension, with centroids fitted on at most ``sample_size`` vectors per
    sub-index, and a query is compared only with vectors of the same dimension. Vectors that are null or zero,
    or contain null or non-finite components, are excluded from both the index and the queries. Rows with a
    null id are dropped, and the rest are deduplicated by id. Other columns are ignored.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        id_column: str = "vec_id",
        vector: str = "embedding",
        sample_size: int = 32_768,
        max_shard_size: int = 8192,
        seed: int = 0,
    ):
        require_positive(sample_size=sample_size, max_shard_size=max_shard_size)
        self._id_column, self._vector = id_column, vector
        by_dimension = group_vectors_by_dimension(
            deduplicate_by_id(embeddings, id_column), id_column, vector
        )
        self._parts = [
            _LengthIndex(vectors, sample_size, max_shard_size, seed)
            for vectors in by_dimension
        ]
        self.size = sum(index.size for index in self._parts)

    def search(
        self, queries: DataFrame, k: int, recall: float = 0.96, n_trials: int = 200
    ) -> DataFrame:
        """Return ``query_id, rank``, neighbor id and ``score`` for each query's approximate top ``k``.

        ``queries`` has the same id and vector columns as the index, and self-matches are excluded. The
        search depth is calibrated so that a sample of ``n_trials`` queries reaches the target ``recall``.
        Scores are exact, in double precision, and ties are broken by ascending id. A query returns all
        entries if there are fewer than ``k``. An empty index or query set returns no rows.
        """
        require_positive(k=k, n_trials=n_trials)
        if not 0 < recall <= 1:
            raise ValueError(f"recall must be above 0 and at most 1, got {recall}")
        return self._ask_each_part(
            queries, lambda index, df: index.search(df, k, recall, n_trials)
        )

    def exact_search(self, queries: DataFrame, k: int) -> DataFrame:
        """Run the brute-force equivalent of :meth:`search`, scoring query batches against all entries."""
        return self._ask_each_part(queries, lambda index, df: index.exact_search(df, k))

    def _ask_each_part(
        self,
        queries: DataFrame,
        search_fn: Callable[[_LengthIndex, DataFrame], DataFrame],
    ) -> DataFrame:
        valid_df = filter_valid_vectors(
            deduplicate_by_id(queries, self._id_column), self._id_column, self._vector
        )
        results = [
            search_fn(index, valid_df.filter(F.size("vector") == index.dimensions))
            for index in self._parts
        ]
        ranked = reduce(DataFrame.unionByName, results)
        return ranked.select(
            "query_id", "rank", col("id").alias(self._id_column), "score"
        )


class _LengthIndex:
    """A sub-index for vectors of the same dimension, queried with ``id, vector`` rows of that dimension."""

    def __init__(
        self, vectors: Vectors, sample_size: int, max_shard_size: int, seed: int
    ):
        spark = vectors.rows.sparkSession
        self.size = vectors.size
        self.dimensions = vectors.dimensions
        self._seed = seed
        rows_per_task = math.ceil(self.size / shuffle_partitions(spark))
        shard_size = min(max(rows_per_task, _MIN_SHARD_SIZE), max_shard_size)
        self._n_shards = max(math.ceil(self.size / shard_size), 1)

        n_centroids = min(
            math.isqrt(self.size // _ENTRIES_PER_CELL) + 1, _MAX_CENTROIDS, sample_size
        )
        sample = bounded_sample(
            vectors, "id", min(sample_size, 256 * n_centroids), seed
        ).toArrow()
        points = (
            as_matrix(sample["vector"]) if self.size else np.zeros((1, self.dimensions))
        )
        centroids = [_k_means(half, n_centroids) for half in _halves(points)]
        cell = block_udf(partial(_assign_cells, centroids=centroids), "long")("vector")
        quantized = materialize(vectors.rows.withColumn("cell", cell)).rows
        cell_counts = quantized.groupBy("cell").count().toArrow()
        sizes = np.zeros(n_centroids**2, np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        cells = _Cells(centroids, sizes, shard_size)
        self._entries = cells.with_shards(quantized)
        self._cells = spark.sparkContext.broadcast(cells)

    def search(
        self, queries: DataFrame, k: int, recall: float, n_trials: int
    ) -> DataFrame:
        query_table = materialize(queries)
        cells = self._cells
        depth = max(
            self._depth_for(
                bounded_sample(query_table, "id", n_trials, self._seed), k, recall
            ),
            k + 1,
        )
        log.info(
            "Visiting %s of %s entries per query for a recall of %s",
            depth,
            self.size,
            recall,
        )
        probes_udf = elementwise_udf(
            lambda query: cells.value.probes(query, depth), _PROBES
        )
        return self._rerank(
            query_table.rows.select("*", inline(probes_udf("vector"))), k
        )

    def exact_search(self, queries: DataFrame, k: int) -> DataFrame:
        return self._rerank(self._to_every_shard(queries), k)

    def _to_every_shard(self, queries: DataFrame) -> DataFrame:
        shard = explode(sequence(lit(0), lit(self._n_shards - 1).cast("long")))
        return queries.select(
            "*", shard.alias("shard"), lit(None).cast("array<long>").alias("cells")
        )

    def _depth_for(self, trials: DataFrame, k: int, recall: float) -> int:
        neighbors = self._rerank(self._to_every_shard(trials), k)
        targets = neighbors.groupBy(col("query_id").alias("id")).agg(
            collect_list("cell").alias("cells")
        )
        cells = self._cells
        depths_udf = elementwise_udf(
            lambda trial: cells.value.depths(**trial), "array<long>"
        )
        depths = trials.join(targets, "id").select(
            explode(depths_udf(struct("vector", "cells")))
        )
        required_depths = sorted(depth for (depth,) in depths.collect())
        return (
            required_depths[math.ceil(recall * len(required_depths)) - 1]
            if required_depths
            else 0
        )

    def _rerank(self, probes: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` entries from the ``cells`` (all if null) of each probed ``shard``.

        Hot shards are replicated so that each task processes one shard and one tile of queries.
        """
        probes, n_tasks = materialize(probes).rows, shuffle_partitions(
            probes.sparkSession
        )
        n_tiles = ceil(count("*") / _QUERIES_PER_TILE).alias("n_tiles")
        tile_counts = SizedTable(probes.groupBy("shard").agg(n_tiles), self._n_shards)

        def group_by_tile(df: DataFrame, tile: Column) -> GroupedData:
            tiled_df = (
                lookup(df, tile_counts, ["shard"])
                .withColumn("tile", tile)
                .drop("n_tiles")
            )
            return tiled_df.repartition(n_tasks, "shard", "tile").groupBy(
                "shard", "tile"
            )

        probe_groups = group_by_tile(probes, pmod(mixed_hash("tile", "id"), "n_tiles"))
        entry_groups = group_by_tile(
            self._entries, explode(sequence(lit(0), col("n_tiles") - 1))
        )
        candidates = probe_groups.cogroup(entry_groups).applyInArrow(
            lambda left, right: _top_k_entries(left, right, k), _NEIGHBORS
        )
        return top_k(candidates, k, [desc("score"), asc("id")], by=["query_id"])


def _halves(vectors: np.ndarray | list[float]) -> list[np.ndarray]:
    return np.array_split(np.asarray(vectors, np.float64), 2, axis=-1)


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    offsets = (centroids**2).sum(axis=1) / 2
    blocks = np.array_split(points, len(points) // 4096 + 1)
    return np.concatenate(
        [(block @ centroids.T - offsets).argmax(axis=1) for block in blocks]
    )


def _k_means(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm on randomly ordered points. Empty clusters keep their previous centroid."""
    centroids = points[np.arange(n_centroids) % len(points)]
    for _ in range(_LLOYD_STEPS):
        nearest = _nearest_centroid(points, centroids)
        sums = np.zeros_like(centroids)
        counts = np.bincount(nearest, minlength=n_centroids)[:, None]
        np.add.at(sums, nearest, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


def _assign_cells(vectors: pa.Array, centroids: list[np.ndarray]) -> pa.Array:
    row, column = map(_nearest_centroid, _halves(as_matrix(vectors)), centroids)
    return pa.array(row * len(centroids[1]) + column)


def _top_k_entries(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` entries of one shard for each probe."""
    results = [(np.empty(0, np.int64),) * 3 + (np.empty(0),)]
    if probes.num_rows and entries.num_rows:
        entries = entries.sort_by("cell")
        ids = entries["id"].to_numpy()
        cells = entries["cell"].to_numpy()
        vectors = as_matrix(entries["vector"])
        tolerance = 1e-12 * np.abs(vectors).max()
        for batch in probes.combine_chunks().to_batches(_QUERIES_AT_ONCE):
            queries = as_matrix(batch["vector"])
            scores = _score_probed_cells(queries, batch["cells"], vectors, cells)
            for query_id, query, approx_scores in zip(
                batch["id"].to_numpy(), queries, scores, strict=True
            ):
                approx_scores[ids == query_id] = -np.inf
                # Rescore the candidates, since a matrix product may round differently for identical vectors.
                candidates = _top_k_candidates(
                    approx_scores, k, margin=tolerance * np.abs(query).sum()
                )
                exact_scores = (vectors[candidates] * query).sum(axis=1)
                top = np.lexsort((ids[candidates], -exact_scores))[:k]
                results.append(
                    (
                        np.full(len(top), query_id),
                        ids[candidates[top]],
                        cells[candidates[top]],
                        exact_scores[top],
                    )
                )
    return pa.table(
        list(map(np.concatenate, zip(*results, strict=True))),
        ["query_id", "id", "cell", "score"],
    )


def _top_k_candidates(scores: np.ndarray, k: int, margin: float) -> np.ndarray:
    """Return the indices of finite scores that are at most ``margin`` below the ``k``-th highest."""
    kth = max(len(scores) - k, 0)
    return np.flatnonzero(
        (scores >= np.partition(scores, kth)[kth] - margin) & (scores > -np.inf)
    )


def _score_probed_cells(
    queries: np.ndarray,
    probed_cells: pa.ListArray,
    vectors: np.ndarray,
    cells: np.ndarray,
) -> np.ndarray:
    """Compute inner products with entries sorted by cell. Entries in unprobed cells score ``-inf``."""
    if probed_cells.null_count:
        return queries @ vectors.T
    scores = np.full((len(queries), len(vectors)), -np.inf)
    cell_ids = probed_cells.flatten().to_numpy()
    query_indices = pc.list_parent_indices(probed_cells).to_numpy()
    cell_order = np.argsort(cell_ids)
    unique_cells, offsets = np.unique(cell_ids[cell_order], return_index=True)
    for cell, query_rows in zip(
        unique_cells, np.split(query_indices[cell_order], offsets[1:]), strict=True
    ):
        start, end = np.searchsorted(cells, [cell, cell + 1])
        scores[query_rows, start:end] = queries[query_rows] @ vectors[start:end].T
    return scores
