"""Streaming triangle counts over a stream of ``src, dst`` edges."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, length, lit, sqrt

from wedgework.functions.hashing import DEFAULT_SEED, mixed_hash
from wedgework.functions.numeric import pair_count, total
from wedgework.maintenance.growing_graph import IncrementalGraph
from wedgework.operators.coloring import Coloring
from wedgework.operators.graph import Graph, endpoints_if, normalize_edges
from wedgework.operators.triangles import edge_support
from wedgework.plans.scratch import SizedTable
from wedgework.plans.shapes import union_by_name
from wedgework.sources.store import Commit, Table
from wedgework.streaming.job import OrderedJob, StreamJob, batch_order_window
from wedgework.streaming.windows import assign_windows
from wedgework.validation import require_positive

COUNTS = Table(
    "counts",
    "batch_id long, n_edges long, new_triangles long, triangles long, estimate long",
)
WINDOW_COUNTS = Table(
    "window_counts",
    "window_start timestamp, n_edges long, triangles long",
    key=("window_start",),
)
SAMPLE = Table("sample", "u long, v long", snapshot=True)
ESTIMATES = Table(
    "estimates",
    "micro_batch long, colors long, n_kept_edges long, est_edges double, std_error double, estimate double",
)


class RunningTriangleCount(OrderedJob):
    """Maintains cumulative edge and triangle counts for each batch.

    Only monochromatic edges (both endpoints have the same color) are stored and counted, and
    ``estimate`` scales their triangle count to the full graph. The default of one color retains every
    edge, so the result is exact. Each micro-batch searches only for triangles that contain a new edge.
    """

    def __init__(
        self, spark: SparkSession, path: str, coloring: Coloring = Coloring(1)
    ):
        super().__init__(spark, path, coloring=asdict(coloring))
        self.coloring = coloring
        self._graph = IncrementalGraph(self.store)

    def counts(self) -> DataFrame:
        """Return ``batch_id, n_edges, new_triangles, triangles, estimate`` for each batch."""
        # A batch that spans micro-batches has one row per micro-batch, so aggregate by batch_id.
        agg_funcs = {
            "n_edges": F.max,
            "new_triangles": F.sum,
            "triangles": F.max,
            "estimate": F.max,
        }
        grouped = self.store.read(COUNTS).groupBy("batch_id")
        return grouped.agg(
            *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        )

    def edges(self) -> DataFrame:
        """Return the stored edges ``u, v`` with the ``batch_id`` in which each first appeared."""
        return self._graph.edges().withColumnRenamed("at", "batch_id")

    def digest(self, df: DataFrame) -> DataFrame:
        # Null out unsampled edges so that a batch with no sampled edges is still reported.
        is_sampled = (col("src") != col("dst")) & (
            self.coloring.of("src") == self.coloring.of("dst")
        )
        return df.select("batch_id", *endpoints_if(is_sampled)).distinct()

    def advance(self, digest: SizedTable, df: DataFrame, commit: Commit) -> None:
        first_seen_edges = (
            digest.rows.dropna().groupBy("u", "v").agg(F.min("batch_id").alias("at"))
        )
        new_edges, new_triangles = self._graph.add(first_seen_edges, commit)
        events = [
            digest.rows.select("batch_id"),
            new_edges.selectExpr("at AS batch_id", "1 AS edge"),
            new_triangles.selectExpr("at AS batch_id", "1 AS triangle"),
        ]
        counts = (
            union_by_name(events)
            .groupBy("batch_id")
            .agg(
                count("edge").alias("new_edges"),
                count("triangle").alias("new_triangles"),
            )
            .withColumn("n_edges", self._so_far("n_edges", "new_edges"))
            .withColumn("triangles", self._so_far("triangles", "new_triangles"))
            .withColumn("estimate", col("triangles") * self.coloring.colors**2)
        )
        written = commit.write(
            COUNTS, counts, n_edges=F.max("n_edges"), triangles=F.max("triangles")
        )
        commit.values.update(written.metrics)

    def _so_far(self, state_key: str, increment_col: str) -> Column:
        return F.sum(increment_col).over(batch_order_window()) + self.store.values.get(
            state_key, 0
        )


class WindowTriangles(StreamJob):
    """Counts edges and triangles per tumbling window of ``created_at``.

    Each window is an independent graph. A late-arriving edge updates the counts of its event-time
    window, and a micro-batch reads only the affected windows.
    """

    def __init__(self, spark: SparkSession, path: str, seconds: int):
        require_positive(seconds=seconds)
        super().__init__(spark, path, seconds=seconds)
        self.seconds = seconds
        self._graphs = IncrementalGraph(self.store, {"window_start": "timestamp"})

    def counts(self) -> DataFrame:
        """Return ``window_start, n_edges, triangles`` for each window with at least one edge."""
        return self.store.read(WINDOW_COUNTS)

    def transform(self, stream: DataFrame) -> DataFrame:
        return normalize_edges(
            assign_windows(stream, "created_at", self.seconds), "window_start"
        )

    def process(self, df: DataFrame, commit: Commit) -> None:
        window_keys = ["window_start"]
        new_edges, new_triangles = self._graphs.add(
            df.distinct().withColumn("at", lit(0)), commit
        )
        partial_counts = [
            self.counts().join(
                new_edges.select(window_keys).distinct(), window_keys, "semi"
            ),
            new_edges.selectExpr(*window_keys, "1 AS n_edges"),
            new_triangles.selectExpr(*window_keys, "1 AS triangles"),
        ]
        agg_exprs = [total(name).alias(name) for name in ("n_edges", "triangles")]
        commit.write(
            WINDOW_COUNTS,
            union_by_name(partial_counts).groupBy(window_keys).agg(*agg_exprs),
        )


class FixedMemoryTriangles(StreamJob):
    """Estimates the triangle count of an unbounded stream while storing at most ``capacity`` edges.

    A vertex's color is the leading bits of its hash, and only monochromatic edges are stored. Whenever
    the sample exceeds ``capacity``, one more bit is used, which doubles the number of colors and evicts
    about half of the sample. The sample depends only on the set of edges, so duplicates and arrival
    order do not affect it, and the estimate is exact as long as all edges fit.

    At sampling rate ``p`` this retains ``p^2`` of the triangles, versus ``p^3`` for reservoir sampling.
    The error still grows with the stream; use ``std_error`` to detect when ``capacity`` is too small.
    """

    def __init__(
        self, spark: SparkSession, path: str, capacity: int, seed: int = DEFAULT_SEED
    ):
        require_positive(capacity=capacity)
        super().__init__(spark, path, capacity=capacity, seed=seed)
        self.capacity, self.seed = capacity, seed

    def estimates(self) -> DataFrame:
        """Return ``micro_batch, colors, n_kept_edges, est_edges, std_error, estimate`` per micro-batch."""
        return self.store.read(ESTIMATES)

    def sample(self) -> DataFrame:
        return self.store.read(SAMPLE)

    def transform(self, stream: DataFrame) -> DataFrame:
        return normalize_edges(stream)

    def process(self, df: DataFrame, commit: Commit) -> None:
        hash_xor = mixed_hash(self.seed, "u").bitwiseXOR(mixed_hash(self.seed, "v"))
        common_prefix_len = 64 - length(F.bin(hash_xor))
        color_bits = self.store.values.get("color_bits", 0)
        candidates = (
            union_by_name([self.sample(), df])
            .filter(common_prefix_len >= color_bits)
            .distinct()
        )
        edge_counts = dict(candidates.groupBy(common_prefix_len).count().collect())
        while (
            sum(n for prefix_len, n in edge_counts.items() if prefix_len >= color_bits)
            > self.capacity
        ):
            color_bits += 1
        commit.values["color_bits"] = color_bits

        sample = commit.write(
            SAMPLE, candidates.filter(common_prefix_len >= color_bits)
        )
        n_colors = 2**color_bits
        # Triangles are sampled independently unless they share an edge. The variance treats 0 triangles as 1.
        n_triangles = total("support") / 3
        n_edge_sharing_pairs = total(pair_count("support"))
        variance = greatest(n_triangles, lit(1)) * (n_colors**4.0 - n_colors**2)
        variance += 2 * n_edge_sharing_pairs * (n_colors**4.0 - n_colors**3)
        metrics = {
            "micro_batch": lit(commit.values["micro_batch"]),
            "colors": lit(n_colors),
            "n_kept_edges": lit(sample.size),
            "est_edges": lit(float(sample.size * n_colors)),
            "std_error": sqrt(variance),
            "estimate": n_triangles * float(n_colors**2),
        }
        agg_exprs = [expr.alias(name) for name, expr in metrics.items()]
        commit.write(ESTIMATES, edge_support(Graph(sample)).agg(*agg_exprs))
