"""Approximate range counts over a stream, using a bounded-size quantile sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from wedgework.plans.shapes import running_totals, union_by_name
from wedgework.sources.store import Commit, Table
from wedgework.streaming.job import StreamJob

SUMMARY = Table("summary", "sketch binary, n_total long", snapshot=True)


class RangeSummary(StreamJob):
    """Maintains the stream length and a KLL sketch (Karnin, Lang and Liberty 2016) of about ``3 * k`` items.

    Each task sketches its own partition and only the sketches are merged, in any order and without losing
    accuracy. With 99% confidence, a range count's error is at most ``3 / k^0.94`` of the stream length (0.04%
    by default). The sketch is nondeterministic, so unlike other jobs, results may vary slightly between runs.
    """

    def __init__(self, spark: SparkSession, path: str, k: int = 12_000):
        if not 8 <= k < 2**16:
            raise ValueError(f"k must be from 8 to 65535, got {k}")
        super().__init__(spark, path, k=k)
        self.k = k

    @property
    def n_total(self) -> int:
        return self.store.values.get("n_total", 0)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("item").filter(col("item").isNotNull())

    def process(self, df: DataFrame, commit: Commit) -> None:
        batch_summary_df = df.agg(
            kll_sketch_agg_bigint("item", self.k).alias("sketch"),
            count("*").alias("n_total"),
        )
        merged_df = union_by_name([self.store.read(SUMMARY), batch_summary_df]).agg(
            kll_merge_agg_bigint("sketch", self.k).alias("sketch"),
            F.sum("n_total").alias("n_total"),
        )
        commit.values.update(
            commit.write(SUMMARY, merged_df, n_total=F.max("n_total")).metrics
        )

    def estimates(self, ranges_df: DataFrame) -> DataFrame:
        """Return ``range_id, n_total, est_in_range`` for inclusive ranges ``range_id, range_left <= range_right``.

        Approximates the stream with ``k`` evenly spaced quantiles and takes the difference between their
        cumulative counts at the two endpoints of each range.
        """
        ranks = expr(
            f"array({', '.join(f'{(n + 0.5) / self.k}D' for n in range(self.k))})"
        )
        quantile = explode(kll_sketch_get_quantile_bigint("sketch", ranks)).alias(
            "item"
        )
        point_dfs = [
            ranges_df.selectExpr("range_id", "range_left AS item", "-1 AS side"),
            self.store.read(SUMMARY)
            .filter("n_total > 0")
            .select(quantile, lit(0).alias("side")),
            ranges_df.selectExpr("range_id", "range_right AS item", "1 AS side"),
        ]
        cumulative_df = running_totals(
            union_by_name(point_dfs),
            ["item", "side"],
            passed=(col("side") == 0).cast("int"),
        )
        fraction = F.sum(col("side") * col("passed")) / self.k
        n_total = lit(self.n_total).cast("long")
        endpoints_by_range = cumulative_df.filter("side <> 0").groupBy("range_id")
        return endpoints_by_range.agg(
            n_total.alias("n_total"), (fraction * n_total).alias("est_in_range")
        )
