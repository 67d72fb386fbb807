"""Jobs that build, save, merge and query Count Sketches."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from wedgework.jobs import sql_parts as sql
from wedgework.jobs.inputs import read_histogram, read_items
from wedgework.jobs.settings import SKETCH_SPEC, TOP_K
from wedgework.maintenance.saved_sketches import (
    add_to_sketch,
    load_sketch,
    merge_saved_sketches,
)
from wedgework.operators import sketch, sketch_analyses
from wedgework.operators.batches import in_later_half
from wedgework.plans.shapes import union_by_name
from wedgework.sources.tables import output_path, read_table

# 499,995 counters. A row's frequency error exceeds 1% of sqrt(F2) with probability under 1 / 5.5,
# split evenly between both tails. The median exceeds it only if five of nine rows fall in the same tail.
GUARANTEED_SKETCH = sketch.SketchSpec(
    depth=9, width=55_555, sign_mode="per_row", hashing="xxhash"
)


def sketch_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each item's bucket and sign per sketch row, to trace bad estimates to hash collisions.

    ``sign`` is shared by all rows, and ``row_sign`` is hashed separately for each row.
    """
    (shared_sign,) = SKETCH_SPEC.signs.values()
    items = (
        read_items(spark, data_dir)
        .select("item")
        .distinct()
        .withColumn("shared", shared_sign)
    )
    coordinates = sketch.sketch_coordinates(
        items, replace(SKETCH_SPEC, sign_mode="per_row")
    )
    return coordinates.selectExpr(
        "item", "row_id", "bucket", "shared AS sign", "sign AS row_sign"
    )


SKETCH_COORDINATES_SQL = f"""
WITH {sql.histogram()}, {sql.sketch()}
SELECT item, row_id, bucket, sign, {sql.sign_hash_sql("'42:' || row_id")} AS row_sign FROM placed"""


def _save_stream_sketch(spark: SparkSession, data_dir: str, output: str | None) -> str:
    path = output_path(spark, output, "sketch")
    add_to_sketch(
        path, f"{data_dir}/item_stream", read_items(spark, data_dir), SKETCH_SPEC
    )
    return path


def count_sketch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a sketch of the full ``item_stream`` with its settings and return the counters."""
    return load_sketch(spark, _save_stream_sketch(spark, data_dir, output)).counters


_COUNTERS = "SELECT row_id, bucket, counter::BIGINT AS counter FROM sketch"
COUNT_SKETCH_SQL = f"WITH {sql.histogram()}, {sql.sketch()} {_COUNTERS}"


def update_count_sketch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add ``weighted_items`` to the saved ``item_stream`` sketch and return the updated counters.

    The update is incremental: it reads only the counters and the new rows, so the sketch is cheap to
    maintain.
    """
    path = _save_stream_sketch(spark, data_dir, output)
    weighted_items = read_table(spark, data_dir, "weighted_items")
    add_to_sketch(
        path, f"{data_dir}/weighted_items", weighted_items, SKETCH_SPEC, weight="freq"
    )
    return load_sketch(spark, path).counters


_BOTH = "(FROM weighted_items UNION ALL SELECT item, 1 FROM item_stream)"
UPDATE_COUNT_SKETCH_SQL = f"""
WITH {sql.histogram(_BOTH, "item IS NOT NULL AND freq IS NOT NULL", "freq")}, {sql.sketch()}
{_COUNTERS}"""


def merge_sender_sketches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate F2 per sender, and overall by merging the saved per-sender sketches."""
    path = output_path(spark, output, "sender-sketches")
    items = read_items(spark, data_dir, "sender_id")
    add_to_sketch(path, f"{data_dir}/item_stream", items, SKETCH_SPEC, by=["sender_id"])
    sender = coalesce(col("sender_id").cast("string"), lit("unknown"))
    scoped_moments = [
        load_sketch(spark, path).second_moment().withColumn("scope", sender),
        merge_saved_sketches(spark, [path])
        .second_moment()
        .withColumn("scope", lit("all")),
    ]
    moments = union_by_name(scoped_moments).filter("n_items > 0")
    return moments.select(
        "scope", "n_items", col("f2_est").cast("double"), "f2_est_norm"
    )


MERGE_SENDER_SKETCHES_SQL = f"""
WITH scoped AS (
    SELECT unnest([coalesce(sender_id::VARCHAR, 'unknown'), 'all']) AS scope, item, 1 AS freq
    FROM item_stream WHERE item IS NOT NULL),
{sql.sketch("scoped", "scope")}
SELECT scope, count(*) AS n_items, max(f2_est)::DOUBLE AS f2_est,
       {sql.normalized_moment_sql("max(f2_est)")} AS f2_est_norm
FROM scoped JOIN moments ON g = scope GROUP BY scope"""


def estimate_frequencies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the item frequency for each row of ``probe_items`` from the saved sketch."""
    saved_sketch = load_sketch(spark, _save_stream_sketch(spark, data_dir, output))
    return saved_sketch.estimate(read_table(spark, data_dir, "probe_items"))


_WITH_PROBES = (
    "(SELECT item, 1 AS n FROM item_stream UNION ALL SELECT item, 0 FROM probe_items)"
)
ESTIMATE_FREQUENCIES_SQL = f"""
WITH {sql.histogram(_WITH_PROBES, weight="n")}, {sql.sketch()}
SELECT probe_id, item, est_freq FROM probe_items LEFT JOIN estimates USING (item)"""


def approx_item_frequencies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate ``probe_items`` frequencies to within 1% of sqrt(F2), for any number of items."""
    path = output_path(spark, output, "sketch")
    histogram = read_histogram(spark, data_dir)
    add_to_sketch(
        path, f"{data_dir}/item_stream", histogram, GUARANTEED_SKETCH, weight="freq"
    )
    return load_sketch(spark, path).estimate(read_table(spark, data_dir, "probe_items"))


def sketch_join_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact and estimated join cardinality of ``item_stream`` and ``probe_items``."""
    probes = read_table(spark, data_dir, "probe_items")
    return sketch_analyses.join_size(read_items(spark, data_dir), probes, SKETCH_SPEC)


SKETCH_JOIN_SIZE_SQL = f"""
WITH sides AS (
    SELECT side, item, count(*) AS freq
    FROM (SELECT 1 AS side, item FROM item_stream UNION ALL SELECT 2, item FROM probe_items)
    WHERE item IS NOT NULL GROUP BY ALL),
{sql.sketch("sides", "side")},
products AS (
    SELECT (
        SELECT coalesce(sum(x.counter * y.counter), 0) FROM sketch x JOIN sketch y USING (bucket)
        WHERE x.g = 1 AND y.g = 2 AND x.row_id = j AND y.row_id = j) AS product
    FROM pairs),
sizes AS (
    SELECT (SELECT count(*) FROM item_stream JOIN probe_items USING (item)) AS exact,
           list_sort(list(product))[3] AS estimate
    FROM products)
SELECT exact::DECIMAL(38, 0) AS join_size, estimate::DECIMAL(38, 0) AS join_size_est,
       abs(estimate - exact) / nullif(exact, 0) AS rel_error
FROM sizes"""


def sketch_heavy_changers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 items whose frequency changed most between the two halves of the batches.

    ``est_change`` is the change estimated from the two periods' sketches alone, for comparison.
    """
    items = read_items(spark, data_dir)
    return sketch_analyses.heavy_changers(
        items, in_later_half(items), SKETCH_SPEC, TOP_K
    )


_PERIODS = f"""{sql.LATER_BATCHES},
periods AS (
    SELECT item, count(*) FILTER (batch_id NOT IN (FROM later_batches)) AS freq_early,
           count(*) FILTER (batch_id IN (FROM later_batches)) AS freq_later
    FROM item_stream WHERE item IS NOT NULL GROUP BY item)"""

SKETCH_HEAVY_CHANGERS_SQL = f"""
WITH {_PERIODS}, {sql.sketch("(SELECT item, freq_later - freq_early AS freq FROM periods)")}
SELECT item, freq_early, freq_later, est_freq AS est_change FROM periods JOIN estimates USING (item)
ORDER BY abs(freq_later - freq_early) DESC, item LIMIT 20"""


def learned_heavy_item_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frequencies in the second half of the batches using heavy hitters from the first.

    The first half's 100 most frequent items get exact counters, which reduces sketch noise for all
    other items.
    """
    items = read_items(spark, data_dir)
    return sketch_analyses.learned_heavy_item_sketch(
        items, in_later_half(items), SKETCH_SPEC, 100
    )


LEARNED_HEAVY_ITEM_SKETCH_SQL = f"""
WITH {_PERIODS},
later AS (
    SELECT item, freq_later AS freq,
           freq_early > 0 AND row_number() OVER (ORDER BY freq_early DESC, item) <= 100 AS is_learned
    FROM periods QUALIFY freq_later > 0),
{sql.sketch("(FROM later WHERE NOT is_learned)")}
SELECT item, is_learned, freq, coalesce(est_freq, freq) AS est_freq
FROM later LEFT JOIN estimates USING (item)"""
