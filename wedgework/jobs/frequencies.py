"""Jobs that compute exact item frequencies from the recorded stream ``item_stream``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.jobs import sql_parts as sql
from wedgework.jobs.inputs import read_histogram, read_items, read_range_histogram
from wedgework.jobs.settings import ITEM_RANGE, NUM_LOADS
from wedgework.maintenance.merged_tables import FrequencyTable
from wedgework.operators import frequencies, ranges
from wedgework.operators.batches import split_by_batch
from wedgework.plans.scratch import sweeping
from wedgework.sources.tables import output_path, read_table, report_rejects

# The (table, column) pairs to profile for key skew.
KEY_COLUMNS = (
    ("lineitem", "l_partkey"),
    ("lineitem", "l_suppkey"),
    ("orders", "o_custkey"),
    ("events", "user_id"),
)


def items_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ``item_stream`` to rows whose item is between 100 and 1,000,000,000, inclusive."""
    return frequencies.filter_items_in_range(
        read_table(spark, data_dir, "item_stream"), *ITEM_RANGE
    )


ITEMS_IN_RANGE_SQL = f"SELECT * FROM item_stream WHERE {sql.IN_RANGE}"


def batch_item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream to ``batch_id, item, freq``, including redelivered records."""
    return frequencies.item_frequencies(read_items(spark, data_dir), ["batch_id"])


BATCH_ITEM_FREQUENCIES_SQL = """
SELECT batch_id, item, count(*) AS freq FROM item_stream WHERE item IS NOT NULL GROUP BY ALL"""


def exact_f2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the exact total count, distinct count and F2 for the item range."""
    moments_df = frequencies.frequency_moments(read_range_histogram(spark, data_dir))
    return moments_df.withColumnRenamed("n_items", "n_in_range")


EXACT_F2_SQL = f"""
WITH {sql.histogram(where=sql.IN_RANGE)}
SELECT {sql.STREAM_LENGTH} AS n_in_range, count(*) AS n_distinct, {sql.F2} AS f2,
       {sql.normalized_moment_sql(sql.F2)} AS f2_norm
FROM histogram"""


def range_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the item occurrences in the range."""
    return items_in_range(spark, data_dir).groupBy().count().toDF("n_in_range")


RANGE_ITEM_COUNT_SQL = (
    f"SELECT count(*) AS n_in_range FROM item_stream WHERE {sql.IN_RANGE}"
)


def range_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct items in the range."""
    return read_range_histogram(spark, data_dir).groupBy().count().toDF("n_distinct")


RANGE_DISTINCT_COUNT_SQL = f"""
SELECT count(DISTINCT item) AS n_distinct FROM item_stream WHERE {sql.IN_RANGE}"""


def top_k_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 most frequent items in the range, breaking ties by ascending item value."""
    return frequencies.top_items(read_range_histogram(spark, data_dir), k=100)


TOP_K_ITEMS_SQL = f"""
WITH {sql.histogram(where=sql.IN_RANGE)} SELECT item, rank, freq FROM histogram WHERE rank <= 100"""


def sender_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's ten most frequent items and their shares, to detect stuck senders."""
    items_df = read_items(spark, data_dir, "sender_id").filter("sender_id IS NOT NULL")
    group_cols = ["sender_id"]
    return frequencies.top_item_shares(
        frequencies.item_frequencies(items_df, group_cols), k=10, by=group_cols
    )


SENDER_TOP_ITEMS_SQL = """
SELECT sender_id, item,
       row_number() OVER (PARTITION BY sender_id ORDER BY count(*) DESC, item)::INT AS rank,
       count(*) AS freq, count(*) / sum(count(*)) OVER (PARTITION BY sender_id) AS share
FROM item_stream WHERE item IS NOT NULL AND sender_id IS NOT NULL
GROUP BY sender_id, item QUALIFY rank <= 10"""


@sweeping
def range_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the total count, distinct count, F2 and most frequent item per row of ``item_ranges``.

    Invalid ranges are written under ``output`` with a rejection reason.
    """
    valid_ranges_df, invalid_ranges_df = ranges.validate_ranges(
        read_table(spark, data_dir, "item_ranges")
    )
    report_rejects(
        invalid_ranges_df,
        f"{output_path(spark, output, 'range-reports')}/invalid_ranges",
    )
    return ranges.range_reports(read_histogram(spark, data_dir), valid_ranges_df)


RANGE_REPORTS_SQL = f"""
WITH {sql.histogram()}
SELECT range_id, {sql.STREAM_LENGTH} AS n_in_range, count(item) AS n_distinct, {sql.F2} AS f2,
       {sql.normalized_moment_sql(sql.F2)} AS f2_norm, arg_min(item, rank) AS top_item
FROM item_ranges LEFT JOIN histogram ON item BETWEEN range_left AND range_right
WHERE range_left <= range_right GROUP BY range_id"""


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the skew of four join keys to identify joins that would need salting."""
    tables = {name: read_table(spark, data_dir, name) for name in dict(KEY_COLUMNS)}
    return frequencies.key_skew_profile(
        {
            f"{name}.{column}": tables[name].select(column)
            for name, column in KEY_COLUMNS
        }
    )


KEY_SKEW_PROFILE_SQL = " UNION ALL ".join(f"""(
    WITH {sql.histogram(f"(SELECT {column} AS item FROM {name})")}
    SELECT '{name}.{column}' AS key_column, {sql.STREAM_LENGTH} AS n_items, count(*) AS n_distinct,
           {sql.F2} AS f2, {sql.normalized_moment_sql(sql.F2)} AS f2_norm, arg_min(item, rank) AS top_item,
           coalesce(max(freq), 0) AS top_freq
    FROM histogram)""" for name, column in KEY_COLUMNS)


def frequency_power_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to the item frequencies and return the Zipf exponent and goodness of fit.

    The larger the exponent, the fewer counters a sketch needs for the most frequent items.
    """
    return frequencies.fit_power_law(read_histogram(spark, data_dir))


FREQUENCY_POWER_LAW_FIT_SQL = f"""
WITH {sql.histogram()}, points AS (SELECT ln(rank) AS x, ln(freq) AS y FROM histogram)
SELECT count(*) AS n_distinct,
       if(min(y) < max(y), -regr_slope(y, x), NULL) AS exponent,
       if(min(y) < max(y), exp(regr_intercept(y, x)), NULL) AS fitted_top_freq,
       if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM points"""


def frequency_table_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize a frequency table from ``weighted_items`` and upsert counts from ``item_stream``."""
    table = FrequencyTable(spark, output_path(spark, output, "frequency-table"))
    table.initialize(read_table(spark, data_dir, "weighted_items"))
    for increment_df in split_by_batch(read_items(spark, data_dir), NUM_LOADS):
        table.merge(increment_df)
    return table.read()


FREQUENCY_TABLE_UPSERT_SQL = """
SELECT item, sum(freq)::BIGINT AS freq, max(batch_id) AS last_batch_id
FROM (FROM weighted_items UNION ALL BY NAME SELECT item, 1 AS freq, batch_id FROM item_stream)
WHERE item IS NOT NULL AND freq IS NOT NULL GROUP BY item"""
