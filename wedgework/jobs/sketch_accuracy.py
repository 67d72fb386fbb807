"""Jobs that compare Count Sketch estimates with exact values, to help size the sketch."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wedgework.jobs import sql_parts as sql
from wedgework.jobs.inputs import read_histogram, read_range_histogram
from wedgework.jobs.settings import SKETCH_SPEC, TOP_K
from wedgework.operators import sketch_accuracy as accuracy
from wedgework.operators.coloring import index_hash_pairs
from wedgework.operators.frequencies import item_frequencies
from wedgework.operators.sketch import CountSketch
from wedgework.plans.scratch import save, sweeping
from wedgework.sources.tables import output_path, read_table, report_rejects


def estimate_f2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact and estimated F2 of ``weighted_items``; negative weights decrement counts."""
    histogram = item_frequencies(
        read_table(spark, data_dir, "weighted_items"), weight="freq"
    )
    moments = accuracy.moments_with_estimate(
        histogram, CountSketch.of(histogram, SKETCH_SPEC, "freq")
    )
    return moments.select("n_items", "f2", "f2_est", "f2_est_norm")


ESTIMATE_F2_SQL = f"""
WITH {sql.histogram("weighted_items", "item IS NOT NULL AND freq IS NOT NULL", "freq")},
{sql.sketch()}
SELECT {sql.STREAM_LENGTH} AS n_items, {sql.F2} AS f2, {sql.F2_EST}::DECIMAL(38, 0) AS f2_est,
       {sql.normalized_moment_sql(sql.F2_EST)} AS f2_est_norm
FROM histogram"""


def top_k_with_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most frequent items in the range with their sketch estimates."""
    histogram = read_range_histogram(spark, data_dir)
    sketch = CountSketch.of(histogram, SKETCH_SPEC, "freq")
    return accuracy.top_items_with_estimates(histogram, sketch, TOP_K)


TOP_K_WITH_ESTIMATES_SQL = f"""
WITH {sql.histogram(where=sql.IN_RANGE)}, {sql.sketch()}
SELECT item, rank, freq, est_freq FROM histogram JOIN estimates USING (item) WHERE rank <= 20"""


def top_k_relative_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sketch's mean relative error on the top 10, 100, 1,000 and 10,000 items."""
    histogram = read_range_histogram(spark, data_dir)
    sketch = CountSketch.of(histogram, SKETCH_SPEC, "freq")
    return accuracy.top_k_relative_error(histogram, sketch, (10, 100, 1000, 10_000))


TOP_K_RELATIVE_ERROR_SQL = f"""
WITH {sql.histogram(where=sql.IN_RANGE)}, {sql.sketch()}
SELECT k, count(item) AS n_items, coalesce(sum(abs(freq - est_freq) / freq), 0) / k AS avg_rel_error
FROM (SELECT unnest([10, 100, 1000, 10000]) AS k)
LEFT JOIN (histogram JOIN estimates USING (item)) ON rank <= k GROUP BY k"""


def sketch_error_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate estimation errors by frequency band to show the sketch's noise floor."""
    histogram = read_histogram(spark, data_dir)
    return accuracy.error_by_frequency(
        histogram, CountSketch.of(histogram, SKETCH_SPEC, "freq")
    )


SKETCH_ERROR_BY_FREQUENCY_SQL = f"""
WITH {sql.histogram()}, {sql.sketch()}
SELECT (2 ** floor(log2(freq)))::BIGINT AS band, count(*) AS n_items,
       avg(abs(freq - est_freq)) AS mean_abs_error, max(abs(freq - est_freq)) AS max_abs_error,
       avg(abs(freq - est_freq) / freq) AS mean_rel_error,
       count(*) FILTER (est_freq < 0) AS n_negative
FROM histogram JOIN estimates USING (item) GROUP BY band"""


@sweeping
def sketch_accuracy_sweep(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure the accuracy of each spec in ``sketch_specs`` and write a comparison table.

    Invalid specs are written alongside it with a rejection reason.
    """
    path = output_path(spark, output, "sketch-sweep")
    hash_pairs = index_hash_pairs(read_table(spark, data_dir, "hash_pairs"))
    specs = read_table(spark, data_dir, "sketch_specs")
    valid_specs, invalid_specs = accuracy.validate_sketch_settings(
        specs, hash_pairs.size
    )
    report_rejects(invalid_specs, f"{path}/invalid_specs")
    metrics = accuracy.compare_settings(
        read_histogram(spark, data_dir), valid_specs, hash_pairs, TOP_K
    )
    return save(valid_specs.join(metrics, "spec_id"), f"{path}/comparison").rows


_MEASURED_SPECS = f"""{sql.histogram()},
placed AS (
    SELECT spec_id, j, item, freq, rank, {sql.affine_hash_sql("item", "sketch_width")} AS bucket,
           {sql.sign_hash_sql("if(sign_mode = 'shared', '42', '42:' || j)")} AS sign
    FROM spec_rows, histogram),
counted AS (SELECT *, sum(sign * freq) OVER (PARTITION BY spec_id, j, bucket) AS counter FROM placed),
errors AS (
    SELECT spec_id, sum(error) / 20 AS error
    FROM (
        SELECT spec_id, abs(freq - median(sign * counter)) / freq AS error
        FROM counted WHERE rank <= 20 GROUP BY spec_id, item, freq)
    GROUP BY spec_id)"""

SKETCH_ACCURACY_SWEEP_SQL = f"""
WITH specs AS (
    FROM sketch_specs
    WHERE sketch_width >= 1 AND sign_mode IN ('shared', 'per_row')
      AND sketch_depth BETWEEN 1 AND (SELECT count(*) FROM hash_pairs)),
spec_rows AS (
    FROM specs JOIN (SELECT *, row_number() OVER (ORDER BY j) AS n FROM hash_pairs)
    ON n <= sketch_depth),
{_MEASURED_SPECS},
moments AS (
    SELECT spec_id, median(row_sum) AS f2_est
    FROM (SELECT spec_id, sum(sign * freq * counter) AS row_sum FROM counted GROUP BY spec_id, j)
    GROUP BY spec_id)
SELECT specs.*, coalesce(error, 0) AS avg_rel_error, {sql.normalized_moment_sql("f2", "n")} AS f2_norm,
       {sql.normalized_moment_sql("f2_est", "n")} AS f2_est_norm
FROM specs LEFT JOIN errors USING (spec_id) LEFT JOIN moments USING (spec_id),
     (SELECT {sql.F2} AS f2, sum(freq) AS n FROM histogram)"""


def sketch_width_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate widths doubling from 16 to at most 8,192, stopping once top-20 error is 5% or less."""
    histogram = read_histogram(spark, data_dir)
    return accuracy.search_sketch_width(
        histogram, replace(SKETCH_SPEC, width=16), 8192, TOP_K, target=0.05
    )


SKETCH_WIDTH_SEARCH_SQL = f"""
WITH {sql.HASH_PAIRS},
specs AS (SELECT (16 << n)::INT AS spec_id FROM range(10) doublings(n)),
spec_rows AS (SELECT *, spec_id AS sketch_width, 'shared' AS sign_mode FROM specs, pairs),
{_MEASURED_SPECS},
tried AS (
    SELECT spec_id AS width, coalesce(error, 0) AS avg_rel_error,
           avg_rel_error <= 0.05 AS meets_target
    FROM specs LEFT JOIN errors USING (spec_id))
FROM tried WHERE width <= ALL (SELECT width FROM tried WHERE meets_target)"""
