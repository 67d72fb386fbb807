"""Tests for the query plan helpers and for required and disallowed operators in job physical plans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, spark_partition_id, when

from tests.building import table
from tests.comparing import rows
from wedgework.jobs import get_all_jobs
from wedgework.plans import scratch
from wedgework.plans.joins import BROADCAST_ROWS_CONF, SHARD_ROWS_CONF, lookup
from wedgework.plans.scratch import ScratchScope, SizedTable, materialize
from wedgework.plans.shapes import repeat_rows, running_totals, top_k
from wedgework.sources import files, tables


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def session_with_broadcast_limit(spark, broadcast_rows):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_CONF, broadcast_rows)
    session.conf.set(SHARD_ROWS_CONF, 4)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def make_skewed_df(spark):
    """Return fact and lookup DataFrames. A third of the fact rows have join key 0, and some have a null key."""
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 50 != 1, col("id"))
    fact_df = spark.range(900).withColumn("key", join_key)
    return fact_df, spark.range(0, 900, 2).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_plain_join(either_spark, how):
    fact_df, dim_df = make_skewed_df(either_spark)
    assert rows(lookup(fact_df, SizedTable(dim_df, 450), ["key"], how)) == rows(
        fact_df.join(dim_df, "key", how)
    )


@pytest.mark.parametrize(
    ("limit", "join"),
    [(450, "BroadcastHashJoin"), (449, "ShuffledHashJoin"), (200, "SortMergeJoin")],
)
def test_lookup_selects_join_strategy_by_table_size(spark, plan, limit, join):
    fact_df, dim_df = make_skewed_df(session_with_broadcast_limit(spark, limit))
    joined_df = lookup(fact_df, SizedTable(dim_df, 450), ["key"])

    assert f"{join} Inner" in plan(joined_df)
    assert rows(joined_df) == rows(fact_df.join(dim_df, "key"))


def test_lookup_distributes_hot_key_across_partitions(spark):
    session = session_with_broadcast_limit(spark, 0)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    fact_df, dim_df = make_skewed_df(session)

    joined_df = lookup(fact_df, SizedTable(dim_df, 450), ["key"]).withColumn(
        "task", spark_partition_id()
    )

    partition_counts = rows(joined_df.where("key = 0").groupBy("task").count())
    assert (
        len(partition_counts) == 3 and max(count for _, count in partition_counts) < 150
    )


def test_lookup_distributes_duplicate_rows_across_partitions(spark):
    session = session_with_broadcast_limit(spark, 0)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    duplicates_df, (_, dim_df) = session.range(900, numPartitions=30).selectExpr(
        "id % 1 AS key"
    ), make_skewed_df(session)

    joined_df = lookup(duplicates_df, SizedTable(dim_df, 450), ["key"]).withColumn(
        "task", spark_partition_id()
    )

    partition_counts = [count for _, count in rows(joined_df.groupBy("task").count())]
    assert sum(partition_counts) == 900 and max(partition_counts) <= 450


@pytest.mark.parametrize("k", [2, 1001])
def test_top_k_per_group(spark, k):
    numbers_df = spark.range(4000).withColumn("g", col("id") % 2)
    assert rows(
        top_k(numbers_df, k, [desc("id")], ["g"]).select("g", "rank", "id")
    ) == [(g, rank, 4000 + g - 2 * rank) for g in (0, 1) for rank in range(1, k + 1)]


@pytest.mark.parametrize("spread", [False, True])
def test_repeat_rows_assigns_contiguous_indices_across_chunks(spark, spread):
    repeat_counts = [1, 16_384, 16_385, 40_000]
    repeated_df = repeat_rows(
        table(spark, [(n,) for n in repeat_counts], "n long"), "i", col("n"), spread
    )
    summary_df = repeated_df.groupBy("n").agg(
        F.count("*"), count_distinct("i"), F.min("i"), F.max("i")
    )
    assert rows(summary_df) == [(n, n, n, 0, n - 1) for n in repeat_counts]


def test_running_totals_accumulate_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbers_df = session.range(300).selectExpr("id", "if(id % 10 = 0, 1, null) AS g")
    assert rows(
        running_totals(numbers_df, [desc("id")], ["g"], so_far=col("id")).drop("g")
    ) == [
        (n, sum(other for other in range(n, 300) if (other % 10 == 0) == (n % 10 == 0)))
        for n in range(300)
    ]


def test_job_retains_only_scratch_tables_referenced_by_result(spark, sample_tables):
    @scratch.sweeping
    def run_job():
        return materialize(materialize(spark.range(3)).rows.where("id > 0")).rows.where(
            "id < 2"
        )

    with ScratchScope() as scope:
        get_all_jobs()["triangle_report_exact"](spark, sample_tables)
        assert not scope.made
        assert rows(run_job()) == [(1,)] and len(scope.made) == 1


def test_scratch_scope_deletes_only_tables_created_within_it(spark):
    preexisting = materialize(spark.range(1))
    with ScratchScope() as scope:
        with ScratchScope():
            dropped = materialize(spark.range(2))
        retained = materialize(spark.range(3), last=F.max("id"))
        scope.sweep(retained)

    assert (retained.size, retained.metrics) == (3, {"last": 2})
    assert [files.exists(spark, t.path) for t in (preexisting, dropped, retained)] == [
        True,
        False,
        True,
    ]


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    scratch_table = materialize(spark.range(1))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_table.path.startswith(checkpoint_dir)


@pytest.mark.parametrize(
    "name",
    [
        "triangle_count",
        "edge_list_profile",
        "pair_common_neighbors",
        "range_reports",
        "sketch_join_size",
        "top_k_relative_error",
        "sketch_accuracy_sweep",
        "copurchase_triangle_count",
    ],
)
def test_job_plans_have_no_cross_joins_or_python_udfs(
    spark, sample_tables, plan, monkeypatch, name
):
    plans, original_save = [], scratch.save

    def capture_plan_and_save(df, *args, **metrics):
        plans.append(plan(df))
        return original_save(df, *args, **metrics)

    for module in (scratch, tables):
        monkeypatch.setattr(module, "save", capture_plan_and_save)
    plans.append(plan(get_all_jobs()[name](spark, sample_tables)))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", "".join(plans))


def test_top_k_items_uses_predicate_pushdown_and_column_pruning(
    spark, sample_tables, plan
):
    physical_plan = plan(get_all_jobs()["top_k_items"](spark, sample_tables))
    assert (
        "GreaterThanOrEqual(item,100), LessThanOrEqual(item,1000000000)"
        in physical_plan
    )
    assert "ReadSchema: struct<item:bigint>" in physical_plan
    assert "TakeOrderedAndProject" in physical_plan


def test_top_items_applies_partial_group_limit_before_shuffle(
    spark, sample_tables, plan
):
    assert "row_number(), 10, Partial" in plan(
        get_all_jobs()["sender_top_items"](spark, sample_tables)
    )


def test_color_filter_runs_before_shuffle(spark, sample_tables, plan):
    plan_tree = plan(get_all_jobs()["monochromatic_edges"](spark, sample_tables)).split(
        "\n\n"
    )[0]
    assert plan_tree.index("Exchange") < plan_tree.index("Filter")
