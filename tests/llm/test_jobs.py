"""Tests for the corpus jobs' CLI and physical plans."""

from __future__ import annotations

import re

import pytest

from wedgework.llm import jobs
from wedgework.llm.__main__ import main
from wedgework.plans import scratch


@pytest.fixture
def all_steps(spark, sample_tables, capsys, monkeypatch):
    """Return a function that captures the physical plans of a job's intermediate tables and final result."""
    original_save = scratch.save

    def explain_and_save(df, *args, **metrics):
        df.explain()
        return original_save(df, *args, **metrics)

    def capture_plans(job):
        job(spark, sample_tables).explain()
        return capsys.readouterr().out

    monkeypatch.setattr(scratch, "save", explain_and_save)
    return capture_plans


@pytest.mark.parametrize("job", [jobs.template_free_documents, jobs.url_verdicts])
def test_line_and_url_filters_run_entirely_in_jvm(all_steps, job):
    plans = all_steps(job)
    assert "HashJoin" in plans and not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plans
    )


@pytest.mark.parametrize(
    "job", [jobs.word_piece_counts, jobs.pseudonymized_documents, jobs.bpe_digests]
)
def test_projections_prune_columns_and_use_single_arrow_eval(all_steps, job):
    plan = all_steps(job)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_cli_writes_output(spark, sample_tables, path):
    main(["url_verdicts", sample_tables, "--output", path])
    assert (
        spark.read.parquet(path).count()
        == spark.read.parquet(f"{sample_tables}/pages.parquet").count()
    )
