"""Compare the built-in jobs with their reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_table, run_sql, get_reference_sql
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from wedgework.jobs import get_all_jobs
from wedgework.plans.scratch import ScratchScope

JOBS = get_all_jobs()
WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
WITHOUT_SQL = [name for name in JOBS if name not in WITH_SQL]


@pytest.fixture(scope="module")
def folders(spark, sample_tables, tmp_path_factory):
    return {
        "sample": sample_tables,
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        "empty": write_empty_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected jobs, run concurrently because a single job leaves most cores idle."""

    def run_job(name, tables):
        with ScratchScope() as scope:
            result_df = JOBS[name](spark, folders[tables])
            scratch_before_cleanup = set(scope.made)
            scope.sweep(result_df)
        assert (
            tables == "empty" or set(scope.made) == scratch_before_cleanup
        ), "a scratch table is left unread"
        return result_df.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (c["name"], c["tables"]): pool.submit(run_job, c["name"], c["tables"])
        for c in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_reference_sql(results, folders, name, tables):
    expected = run_sql(get_reference_sql(JOBS[name]), folders[tables])
    assert_same_table(results[name, tables].result(), expected)
