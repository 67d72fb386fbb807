"""Tests for streaming jobs with arbitrary micro-batch boundaries, and for per-micro-batch I/O and state."""

from __future__ import annotations

import os
import random
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.building import (
    HIGHEST,
    LOWEST,
    make_arrow_table,
    utc_timestamp,
    clique,
    star_graph,
    table,
)
from tests.comparing import rows
from wedgework.maintenance.growing_graph import IncrementalGraph
from wedgework.operators.sketch import SketchSpec
from wedgework.plans import scratch
from wedgework.plans.joins import BROADCAST_ROWS_CONF
from wedgework.sources.store import Store
from wedgework.streaming.admission import CountsUntilThreshold, StreamLengthTracker
from wedgework.streaming.frequencies import RecordDeduplicator, RunningHistogram
from wedgework.streaming.lines import FrequencyReport
from wedgework.streaming.quantiles import SUMMARY, RangeSummary
from wedgework.streaming.replay import Replay, replay
from wedgework.streaming.sketches import RunningSecondMoment
from wedgework.streaming.triangles import RunningTriangleCount
from wedgework.streaming.windows import WindowMoments
from wedgework.validation import SettingsMismatch

SPEC = SketchSpec(depth=3, width=4, sign_mode="shared", seed=1)
STREAM_SCHEMA = (
    "batch_id long, item long, line string, sent_at timestamp, src long, dst long"
)

ORDERED_JOBS = {
    "length": (StreamLengthTracker, ["ledger"]),
    "counts": (
        lambda *args: CountsUntilThreshold(*args, 22),
        ["ledger", "batch_counts"],
    ),
    "report": (
        lambda *args: FrequencyReport(*args, SPEC, 1, 5, 3, 22),
        ["histogram", "totals"],
    ),
    "moment": (lambda *args: RunningSecondMoment(*args, SPEC, 1, 5), ["moments"]),
    "windows": (
        lambda *args: WindowMoments(*args, seconds=10, lateness=10),
        ["moments"],
    ),
    "triangles": (RunningTriangleCount, ["counts", "edges"]),
}


def make_file_stream(spark, input_dir: Path, micro_batches, schema) -> DataFrame:
    """Create a file stream with one Parquet file per micro-batch."""
    input_dir.mkdir()
    for index, micro_batch in enumerate(micro_batches):
        pq.write_table(
            make_arrow_table(micro_batch, schema), input_dir / f"{index}.parquet"
        )
        os.utime(input_dir / f"{index}.parquet", (index, index))
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(input_dir))
    )


@pytest.fixture(scope="module")
def whole_and_cut(spark, tmp_path_factory):
    """Run each job on three 20-row batches, both unsplit and with the second spanning three micro-batches."""
    rng, records = random.Random(6), []
    for n in range(60):
        item = rng.choice([None, *range(7)])
        sent_at = utc_timestamp(n + rng.randrange(30))
        records.append(
            (n // 20, item, str(item), sent_at, *rng.choice(clique(range(11))))
        )

    def run_job(kind, boundaries, base_dir):
        job_factory, result_methods = ORDERED_JOBS[kind]
        micro_batches = [records[start:end] for start, end in pairwise(boundaries)]
        job = job_factory(spark, str(base_dir / "state"))
        job.catch_up(
            make_file_stream(spark, base_dir / "inbox", micro_batches, STREAM_SCHEMA)
        )
        return job.finished, *[
            rows(getattr(job, method)()) for method in [*result_methods, "stale_rows"]
        ]

    with ThreadPoolExecutor(4) as pool:
        yield {
            kind: [
                pool.submit(run_job, kind, boundaries, tmp_path_factory.mktemp(kind))
                for boundaries in ([0, 60], [0, 27, 33, 60])
            ]
            for kind in ORDERED_JOBS
        }


@pytest.mark.parametrize("kind", ORDERED_JOBS)
def test_batch_can_span_micro_batches(whole_and_cut, kind):
    unsplit_future, split_future = whole_and_cut[kind]
    assert split_future.result() == unsplit_future.result()


def test_deduplicates_redelivered_rows_in_open_batch(spark, tmp_path, path):
    micro_batches = [
        [(0, 1, 7), (1, 4, 7)],
        [(1, 4, 7), (1, 3, 7), (0, 1, 7)],
        [(1, 3, 7), (1, 4, 7), (2, 5, 7)],
    ]
    job = StreamLengthTracker(spark, path)

    job.catch_up(
        make_file_stream(
            spark,
            tmp_path / "inbox",
            micro_batches,
            "batch_id long, line_id long, item long",
        )
    )

    assert rows(job.ledger()) == [(0, 1, 1), (1, 2, 3), (2, 1, 4)]
    assert job.stale_rows().count() == 4


def test_replay_can_resend_last_batch_without_line_ids(spark, path):
    source = Replay(
        spark.range(6).selectExpr("id div 3 AS batch_id", "id AS item"), path
    )
    job = StreamLengthTracker(spark, path)
    source.feed(job, deliveries=1)
    source.resend(job.last_batch_id)
    source.feed(job)
    assert rows(job.ledger()) == [(0, 3, 3), (1, 3, 6)]


def test_replay_stops_copying_after_batch_that_reaches_threshold(spark, path):
    job = replay(
        spark.range(9000).selectExpr("id div 10 AS batch_id", "id AS item"),
        StreamLengthTracker(spark, path, 25),
    )
    copied_files = [
        file
        for folder in ("inbox", "staging")
        for file in Path(path, folder).rglob("*.parquet")
    ]
    assert (
        job.n_total
        == sum(pq.read_metadata(file).num_rows for file in copied_files)
        == 30
    )


def test_state_partition_count_is_persisted(spark, path):
    replay(
        spark.range(4).selectExpr("id AS batch_id", "id AS item"),
        RunningHistogram(spark, path, 1, 5, 2),
        1,
    )

    assert {
        folder.name for folder in Path(path, "checkpoint/state/0").glob("[0-9]*")
    } == {"0", "1"}
    assert RunningHistogram(spark, path, 1, 5).state_partitions == 2
    with pytest.raises(SettingsMismatch):
        RunningHistogram(spark, path, 1, 5, state_partitions=5)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and count the rows its Parquet scans output. Requires AQE to be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "Scan parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.fixture
def static_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def track_scanned_rows(monkeypatch) -> list[int]:
    """Return a list that records the number of rows scanned by each subsequent table write."""
    scan_counts, original_save = [], scratch.save

    def count_and_save(df, *args, **metrics):
        scan_counts.append(count_scanned_rows(df))
        return original_save(df, *args, **metrics)

    monkeypatch.setattr(scratch, "save", count_and_save)
    monkeypatch.setattr("wedgework.sources.store.save", count_and_save)
    return scan_counts


def test_new_edges_scan_only_affected_vertices_and_graphs(
    static_spark, path, monkeypatch
):
    store = Store(static_spark, path, {})
    graphs = IncrementalGraph(store, {"day": "int"})

    def add(day, n_edges, step):
        ids = static_spark.range(n_edges, numPartitions=1)
        edges = ids.selectExpr(
            f"{day} AS day", "id AS u", f"id + {step} AS v", "0 AS at"
        )
        with store.commit() as commit:
            return graphs.add(edges, commit)[1]

    add(day=1, n_edges=400_000, step=1)
    scan_counts = track_scanned_rows(monkeypatch)

    # Four full scans of the 800,000 stored directed edges and the degrees would read almost three million rows.
    triangles = add(day=1, n_edges=1, step=2)
    assert (
        0 < sum(scan_counts) + count_scanned_rows(triangles) < 300_000
        and triangles.count() == 1
    )
    scan_counts.clear()
    triangles = add(day=2, n_edges=5000, step=2)
    assert (
        0 < sum(scan_counts) + count_scanned_rows(triangles) < 100_000
        and triangles.count() == 0
    )


def test_new_edge_between_hubs_closes_triangles_when_wedges_exceed_broadcast_limit(
    spark, path
):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_CONF, 500)
    store = Store(session, path, {})
    for edges in (
        [*star_graph(-2, range(600)), *star_graph(-1, range(300, 900))],
        [(-2, -1)],
    ):
        with store.commit() as commit:
            new_edges = table(session, edges, "u long, v long").selectExpr(
                "*", "0 AS at"
            )
            _, triangles = IncrementalGraph(store).add(new_edges, commit)
    assert rows(triangles.select("c")) == [(n,) for n in range(300, 600)]


def test_redelivered_old_record_does_not_scan_intermediate_records(
    static_spark, path, monkeypatch
):
    job = RecordDeduplicator(static_spark, path)

    def process_records(records):
        with job.store.commit() as commit:
            job.process(records.selectExpr("id AS record_id", "7L AS item"), commit)

    process_records(static_spark.range(600_000))
    scan_counts = track_scanned_rows(monkeypatch)
    process_records(table(static_spark, [(3,), (600_001,)], "id long"))

    assert 0 < sum(scan_counts) < 100_000
    assert rows(job.frequencies()) == [(7, 600_001, 1)]


def test_range_estimates_on_sorted_stream_with_heavy_hitter(spark, path):
    n, base = 600_000, 2**60
    stream = spark.range(n).selectExpr(
        "id div 1000 AS batch_id", f"{base} + if(id % 3 = 0, 5, id) AS item"
    )
    range_bounds = [
        (LOWEST, HIGHEST),
        (base + 5, base + 5),
        (base + 6, base + 6),
        (base + 6, base + 300_005),
        (-9, 9),
    ]
    ranges = table(
        spark,
        [(i, *bounds) for i, bounds in enumerate(range_bounds)],
        "range_id long, range_left long, range_right long",
    )
    replay(stream, RangeSummary(spark, path))

    restored_job = RangeSummary(spark, path)

    assert len(restored_job.store.read(SUMMARY).first().sketch) <= 8 * 50_000
    assert rows(restored_job.estimates(ranges)) == [
        (range_id, n, pytest.approx(exact_count, abs=0.002 * n))
        for range_id, exact_count in enumerate([n, 200_001, 0, 200_000, 0])
    ]
