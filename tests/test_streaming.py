from __future__ import annotations

import random
import shutil
from collections import Counter
from dataclasses import replace

import pytest

from tests import brute_force
from tests.building import HIGHEST, LOWEST, utc_timestamp, clique, messy_graph, table
from tests.comparing import rows, run_sql
from wedgework.jobs import edge_streams, item_streams
from wedgework.maintenance.saved_sketches import load_sketch
from wedgework.operators.sketch import CountSketch, SketchSpec
from wedgework.streaming.admission import CountsUntilThreshold, StreamLengthTracker
from wedgework.streaming.frequencies import (
    DistinctPerSender,
    HeavyHitters,
    RecordDeduplicator,
    RunningHistogram,
)
from wedgework.streaming.lines import FrequencyReport, ItemRecorder
from wedgework.streaming.replay import Replay, replay
from wedgework.streaming.sketches import RunningSketch
from wedgework.streaming.triangles import (
    FixedMemoryTriangles,
    RunningTriangleCount,
    WindowTriangles,
)
from wedgework.streaming.windows import WindowMoments, WindowTopItems
from wedgework.validation import SettingsMismatch

SPEC = SketchSpec(depth=3, width=4, sign_mode="shared", seed=1)
BATCHES = [[1, 2, 1, 9, 3], [1, 2, 5, 0, 1], [2, 2, 4]]


def make_batches_df(spark, batches, schema="item long"):
    records = [
        (batch_id, *(row if isinstance(row, tuple) else [row]))
        for batch_id, batch in enumerate(batches)
        for row in batch
    ]
    return table(spark, records, f"batch_id long, {schema}")


def make_line_batches_df(spark):
    # Add one synthetic malformed line and one blank line to each batch.
    batches = [[*map(str, batch), f"junk {n}", " "] for n, batch in enumerate(BATCHES)]
    return make_batches_df(spark, batches, "line string")


@pytest.mark.parametrize(("threshold", "n_total"), [(1, 5), (5, 5), (6, 10), (100, 13)])
def test_job_stops_after_batch_reaches_threshold(spark, path, threshold, n_total):
    job = replay(
        make_batches_df(spark, BATCHES), CountsUntilThreshold(spark, path, threshold), 2
    )

    assert (job.n_total, job.finished) == (n_total, threshold <= 13)
    assert sum(row.freq for row in job.batch_counts().collect()) == n_total
    restarted_job = replay(
        make_batches_df(spark, BATCHES), CountsUntilThreshold(spark, path, threshold)
    )
    assert restarted_job.store.n_commits == job.store.n_commits


def test_report_matches_hand_computed_values_with_shared_cutoff(spark, path):
    job = replay(
        make_line_batches_df(spark),
        FrequencyReport(spark, path, SPEC, 1, 5, k=3, threshold=7),
        1,
    )
    summary = job.write_summary().first()

    assert summary[:6] == (3, 4, 1, 5, 3, 7)
    assert (summary.n_total, summary.n_in_range, summary.n_distinct) == (10, 8, 4)
    assert (summary.f2, summary.f2_est, summary.f2_norm) == (22, 26, 0.34375)
    assert summary.avg_rel_error == pytest.approx(1 / 6)
    assert rows(job.write_top_items()) == [(1, 1, 4, 4), (2, 2, 2, 3), (3, 3, 1, 1)]
    assert [row[2] for row in rows(job.quarantine())] == ["junk 0", "junk 1"]


def test_follow_stops_at_threshold_on_live_source(spark, tmp_path, path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name in "abcd":
        (input_dir / name).write_text("1\n2\n2\n")
    lines_df = (
        spark.readStream.option("maxFilesPerTrigger", 1)
        .text(str(input_dir))
        .toDF("line")
    )
    job = FrequencyReport(spark, path, SPEC, 1, 5, k=3, threshold=4)

    job.follow(lines_df, interval="10 milliseconds", timeout=300)

    assert job.finished and not spark.streams.active
    assert rows(job.ledger()) == [(0, 3, 3), (1, 3, 6)]


def test_follow_times_out_on_idle_source(spark, tmp_path, path):
    (tmp_path / "inbox").mkdir()
    job = FrequencyReport(spark, path, SPEC, 1, 5, k=3)
    job.follow(spark.readStream.text(str(tmp_path / "inbox")).toDF("line"), timeout=0.1)
    assert not job.finished and not spark.streams.active


JOBS = {
    "ledger": (StreamLengthTracker, lambda job: job.ledger()),
    "histogram": (lambda *args: RunningHistogram(*args, 1, 5), lambda job: job.read()),
}
EXPECTED_WITHOUT_RESTART = {
    "ledger": [(0, 5, 5), (1, 5, 10), (2, 3, 13)],
    "histogram": [(1, 4), (2, 4), (3, 1), (4, 1), (5, 1)],
}


@pytest.mark.parametrize(
    "step", ["process", "_commit_once"], ids=["before commit", "after commit"]
)
@pytest.mark.parametrize("kind", JOBS)
def test_batches_are_counted_exactly_once_after_crash(spark, path, kind, step):
    job_factory, get_result = JOBS[kind]
    failing_job = job_factory(spark, path)
    source = Replay(make_batches_df(spark, BATCHES), path)
    source.feed(failing_job, deliveries=1)
    original_step = getattr(failing_job, step)

    def run_then_crash(*args):
        original_step(*args)
        raise ConnectionError("lost the machine")

    setattr(failing_job, step, run_then_crash)
    with pytest.raises(Exception, match="lost the machine"):
        source.feed(failing_job)

    assert (
        rows(
            get_result(
                replay(make_batches_df(spark, BATCHES), job_factory(spark, path))
            )
        )
        == EXPECTED_WITHOUT_RESTART[kind]
    )


def test_rejects_tables_that_do_not_match_checkpoint(spark, tmp_path, path):
    replay(make_batches_df(spark, BATCHES), StreamLengthTracker(spark, path), 2)
    copy_path = str(tmp_path / "copy")
    shutil.copytree(path, copy_path, ignore=shutil.ignore_patterns("checkpoint"))
    with pytest.raises(Exception, match="would skip or lose rows"):
        replay(make_batches_df(spark, BATCHES), StreamLengthTracker(spark, copy_path))


def test_resent_batch_is_routed_to_stale_rows(spark, path):
    source = Replay(make_batches_df(spark, BATCHES), path)
    job = StreamLengthTracker(spark, path)
    source.feed(job, deliveries=2)
    source.resend(0)
    source.feed(job)

    assert rows(job.ledger()) == EXPECTED_WITHOUT_RESTART["ledger"]
    assert [row.batch_id for row in job.stale_rows().collect()] == [0] * 5


def test_recorder_resumes_and_quarantines(spark, path):
    Replay(make_line_batches_df(spark), path).feed(
        ItemRecorder(spark, path), deliveries=1
    )
    resumed_job = replay(make_line_batches_df(spark), ItemRecorder(spark, path), 1)

    assert rows(resumed_job.items()) == rows(make_batches_df(spark, BATCHES))
    assert rows(resumed_job.quarantine()) == [
        (n, None, f"junk {n}", "not an integer") for n in range(3)
    ]


def test_sketch_resumes_only_with_matching_settings(spark, path):
    stream = make_batches_df(spark, BATCHES)
    Replay(stream, path).feed(RunningSketch(spark, path, SPEC, 0, 9), deliveries=1)
    for settings in ((replace(SPEC, seed=2), 0, 9), (SPEC, 0, 8)):
        with pytest.raises(SettingsMismatch):
            RunningSketch(spark, path, *settings)

    replay(stream, RunningSketch(spark, path, SPEC, 0, 9), 1)
    assert rows(load_sketch(spark, path).cells) == rows(
        CountSketch.of(stream, SPEC).cells
    )


def test_deduplicates_resent_records_after_restart(spark, path):
    stream = make_batches_df(
        spark, [[(1, 7), (1, 7)], [(1, 7), (2, 7), (1, 8)]], "record_id long, item long"
    )
    Replay(stream, path).feed(RecordDeduplicator(spark, path), deliveries=1)
    assert rows(replay(stream, RecordDeduplicator(spark, path)).frequencies()) == [
        (7, 2, 2),
        (8, 1, 0),
    ]


def test_late_rows_update_previously_written_window(spark, path):
    batches = [
        [(1, utc_timestamp(0)), (1, utc_timestamp(1)), (2, utc_timestamp(9))],
        [(3, utc_timestamp(9000)), (2, utc_timestamp(2)), (2, utc_timestamp(3))],
    ]
    source = Replay(
        make_batches_df(spark, batches, "item long, sent_at timestamp"), path
    )
    job = WindowTopItems(spark, path, seconds=10, k=1)

    source.feed(job, deliveries=1)
    assert rows(job.top_items().select("item", "freq")) == [(1, 2)]
    source.feed(job)
    assert rows(job.top_items().select("item", "freq")) == [(2, 3), (3, 1)]


def test_rows_beyond_allowed_lateness_are_routed_to_side_table(spark, path):
    batches = [
        [(1, utc_timestamp(100)), (2, utc_timestamp(0))],
        [(None, utc_timestamp(999))],
        [(3, utc_timestamp(90)), (4, utc_timestamp(89.999999))],
    ]
    stream = make_batches_df(spark, batches, "item long, sent_at timestamp")
    job = replay(stream, WindowMoments(spark, path, seconds=10, lateness=10))
    assert rows(job.late_rows().select("batch_id", "item")) == [(2, 4)]


def test_late_edge_closes_triangle_in_its_event_time_window(spark, path):
    batches = [
        [(1, 2, utc_timestamp(0)), (2, 3, utc_timestamp(5)), (1, 3, utc_timestamp(10))],
        [(3, 1, utc_timestamp(9)), (2, 1, utc_timestamp(1))],
    ]
    source = Replay(
        make_batches_df(spark, batches, "src long, dst long, created_at timestamp"),
        path,
    )
    job = WindowTriangles(spark, path, seconds=10)

    source.feed(job, deliveries=1)
    assert [row[1:] for row in rows(job.counts())] == [(2, 0), (1, 0)]
    source.feed(job)
    assert [row[1:] for row in rows(job.counts())] == [(3, 1), (1, 0)]


def test_triangle_count_resumes_on_large_stream(salting_spark, path):
    edges = messy_graph(12)
    stream = make_batches_df(
        salting_spark, [edges[:90], edges[90:200], edges[200:]], "src long, dst long"
    )
    Replay(stream, path).feed(RunningTriangleCount(salting_spark, path), deliveries=1)

    counts_df = replay(stream, RunningTriangleCount(salting_spark, path), 1).counts()

    assert rows(counts_df.select("n_edges", "triangles")) == [
        (
            len(brute_force.simple_edges(edges[:end])),
            len(brute_force.triangles(edges[:end])),
        )
        for end in (90, 200, None)
    ]


def test_fixed_memory_estimate_is_exact_within_capacity(spark, sample_tables):
    edges = run_sql("SELECT src, dst FROM edge_arrivals", sample_tables).to_pylist()
    exact_count = len(brute_force.triangles([tuple(edge.values()) for edge in edges]))
    assert (
        rows(edge_streams.stream_triangles_fixed_memory(spark, sample_tables))[-1][-1]
        == exact_count
    )


def test_fixed_memory_sample_is_bounded_and_ignores_order_and_duplicates(spark, path):
    edges = [
        edge for start in range(0, 9000, 6) for edge in clique(range(start, start + 6))
    ]
    edges += [(LOWEST, HIGHEST), (1, 1), (None, 2)]
    scenarios = {"once": [edges], "repeated": [edges[::-2], edges[:9000], edges]}
    jobs = [
        replay(
            make_batches_df(spark, batches, "src long, dst long"),
            FixedMemoryTriangles(spark, f"{path}/{name}", capacity=6000),
        )
        for name, batches in scenarios.items()
    ]

    assert rows(jobs[0].sample()) == rows(jobs[1].sample())
    estimates = jobs[1].estimates().orderBy("micro_batch").collect()
    assert (
        all(row.n_kept_edges <= 6000 for row in estimates) and estimates[-1].colors == 4
    )
    assert estimates[-1].est_edges == pytest.approx(22_501, rel=0.05)
    assert estimates[-1].estimate == pytest.approx(30_000, rel=0.15)
    # The expected variance is for 30,000 triangles, with 135,000 pairs sharing an edge.
    assert estimates[-1].std_error == pytest.approx(
        (15 * 30_000 + 6 * 135_000) ** 0.5, rel=0.15
    )


@pytest.mark.parametrize("heavy_comes", ["first", "last", "thinly"])
def test_heavy_hitter_bounds_hold_in_any_order(spark, path, heavy_comes):
    heavy_items = [LOWEST] * 60 + [5] * 45
    # Each batch has its own background items that temporarily look like heavy hitters.
    background_items = [item for item in range(100, 130) for _ in range(11)] + [
        None
    ] * 5
    stream = (
        heavy_items + background_items
        if heavy_comes == "first"
        else background_items + heavy_items
    )
    if heavy_comes == "thinly":
        stream = background_items
        for item in heavy_items:
            stream.insert(random.Random(len(stream)).randrange(len(stream)), item)
    batches = [stream[n : n + 147] for n in range(0, len(stream), 147)]

    job = replay(make_batches_df(spark, batches), HeavyHitters(spark, path, error=0.1))

    exact_counts = Counter(item for item in stream if item is not None)
    summary = {row.item: row.freq for row in job.store.read(job.table).collect()}
    assert job.n_items == exact_counts.total() and len(summary) <= 10
    assert all(
        0 <= n - summary.get(item, 0) <= 0.1 * job.n_items
        for item, n in exact_counts.items()
    )
    assert LOWEST in dict(rows(job.heavy_items(0.13)))


def test_heavy_hitters_on_sample_stream(spark, larger_tables):
    items = run_sql(
        "SELECT item FROM item_stream WHERE item IS NOT NULL", larger_tables
    )
    exact_counts = Counter(items["item"].to_pylist())
    n = items.num_rows
    estimates = dict(rows(item_streams.stream_heavy_hitters(spark, larger_tables)))

    assert {item for item, freq in exact_counts.items() if freq >= 0.005 * n} <= set(
        estimates
    )
    assert all(exact_counts[item] >= 0.004 * n for item in estimates)
    assert all(
        abs(estimate - exact_counts[item]) <= 0.001 * n
        for item, estimate in estimates.items()
    )


def test_distinct_estimates_for_low_and_high_cardinality_senders(spark, path):
    sender_rows = [(1, item * 8191) for item in range(60_000)]
    batches = [
        sender_rows[:40_000] + [(2, 0), (None, 1)],
        sender_rows[20_000:] + [(2, 0), (3, -1), (3, None)],
    ]
    stream = make_batches_df(spark, batches, "sender_id long, item long")

    result = rows(replay(stream, DistinctPerSender(spark, path, 0, HIGHEST)).read())

    assert result == [(1, 80_000, pytest.approx(60_000, rel=0.03)), (2, 2, 1)]


def test_distinct_estimates_on_sample_stream(spark, sample_tables):
    exact_counts = run_sql(
        """SELECT sender_id, count(*) AS n, count(DISTINCT item) AS different FROM item_stream
        WHERE sender_id IS NOT NULL AND item BETWEEN 100 AND 1000000000 GROUP BY 1 ORDER BY 1""",
        sample_tables,
    )
    assert rows(item_streams.stream_approx_distinct(spark, sample_tables)) == [
        (row["sender_id"], row["n"], pytest.approx(row["different"], rel=0.03))
        for row in exact_counts.to_pylist()
    ]


def test_rejects_invalid_parameters(spark, path):
    with pytest.raises(ValueError, match="threshold"):
        CountsUntilThreshold(spark, path, 0)
    with pytest.raises(ValueError, match="left"):
        FrequencyReport(spark, path, SPEC, 2, 1, k=1)
    with pytest.raises(ValueError, match="k must"):
        FrequencyReport(spark, path, SPEC, 1, 2, k=0)
