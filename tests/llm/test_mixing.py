from __future__ import annotations

import random
import re
from collections import Counter
from itertools import accumulate, cycle

import pytest
import xxhash

from tests.building import table
from tests.comparing import rows, run_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from wedgework.llm import jobs
from wedgework.llm.mixing import Mix

SCHEMA = "doc_id long, text string, source string"


def make_corpus():
    rng = random.Random(1)
    sources = ["hot"] * 8 + ["Zed", "a", "", "é", "\uffff", "🙂", None]
    records = [("w " * rng.randint(1, 40), rng.choice(sources)) for _ in range(400)]
    records += [(text, "odd") for text in EDGE_CASE_TEXTS] + [
        (None, "wordless"),
        ("w " * 3000, "hot"),
    ]
    return [(doc_id - 5, *row) for doc_id, row in enumerate(records)]


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_source_targets(records):
    sizes = Counter()
    for _, text, source in records:
        sizes[source] += count_words(text)
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    targets = {}
    while True:
        budget_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return sizes, targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def reference_fair_queue_order(records):
    """Return document ids in the order produced by a sequential weighted fair queueing scheduler."""

    def shuffle_key(epoch, doc_id):
        digest = xxhash.xxh64_intdigest("mix:0", 42)
        for value in (epoch, doc_id):
            digest = xxhash.xxh64_intdigest(
                value.to_bytes(8, "little", signed=True), digest
            )
        return digest ^ 1 << 63

    sizes, targets = reference_source_targets(records)
    copies = sorted(
        (epoch, shuffle_key(epoch, row[0]), row) for row in records for epoch in (1, 2)
    )
    words_by_source, queue = Counter(), []
    for *_, (doc_id, text, source) in copies:
        if count_words(text) and words_by_source[source] < targets[source]:
            words_by_source[source] += count_words(text)
            queue.append(
                (words_by_source[source] / targets[source], doc_id, count_words(text))
            )
    queue.sort()
    running_totals = accumulate(size for *_, size in queue)
    return [
        entry[1]
        for entry, total in zip(queue, running_totals, strict=True)
        if total <= 1.5 * sizes.total()
    ]


def assert_fair_mix(report, records):
    sizes, targets = reference_source_targets(records)
    copies = Counter(reference_fair_queue_order(records))
    assert [row[:5] for row in report] == [
        (
            doc_id,
            count_words(text),
            sizes[source],
            pytest.approx(targets[source]),
            copies[doc_id] * count_words(text),
        )
        for doc_id, text, source in records
    ]
    for source, target in targets.items():
        source_rows = [row for row in report if row[5] == source]
        assert abs(sum(row[4] for row in source_rows) - target) <= max(
            row[1] for row in source_rows
        )


def test_mix_matches_sequential_fair_queueing(either_spark):
    docs = with_conflicting_columns(
        table(either_spark, make_corpus(), SCHEMA).repartition(5), "queue", "target"
    )
    mix = jobs.build_default_mix(docs)

    assert_fair_mix(rows(mix.report()), make_corpus())
    assert mix.documents().columns == docs.columns
    assert [
        row.doc_id for row in mix.documents().collect()
    ] == reference_fair_queue_order(make_corpus())


def test_matches_reference_on_sample_documents(spark, larger_tables):
    records = run_sql(
        "SELECT doc_id, text, source FROM documents ORDER BY 1", larger_tables
    ).to_pylist()
    report_df = jobs.source_mix(spark, larger_tables)

    assert [dtype for _, dtype in report_df.dtypes[:5]] == [
        "bigint",
        "bigint",
        "bigint",
        "double",
        "bigint",
    ]
    assert_fair_mix(rows(report_df), [tuple(row.values()) for row in records])


def test_source_proportions_hold_in_sliding_windows(spark):
    docs = table(
        spark,
        [(n, 10, ["a", None, "b"][n % 3]) for n in range(900)],
        "doc_id long, n int, source string",
    )
    sources = [
        row.source
        for row in Mix(docs, {"a": 3, None: 1}, 0.4, size="n").documents().collect()
    ]

    assert Counter(sources) == {"a": 270, None: 90}
    assert all(
        abs(sources[start : start + 40].count("a") - 30) <= 1 for start in range(320)
    )


def test_handles_duplicate_ids_null_ids_and_budget_above_epoch_cap(spark):
    docs = table(
        spark,
        [(1, "a b", "s"), (1, "a b", "s"), (None, "c", "s"), (2, "d " * 300_000, "t")],
        SCHEMA,
    )
    report_df = Mix(docs, [1], budget_share=9, max_epochs=3).report()
    assert rows(report_df.select("doc_id", "size", "copies")) == [
        (1, 2, 3),
        (2, 300_000, 3),
    ]


@pytest.mark.parametrize("listed", [[], [(1, None, None)]], ids=["empty", "wordless"])
def test_input_without_words_produces_empty_mix(spark, listed):
    mix = jobs.build_default_mix(table(spark, listed, SCHEMA))
    assert rows(mix.report()) == [(1, 0, 0, 0.0, 0, None, 0)] * len(listed)
    assert mix.documents().isEmpty()


@pytest.mark.parametrize("weights", [[], [1, -1], {"a": float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weight"):
        Mix(table(spark, [], SCHEMA), weights)
