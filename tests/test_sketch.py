from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.building import HIGHEST, LOWEST, items, table
from tests.comparing import rows
from wedgework.functions.hashing import MAX_PRIME, hash_pairs
from wedgework.jobs.sketches import GUARANTEED_SKETCH, approx_item_frequencies
from wedgework.operators import sketch_accuracy
from wedgework.operators.frequencies import (
    item_frequencies,
    filter_items_in_range,
    top_items,
)
from wedgework.operators.sketch import CountSketch, SketchSpec
from wedgework.validation import SettingsMismatch

STREAM = [1, 2, 1, 3, 1, 2, 5, 1, None]
SMALL_SPEC = SketchSpec(depth=3, width=4, sign_mode="shared", seed=1)
SKETCH_SPECS = [
    SMALL_SPEC,
    SketchSpec(4, 9, "per_row"),
    SketchSpec(3, 9, "per_row", hashing="xxhash"),
    SketchSpec(3, 9, "shared", pairs=hash_pairs(3, seed=1, prime=MAX_PRIME)),
]


def to_dense_matrix(sketch):
    cells = {(row, bucket): counter for row, bucket, counter in rows(sketch.counters)}
    return [[cells.get((row, bucket), 0) for bucket in range(4)] for row in range(3)]


@pytest.mark.parametrize(
    ("sign_mode", "counters", "estimates", "f2_est", "errors"),
    [
        (
            "shared",
            [[0, -6, 1, -1], [1, 0, -4, -3], [-4, 0, -2, 0]],
            [4, 3, 1, 3],
            26,
            [1 / 6, 0.25],
        ),
        (
            "per_row",
            [[0, -6, -1, 1], [-1, 0, -4, -1], [-2, 0, 2, 0]],
            [4, 2, 1, -1],
            18,
            [0, 0.2],
        ),
    ],
)
def test_small_sketch_matches_hand_computed_values(
    either_spark, sign_mode, counters, estimates, f2_est, errors
):
    items_df = items(either_spark, STREAM)
    sketch = CountSketch.of(items_df, replace(SMALL_SPEC, sign_mode=sign_mode))
    freq_df = item_frequencies(items_df)

    assert to_dense_matrix(sketch) == counters
    assert [row[-1] for row in rows(sketch.estimate(freq_df))] == estimates
    assert rows(sketch.second_moment()) == [(8, f2_est, f2_est / 64)]
    errors_by_k = rows(sketch_accuracy.top_k_relative_error(freq_df, sketch, [3, 10]))
    assert errors_by_k == [
        (3, 3, pytest.approx(errors[0])),
        (10, 4, pytest.approx(errors[1])),
    ]


def test_even_depth_median_averages_middle_values(spark):
    sketch = CountSketch.of(items(spark, STREAM), SketchSpec(2, 4, "shared", seed=1))
    assert rows(sketch.estimate(items(spark, [2, None]))) == [(None, None), (2, 4.5)]
    assert sketch.second_moment().first().f2_est == (38 + 26) // 2


@pytest.mark.parametrize("spec", SKETCH_SPECS)
def test_single_item_estimates_are_exact_beyond_64_bits(spark, spec):
    weight = 2**60 + 1
    weighted_df = table(
        spark, [(LOWEST, weight), (None, 1), (3, None)], "item long, n long"
    )
    sketch = CountSketch.of(weighted_df, spec, "n")
    assert rows(sketch.second_moment()) == [(weight, weight**2, 1.0)]
    assert sketch.estimate(items(spark, [LOWEST])).first().est_freq == float(weight)


@pytest.mark.parametrize("spec", SKETCH_SPECS)
def test_incremental_update_matches_full_rebuild(spark, spec):
    first_batch = [*range(-40, 40), HIGHEST]
    second_batch = [7] * 20 + [8198, LOWEST]
    updated = CountSketch.of(items(spark, first_batch), spec).update(
        items(spark, second_batch)
    )
    assert rows(updated.cells) == rows(
        CountSketch.of(items(spark, first_batch + second_batch), spec).cells
    )


def test_compare_sketches_matches_individually_built_sketches(spark):
    freq_df = item_frequencies(items(spark, [n % 17 * (n % 5) - 9 for n in range(300)]))
    specs = dict(
        enumerate(
            [
                *SKETCH_SPECS,
                replace(SMALL_SPEC, width=11),
                replace(SKETCH_SPECS[2], seed=5),
            ]
        )
    )

    for spec_id, error, _, f2_est_norm in rows(
        sketch_accuracy.compare_sketches(freq_df, specs, 5)
    ):
        sketch = CountSketch.of(freq_df, specs[spec_id], "freq")
        expected = sketch_accuracy.top_k_relative_error(freq_df, sketch, [5]).first()
        assert error == pytest.approx(expected.avg_rel_error)
        assert f2_est_norm == pytest.approx(sketch.second_moment().first().f2_est_norm)


def test_grouped_sketch_estimates_each_group_independently(spark):
    sender_items_df = table(
        spark, [("a", 1)] * 3 + [("b", 1)], "sender string, item long"
    )
    sketch = CountSketch.of(sender_items_df, SMALL_SPEC, by=["sender"])
    assert rows(sketch.estimate(sender_items_df.distinct())) == [
        ("a", 1, 3),
        ("b", 1, 1),
    ]


def test_guaranteed_sketch_avoids_affine_hash_collisions(spark):
    freq_df = table(
        spark, [(n * 8191, 10) for n in range(-2500, 2500)], "item long, freq long"
    )
    estimates_df = CountSketch.of(freq_df, GUARANTEED_SKETCH, "freq").estimate(freq_df)

    assert GUARANTEED_SKETCH.depth * GUARANTEED_SKETCH.width <= 500_000
    assert (
        estimates_df.filter(
            f"abs(est_freq - freq) > {0.01 * math.sqrt(5000 * 100)}"
        ).count()
        <= 5
    )


def test_probe_estimates_are_within_error_bound(spark, larger_tables):
    exact_counts = Counter(
        pq.read_table(f"{larger_tables}/item_stream.parquet")["item"]
        .drop_null()
        .to_pylist()
    )
    error_bound = 0.01 * math.hypot(*exact_counts.values())
    estimates = rows(approx_item_frequencies(spark, larger_tables))

    assert (
        len(estimates)
        == pq.read_metadata(f"{larger_tables}/probe_items.parquet").num_rows
    )
    for _, item, estimate in estimates:
        assert (
            estimate is None
            if item is None
            else abs(estimate - exact_counts[item]) <= error_bound
        )


def test_merge_and_inner_product_reject_mismatched_settings(spark):
    left, right = (
        CountSketch.of(items(spark, STREAM), replace(SMALL_SPEC, seed=n))
        for n in (1, 2)
    )
    with pytest.raises(SettingsMismatch):
        left.merge(right)
    with pytest.raises(SettingsMismatch):
        left.inner_product(right)


@pytest.mark.parametrize(
    "settings",
    [
        {"depth": 0},
        {"width": 0},
        {"sign_mode": "Shared"},
        {"hashing": ""},
        {"pairs": hash_pairs(2)},
    ],
)
def test_rejects_invalid_sketch_settings(settings):
    with pytest.raises(ValueError):
        SketchSpec(**{"depth": 3, "width": 4, **settings})


def test_rejects_reversed_range_and_non_positive_k(spark):
    with pytest.raises(ValueError, match="left"):
        filter_items_in_range(items(spark, STREAM), 2, 1)
    with pytest.raises(ValueError, match="k must"):
        top_items(item_frequencies(items(spark, STREAM)), 0)
