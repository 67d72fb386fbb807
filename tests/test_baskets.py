from __future__ import annotations

import random
from math import comb

import pytest
from pyspark.errors import ArithmeticException

from tests import brute_force
from tests.building import clique, table
from tests.comparing import rows
from tests.traffic import measure_io_bytes
from wedgework.operators.baskets import (
    _count_within_large_baskets,
    cooccurrence_triangles,
)
from wedgework.plans.joins import BROADCAST_ROWS_CONF
from wedgework.plans.scratch import materialize


def make_purchases_df(spark, baskets):
    purchases = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]
    return table(
        spark,
        [*purchases, *purchases[:5], (None, 1), (0, None)],
        "basket long, item long",
    )


def random_baskets(seed):
    rng = random.Random(seed)
    return [
        rng.sample(range(-20, 40), size)
        for size in [20, 15, 12, 9, 9] + [1, 2, 3, 4] * 15
    ]


def expected_counts(baskets):
    edges = [edge for basket in baskets for edge in clique(basket)]
    return [(len(brute_force.simple_edges(edges)), len(brute_force.triangles(edges)))]


@pytest.mark.parametrize("max_expanded", [1, 4, 14, 100])
def test_counts_are_independent_of_expansion_limit(spark, max_expanded):
    baskets = random_baskets(max_expanded)
    assert rows(
        cooccurrence_triangles(make_purchases_df(spark, baskets), max_expanded)
    ) == expected_counts(baskets)


def test_counts_match_brute_force_with_salting(salting_spark):
    baskets = random_baskets(0)
    assert rows(
        cooccurrence_triangles(make_purchases_df(salting_spark, baskets), 4)
    ) == expected_counts(baskets)


def test_large_basket_is_counted_without_materializing_edges(spark):
    n = 100_000
    counts_df = cooccurrence_triangles(make_purchases_df(spark, [range(n), [0, 1, -1]]))
    assert rows(counts_df) == [(comb(n, 2) + 2, comb(n, 3) + 1)]
    assert counts_df.dtypes == [("n_edges", "bigint"), ("triangles", "bigint")]


def test_overlapping_medium_baskets_do_not_fragment_large_basket(spark):
    n, n_medium = 20_000, 4000
    medium_baskets = [[*range(5 * k, 5 * k + 5), -k - 1] for k in range(n_medium)]
    counts_df = cooccurrence_triangles(
        make_purchases_df(spark, [range(n), *medium_baskets]), max_expanded=4
    )
    assert rows(counts_df) == [
        (comb(n, 2) + 5 * n_medium, comb(n, 3) + comb(5, 2) * n_medium)
    ]


def test_disjoint_large_baskets_are_counted_in_closed_form(spark):
    n, n_baskets = 5000, 20
    baskets = [range(k * n, k * n + n) for k in range(n_baskets)]
    counts_df = cooccurrence_triangles(make_purchases_df(spark, baskets))
    assert rows(counts_df) == [(n_baskets * comb(n, 2), n_baskets * comb(n, 3))]


@pytest.mark.parametrize("n_huge", [9, 20])
def test_large_baskets_overlapping_medium_baskets_are_counted_in_closed_form(
    spark, n_huge
):
    n, n_medium = 3000, 600 * n_huge
    large_baskets = [range(k * n, k * n + n) for k in range(n_huge)]
    medium_baskets = [[*range(5 * k, 5 * k + 5), -k - 1] for k in range(n_medium)]
    counts_df = cooccurrence_triangles(
        make_purchases_df(spark, [*large_baskets, *medium_baskets]), max_expanded=4
    )
    assert rows(counts_df) == [
        (n_huge * comb(n, 2) + 5 * n_medium, n_huge * comb(n, 3) + 10 * n_medium)
    ]


def test_count_raises_on_64_bit_overflow(spark):
    classes = materialize(
        table(spark, [(1, 1, 4_000_000)], "vertex long, class long, size long")
    )
    overlaps = materialize(table(spark, [], "u long, u_size long, v long, v_size long"))
    with pytest.raises(ArithmeticException):
        _count_within_large_baskets(classes, overlaps)[0].collect()


def test_long_adjacency_lists_are_not_copied_per_edge(spark, tmp_path):
    spark = spark.newSession()
    spark.conf.set(BROADCAST_ROWS_CONF, 1000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.shuffle.partitions", 100)
    rng = random.Random(1)
    items = rng.sample(range(-(2**40), 2**40), 300)
    baskets = [rng.sample(items, 8) for _ in range(1200)]
    purchases_df = make_purchases_df(spark, baskets)
    counts, n_bytes = measure_io_bytes(
        spark, tmp_path, lambda: rows(cooccurrence_triangles(purchases_df))
    )
    assert counts == expected_counts(baskets)
    assert n_bytes / counts[0][0] < 67
