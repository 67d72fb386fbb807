from __future__ import annotations

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.building import make_arrow_table, messy_graph
from tests.comparing import rows
from wedgework.jobs.links import link_closure_model, pair_common_neighbors


def roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (scores.rank()[is_positive].mean() - (n_positive + 1) / 2) / n_negative


def score_pairs(spark, tables_dir, pairs):
    tables_dir.mkdir()
    schema = "pair_id long, src long, dst long, linked int"
    pq.write_table(
        make_arrow_table(messy_graph(1), "src long, dst long"),
        tables_dir / "graph_edges.parquet",
    )
    pq.write_table(make_arrow_table(pairs, schema), tables_dir / "vertex_pairs.parquet")
    return dict(rows(link_closure_model(spark, str(tables_dir))))


def test_holdout_scores_meet_baseline_auc_and_are_calibrated(
    spark, larger_tables, path
):
    scores_pdf = link_closure_model(spark, larger_tables, path).toPandas()
    pairs_pdf = pd.read_parquet(f"{larger_tables}/vertex_pairs.parquet")
    pairs_pdf = pairs_pdf.merge(pair_common_neighbors(spark, larger_tables).toPandas())
    labeled_pdf = pairs_pdf.merge(scores_pdf).dropna(subset="linked")
    is_linked = labeled_pdf.linked == 1

    assert set(scores_pdf.pair_id) == set(
        pairs_pdf.pair_id[(pairs_pdf.pair_id % 5 == 0) | pairs_pdf.linked.isna()]
    )
    assert roc_auc(labeled_pdf.score, is_linked) >= roc_auc(
        labeled_pdf.common_neighbors, is_linked
    )
    assert labeled_pdf.score.mean() == pytest.approx(is_linked.mean(), abs=0.05)


def test_holdout_labels_and_pair_direction_do_not_affect_scores(spark, tmp_path):
    edges = [edge for edge in messy_graph(1) if None not in edge and edge[0] != edge[1]]
    training_pairs = [
        (5 * n + 1, u, edges[n + 1][1], n % 2) for n, (u, _) in enumerate(edges[:80])
    ]
    u, v = edges[0]

    def score_with_holdout_label(label):
        holdout_pairs = [
            (0, u, v, label),
            (-5, v, u, label),
            (10, u, 123_456, label),
            (15, u, u, label),
        ]
        return score_pairs(spark, tmp_path / str(label), training_pairs + holdout_pairs)

    negative_scores = score_with_holdout_label(0)
    positive_scores = score_with_holdout_label(1)
    assert set(negative_scores) == {0, -5, 10}
    assert negative_scores[0] == negative_scores[-5]
    assert negative_scores == pytest.approx(positive_scores, abs=1e-9)


@pytest.mark.parametrize("label", [None, 0, 1])
def test_returns_scores_for_unlabeled_or_single_class_data(spark, tmp_path, label):
    pairs = [
        (n, 0, vertex, label) for n, vertex in enumerate([8191, 16382, -1, 5, 6, 7])
    ]
    scores = score_pairs(spark, tmp_path / "tables", pairs)
    assert {0, 5} <= set(scores)
    assert all(0 <= score <= 1 for score in scores.values())
