"""The small synthetic corpus uses nonsense words as stand-ins for toxic terms."""

from __future__ import annotations

import os
import random
import zlib

import pytest

from tests.building import table
from tests.comparing import run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    with_conflicting_columns,
    random_words,
)
from wedgework.llm import jobs
from wedgework.llm.toxicity import Cue, ToxicityModel

LABELS_SCHEMA = "doc_id long, toxic int"
NON_TOXIC_WORDS = random_words(0, 300)


def sentence(rng, *toxic_words):
    return (
        " ".join(
            [
                *rng.choices(NON_TOXIC_WORDS, k=4),
                *toxic_words,
                rng.choice(NON_TOXIC_WORDS),
            ]
        ).capitalize()
        + "."
    )


def training_texts():
    rng = random.Random(5)
    texts = []
    for n in range(300):
        sentences = [sentence(rng) for _ in range(rng.randint(1, 12))]
        if n % 5 == 0:
            toxic_word = rng.choice(["grumbuk", "zibbax" + rng.choice(NON_TOXIC_WORDS)])
            sentences.insert(rng.randrange(len(sentences)), sentence(rng, toxic_word))
        texts.append(" ".join(sentences))
    return [*texts, None, ""]


def training_labels(spark):
    return table(
        spark,
        [(n, int(n % 5 == 0)) for n in range(310)] + [(None, 1), (1, None), (5, 1)],
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(spark):
    return ToxicityModel.fit(documents(spark, training_texts()), training_labels(spark))


def test_document_score_is_noisy_or_of_sentence_scores():
    cues = [Cue(" bad ", 3.0, 0.0), Cue(" vil", 2.0, 0.1), Cue("ile ", 1.0, 0.1)]
    manual_model = ToxicityModel(
        cues, weights=[1.5, 2.0, 9.0, -3.0, 0.0, 0.0], leak=-3.0
    )
    score, toxic_spans = manual_model.judge(
        "Fine. So BAD, bad!\nvile 3.5 badge", threshold=0.3
    )

    assert score == pytest.approx(1 - (1 - 0.0474259) * (1 - 0.5) * (1 - 0.2689414))
    assert toxic_spans == [(6, 18, pytest.approx(0.5), "So BAD, bad!")]


def test_locates_toxic_sentence_at_end_of_long_text(spark, model):
    rng = random.Random(9)
    clean_text = "İİ 🙂. " + " ".join(sentence(rng) for _ in range(40_000))
    toxic_sentences = [sentence(rng, "GRUMBUK"), sentence(rng, "“zibbaxunseen”")]
    texts = [
        clean_text,
        *(f"{clean_text} {toxic_sentence}" for toxic_sentence in toxic_sentences),
    ]

    (clean_score, clean_text_spans), *toxic_rows = collect_ordered_by_id(
        model.score(documents(spark, texts)), "score", "offending"
    )

    assert clean_score < 0.3 and clean_text_spans == []
    for (score, (span,)), text, toxic_sentence in zip(
        toxic_rows, texts[1:], toxic_sentences, strict=True
    ):
        assert (
            score > 0.8
            and text[span.start : span.end] == span.sentence == toxic_sentence
        )


def test_sharing_prefix_with_toxic_word_does_not_affect_score(model):
    assert model.judge("A grumpy grumbler.", threshold=0.3) == model.judge(
        "", threshold=0.3
    )


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "grumbuk", "grumbuk"]), "score"
    )
    scores = collect_ordered_by_id(model.score(docs_df), "score")

    assert scores[0] == scores[1] == min(scores) >= 0 and scores[-1] == scores[-2] <= 1
    assert model.drop_toxic(docs_df).dtypes == docs_df.dtypes
    assert collect_ordered_by_id(model.drop_toxic(docs_df), "text") == EDGE_CASE_TEXTS
    assert model.score(documents(spark, [])).isEmpty()


def test_fit_is_invariant_to_partitioning_and_duplicates(spark, model):
    docs_df = documents(spark, training_texts())
    assert (
        ToxicityModel.fit(docs_df.union(docs_df).repartition(7), training_labels(spark))
        == model
    )


def test_unmatched_labels_and_oversized_texts_do_not_displace_training_examples(
    spark, model
):
    oversized_df = spark.range(302, 310).selectExpr(
        "id", "repeat(concat(id, ' '), 50000)"
    )
    labels_df = training_labels(spark).union(
        spark.range(1000, 50_000).selectExpr("id", "0")
    )
    docs_df = documents(spark, training_texts()).union(oversized_df)
    assert (
        ToxicityModel.fit(docs_df, labels_df, max_documents=310, max_bytes=150_000)
        == model
    )


def test_fit_learns_rare_toxicity_and_base_rate_from_small_sample(spark):
    rng = random.Random(3)
    # One text in 500 is labeled toxic, and half of those contain no toxic word.
    texts = [sentence(rng, *["grumbuk"] * (n % 1000 == 0)) for n in range(20_000)]
    labels_df = table(
        spark, [(n, int(n % 500 == 0)) for n in range(20_000)], LABELS_SCHEMA
    )

    fitted_model = ToxicityModel.fit(
        documents(spark, texts), labels_df, max_documents=400
    )

    assert fitted_model.judge(sentence(rng, "grumbuk"), threshold=0.3)[0] > 0.8
    assert fitted_model.judge(sentence(rng), threshold=0.3)[0] == pytest.approx(
        0.001, rel=0.2
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0)]], ids=["no labels", "no toxic ones"]
)
def test_scores_are_near_zero_without_toxic_examples(spark, labels):
    docs_df = documents(spark, training_texts())
    assert (
        max(
            collect_ordered_by_id(
                ToxicityModel.fit(docs_df, table(spark, labels, LABELS_SCHEMA)).score(
                    docs_df
                ),
                "score",
            )
        )
        < 0.01
    )


def test_held_out_f1_score_on_sample_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"]
        for row in run_sql("FROM labels", data_dir).to_pylist()
    }
    scored_rows = jobs.toxicity_scores(spark, data_dir).drop("offending").collect()

    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    n_true_positives = outcomes.count((1, 1))
    n_misclassified = outcomes.count((1, 0)) + outcomes.count((0, 1))
    assert 2 * n_true_positives / (2 * n_true_positives + n_misclassified) >= 0.95
