"""Toxicity scoring and toxic sentence detection using multiple-instance learning.

Each document is a bag of sentences and is toxic if any sentence is toxic. Sentences are scored from lexical
features (cues): whole words, prefixes and suffixes. The document score is the noisy-OR of the sentence scores,
i.e. one minus the probability that all sentences are non-toxic (Viola, Platt and Zhang 2005). Training needs
only document-level labels, but the model can still detect and locate a single insult in a long text.

An ambiguous cue is stronger evidence when it co-occurs with other cues, and weaker evidence in a text long
enough to contain it by chance. The sentence logit therefore adds these two context features to its cue weights.

Spark selects the cues and extracts the bags from a bounded sample of labelled documents, which is then used
to fit the weights. Scoring is a projection over full texts and requires no shuffle.
"""

from __future__ import annotations

import math
import operator
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    lit,
    log,
    octet_length,
    struct,
    when,
)

from wedgework.functions.hashing import mixed_hash
from wedgework.functions.numeric import total
from wedgework.llm.blocks import elementwise_udf
from wedgework.llm.rows import bounded_sample
from wedgework.llm.text import sanitize_utf8
from wedgework.plans.joins import lookup
from wedgework.plans.scratch import ScratchScope, SizedTable, materialize
from wedgework.plans.shapes import running_totals
from wedgework.validation import require_positive

# Sentences end at a newline or at terminal punctuation followed by whitespace (optional after CJK punctuation).
_SENTENCE = re.compile(r"\S(?:[^.!?\n。！？]+|[.!?](?=\S))*[.!?。！？]?")
_PUNCTUATION = re.compile(r"[^\w ]")
_AFFIX_LETTERS = range(3, 9)
# An affix does not generalize if a single word accounts for more than this fraction of its toxic occurrences.
_MAX_SINGLE_WORD_SHARE = 0.6

# Feature selection thresholds: the minimum toxic-to-clean frequency ratio (lift) and the minimum
# log-likelihood ratio.
_MIN_LIFT = 3.0
_MIN_EVIDENCE = 10.0
_STRONG_CUE_LIFT = 100.0

# These constants only center and scale the context features; the feature weights are learned.
_USUAL_COMPANY = 2.0
_CHARACTERS_PER_TRIAL = 30

# Priors: a bias that only a strong cue can outweigh, zero context weights, and a very small leak probability.
_CONTEXT_PRIOR = (-3.0, 0.0, 0.0)
_LEAK_PRIOR = -7.0
_WEAK_PENALTY = 0.3
_TRAINING_ITERATIONS = 300
# Fraction of the training sample reserved for toxic documents, regardless of class imbalance.
_TOXIC_SAMPLE_FRACTION = 0.1

_RESULT_SCHEMA = "score double, offending array<struct<start: int, end: int, score: double, sentence: string>>"


class Cue(NamedTuple):
    """A substring feature that indicates toxicity. A space in ``letters`` marks a word boundary.

    ``lift`` is the log of the cue's frequency ratio between toxic and clean documents.
    ``doubt`` is the inverse of that ratio, or 0 for a high-lift cue that occurred in no clean document.
    """

    letters: str
    lift: float
    doubt: float


class _CueMatcher:
    def __init__(self, cues: Sequence[Cue]):
        self._cues = cues
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for cue_id, cue in enumerate(cues):
            self._automaton.add_word(cue.letters, cue_id)
        self._automaton.make_automaton()

    def instances(self, text: str) -> list[tuple[re.Match, list[int], list[float]]]:
        """Return ``(sentence, cue ids, context)`` per sentence with cues, keeping the top-ranked cue per word."""
        padded = f" {_normalize_text(text)} "
        cue_by_offset = {}
        for match_end, cue_id in self._automaton.iter(padded) if self._cues else ():
            word_start = padded.rfind(" ", 0, match_end)
            cue_by_offset[word_start] = min(
                cue_id, cue_by_offset.get(word_start, cue_id)
            )
        if not cue_by_offset:
            return []
        sentences = list(_SENTENCE.finditer(text))
        cues_by_sentence = defaultdict(list)
        for word_start, cue_id in cue_by_offset.items():
            cues_by_sentence[
                bisect_right(sentences, word_start, key=re.Match.start) - 1
            ].append(cue_id)
        cooccurrence = (
            math.log1p(
                sum(self._cues[cue_id].lift for cue_id in cue_by_offset.values())
            )
            - _USUAL_COMPANY
        )

        def chance_match_score(cue_ids: list[int]) -> float:
            return math.log1p(
                min(self._cues[cue_id].doubt for cue_id in cue_ids)
                * len(text)
                / _CHARACTERS_PER_TRIAL
            )

        return [
            (sentences[i], ids, [1.0, cooccurrence, chance_match_score(ids)])
            for i, ids in cues_by_sentence.items()
        ]


def _normalize_text(text: str) -> str:
    """Lowercase and replace punctuation with spaces, keeping offsets (İ would lowercase to two characters)."""
    return _PUNCTUATION.sub(" ", text.replace("İ", "I").lower())


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted noisy-OR toxicity classifier.

    ``cues`` is sorted by descending significance. ``weights`` holds one weight per cue, then the context weights.
    ``leak`` is the logit of the baseline probability that a document is toxic when no cue explains it.
    """

    cues: list[Cue]
    weights: list[float]
    leak: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        id_column: str = "doc_id",
        text: Column | str = "text",
        max_documents: int = 12_000,
        max_bytes: int = 64 << 20,
        max_cues: int = 2048,
        l2_penalty: float = 1.0,
        seed: int = 0,
    ) -> ToxicityModel:
        """Fit a model on a random sample of at most ``max_documents`` documents and ``max_bytes`` of text.

        If toxic documents are rare, they get up to 10% of the sample and clean ones are upweighted to compensate.
        At most ``max_cues`` cues are selected, and ``l2_penalty`` regularizes each weight towards the cue's lift.
        Null labels and ids are ignored, ids and texts are deduplicated, and a document is toxic if any of its
        labels is nonzero. Unmatched labels and individual texts larger than ``max_bytes`` do not count towards
        the sample limits. If the input is empty or has no toxic examples, the model scores everything as clean.
        """
        require_positive(
            max_documents=max_documents, max_bytes=max_bytes, max_cues=max_cues
        )
        valid_labels = (
            labels.select(id_column, col(label).cast("boolean"))
            .toDF("id", "toxic")
            .dropna()
        )
        texts = docs.select(id_column, sanitize_utf8(text)).toDF("id", "text")
        with ScratchScope() as scratch:
            sample = _build_training_sample(
                texts, valid_labels, max_documents, max_bytes, seed
            )
            cues = _select_cues(sample, max_cues)
            bags = _build_sentence_bags(sample, cues)
            scratch.sweep()
        *weights, leak = _fit_noisy_or(
            bags, [cue.lift for cue in cues], l2_penalty
        ).tolist()
        return cls(cues, weights, leak)

    def score(
        self, docs: DataFrame, threshold: float = 0.3, text: Column | str = "text"
    ) -> DataFrame:
        """Add ``score`` (0 to 1) and ``offending`` columns to ``docs``, replacing them if they exist.

        ``offending`` lists the sentences that individually reach ``threshold``, or the top-scoring one if only
        the document does. Each has 0-based character offsets ``start`` and ``end`` (exclusive), ``score`` and
        ``sentence``. Null or empty texts get the model's minimum score, and text length is unlimited. Rows are
        scored independently, so duplicates are preserved and empty input produces empty output.
        """
        prediction = self._verdict(text, threshold)
        return docs.withColumns(
            {"score": prediction["score"], "offending": prediction["offending"]}
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.3, text: Column | str = "text"
    ) -> DataFrame:
        """Return the rows whose :meth:`score` is below ``threshold``, without adding columns."""
        return docs.filter(self._verdict(text, threshold)["score"] < threshold)

    def _verdict(self, text: Column | str, threshold: float) -> Column:
        return elementwise_udf(
            lambda value: self.judge(value, threshold), _RESULT_SCHEMA
        )(sanitize_utf8(text))

    @cached_property
    def _finder(self) -> _CueMatcher:
        return _CueMatcher(self.cues)

    def judge(
        self, text: str, threshold: float
    ) -> tuple[float, list[tuple[int, int, float, str]]]:
        """Return the toxicity score and offending sentences for a single text."""
        context_weights = self.weights[len(self.cues) :]
        hazards = {}
        for sentence, cue_ids, context in self._finder.instances(text):
            logit = sum(self.weights[cue_id] for cue_id in cue_ids) + sum(
                map(operator.mul, context, context_weights)
            )
            hazards[sentence] = _logit_to_hazard(logit)
        score = _hazard_to_probability(
            _logit_to_hazard(self.leak) + sum(hazards.values())
        )
        if score < threshold or not hazards:
            return score, []
        offending = [
            sentence
            for sentence, hazard in hazards.items()
            if _hazard_to_probability(hazard) >= threshold
        ]
        offending = offending or [max(hazards, key=hazards.get)]
        return score, [
            (*sentence.span(), _hazard_to_probability(hazards[sentence]), sentence[0])
            for sentence in offending
        ]


def _logit_to_hazard(logit: float) -> float:
    """Return the hazard ``-log(1 - p)``, the softplus of ``logit``. Hazards are additive under noisy-OR."""
    return max(logit, 0.0) + math.log1p(math.exp(-abs(logit)))


def _hazard_to_probability(hazard: float) -> float:
    return -math.expm1(-hazard)


def _build_training_sample(
    texts: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int, seed: int
) -> DataFrame:
    """Sample distinct labelled texts as ``text, toxic, weight, n_bytes``, where ``n_bytes`` is cumulative."""
    deduped_labels = materialize(
        labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    )
    matched_labels = lookup(texts.select("id"), deduped_labels, ["id"]).distinct()
    sampled = texts.join(
        broadcast(_stratified_sample(matched_labels, max_texts, seed)), "id"
    )
    within_size_limit = sampled.filter(octet_length("text") < max_bytes)
    deduped_by_id = within_size_limit.groupBy("id", "label").agg(
        F.min("text").alias("text")
    )
    deduped_by_text = deduped_by_id.groupBy("text").agg(F.max("label").alias("label"))
    examples = materialize(deduped_by_text.select("text", "label.*")).rows
    with_cumulative_bytes = running_totals(
        examples, [mixed_hash(seed, "text")], n_bytes=octet_length("text") + 1
    )
    return materialize(with_cumulative_bytes.filter(col("n_bytes") <= max_bytes)).rows


def _stratified_sample(labels: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample ``labels`` by class as ``id, label``. ``label.weight`` restores the original class proportions."""
    population = materialize(labels, n_toxic=count_if("toxic"))
    n_toxic = population.metrics["n_toxic"]
    n_clean = population.size - population.metrics["n_toxic"]
    toxic_quota = min(
        n_toxic,
        math.ceil(
            max_rows * max(n_toxic / max(population.size, 1), _TOXIC_SAMPLE_FRACTION)
        ),
    )
    clean_quota = min(n_clean, max_rows - toxic_quota)
    clean_weight = (
        n_clean * toxic_quota / (n_toxic * clean_quota)
        if n_toxic and clean_quota
        else 1.0
    )

    def sample_class(
        toxic: bool, class_size: int, quota: int, weight: float
    ) -> DataFrame:
        sampled = bounded_sample(
            SizedTable(population.rows.filter(col("toxic") == toxic), class_size),
            "id",
            quota,
            seed,
        )
        return sampled.select(
            "id", struct("toxic", lit(weight).alias("weight")).alias("label")
        )

    return sample_class(True, n_toxic, toxic_quota, 1.0).union(
        sample_class(False, n_clean, clean_quota, clean_weight)
    )


def _select_cues(sample: DataFrame, max_cues: int) -> list[Cue]:
    """Select the words, prefixes and suffixes most significantly over-represented in toxic documents."""
    distinct_words = elementwise_udf(
        lambda text: list(set(_normalize_text(text).split())), "array<string>"
    )
    occurrences = sample.select("toxic", explode(distinct_words("text")).alias("word"))
    counts = [
        count_if("toxic").alias("n_toxic"),
        count_if(~col("toxic")).alias("n_clean"),
    ]
    words = materialize(
        occurrences.groupBy("word").agg(*counts),
        toxic=total("n_toxic"),
        clean=total("n_clean"),
    )
    toxic_rate = (words.metrics["toxic"] + 1) / (
        words.metrics["toxic"] + words.metrics["clean"] + 2
    )

    affixes = [
        f"{side}(' ' || word || ' ', {n + 1})"
        for side in ("left", "right")
        for n in _AFFIX_LETTERS
    ]
    cue = explode(array_distinct(array(*map(expr, ["' ' || word || ' '", *affixes]))))
    by_cue = words.rows.withColumn("cue", cue).groupBy("cue")
    is_shared = (F.max("n_toxic") <= _MAX_SINGLE_WORD_SHARE * F.sum("n_toxic")).alias(
        "is_shared"
    )
    cues = by_cue.agg(
        F.sum("n_toxic").alias("toxic"), F.sum("n_clean").alias("clean"), is_shared
    )
    cues = cues.filter("is_shared OR cue LIKE ' % '")

    def log_likelihood_term(count_col: str, expected_rate: float) -> Column:
        expected = (col("toxic") + col("clean")) * expected_rate
        return when(
            col(count_col) > 0, col(count_col) * log(col(count_col) / expected)
        ).otherwise(0.0)

    llr = log_likelihood_term("toxic", toxic_rate) + log_likelihood_term(
        "clean", 1 - toxic_rate
    )
    lift = ((col("toxic") + toxic_rate) / toxic_rate) / (
        (col("clean") + 1 - toxic_rate) / (1 - toxic_rate)
    )
    ranked = cues.filter((lift >= _MIN_LIFT) & (llr >= _MIN_EVIDENCE)).orderBy(
        llr.desc(), "cue"
    )
    inverse_lift = when(
        (col("clean") == 0) & (lift >= _STRONG_CUE_LIFT), 0.0
    ).otherwise(1 / lift)
    return [
        Cue(*row)
        for row in ranked.limit(max_cues)
        .select("cue", log(lift), inverse_lift)
        .collect()
    ]


def _build_sentence_bags(sample: DataFrame, cues: Sequence[Cue]) -> pa.Table:
    """Collect ``toxic, weight, sentences`` per document, with ``cues, context`` for each sentence with cues."""
    matcher = _CueMatcher(cues)
    extract_features = elementwise_udf(
        lambda text: [instance[1:] for instance in matcher.instances(text)],
        "array<struct<cues: array<int>, context: array<double>>>",
    )
    return (
        sample.withColumn("sentences", extract_features("text"))
        .drop("text")
        .toArrow()
        .sort_by("n_bytes")
    )


def _fit_noisy_or(bags: pa.Table, lifts: list[float], l2_penalty: float) -> np.ndarray:
    """Fit the weights and leak by maximizing the penalized likelihood with resilient backpropagation (Rprop)."""
    toxic = bags["toxic"].to_numpy()
    documents = bags["sentences"].combine_chunks()
    n_cues = len(lifts)
    cues, contexts = documents.flatten().flatten()
    doc_indices, sentence_indices = (
        pc.list_parent_indices(lists).to_numpy() for lists in (documents, cues)
    )
    cue_ids = cues.flatten().to_numpy()
    sample_weights = bags["weight"].to_numpy()
    context = contexts.flatten().to_numpy().reshape(-1, len(_CONTEXT_PRIOR))
    prior = np.r_[lifts, _CONTEXT_PRIOR, _LEAK_PRIOR]
    penalties = np.r_[
        np.full(n_cues, l2_penalty), np.full(len(prior) - n_cues, _WEAK_PENALTY)
    ]

    def gradient(weights: np.ndarray) -> np.ndarray:
        logits = np.r_[
            np.bincount(sentence_indices, weights[cue_ids])
            + context @ weights[n_cues:-1],
            weights[-1],
        ]
        hazards = np.logaddexp(0, logits)
        probs = -np.expm1(-hazards)
        doc_hazards = np.bincount(doc_indices, hazards[:-1], len(toxic)) + hazards[-1]
        doc_grad = sample_weights * (1 + toxic / np.expm1(-doc_hazards))
        sentence_grad = doc_grad[doc_indices] * probs[:-1]
        cue_grad = np.bincount(cue_ids, sentence_grad[sentence_indices], n_cues)
        return np.r_[
            cue_grad, sentence_grad @ context, probs[-1] * doc_grad.sum()
        ] + penalties * (weights - prior)

    weights, step_sizes, grad_sign = prior, np.full(len(prior), 0.1), 0
    for _ in range(_TRAINING_ITERATIONS):
        prev_sign = grad_sign
        grad_sign = np.sign(gradient(weights))
        step_sizes = np.minimum(
            step_sizes * np.where(grad_sign * prev_sign < 0, 0.5, 1.2), 0.5
        )
        weights = weights - step_sizes * grad_sign
    return weights
