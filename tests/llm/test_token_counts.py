from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.comparing import run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    with_conflicting_columns,
)
from wedgework.llm import jobs
from wedgework.llm.token_counts import WordPieceCounter, count_tokens
from wedgework.llm.vocabularies import read_word_pieces, resolve_tokenizer_path


def greedy_token_count(word: bytes, pieces: set[bytes]) -> int | None:
    remaining, count = b" " + word, 0
    while remaining:
        match_length = next(
            (n for n in range(len(remaining), 0, -1) if remaining[:n] in pieces), 0
        )
        if not match_length:
            return None
        remaining, count = remaining[match_length:], count + 1
    return count


@settings(max_examples=400, deadline=None)
@given(
    st.sets(st.from_regex(rb" ?[ab]{0,4}", fullmatch=True), min_size=4),
    st.text("ab", min_size=1),
)
def test_automaton_count_matches_greedy_tokenization(pieces, word):
    assert WordPieceCounter(pieces).count_word(word.encode()) == greedy_token_count(
        word.encode(), pieces
    )


def test_counts_match_word_piece_tokenizer(spark, tmp_path):
    pieces = [
        "[UNK]",
        "un",
        "##aff",
        "##able",
        "##a",
        "##ff",
        "unaffa",
        "a",
        "one",
        "it",
        "'",
        "s",
        ".",
        "ß",
    ]
    (tmp_path / "vocab.txt").write_text("\n".join(pieces), encoding="utf-8")
    vocabulary = {piece: token_id for token_id, piece in enumerate(pieces)}
    tokenizer = Tokenizer(models.WordPiece(vocabulary, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    texts = [
        *EDGE_CASE_TEXTS,
        "unaffable unaff unable aaffff",
        "unaffable unaff unable aaffff",
    ]
    encodings = [tokenizer.encode(text or "") for text in texts]
    docs_df = with_conflicting_columns(documents(spark, texts), "n_tokens")

    counts_df = count_tokens(docs_df, read_word_pieces(tmp_path / "vocab.txt"))

    assert counts_df.columns == [*docs_df.columns, "n_words", "n_unknown"]
    assert collect_ordered_by_id(counts_df, "n_tokens", "n_words", "n_unknown") == [
        (len(encoding.ids), len(set(encoding.word_ids)), encoding.ids.count(0))
        for encoding in encodings
    ]


def test_job_matches_reference_on_sample_documents(spark, sample_tables):
    pieces = set(read_word_pieces(resolve_tokenizer_path(jobs.WORD_PIECE_VOCABULARY)))
    pre_tokenize = pre_tokenizers.BertPreTokenizer().pre_tokenize_str
    texts = run_sql("SELECT text FROM documents ORDER BY doc_id", sample_tables)[
        "text"
    ].to_pylist()
    assert collect_ordered_by_id(
        jobs.word_piece_counts(spark, sample_tables), "n_tokens"
    ) == [
        sum(greedy_token_count(word.encode(), pieces) for word, _ in pre_tokenize(text))
        for text in texts
    ]


def test_handles_long_words_long_texts_and_empty_input(spark):
    pieces = [b" a", b"a", b"aaa", b"a" * 50 + b"b"]
    counts_df = count_tokens(
        documents(spark, ["a" * 600_001, "aaaa " * 400_000]), pieces
    )
    assert collect_ordered_by_id(counts_df, "n_tokens", "n_words") == [
        (200_001, 1),
        (800_000, 400_000),
    ]
    assert count_tokens(documents(spark, []), pieces).isEmpty()


def test_invalid_utf8_counts_as_unknown_word(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs_df = spark.sql("SELECT 0 AS doc_id, CAST(X'6120FF' AS string) AS text")
    assert collect_ordered_by_id(
        count_tokens(docs_df, [b" a"]), "n_tokens", "n_unknown"
    ) == [(2, 1)]


def test_rejects_vocabulary_with_end_of_word_markers():
    with pytest.raises(ValueError, match="leading space"):
        read_word_pieces(resolve_tokenizer_path(jobs.BPE_TOKENIZER))
