from __future__ import annotations

import hashlib
import json
import random
import struct

import pytest
from tokenizers import Tokenizer, models

from tests.building import table
from tests.comparing import rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)
from wedgework.llm import jobs
from wedgework.llm.bpe import BacktrackingEncoder, BpeCodec
from wedgework.llm.vocabularies import byte_of_letter, resolve_tokenizer_path


def edge_case_texts():
    rng = random.Random(3)
    fragments = [
        *"aeinst'AΣİ .,!?\n\t\xa0\x1c\u0301×÷ªµÿß12",
        "<|endoftext|>",
        "'ll",
        "  ",
    ]
    fuzz_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    code_points = [
        *range(0x800),
        *rng.sample(range(0x800, 0xD800), 3000),
        *range(0x10D40, 0x10D90),
    ]
    fuzz_texts += [
        "".join(map(chr, code_points)),
        " ".join(f"a{chr(code_point)}b." for code_point in code_points),
    ]
    special_token_texts = [
        "<|endoftext|>",
        "a<|startoftext|><|endoftext|> b <|ENDOFTEXT|> <|endoftext",
    ]
    long_texts = [
        "a" * 50_001,
        "ab" * 20_000,
        "!" * 9999,
        random_text(1, 5000).replace(" ", ""),
        random_text(2, 200) * 1200,
    ]
    return [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        *special_token_texts,
        *long_texts,
        "twice",
        "twice",
    ]


@pytest.mark.parametrize("seed", range(40))
def test_backtracking_encoder_matches_merge_based_bpe(seed):
    rng = random.Random(seed)
    vocabulary = {
        chr(code_point): token_id
        for token_id, code_point in enumerate(byte_of_letter())
    }
    tokens, merges = ["a", "b"], []
    while len(merges) < 25:
        pair = tuple(rng.choices(tokens, [2.0 ** -len(token) for token in tokens], k=2))
        if (token := "".join(pair)) not in vocabulary:
            vocabulary[token] = len(vocabulary)
            tokens.append(token)
            merges.append(pair)
    reference = Tokenizer(models.BPE(vocabulary, merges))
    encoder = BacktrackingEncoder(vocabulary, merges)

    for _ in range(200):
        word = "".join(rng.choices("aab", k=rng.randint(1, 30)))
        assert encoder.encode(word) == reference.encode(word).ids, word


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(spark, name):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    codec = BpeCodec(spark, resolve_tokenizer_path(name))
    texts = edge_case_texts()
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]

    encoded_df = with_conflicting_columns(documents(spark, texts)).withColumn(
        "ids", codec.encode("text")
    )
    round_trip_df = encoded_df.select(
        "doc_id", "ids", codec.decode("ids").alias("decoded")
    )

    assert collect_ordered_by_id(round_trip_df, "ids", "decoded") == [
        (ids, tokenizer.decode(ids, False)) for ids in expected
    ]
    assert documents(spark, []).select(codec.round_trip("text")).isEmpty()

    token_ids_df = table(
        spark,
        enumerate([None, [], [None, 70, -1, 10**12, 127]]),
        "n long, ids array<long>",
    )
    decoded = collect_ordered_by_id(
        token_ids_df.withColumn("text", codec.decode("ids")), "text"
    )
    assert decoded == ["", "", tokenizer.decode([70, 127])]


def test_digests_match_reference_on_sample_documents(spark, sample_tables):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(jobs.BPE_TOKENIZER)))
    expected = []
    for doc in run_sql("FROM documents ORDER BY doc_id", sample_tables).to_pylist():
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *[hashlib.sha256(payload).hexdigest() for payload in payloads],
            )
        )
    assert rows(jobs.bpe_digests(spark, sample_tables)) == expected


def test_rejects_unsupported_tokenizer_options(spark, tmp_path):
    config = json.loads(
        resolve_tokenizer_path("byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="add_prefix_space"):
        BpeCodec(spark, tmp_path / "tokenizer.json")
