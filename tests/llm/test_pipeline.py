"""End-to-end tests for the corpus pipeline. The toxic term in the test corpus is a made-up word."""

from __future__ import annotations

from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from tests.building import table
from tests.llm.corpora import random_text, with_conflicting_columns
from wedgework.llm import jobs
from wedgework.llm.vocabularies import resolve_tokenizer_path
from wedgework.plans.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, toxic int"


def test_each_stage_produces_expected_output(spark, tmp_path):
    bodies = [f"{random_text(n, 30)}{' grumbuk' * (n % 4 == 3)}." for n in range(80)]
    texts = [f"{text}\nPrinted on page {n}" for n, text in enumerate(bodies)]
    texts += [
        texts[1],
        bodies[2].upper(),
        "Printed on page 9",
        None,
        "",
        random_text(99, 30_000),
    ]
    records = [
        (n, text, None, ["a", "b", None][n % 3], text and len(text) or None)
        for n, text in enumerate(texts)
    ]
    records += [records[4], (None, "a row without an id", None, None, None)]
    table(
        spark, [(n, int(n % 4 == 3)) for n in range(80)], LABELS_SCHEMA
    ).write.parquet(f"{tmp_path}/labels.parquet")
    stage_dfs = [
        with_conflicting_columns(
            table(spark, records, DOCUMENTS_SCHEMA),
            "doc",
            "score",
            "n_lines",
            "encoded",
        )
    ]

    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))).rows)

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, non_toxic, cleaned, deduplicated, mixed, encoded = (
        df.collect() for df in stage_dfs
    )
    non_toxic_ids = [n for n in range(80) if n % 4 != 3]
    assert Counter(row.doc_id for row in non_toxic) == Counter(
        [*non_toxic_ids, *range(80, 86), 4, None]
    )
    assert {row.doc_id for row in non_toxic} - {row.doc_id for row in cleaned} == {82}
    assert sorted((row.doc_id, row.text) for row in deduplicated) == [
        (0, texts[0]),
        *((n, bodies[n]) for n in non_toxic_ids[1:]),
        (83, None),
        (85, texts[85]),
    ]
    assert all(row.n_chars == len(row.text) for row in deduplicated if row.text)
    assert {row[:5] for row in mixed} < {row[:5] for row in deduplicated}
    assert max(Counter(row.doc_id for row in mixed).values()) == 2
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(jobs.BPE_TOKENIZER)))
    assert sorted((row.doc_id, row.token_ids) for row in encoded) == sorted(
        (row.doc_id, tokenizer.encode(row.text).ids) for row in mixed
    )
    assert all(row.decoded == tokenizer.decode(row.token_ids) for row in encoded)


def test_empty_tables_produce_empty_result(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    result_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "source", "n_tokens", "token_ids", "decoded"]
        and result_df.isEmpty()
    )
