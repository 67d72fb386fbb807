from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.building import table
from tests.comparing import rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    random_text,
    reference_component_ids,
    with_conflicting_columns,
)
from wedgework.llm import jobs
from wedgework.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
    find_trie_links,
)
from wedgework.plans.scratch import SizedTable


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_links(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance
    ]


def reference_groups(texts):
    fingerprints = [reference_fingerprint(text) for text in texts]
    components = reference_component_ids(len(texts), reference_links(fingerprints, 2))
    return [(n, f"{fingerprints[n]:016x}", components[n]) for n in range(len(texts))]


def make_clustered_fingerprints(seed, n, bits=range(64)):
    """Generate distinct fingerprints, most within a small Hamming distance of a previously generated one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(n // 10))]
    while len(fingerprints) < n:
        flipped_bits = rng.sample(bits, rng.randint(1, 4))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return sorted(set(fingerprints))


def make_near_duplicate_texts():
    variants = [
        f"{random_text(seed, 600)} {random_text(n, n)}"
        for seed in (100, 101)
        for n in range(8)
    ]
    return [
        *variants,
        variants[0].upper(),
        variants[9],
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a a a a a b",
    ]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 5])
@pytest.mark.parametrize(
    "bits", [range(64), range(9), range(55, 64)], ids=["any", "low", "high"]
)
def test_trie_traversal_finds_each_close_pair_once(bits, max_distance):
    fingerprints = make_clustered_fingerprints(max_distance, 600, bits)
    trie = np.array(fingerprints, np.uint64)
    pairs = [
        pair
        for batch in find_close_pairs(trie, trie, max_distance)
        for pair in zip(*batch, strict=True)
    ]
    assert sorted(pairs) == [
        (fingerprints[i], fingerprints[j])
        for i, j in reference_links(fingerprints, max_distance)
    ]


def test_splitting_skewed_branches_preserves_connected_components(salting_spark):
    fingerprints = make_clustered_fingerprints(7, 500, [*range(49, 64), 0, 1])
    vertex_ids = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    leaves = SizedTable(
        table(salting_spark, zip(vertex_ids), "vertex long"), len(vertex_ids) // 20
    )

    links = [
        (vertex_ids.index(src), vertex_ids.index(dst))
        for src, dst in find_trie_links(leaves, 2).collect()
    ]

    assert reference_component_ids(len(fingerprints), links) == reference_component_ids(
        len(fingerprints), reference_links(fingerprints, 2)
    )


def test_groups_match_reference_for_edge_case_and_long_texts(spark):
    texts = [*make_near_duplicate_texts(), random_text(7, 70_000)]
    expected = reference_groups(texts)

    assert any(row[1] != expected[row[2]][1] for row in expected)
    assert rows(near_duplicate_groups(documents(spark, texts))) == expected


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = documents(spark, make_near_duplicate_texts())
    docs_df = with_conflicting_columns(
        docs_df.union(docs_df.limit(3)).union(spark.sql("SELECT null, 'no id'")),
        "vertex",
    )

    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_ordered_by_id(deduplicated_df, "doc_id") == sorted(
        {component for *_, component in reference_groups(make_near_duplicate_texts())}
    )


def test_job_matches_reference_on_sample_documents(spark, sample_tables):
    texts = run_sql("SELECT text FROM documents ORDER BY doc_id", sample_tables)[
        "text"
    ].to_pylist()
    assert rows(jobs.simhash_groups(spark, sample_tables)) == reference_groups(texts)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
