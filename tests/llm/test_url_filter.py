from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import array, struct

from tests.building import table
from tests.comparing import assert_same_table, rows, run_sql
from tests.llm.corpora import collect_ordered_by_id, with_conflicting_columns
from wedgework.llm import jobs, url_filter
from wedgework.llm.url_filter import BlockedBloomFilter, judge_urls
from wedgework.plans.scratch import SizedTable, sweeping

RULES_SCHEMA = "host string, path string, verdict string"
EXPECTED_VERDICTS = {
    "https://WWW.Example.ORG/es/1?x=/y#z": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
    "http://example.org/EN/17": ("example.org", "/EN/17", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "x://com/de/": ("com", "/de/", "com/de/", "block"),
    "://É..com/fr/\né": ("É..com", "/fr/\né", "com/fr/", "allow"),
    "a/b?c=http://x.com/de/http://org/": (
        "x.com",
        "/de/http://org/",
        "com/de/",
        "block",
    ),
    "http://telecom/de/": ("telecom", "/de/", None, "allow"),
    "file:///es/": ("", "/es/", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    f"s://{'a.' * 50_000}com{'/de' * 50_000}": (
        "a." * 50_000 + "com",
        "/de" * 50_000,
        "com/de/",
        "block",
    ),
}


def make_pages_df(spark, urls):
    return table(spark, enumerate(urls), "page_id long, url string")


def test_edge_case_urls_get_expected_verdicts(either_spark):
    pages_df = with_conflicting_columns(
        make_pages_df(either_spark, [*EXPECTED_VERDICTS, *EXPECTED_VERDICTS]),
        "host",
        "Rule",
        "block",
    )
    verdicts_df = judge_urls(
        pages_df, table(either_spark, jobs.URL_RULES, RULES_SCHEMA)
    )
    assert (
        collect_ordered_by_id(verdicts_df, "host", "path", "rule", "verdict")
        == [*EXPECTED_VERDICTS.values()] * 2
    )


@pytest.mark.parametrize(
    "max_blocks", [1, 1000], ids=["saturated filter", "roomy filter"]
)
def test_verdicts_match_brute_force_with_many_rules(spark, max_blocks):
    rng = random.Random(2)

    def make_host_and_path(max_parts):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c", "d"], k=rng.randint(2, max_parts))
        )
        return host, "/" + "".join(rng.choices("xyz/", k=rng.randint(1, max_parts)))

    rules = [
        (*make_host_and_path(4), rng.choice(["allow", "block"])) for _ in range(800)
    ]
    host_path_pairs = [make_host_and_path(6) for _ in range(1500)]
    expected = []
    for host, path in host_path_pairs:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        expected.append(
            (best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (None, "block")
        )

    pages_df = make_pages_df(
        spark, [f"http://{host}{path}" for host, path in host_path_pairs]
    )
    verdicts_df = judge_urls(
        pages_df,
        table(spark, rules, RULES_SCHEMA),
        unlisted="block",
        max_blocks=max_blocks,
    )

    assert collect_ordered_by_id(verdicts_df, "rule", "verdict") == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probes_df = spark.range(220_000).selectExpr(
        "id", "concat('host', id) AS host", "'/' AS path"
    )
    bloom = BlockedBloomFilter(SizedTable(probes_df.filter("id < 20000"), 20_000))
    hits_df = bloom.with_possible_hits(probes_df, array(struct("host", "path"))).filter(
        "size(hits) = 1"
    )
    assert hits_df.filter("id < 20000").count() == 20_000
    assert 0 < hits_df.filter("id >= 20000").count() < 400


def test_joins_only_candidate_rows_to_deduplicated_decisions(
    salting_spark, monkeypatch
):
    lookup_calls = []
    original_lookup = url_filter.lookup
    monkeypatch.setattr(
        url_filter,
        "lookup",
        lambda *args: lookup_calls.append(args) or original_lookup(*args),
    )
    url_expr = "concat('http://site', id, if(id % 3 = 0, '.net/', '.info/'), id) AS url"
    rules_df = table(salting_spark, [("net", "/", "block")], RULES_SCHEMA)

    verdicts_df = sweeping(judge_urls)(
        salting_spark.range(3000).selectExpr(url_expr), rules_df
    )

    candidates_df, decisions, *_ = lookup_calls[-1]
    assert (candidates_df.count(), decisions.rows.count()) == (1000, 1)
    assert rows(verdicts_df.groupBy("verdict").count()) == [
        ("allow", 2000),
        ("block", 1000),
    ]


def test_bloom_filter_is_not_copied_into_each_row(either_spark, capsys):
    judge_urls(
        make_pages_df(either_spark, ["http://a.org/"]),
        table(either_spark, jobs.URL_RULES, RULES_SCHEMA),
    ).explain()
    plan = capsys.readouterr().out
    assert "Subquery" in plan and "_blocks#" not in plan


def test_handles_edge_case_rules_and_empty_inputs(spark):
    pages_df = make_pages_df(spark, ["http://a.net", None])
    rules_df = table(
        spark,
        [(None, "/", "block"), ("", "", "block"), *[("NET", None, "block")] * 2],
        RULES_SCHEMA,
    )

    assert collect_ordered_by_id(judge_urls(pages_df, rules_df), "rule", "verdict") == [
        ("net", "block"),
        (None, "allow"),
    ]
    assert collect_ordered_by_id(
        judge_urls(pages_df, rules_df.limit(0)), "verdict"
    ) == ["allow", "allow"]
    assert judge_urls(make_pages_df(spark, []), rules_df).isEmpty()
    with pytest.raises(ValueError, match="verdict"):
        judge_urls(pages_df, table(spark, [("net", "/", None)], RULES_SCHEMA))


def test_job_matches_reference_sql(spark, larger_tables, tmp_path):
    make_pages_df(spark, EXPECTED_VERDICTS).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    for data_dir in (larger_tables, str(tmp_path)):
        assert_same_table(
            jobs.url_verdicts(spark, data_dir), run_sql(jobs.URL_VERDICTS_SQL, data_dir)
        )
