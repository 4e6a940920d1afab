from __future__ import annotations

import pytest

from modsift.llm.queries import SITE_RULES, url_verdicts
from modsift.llm.urls import ALLOW, BLOCK, UrlRule, apply_url_rules, with_url_parts
from modsift.sources.scratch import create_local_df
from tests.llm.samples import collect_sorted, with_colliding_columns


def make_pages_df(spark, urls):
    return with_colliding_columns(
        create_local_df(spark, enumerate(urls), "page_id bigint, url string")
    )


def test_longest_matching_rule_applies_with_blocklist_fallback(spark):
    cases = [
        (
            "https://A.Example.NET/en/1?x=/de/",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/1", "example.net", "/EN/1", "net/", BLOCK),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
        ("http://net/", "net", "/", "net/", BLOCK),
        ("http://example.net?to=/en/", "example.net", "", None, ALLOW),
        ("http://internet/", "internet", "/", None, ALLOW),
        (
            "http://É.example.com/de/#http://org/fr/",
            "É.example.com",
            "/de/",
            "example.com/de/",
            BLOCK,
        ),
        ("http://example.org/fr/bad", "example.org", "/fr/bad", "org/fr/", ALLOW),
        (
            "https://www.example.org/bad/?utm_source=x",
            "www.example.org",
            "/bad/",
            None,
            BLOCK,
        ),
        (
            "https://www.example.org/bad/?utm_source=x",
            "www.example.org",
            "/bad/",
            None,
            BLOCK,
        ),
        ("https://example.org/bad?page=2", "example.org", "/bad", None, ALLOW),
        (
            "http://example.org/" + "a\n" * 100_000,
            "example.org",
            "/" + "a\n" * 100_000,
            None,
            ALLOW,
        ),
        ("example.net/x", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    blocklist_df = make_pages_df(
        spark,
        [
            "http://example.org/bad",
            "http://example.org/bad",
            "http://example.org/fr/bad",
            "x",
            None,
        ],
    )
    verdicts_df = apply_url_rules(
        make_pages_df(spark, [case[0] for case in cases]), SITE_RULES, blocklist_df
    )
    assert [
        row[1:]
        for row in collect_sorted(
            verdicts_df, "page_id", "url", "host", "path", "rule", "verdict"
        )
    ] == cases
    assert collect_sorted(
        verdicts_df.select("url_key", "hashed", "`odd.name`").distinct()
    ) == [("mine",) * 3]


def test_url_variants_normalise_to_same_canonical_url(spark):
    urls = [
        "http://example.com/a/b?x=1&y=2",
        "HTTPS://user@WWW.Example.com.:443//a//b/?y=2&utm_medium=m&x=1&fbclid=f#top",
    ]
    assert (
        collect_sorted(with_url_parts(make_pages_df(spark, urls)), "canonical_url")
        == [("example.com/a/b?x=1&y=2",)] * 2
    )


def test_block_rule_takes_precedence_on_equal_length(spark):
    rules = [UrlRule(ALLOW, "a.org", "/"), UrlRule(BLOCK, "org", "/xy")]
    verdicts_df = apply_url_rules(
        make_pages_df(spark, ["http://a.org/xyz"]), rules, make_pages_df(spark, [])
    )
    assert collect_sorted(verdicts_df, "rule", "verdict") == [("org/xy", BLOCK)]
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "org")


def test_exact_hash_join_removes_false_positives_of_saturated_bloom_filter(
    spark, capsys
):
    urls_df = spark.range(3000).selectExpr(
        "id AS page_id", "concat('http://example.com/', id) AS url"
    )
    verdicts_df = apply_url_rules(
        urls_df, [], urls_df.filter("page_id % 3 = 0"), max_blocks=1
    )
    assert collect_sorted(verdicts_df.filter("verdict = 'block'"), "page_id") == [
        (page_id,) for page_id in range(0, 3000, 3)
    ]
    verdicts_df.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Python" not in plan and "Arrow" not in plan


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_url_rules(
            make_pages_df(spark, []),
            SITE_RULES,
            make_pages_df(spark, ["http://example.org/"]),
        ).count()
        == 0
    )


def test_blocklisted_sample_pages_are_blocked_unless_allowed_by_rule(
    spark, small_tables
):
    pages_df = spark.read.parquet(f"{small_tables}/pages.parquet")
    verdicts = url_verdicts(spark, small_tables, pages_df).collect()
    assert len(verdicts) == pages_df.count() and all(row.listed for row in verdicts)
    assert {row.rule for row in verdicts if row.verdict == ALLOW} <= {
        "example.net/en/",
        "org/fr/",
    }
