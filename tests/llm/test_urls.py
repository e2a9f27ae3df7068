"""Tests for URL classification. All URLs are synthetic."""

import duckdb
import pytest
from pyspark.sql.functions import lit

from dealmill.llm.queries import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from dealmill.llm.urls import Rule, Vocabulary, classify_urls


def collect_url_verdicts(spark, urls, columns, *classifier_args):
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
    conflicting_df = pages_df.withColumns(
        dict.fromkeys(["host", "verdict", "soft_terms", "weight"], lit(0))
    )
    return classify_urls(conflicting_df, *classifier_args).select(columns).collect()


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.ORG/es/1?a=/en/": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/19#top": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/ES/1": ("example.org", "/ES/1", "org/", "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://casino.example.org/": ("casino.example.org", "/", "org/", "allow"),
        "https://casino.example.org?x=/": ("casino.example.org", "", None, "block"),
        "https://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x://com/de/a://b": ("com", "/de/a://b", "com/de/", "block"),
        "http://É.com/fr/\n": ("É.com", "/fr/\n", "com/fr/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert collect_url_verdicts(
        spark, expected, ["host", "path", "rule", "verdict"], URL_RULES
    ) == list(expected.values())


def test_blocks_on_one_strict_or_two_distinct_soft_terms(spark):
    expected = {
        "http://CASINO777.test/": (["casino"], [], "block"),
        "http://a.test/%78xx": (["xxx"], [], "block"),
        "http://a.test/" + "x" * 500_000 + "?q=casinos": (["casinos"], [], "block"),
        "http://free-bets.test/": ([], ["bets", "free"], "block"),
        "http://free.test/free?free": ([], ["free"], "allow"),
        "http://sussex.test/alphabet/winter/éwin": ([], [], "allow"),
    }
    assert collect_url_verdicts(
        spark, expected, ["strict_terms", "soft_terms", "verdict"]
    ) == list(expected.values())


def test_custom_vocabularies_tied_rules_and_duplicate_urls(spark):
    urls = ["http://a.test/red-green", "http://a.test/red-green", "http://a.test/red"]
    overlapping_vocab = Vocabulary(
        strict=[], soft=["Red", "green", "red-green"], reject_weight=3
    )
    assert collect_url_verdicts(spark, urls, ["verdict"], (), overlapping_vocab) == [
        ("block",),
        ("block",),
        ("allow",),
    ]
    tied_rules = [Rule("block", "test", "/red"), Rule("allow", "test", "/red")]
    assert set(
        collect_url_verdicts(spark, urls, ["verdict"], tied_rules, Vocabulary([], []))
    ) == {("block",)}
    assert collect_url_verdicts(spark, [], ["verdict"]) == []
    with pytest.raises(ValueError, match="allow or block"):
        collect_url_verdicts(spark, urls, ["verdict"], [Rule("deny", "test")])


def test_url_verdicts_match_reference_sql(spark, medium_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_dir}/pages.parquet").create_view("pages")
        assert sorted(url_verdicts(spark, medium_dir).collect()) == sorted(
            conn.sql(URL_VERDICTS_SQL).fetchall()
        )
