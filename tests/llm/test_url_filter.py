"""Test URL rules, canonicalization and exact blocklist matching after the Bloom filter."""

import pytest
from pyspark.sql import functions as F

from slottrace.llm.url_filter import (
    Rule,
    canonical_url,
    classify_urls,
    flag_blocklisted,
)
from tests.llm.support import get_physical_plan

RULES = [
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("allow", "example.org", "/a"),
    Rule("block", "example.org", "/a"),
]


def make_url_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_rules_take_precedence_over_blocklist(spark):
    expected = [
        (
            "HTTP://M.Example.NET/en/1?x#y",
            "m.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net?u=http://a.net/", "example.net", "", None, "allow"),
        ("http://example.org/ab\n", "example.org", "/ab\n", "example.org/a", "block"),
        ("https://É.example.com/bad/#top", "É.example.com", "/bad/", None, "block"),
        ("example.net/x", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (
            f"http://example.com/{'a/' * 50_000}",
            "example.com",
            f"/{'a/' * 50_000}",
            None,
            "allow",
        ),
    ] * 2
    pages_df = make_url_df(spark, [row[0] for row in expected])
    pages_df = pages_df.withColumns(
        dict.fromkeys(["block", "Entry", "host"], F.lit("clash"))
    )
    blocklist = [
        "http://m.example.net/en/1?x",
        "http://É.example.com/bad",
        "example.net/x",
        None,
    ] * 2
    classified_df = classify_urls(pages_df, make_url_df(spark, blocklist), RULES)
    actual = classified_df.select(
        "url", "host", "path", "rule", "verdict", "block", "Entry"
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(
        (row + ("clash", "clash") for row in expected), key=repr
    )


def test_equivalent_urls_share_canonical_form(spark):
    equivalent_urls = [
        "http://example.com/a/b?x=1&y=2",
        " HTTPS://someone@WWW.Example.com.:443//a/./b/?y=2&utm_source=feed&x=1#top",
        "http://example.com:80/a/b/index.html?&x=1&y=2&fbclid=3",
    ]
    distinct_urls = [
        f"http://example.com{suffix}" for suffix in ("/A/b?x=1&y=2", ":81/", "/#?x=1")
    ]
    actual = (
        make_url_df(spark, equivalent_urls + distinct_urls)
        .select(canonical_url(F.col("url")))
        .collect()
    )
    assert [row[0] for row in actual] == ["example.com/a/b?x=1&y=2"] * 3 + [
        "example.com/A/b?x=1&y=2",
        "example.com:81",
        "example.com",
    ]


def test_normalizes_percent_encoding_and_dot_segments(spark):
    canonical_paths = {
        "/%61/caf%c3%A9": "/a/café",
        "/a/x/y/../../b": "/a/b",
        "/a/x/%2E%2e/index.html": "/a",
        "/../../a/..": "",
        "/a+b%20c": "/a+b c",
        "/a%2fb%3Fc/%252F": "/a%2Fb%3Fc/%252F",
        "/100%": "/100%",
        "/caf%E9": "/caf%E9",
        "/a/..b": "/a/..b",
    }
    pages_df = make_url_df(
        spark, [f"http://example.com{path}" for path in canonical_paths]
    )
    actual = [row[0] for row in pages_df.select(canonical_url(F.col("url"))).collect()]
    assert actual == [f"example.com{path}" for path in canonical_paths.values()]


@pytest.mark.parametrize("max_blocks", [1, 1000])
def test_saturated_bloom_filter_does_not_change_results(spark, max_blocks):
    pages_df = spark.range(6000).withColumn(
        "url", F.concat(F.lit("http://example.com/"), "id")
    )
    flagged_df = flag_blocklisted(pages_df, pages_df.where("id % 3 = 0"), max_blocks)
    assert sorted(flagged_df.select("id", "listed").collect()) == [
        (i, i % 3 == 0) for i in range(6000)
    ]
    assert "ShuffledHashJoin" in get_physical_plan(flagged_df)


def test_empty_tables(spark):
    page_df = make_url_df(spark, ["http://example.com/"])
    empty_df = make_url_df(spark, [])
    assert classify_urls(empty_df, page_df).collect() == []
    assert classify_urls(page_df, empty_df).first().verdict == "allow"
