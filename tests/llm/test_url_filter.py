"""Tests for URL filtering. All URLs are synthetic."""

import re

import pytest
from pyspark.sql.functions import col, count_if, expr

from tallyworks.errors import ConfigError
from tallyworks.llm import jobs
from tallyworks.llm.bloom import BlockedBloomFilter
from tallyworks.llm.duckdb_sql import URL_RULES_SQL
from tallyworks.llm.url_filter import Rule, canonical_url, classify_urls
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, get_executed_plan, make_df, rows


def make_pages_df(spark, urls):
    return make_df(spark, "page_id long, url string", enumerate(urls))


def make_numbered_pages_df(spark, *range_args):
    return spark.range(*range_args).selectExpr(
        "id AS page_id", "'http://a.test/' || id AS url"
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(
        make_numbered_pages_df(spark, 20_000).select("url"), 16, 1 << 20
    )
    probed_df = bloom.probe(make_numbered_pages_df(spark, 120_000), "url", "passes")
    hit_counts = dict(
        probed_df.groupBy(expr("page_id < 20000")).agg(count_if("passes")).collect()
    )
    assert hit_counts[True] == 20_000 and 0 < hit_counts[False] < 300


@pytest.mark.parametrize("max_filter_bytes", [1 << 20, 32])
def test_exact_join_removes_false_positives_for_any_filter_size(
    spark, max_filter_bytes
):
    blocklist_df = make_numbered_pages_df(spark, 0, 3000, 3)
    classified_df = classify_urls(
        make_numbered_pages_df(spark, 3000),
        blocklist_df,
        max_filter_bytes=max_filter_bytes,
    )
    expected = [(n, "allow" if n % 3 else "block") for n in range(3000)]
    assert rows(classified_df, "page_id", "verdict") == expected
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(classified_df)
    )


def test_canonical_url_normalizes_equivalent_urls(spark):
    cases = {
        "HTTPS://user@WWW.A.Test.:443//Docs//?utm_source=x&b=2&a=1#top": "a.test/Docs?a=1&b=2",
        "http://a.test/Docs?a=1&&b=2&ref=feed": "a.test/Docs?a=1&b=2",
        "http://a.test:8080/": "a.test:8080",
        "http://wwwa.test?reference=1": "wwwa.test?reference=1",
        "a.test/docs": None,
        "file:///etc": None,
    }
    actual_df = make_pages_df(spark, cases).select("url", canonical_url(col("url")))
    assert dict(actual_df.collect()) == cases


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    cases = {
        "ftp://WWW.Example.com/en/?b": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/#x": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://net/fr/": ("net", "/fr/", "net/fr/", "block"),
        "http://a.com?next=http://b.net/es/": ("a.com", "", None, "allow"),
        "http://É.net:80/es/\n": ("É.net:80", "/es/\n", None, "allow"),
        "http://listed.com/": ("listed.com", "/", "com/", "allow"),
        "http://listed.org/#top": ("listed.org", "/", None, "block"),
    }
    blocklist_df = make_pages_df(spark, ["http://listed.com", "https://www.listed.org"])
    classified_df = classify_urls(
        make_pages_df(spark, cases), blocklist_df, jobs.URL_RULES
    )
    actual = rows(classified_df, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == list(cases.values())


def test_returns_one_verdict_per_edge_case_row(spark):
    long_url = "http://a.test/" + "x" * 500_000
    records = [
        (1, None),
        (2, ""),
        (3, "no url"),
        (4, long_url + "y"),
        *[(None, long_url)] * 2,
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id long, url string", records)
    )
    blocklist_df = with_conflicting_columns(
        make_pages_df(spark, [None, "", "no url", long_url, long_url])
    )
    assert rows(
        classify_urls(pages_df, blocklist_df), "page_id", "host", "verdict"
    ) == [
        *[(None, "a.test", "block")] * 2,
        *[(n, "", "allow") for n in (1, 2, 3)],
        (4, "a.test", "allow"),
    ]
    assert (
        rows(classify_urls(pages_df, blocklist_df.limit(0)), "verdict")
        == [("allow",)] * 6
    )
    assert classify_urls(pages_df.limit(0), blocklist_df).count() == 0
    with pytest.raises(ConfigError):
        classify_urls(pages_df, blocklist_df, [Rule("maybe", "com")])


def test_url_verdicts_job_matches_reference_sql(spark, corpus):
    classified_df = jobs.url_verdicts(spark, corpus, make_pages_df(spark, []))
    assert_matches_sql(
        classified_df.select("page_id", "host", "path", "rule"), corpus, URL_RULES_SQL
    )
