"""Test URL verdicts against hand-computed cases and the SQL definition."""

from __future__ import annotations

import pytest

from connrate.llm.jobs import URL_RULES, url_verdicts
from connrate.llm.url_filter import with_url_verdict
from connrate.plans.definitions import get_definition_sql
from connrate.sources.local import create_local_dataframe
from tests.llm.support import assert_extra_columns_preserved, with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_test_data_dir,
    collect_tuples,
)

RULES = [*URL_RULES, ("block", "Ads.Test", None), ("allow", "ads.test", "")]
RULES += [
    ("allow", "test", "/abc"),
    ("block", None, "/"),
    (None, "net", "/"),
    URL_RULES[0],
]

LONG_PATH = "/de/" + "x" * 100_000

# Each case is a URL followed by its expected host, path, matched rule and verdict.
CASES = [
    (
        "https://Example.ORG/es/1?a=/x#y",
        "example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://a.b.example.org/en/12",
        "a.b.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("x://É.com/de/://org/", "É.com", "/de/://org/", "com/de/", "block"),
    (f"http://com{LONG_PATH}", "com", LONG_PATH, "com/de/", "block"),
    ("http://ads.test", "ads.test", "", "ads.test", "block"),
    ("http://ads.test/abc", "ads.test", "/abc", "ads.test", "block"),
    ("http://example.net/", "example.net", "/", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def classify_urls(spark, urls, rules, **options):
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, [(url,) for url in urls], "url string")
    )
    rules = create_local_dataframe(
        spark, rules, "verdict string, host string, path string"
    )
    return with_url_verdict(pages_df, rules, **options)


@pytest.mark.parametrize("max_index_bytes", [1_000, 0])
def test_index_and_join_strategies_apply_longest_matching_rule(spark, max_index_bytes):
    cases = CASES + CASES[:1] * 300
    result_df = classify_urls(
        spark, [case[0] for case in cases], RULES, max_index_bytes=max_index_bytes
    )
    assert_same_rows(collect_tuples(result_df.select("url", "url_verdict.*")), cases)
    assert_extra_columns_preserved(result_df, "url_verdict")


def test_handles_empty_rules_or_pages(spark):
    unmatched_df = classify_urls(spark, ["http://a.org/"], [], default="block")
    assert unmatched_df.first().url_verdict.verdict == "block"
    assert classify_urls(spark, [], RULES).collect() == []


def test_job_matches_sql_definition(spark):
    data_dir = get_test_data_dir("sf0.1")
    assert_matches_sql(
        url_verdicts(spark, data_dir), data_dir, get_definition_sql(url_verdicts)
    )
