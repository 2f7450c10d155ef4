"""Tests for URL filtering. All URLs are synthetic."""

from itertools import permutations

import pytest

from ridetally.llm.url_filter import filter_urls, fit_url_model
from tests.llm.support import table, with_conflicting_columns
from tests.support import values

URLS = "page_id long, url string"
LABELLED = "url string, blocked boolean"
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "a.b.org/": "allow",
    "b.org/xy": "block",
}


def test_applies_rules_to_edge_case_urls_without_a_model(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        ("http://WWW.Éx.NET/A?b=/c#d", "www.Éx.net", "/A", "net/", "block"),
        (
            "x://m.example.net/en/1://2",
            "m.example.net",
            "/en/1://2",
            "example.net/en/",
            "allow",
        ),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://magnet/a\nb#c", "magnet", "/a\nb", None, "allow"),
        ("http://a.b.org/xyz", "a.b.org", "/xyz", "a.b.org/", "allow"),
    ]
    pages = table(spark, [(n, case[0]) for n, case in enumerate(cases)], URLS)
    model = fit_url_model(table(spark, [(None, True), ("http://a", None)], LABELLED))
    result_df = filter_urls(
        with_conflicting_columns(pages, "host", "rule", "verdict"), RULES, model
    )
    actual = values(result_df, "page_id", "url", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == cases


def test_model_classifies_unseen_hosts_and_paths(spark):
    keywords_by_label = {
        True: "casino poker pills jackpot bonus",
        False: "garden museum recipes travel library",
    }
    rows = [
        (template.format(*pair), blocked)
        for blocked, words in keywords_by_label.items()
        for pair in permutations(words.split(), 2)
        for template in ("https://{}-{}.example.com/", "https://example.com/{}/{}")
    ]
    held_out = rows[::3]
    model = fit_url_model(
        table(spark, sorted(set(rows) - set(held_out)), LABELLED, partitions=1)
    )
    long_url = f"https://example.com/{'0' * 200_000}/casino/poker"
    allowlisted_case = ("https://casino-poker.example.net/en/", False)
    cases = [
        *held_out,
        *held_out,
        (long_url, True),
        (None, False),
        ("", False),
        allowlisted_case,
    ]
    pages = with_conflicting_columns(
        table(spark, cases, LABELLED), "features", "probability", "prediction"
    )

    actual = values(filter_urls(pages, RULES, model), "blocked", "verdict")
    assert len(actual) == len(cases) and set(actual) == {
        (False, "allow"),
        (True, "block"),
    }
    assert filter_urls(table(spark, [], URLS), {}, model).collect() == []


def test_rejects_invalid_rule_action(spark):
    with pytest.raises(ValueError, match="maybe"):
        filter_urls(table(spark, [], URLS), {"net/": "maybe"}, None)
