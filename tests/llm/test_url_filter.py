from __future__ import annotations

import re

import pytest

from tests.llm.support import collect_by_id, add_decoy_columns
from tests.support import read_table, collect_sorted_tuples
from tillroll.llm import queries
from tillroll.llm.url_filter import extract_url_aliases, filter_urls, match_url_rules
from tillroll.llm.urls import normalize_url, extract_host, extract_path

PAGES_SCHEMA = "page_id bigint, url string, html string"
RULES_SCHEMA = "host string, path string, verdict string"


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(list(queries.URL_RULES), RULES_SCHEMA)


def test_parses_and_normalizes_urls(spark):
    expected = {
        "HTTP://ÄB.Example.NET/En/x?q=1#f": (
            "Äb.example.net",
            "/En/x",
            "Äb.example.net/En/x?q=1",
        ),
        "https://a.org:443?utm_source=x&b=2&gclid=1": ("a.org:443", "", "a.org/?b=2"),
        "https://a.org/?utm_source=x": ("a.org", "/", "a.org/"),
        "a#b://c/d\ne://f": ("c", "/d\ne://f", "c/d\ne://f"),
        "example.net/en/": ("", "", None),
        None: ("", "", None),
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    parsed_df = urls_df.select(
        "url", extract_host("url"), extract_path("url"), normalize_url("url")
    )
    assert {url: tuple(rest) for url, *rest in parsed_df.collect()} == expected


def test_selects_longest_matching_rule_and_prefers_allow_on_ties(spark, rules):
    extra_rules = [
        ("A.b.io", None, "block"),
        ("b.io", "/x", "allow"),
        ("b.io", "/x", "allow"),
        (None, "/", "block"),
        ("io", "/", "maybe"),
    ]
    expected = {
        "http://www.example.net/en/1": "example.net/en/",
        "http://example.net/en": "net/",
        "http://badexample.net/en/1": "net/",
        "http://" + "a." * 50_000 + "net/": "net/",
        "http://a.b.io/x": "b.io/x",
        "http://a.b.io/y": "a.b.io",
    }
    unmatched_urls = ["http://example.net", "http://net.org/", "http://c.io/", "", None]
    urls_df = spark.createDataFrame(
        [(url,) for url in [*expected, *unmatched_urls] * 2], "url string"
    )
    matches_df = match_url_rules(
        urls_df, rules.union(spark.createDataFrame(extra_rules, RULES_SCHEMA))
    )
    assert collect_sorted_tuples(matches_df, "url", "rule") == sorted(expected.items())


def test_extracts_canonical_links_and_meta_refresh_targets(spark):
    path_by_html = {
        "<LINK href='../b?x=1&amp;y=2&copy=3' REL='nofollow Canonical'>": "/b?x=1&y=2&copy=3",
        "<meta http-equiv=Refresh content=\"0; URL='/moved'\">": "/moved",
        '<base href="/other/"><link rel=canonical href=c>': "/other/c",
        '<!-- <link rel="canonical" href="/no"> -->': None,
        "<script>'<link rel=canonical href=/no>'</script>": None,
        '<meta http-equiv="refresh" content="30"><link rel="canonical" href="http://[">': None,
        None: None,
    }
    rows = [(n, "http://a.org/dir/page", html) for n, html in enumerate(path_by_html)]
    pages_df = spark.createDataFrame(
        [*rows, (9, None, "<link rel=canonical href=/x>")], PAGES_SCHEMA
    )
    actual = collect_sorted_tuples(
        extract_url_aliases(add_decoy_columns(pages_df, "target")), "target"
    )
    assert actual == sorted(
        (f"http://a.org{path}",) for path in path_by_html.values() if path
    )


def test_verdicts_propagate_to_aliases_and_allow_takes_precedence(spark, rules):
    blocked_url = "http://spam.net/"
    allowed_url = "http://example.net/en/1"
    redirect_chain = [f"http://hop.io/{n}" for n in range(40)]
    redirects = [
        *zip(redirect_chain, [*redirect_chain[1:], blocked_url + "unseen"]),
        (blocked_url + "source", "http://target.io/"),
        (allowed_url, blocked_url + "mirror"),
        ("http://both.io/", blocked_url + "mirror"),
        ("http://loop.io/a", "http://loop.io/b"),
        ("http://loop.io/b", "http://loop.io/a"),
        (None, blocked_url),
        ("no scheme", blocked_url),
    ]
    expected = {
        redirect_chain[0]: (None, "block", "net/"),
        "https://HOP.io/7?utm_source=feed#top": (None, "block", "net/"),
        "http://target.io": (None, "block", "net/"),
        allowed_url: ("example.net/en/", "allow", None),
        blocked_url + "mirror": ("net/", "block", None),
        "http://both.io/": (None, "allow", "example.net/en/"),
        "http://loop.io/a": (None, "allow", None),
        "no scheme": (None, "allow", None),
        None: (None, "allow", None),
    }
    pages_df = spark.createDataFrame(
        [(n, url, None) for n, url in enumerate(expected)] * 2, PAGES_SCHEMA
    )
    verdicts_df = filter_urls(
        add_decoy_columns(pages_df, "host", "rule", "verdict", "node"),
        rules,
        spark.createDataFrame(redirects, "source string, target string"),
    )
    actual = collect_sorted_tuples(
        verdicts_df, "page_id", "rule", "verdict", "alias_rule"
    )
    assert actual == [
        (n, *verdict) for n, verdict in enumerate(expected.values()) for _ in "12"
    ]


def test_handles_empty_tables(spark, rules):
    pages_df = spark.createDataFrame([], PAGES_SCHEMA)
    assert (
        filter_urls(pages_df, rules.limit(0), extract_url_aliases(pages_df)).collect()
        == []
    )


def test_query_matches_reference_implementation(spark, sample_dir):
    verdicts = collect_by_id(queries.url_verdicts(spark, sample_dir))
    pages = read_table(sample_dir, "pages")
    assert len(verdicts) == len(pages)
    for page in pages:
        host, path = re.search(r"://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            (rule["host"] + rule["path"], rule["verdict"])
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule['host']}") and path.startswith(rule["path"])
        ]
        longest_match = max(
            matching_rules, key=lambda match: len(match[0]), default=(None, "allow")
        )
        assert verdicts[page["page_id"]][1:5] == (host, path, *longest_match)
