"""Tests that the URL trie selects the same rule as a linear scan."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cineledger.llm import url_filter
from tests.llm.corpora import with_conflicting_columns
from tests.support import rows

HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATHS = st.just("") | st.text("/xy", max_size=4).map("/".__add__)
RULES = st.lists(st.tuples(HOSTS, PATHS), max_size=8)


@given(RULES, RULES, HOSTS, PATHS)
def test_selects_longest_matching_rule(allow, block, host, path):
    matches = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for rules, verdict in ((allow, "allow"), (block, "block"))
        for rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    trie = url_filter.build_trie(map("".join, allow), map("".join, block))
    assert url_filter.find_longest_match(trie, host, path) == (
        max(matches)[2:] if matches else None
    )


def test_parses_urls_and_applies_rules(spark):
    long_path = "/en/" + "a/" * 100_000
    cases = [
        (
            "HTTPS://WWW.Example.COM/en/1?x=/y#z",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "http://example.com" + long_path,
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com?next=http://a.com/", "example.com", "", None, "block"),
        ("http://É.org/", "É.org", "/", None, "block"),
        ("example.com/en/", "", "", None, "block"),
        ("", "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    input_rows = [(None, case[0], "x") for case in cases]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(input_rows, "id int, url string, host string")
    )
    rule_config = {
        "allow": ["com/", "WWW.example.com/en/"],
        "block": ["example.com/en/"],
        "default": "block",
    }
    actual = rows(
        url_filter.apply_url_rules(pages_df, **rule_config),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == sorted(cases, key=lambda case: (case[0] is not None, case[0]))
    assert url_filter.apply_url_rules(pages_df.limit(0), **rule_config).collect() == []


@pytest.mark.parametrize(
    "rule",
    ["", "/path", "a.com/?q", "a" * 2**25],
    ids=["empty", "path", "query", "huge"],
)
def test_rejects_invalid_rules(rule):
    with pytest.raises(ValueError):
        url_filter.build_trie([rule], [])
