"""Tests for URL classification against manually derived verdicts. All URLs are synthetic."""

import pyarrow as pa
import pytest

from outlay.llm.queries import URL_RULES
from outlay.llm.url_filter import Rule, TermFinder, Vocabulary, classify_urls
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import make_df_with_clashing_columns

EXPECTED_VERDICTS = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.net/casino": ("", "", None, "block"),
    "HTTP://WWW.Example.NET/en/Casino?x=/y#z": (
        "www.example.net",
        "/en/Casino",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.net?to=http://a.org/fr/": ("example.net", "", None, "allow"),
    "http://a.net:80/": ("a.net:80", "/", None, "allow"),
    "http://Ä.internet/\nx": ("Ä.internet", "/\nx", None, "allow"),
    "://org/fr/xxx": ("org", "/fr/xxx", "org/fr/", "allow"),
    "http://a.com/%50orn": ("a.com", "/%50orn", None, "block"),
    "http://cheap-pills.com/": ("cheap-pills.com", "/", None, "block"),
    "http://pills.com/pills/pills": ("pills.com", "/pills/pills", None, "allow"),
    "http://free.com/online": ("free.com", "/online", None, "allow"),
    "http://essex.com/specialist": ("essex.com", "/specialist", None, "allow"),
    "http://a.com/?" + "q" * 100_000 + "=xxx": ("a.com", "/", None, "block"),
}


def make_pages_df(spark, rows):
    return make_df_with_clashing_columns(
        spark, rows, page_id=pa.int64(), url=pa.string()
    )


def test_classifies_edge_case_urls(spark):
    rows = [*enumerate(EXPECTED_VERDICTS), (None, ""), (0, None)]
    classified_df = classify_urls(make_pages_df(spark, rows), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert_same_rows(
        classified_df, [(page_id, *EXPECTED_VERDICTS[url]) for page_id, url in rows]
    )


@pytest.mark.parametrize(
    ("url", "terms"),
    [
        ("bet365.com/bets", {"bet", "bets"}),
        ("alphabet/better/ébet", set()),
        ("BET", {"bet"}),
    ],
)
def test_terms_match_only_at_word_boundaries(url, terms):
    assert TermFinder(["bet", "bets"]).terms_in(url) == terms


def test_rule_order_breaks_length_ties_and_empty_vocabulary_is_allowed(spark):
    rules = [Rule("block", "a.b", "/"), Rule("allow", "b", "/cd")]
    classified_df = classify_urls(
        make_pages_df(spark, [(1, "http://a.b/cd"), (2, "http://xxx/")]),
        rules,
        Vocabulary((), {}),
    )
    assert_same_rows(
        classified_df.select("rule", "verdict"), [("a.b/", "block"), (None, "allow")]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(classify_urls(make_pages_df(spark, []))) == []
