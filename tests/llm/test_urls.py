"""Test URL rules, word segmentation and naive Bayes. All URLs are synthetic."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import collect_sorted_rows, table
from threadtally.llm.queries import URL_RULES
from threadtally.llm.urls.filtering import BLOCKED_WORDS, filter_urls
from threadtally.llm.urls.naive_bayes import fit_naive_bayes, log_odds
from threadtally.llm.urls.segmentation import viterbi_segment, count_unigrams

PAGES_SCHEMA = "page_id long, url string, host string"
TEXT = "free bonus best garden roads cross news daily test now " * 200


@pytest.fixture(scope="module")
def unigrams(spark):
    return count_unigrams(
        table(spark, "text string", [(TEXT,), (None,)]), BLOCKED_WORDS
    )


@settings(deadline=None)
@given(
    st.text("ab", min_size=1, max_size=9),
    st.dictionaries(st.text("ab", min_size=1, max_size=3), st.integers(1, 50)),
)
def test_viterbi_finds_most_probable_segmentation(text, counts):
    def word_prob(word):
        return counts.get(word, 0.1 ** len(word)) / 1000

    def max_prob(suffix):
        split_points = range(1, len(suffix) + 1)
        return max(
            (word_prob(suffix[:i]) * max_prob(suffix[i:]) for i in split_points),
            default=1,
        )

    segments = viterbi_segment(text, counts, 1000)
    assert "".join(segments) == text
    assert math.prod(map(word_prob, segments)) / max_prob(text) == pytest.approx(1)


def test_naive_bayes_matches_hand_computed_odds(spark):
    examples = [(["a", "a", "b"], True), (["b"], False), (["c"], False)]
    model = fit_naive_bayes(
        table(spark, "words array<string>, label boolean", examples), 1
    )
    df = table(
        spark, "id long, words array<string>", [(1, ["a", "a", "c", "new"]), (2, [])]
    )
    odds = [
        math.exp(value) for _, value in collect_sorted_rows(log_odds(df, model, ["id"]))
    ]
    assert odds == pytest.approx(
        [1 / 2 * ((3 / 6) / (1 / 5)) ** 2 * (1 / 6) / (2 / 5), 1 / 2]
    )


def test_longest_matching_rule_takes_precedence(spark, unigrams):
    cases = {
        "http://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "x://org/fr/://y": ("org", "/fr/://y", "org/fr/", "allow"),
        "http://a.net?b/": ("a.net", "", None, "allow"),
        "http://Äa.net:80/": ("Äa.net:80", "/", None, "allow"),
        "http://planet/" + "z" * 50_000: ("planet", "/" + "z" * 50_000, None, "allow"),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = table(spark, PAGES_SCHEMA, [*enumerate(cases), (9, None), (None, "")])
    assert collect_sorted_rows(
        filter_urls(pages_df, unigrams, URL_RULES).drop("words", "log_odds")
    ) == [
        *((page_id, *result) for page_id, result in enumerate(cases.values())),
        (None, "", "", None, "allow"),
    ]


def test_learns_words_that_co_occur_with_blocked_words(spark, unigrams, as_if_large):
    spam_hosts = [
        f"{a}{b}bonus"
        for a in ("free", "best", "")
        for b in ("casino", "poker", "slots")
    ]
    benign_hosts = (
        "crossroads dailynews bestgarden gardennews freegarden newsnow roads".split()
    )
    hosts = ["freebonusbonus", *spam_hosts, *benign_hosts]
    pages_df = table(
        spark, PAGES_SCHEMA, enumerate(f"http://{host}.test/1" for host in hosts * 3)
    )
    by_host = {
        row.host.removesuffix(".test"): row
        for row in filter_urls(pages_df, unigrams).collect()
    }

    assert by_host["freecasinobonus"].words == ["free", "casino", "bonus", "test"]
    assert by_host["crossroads"].words == ["cross", "roads", "test"]
    assert {host for host in hosts if by_host[host].verdict == "allow"} == set(
        benign_hosts
    )


def test_labelled_examples_override_blocked_words(spark, unigrams):
    examples = [
        ("http://bestgarden.test", True),
        ("http://casinonews.test", False),
        ("", None),
    ]
    pages_df = table(
        spark, PAGES_SCHEMA, [(1, "http://x.test/gardennow"), (2, "http://casino.test")]
    )
    labelled_df = table(spark, "url string, blocked boolean", examples)
    result_df = filter_urls(pages_df, unigrams, examples=labelled_df)
    assert collect_sorted_rows(result_df.select("page_id", "verdict")) == [
        (1, "block"),
        (2, "allow"),
    ]


def test_scores_every_word_of_very_long_url(spark, unigrams, as_if_large):
    examples = [("http://bonus.test", True), ("http://news.test", False)]
    paths = {
        1: "/news" * 20_000 + "/bonus" * 20_001,
        2: "/bonus" * 20_000 + "/news" * 20_001,
    }
    pages_df = table(
        spark, PAGES_SCHEMA, [(i, f"http://x.test{path}") for i, path in paths.items()]
    )
    labelled_df = table(spark, "url string, blocked boolean", examples)
    result_df = filter_urls(pages_df, unigrams, examples=labelled_df)
    assert collect_sorted_rows(
        result_df.selectExpr("page_id", "size(words)", "verdict")
    ) == [
        (1, 40_003, "block"),
        (2, 40_003, "allow"),
    ]
