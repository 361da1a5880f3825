"""Allow or block URLs by the longest matching rule, falling back to a word-based classifier.

Hosts and paths are segmented into words and scored with multinomial naive Bayes. Without labelled
URLs, training is weakly supervised: URLs whose host contains a blocked word are the positive
examples, and the model learns which other words co-occur with the blocked ones.

Edge cases: a null URL, or one without "://", has an empty host and path and no words, so it is
classified by the prior. Ties between matching rules of equal length go to the longer host, then to
the block rule. Rows are deduplicated by id, host and path. Rows with a null id are kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtally.llm.columns import ascii_lower, null_to_empty
from threadtally.llm.urls.naive_bayes import fit_naive_bayes, log_odds
from threadtally.llm.urls.segmentation import (
    Unigrams,
    extract_letter_runs,
    segment_names,
)
from threadtally.operators.skew import salted_join
from threadtally.sources.scratch import ScratchSpace, materialize

ALLOW, BLOCK = "allow", "block"

# Words that mark a host as advertising, adult content, gambling, pill selling, piracy or spam.
BLOCKED_WORDS = (
    *("ads", "adserver", "popunder"),
    *("adult", "escort", "porn", "xxx"),
    *("bets", "betting", "casino", "jackpot", "poker", "slots"),
    *("cialis", "pills", "viagra"),
    *("keygen", "warez"),
    *("phishing", "spam"),
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def text(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    unigrams: Unigrams,
    rules: Sequence[Rule] = (),
    examples: DataFrame | None = None,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Classify ``(page_id, url)`` rows as allowed or blocked.

    Returns ``(page_id, host, path, rule, verdict, words, log_odds)``. Positive log odds favor
    blocking.

    ``examples`` are labelled ``(url, blocked)`` rows; if omitted, labels are derived from
    ``blocked_words``. Examples are deduplicated by words and label, so a host with millions of
    numbered pages has no more weight than a small one.
    """
    with ScratchSpace(pages.sparkSession) as scratch:
        urls = _with_words(pages, "page_id", unigrams, scratch)
        if examples is None:
            blocklist = F.lit(list(blocked_words)).cast("array<string>")
            labelled = urls.withColumn(
                "blocked", F.arrays_overlap("host_words", blocklist)
            )
        else:
            labelled = _with_words(
                examples.dropna(subset="blocked"), "blocked", unigrams, scratch
            )
        label = F.col("blocked").cast("boolean").alias("label")
        model = fit_naive_bayes(
            scratch.keep(labelled.select("words", label).distinct())
        )

        scored = urls.join(log_odds(urls, model, ["url_key"]), "url_key")
        model_verdict = F.when(F.col("log_odds") > 0, BLOCK).otherwise(ALLOW)
        return materialize(
            scored.withColumn("fit", _match_longest_rule(rules)).select(
                "page_id",
                "host",
                "path",
                F.col("fit")[0].alias("rule"),
                F.coalesce(F.col("fit")[1], model_verdict).alias("verdict"),
                "words",
                "log_odds",
            )
        )


def _with_words(
    df: DataFrame, key: str, unigrams: Unigrams, scratch: ScratchSpace
) -> DataFrame:
    """Parse and segment URLs into ``(url_key, key, host, path, host_words, words)``.

    ``words`` holds the host words followed by the path words. Exploded names and words are keyed
    by the short ``url_key``, which keeps the cost linear in URL length.
    """
    url = null_to_empty("url")
    host_runs = extract_letter_runs("host")
    parsed_urls = scratch.keep(
        df.select(
            key,
            ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
            F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        )
        .distinct()
        .withColumn("url_key", F.unhex(F.md5(F.to_json(F.struct(key, "host", "path")))))
        .withColumn("n_in_host", F.size(host_runs))
        .withColumn("names", F.concat(host_runs, extract_letter_runs("path")))
    )
    exploded = parsed_urls.select(
        "url_key", "n_in_host", F.posexplode("names").alias("place", "name")
    )
    distinct_names = scratch.keep(exploded.select("name").distinct())
    segmented = scratch.keep(segment_names(distinct_names, unigrams))

    def collect_ordered_words(condition: Column) -> Column:
        parts = F.collect_list(F.when(condition, F.struct("place", "words")))
        return F.flatten(F.sort_array(parts).words)

    words = (
        salted_join(exploded, segmented, "name", spread_by="url_key")
        .groupBy("url_key")
        .agg(
            collect_ordered_words(F.col("place") < F.col("n_in_host")).alias(
                "host_words"
            ),
            collect_ordered_words(F.lit(True)).alias("words"),
        )
    )
    word_columns = (
        F.coalesce(name, F.array()).alias(name) for name in ("host_words", "words")
    )
    urls_with_words = parsed_urls.join(words, "url_key", "left")
    return scratch.keep(
        urls_with_words.select("url_key", key, "host", "path", *word_columns)
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return ``[text, verdict]`` of the longest rule matching ``host`` and ``path``, or null."""

    def match_rule(rule: Rule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        is_match = host_matches & F.col("path").startswith(rule.path)
        return F.when(is_match, F.lit([rule.text, rule.verdict]))

    ranked = sorted(
        rules, key=lambda r: (-len(r.text), -len(r.host), r.verdict != BLOCK)
    )
    return F.coalesce(*map(match_rule, ranked), F.lit(None).cast("array<string>"))
