"""Filtering web addresses by listed rules and by the words in them.

Listed rules decide the addresses that they fit.  All others are judged by a
multinomial naive Bayes model over the words of host and path.  It contrasts the
addresses that rules block with all others, decided or not, so that words which
are common everywhere tell nothing.  Host names run words together, so a unigram
model splits them first: of all ways to cut a name into words, it takes the
likeliest by how often the pages use these words (Viterbi).

A rule says nothing about addresses that only share its own words, such as
``com``, so these words are left out.  So are words of few hosts, which tell
those hosts rather than their kind.  Without clear evidence an address is allowed.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.common import broadcast_up_to, saved

# No part of a host name is longer, so no word in it is.
_LONGEST_WORD = 63
# Words tell of a verdict if so many hosts have them.
_LEAST_HOSTS = 3
# An address is blocked if its words make that so many times likelier than not.
_CLEAR_ODDS = 9
# Words are hashed into so many slots, which bounds the size of the model.
_SLOTS = 1 << 16
_BROADCAST_ROWS = 200_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host and path of an address; both empty without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    part = lambda group: F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group)
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule is a host and the start of a path, such as ``example.com/news/``;
    it fits its host and all subdomains.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        of_host, slash, start = rule.partition("/")
        fits = ((host == of_host) | host.endswith("." + of_host)) & path.startswith(slash + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def rule_words(rules: dict[str, str]) -> list[str]:
    """The words of hosts and paths that the rules themselves test."""
    return sorted({word for rule in rules for word in re.split(r"[\W_]+", rule.lower()) if word})


def word_counts(texts: Column, pages: DataFrame) -> DataFrame:
    """word and seen: how often the pages use each word, outside of tags, in lower case."""
    words = F.split(F.lower(F.regexp_replace(texts, "<[^>]*+>", " ")), "[^\\p{L}\\p{N}]+")
    return pages.select(F.explode(words).alias("word")).where(F.length("word").between(1, _LONGEST_WORD)).groupBy(
        "word").agg(F.count(F.lit(1)).alias("seen"))


def likeliest_words(name: str, seen: dict[str, int], total: int) -> list[str]:
    """Splits a name into words; letters that fit no word cost more, the longer they are."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(max(
            (best[start][0] + (math.log(seen[word] / total) if (word := name[start:end]) in seen
                               else -math.log(total) - 2.5 * (end - start)), start)
            for start in range(max(0, end - _LONGEST_WORD), end)))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def split_hosts(hosts: DataFrame, counts: DataFrame, left_out: list[str]) -> DataFrame:
    """host and host_words for each distinct host that has parts besides those left out.

    All pieces of each part of a host are looked up in the word counts by a
    join, so neither the hosts nor the vocabulary must fit one machine.
    """
    total = max(counts.agg(F.sum("seen")).first()[0] or 0, 1)
    labels = saved(hosts.select("host", F.posexplode(F.split("host", "[^\\p{L}\\p{N}]+")).alias("at", "label")).where(
        (F.col("label") != "") & ~F.col("label").isin(left_out)))
    names = labels.select("label").distinct()
    starts = names.select("label", F.explode(F.sequence(F.lit(1), F.greatest(F.length("label"), F.lit(1)))).alias("start"))
    pieces = starts.select("label", F.explode(F.transform(
        F.sequence(F.lit(1), F.lit(_LONGEST_WORD)),
        lambda size: F.substring(F.col("label"), F.col("start"), size))).alias("word")).distinct()
    known = pieces.join(counts, "word").groupBy("label").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "seen"))).alias("seen"))

    @F.pandas_udf("array<string>")
    def split(label: pd.Series, seen: pd.Series) -> pd.Series:
        return pd.Series([likeliest_words(name, dict(words or {}), total) for name, words in zip(label, seen)])

    words = names.join(known, "label", "left").select("label", split("label", "seen").alias("words"))
    return labels.join(words, "label").groupBy("host").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("at", "words"))), lambda w: w["words"])).alias("host_words"))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_column: str = "page_id", url_column: str = "url",
               text_column: str = "html") -> DataFrame:
    """A verdict on every address.

    ``rules`` maps rules (see ``fitting_rule``) to ``allow`` or ``block``.
    Returns page_id, host, path, rule (null if none fits), host_words (without
    the rules' own words), block_score (above 0: more like blocked addresses)
    and verdict.  Null addresses have no host, path or words, and so are
    allowed.  Repeated rows are returned as often as they occur; an empty table
    gives no rows; other columns are ignored.
    """
    host, path = host_and_path(url_column)
    urls = saved(pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path")).withColumn(
        "rule", fitting_rule(F.col("host"), F.col("path"), rules)))
    left_out = rule_words(rules)
    counts = saved(word_counts(F.coalesce(F.col(text_column), F.lit("")), pages))
    hosts = saved(split_hosts(urls.select("host").distinct(), counts, left_out))
    slots = lambda of, words: F.transform(F.filter(words, lambda w: (w != "") & ~w.isin(left_out)), lambda w: F.pmod(
        F.xxhash64(F.lit(of), w), F.lit(_SLOTS)).cast("int"))
    worded = urls.join(broadcast_up_to(hosts, _BROADCAST_ROWS), "host", "left").withColumn(
        "host_words", F.coalesce("host_words", F.array().cast("array<string>"))).withColumn("slots", F.array_distinct(F.concat(
            slots("host", F.col("host_words")), slots("path", F.split(F.lower("path"), "[^\\p{L}\\p{N}]+")))))
    blocked = F.element_at(F.create_map(*[F.lit(x) for rule in rules.items() for x in rule]), F.col("rule")) == "block"
    # Each host counts once for each verdict and word, however many pages it has.
    words = worded.select("host", F.coalesce(blocked, F.lit(False)).alias("blocked"), F.explode("slots").alias("slot"))
    found = words.groupBy("slot", "host").agg(
        F.max(F.col("blocked").cast("int")).alias("blocked"), F.max((~F.col("blocked")).cast("int")).alias("other")
    ).groupBy("slot").agg(F.sum("blocked").alias("blocked"), F.sum("other").alias("other")).toPandas()
    seen = np.full((2, _SLOTS), 0.5)
    seen[1, found["slot"]] += found["blocked"]
    seen[0, found["slot"]] += found["other"]
    total = seen[:, found["slot"]].sum(axis=1)
    told = found["slot"][found["blocked"] + found["other"] >= _LEAST_HOSTS]
    weights = np.zeros(_SLOTS)
    weights[told] = np.log(seen[1, told] / total[1]) - np.log(seen[0, told] / total[0])

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series([weights[slots].sum() if len(slots) else 0.0 for slots in rows], dtype=float)

    judged = worded.withColumn("block_score", score("slots"))
    listed = F.when(F.col("rule").isNotNull(), F.when(blocked, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", "host_words", "block_score", F.coalesce(
        listed, F.when(F.col("block_score") > math.log(_CLEAR_ODDS), "block").otherwise("allow")).alias("verdict"))
