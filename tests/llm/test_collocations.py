"""Set phrases against plain counting, on texts made up for the test."""

import re
from collections import Counter, defaultdict

import pytest

from logloom.llm.collocations import set_phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, order, least, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, order + 1):
                for i in range(len(found) - size + 1):
                    counts[lang][tuple(found[i:i + size])] += 1
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:i + size] for p, a in candidates.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                   if 100 * a >= 50 * f[p[i:i + size]]}
        ranked = []
        for p, a in candidates.items():
            if p not in covered:
                score, cut = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        result += [(lang, i, p.decode(), -a, left, right, words[lang], -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(result)


def rows():
    text = "New York is big. New  York\tis old, NEW YORK! the the the the end; Ünd ÜND of the end of the line\n of the end"
    return ([("en", text)] * 7 + [(None, "rose is a rose is a rose"), ("und", "rose is a rose")] * 6
            + [("en", None), ("en", ""), ("de", " .,; "), ("fr", "a b " * 5000), ("x y", "one two. one two")] * 2)


@pytest.mark.parametrize("order,top", [(2, 2000), (3, 2000), (4, 3)])
def test_phrases_equal_plain_counts(spark, order, top):
    docs = spark.createDataFrame([(l, t, "clash", 1) for l, t in rows()], "lang string, text string, words string, n int")
    found = set_phrases(docs, order=order, min_count=4, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain(rows(), order, 4, top)


def test_no_rows(spark):
    assert set_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_scores_of_counts_whose_products_pass_64_bits(spark):
    from logloom.llm.collocations import phrase_scores

    a, l, r = 3 * 10**12 + 1, 4 * 10**12 + 3, 5 * 10**12 + 7
    counts = spark.createDataFrame(
        [("en", "a", None, 1, l), ("en", "b", None, 1, r), ("en", "a", "b", 2, a)], "lang string, w1 string, w2 string, words int, n bigint")
    assert phrase_scores(counts, 2).first().score == 10**6 * a * a // (l * r)
