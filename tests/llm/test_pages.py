"""Page text and address verdicts on odd pages, all made up for the test."""

import time

import pytest
from pyspark.sql import functions as F

from logloom.llm.html_text import extract_main_text, main_text
from logloom.llm.url_filter import judge_urls, likeliest_words

ARTICLE = "<article><h1>Title</h1><p>A long text, with marks. And more of it.</p><p>Another one, also long.</p></article>"
LINES = "Title\nA long text, with marks. And more of it.\nAnother one, also long."


@pytest.mark.parametrize("html", [
    f"<body><form action=x>{ARTICLE}</form></body>",
    f"<nav><a href=/>Home</a>{ARTICLE}",
    f"<aside><div>{ARTICLE}</div></aside><footer>Imprint</footer>",
    f"{ARTICLE}<form>Sign up, please! <input></form><nav>Home About</nav>",
    f"<header><a href=/>Home</a></header>{ARTICLE}",
])
def test_article_in_elements_that_seldom_hold_one(html):
    assert main_text(html) == LINES


@pytest.mark.parametrize("tag", ["div", "div class=ad", "nav", "span class=menu", "li"])
def test_deep_nesting_takes_no_longer_per_element(tag):
    start, depth = time.monotonic(), 20_000
    text = main_text(f"<{tag}>word, " * depth + "the end." + f"</{tag.split()[0]}>" * depth)
    assert text.startswith("word,") and time.monotonic() - start < 20


def test_null_repeated_and_no_pages(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, ARTICLE), (3, ARTICLE)], "page_id int, html string")
    found = [r[0] for r in pages.select(extract_main_text("html")).collect()]
    assert found == ["", "", LINES, LINES]
    assert pages.where("page_id > 9").select(extract_main_text("html")).collect() == []


RULES = {"net/": "block", "good.net/": "allow", "org/fr/": "allow", "site.com/de/": "block"}


def judged(spark, urls):
    html = "<p>casino poker garden flower " + "donaudampfschifffahrtsgesellschaft " * 3
    pages = spark.createDataFrame([(i, u, html, "x") for i, u in enumerate(urls)], "page_id int, url string, html string, words string")
    return {r.url_: r for r in judge_urls(pages.withColumn("url_", F.col("url")), RULES).join(
        pages.select("page_id", F.col("url").alias("url_")), "page_id").collect()}


def test_verdicts_follow_words_that_rules_do_not_name(spark):
    urls = [f"http://www.casinopoker{i}.net/en/{i}" for i in range(12)] + [f"http://www.gardenflower{i}.good.net/en/{i}" for i in range(12)]
    urls += [f"http://www.gardenflower{i}.site.com/de/{i}" for i in range(2)]
    urls += ["http://casinopoker.com/x", "http://gardenflower.com/x", "https://plain.com/de/", "http://plain.org/en", "http://new.site.com/en/"]
    urls += ["http://com/", "not an address", "http://donaudampfschifffahrtsgesellschaft.com/", "http://x.fr/" + "long" * 20_000]
    found = judged(spark, urls)
    verdict = {u: r.verdict for u, r in found.items()}
    assert verdict["http://casinopoker.com/x"] == "block"
    assert all(verdict[u] == "allow" for u in urls[-8:])
    assert found["http://www.casinopoker1.net/en/1"].rule == "net/"
    assert found["http://www.gardenflower1.good.net/en/1"].rule == "good.net/"
    assert found["http://donaudampfschifffahrtsgesellschaft.com/"].host_words == ["donaudampfschifffahrtsgesellschaft"]


def test_verdicts_without_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id int, url string, html string"), RULES).collect() == []


def test_likeliest_words_equal_a_search_of_all_splits():
    import math
    from itertools import combinations

    seen, total = {"the": 50, "then": 5, "he": 20, "ends": 4, "end": 9, "s": 1, "nends": 1}, 90
    cost = lambda w: math.log(seen[w] / total) if w in seen else -math.log(total) - 2.5 * len(w)
    for name in ("thenends", "theend", "xthe", "hehe", "s"):
        splits = [[name[a:b] for a, b in zip((0, *cut), (*cut, len(name)))]
                  for n in range(len(name)) for cut in combinations(range(1, len(name)), n)]
        assert sum(map(cost, likeliest_words(name, seen, total))) == pytest.approx(max(sum(map(cost, s)) for s in splits))
