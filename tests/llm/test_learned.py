"""Learned operators: accuracy on held-out rows, and odd rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from logloom.llm import html_text, pii, quality, toxicity, url_filter


def _documents(spark, n=400):
    """Invented texts: orderly ones, and ones that repeat a word; some with insults made up for the test."""
    rng = random.Random(1)
    words = [a + b for a in ("lo", "mi", "ra", "te") for b in ("n", "sta", "ver", "dol", "kin")]
    rows = []
    for i in range(n):
        good, toxic = i % 3 > 0, i % 4 == 0
        text = rng.choices(words, k=60) if good else [rng.choice(words)] * 60
        rows.append((i, " ".join([*text, *(["idiot", "pathetic"] if toxic else [])]) + ".", int(good), int(toxic)))
    rows += [(n, None, None, None), (n + 1, "", None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, quality int, toxic int")


def test_quality_on_held_out_texts(spark):
    docs = _documents(spark)
    model = quality.train_quality_model(docs.drop("quality", "toxic"), docs.where("doc_id % 2 = 0"))
    scored = docs.select("doc_id", "quality", quality.quality_score(model).alias("score")).collect()
    right = [(r.score >= 0.5) == bool(r.quality) for r in scored if r.quality is not None and r.doc_id % 2]
    assert sum(right) > 0.95 * len(right) and all(0 <= r.score <= 1 for r in scored)


def test_quality_without_labels(spark):
    docs = _documents(spark, 10)
    model = quality.train_quality_model(docs.drop("quality"), docs.limit(0))
    assert {r.s for r in docs.select(quality.quality_score(model).alias("s")).collect()} == {0.5}


def test_toxicity_on_held_out_texts(spark):
    docs = _documents(spark)
    found = {r.doc_id: r for r in toxicity.toxicity(docs.drop("quality"), docs.where("doc_id % 5 > 0")).collect()}
    marks = {r.doc_id: r.toxic for r in docs.where("doc_id % 5 = 0 and toxic is not null").collect()}
    assert sum(found[i].is_toxic == bool(toxic) for i, toxic in marks.items()) > 0.95 * len(marks)
    assert len(found) == docs.count()


# Personal data made up for the tests.
PERSONAL = ["write to a@b@c.com_x@y.zz or a.b@c.d.e..f", "é1.2.3.4.5.6.7.8 and 999.1.1.1", "4111 1111-1111 1111, 4111111111111112",
            "+1 (305) 555-2862 and +49 30 123456 7", "x@y.com " * 700, "9" * 3000, None, ""]
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}",
            "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def _valid(kind, match):
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_strict_spans_equal_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id bigint, text string")
    model = pii.train_span_model(docs)
    for r in pii.find_personal_data(docs, model).collect():
        expected = [(m.start(), n, m.end()) for n, (kind, pattern) in enumerate(PATTERNS.items())
                    for m in re.finditer(pattern, PERSONAL[r.doc_id] or "") if _valid(kind, m[0])]
        assert [(s.start, list(PATTERNS).index(s.kind), s.end) for s in r.strict] == sorted(expected)
        assert set(r.strict) <= set(r.spans)
    clean = {r.doc_id: r.text for r in pii.redact(docs, model).collect()}
    assert clean[3] == "<phone> and <phone>" and clean[4] == "<email> " * 700 and clean[6] is None


def test_secrets_and_loose_spellings(spark):
    """Tokens and addresses made up for the test, among texts that only look alike."""
    rng = random.Random(5)
    key = lambda letters, n: "".join(rng.choices(letters, k=n))
    secrets = [key("0123456789abcdef", 40) for _ in range(60)]
    texts = [f'some words token = "{s}" and more' for s in secrets]
    texts += [f"see https://example.com/{i}/a-long-title-with-many-words-of-{i}" for i in range(60)]
    texts += [f"api_key: ghp_{key('0123456789ABCDEFGH', 30)}", "antidisestablishmentarianism2", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    model = pii.train_span_model(docs)
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in pii.find_personal_data(docs, model).collect()}
    clean = {r.doc_id: r.text for r in pii.redact(docs, model).collect()}
    for i, secret in enumerate(secrets):
        assert ("secret", 20, 60) in spans[i] and clean[i] == 'some words token = "<secret>" and more'
    assert spans[120] == [("secret", 9, 43)] and clean[120] == "api_key: <secret>"
    assert all(spans[i] == [] and clean[i] == texts[i] for i in [*range(60, 120), *range(121, 124)])


def test_added_spans_keep_off_strict_ones(spark):
    """Addresses made up for the test; every candidate is accepted."""
    text = "a@b.cc 305-555-2862 d (at) e@f.org 305-555-2863@g.org " * 300
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    everything = pii.SpanModel([0.0] * (2 * 3 + len(pii.ALL_KINDS)), 9.0)
    (found,) = pii.find_personal_data(docs, everything).collect()
    added = [s for s in found.spans if s not in found.strict]
    overlaps = lambda s: any(t.start < s.end and s.start < t.end for t in found.strict)
    assert len(found.strict) == 900 and len(added) == 300 and not any(map(overlaps, added))


@pytest.mark.parametrize("html, text", [
    ("<nav><a>Home</a></nav><article><h1>T</h1><p>One &amp; two,\n three.<p>Four.</article><footer>f</footer>", "T\nOne & two, three.\nFour."),
    ("<body><header>Site</header><div class='cookie-notice'>We use cookies, yes.</div><div id=main><p>Long text, here it is."
     "<p>b</div><div class=comments><p>Great, thanks!</div>", "Long text, here it is.\nb"),
    ("<script>var a = '<p>no</p>'</script>", ""), ("", ""), ("just text", "just text"), ("<p>cut &am", "cut &am")])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


LONG = "A long paragraph, with commas, tells the story; it goes on and on. " * 5


@pytest.mark.parametrize("html, lines", [
    (f"<article><h1>Title</h1><div><p>{LONG}<p>{LONG}</div></article>", ["Title", LONG, LONG]),
    (f"<article><section><p>{LONG}<p>{LONG}</section><section><h2>More</h2><p>Short.</section></article>",
     [LONG, LONG, "More", "Short."]),
    (f"<div id=page><h1>Title</h1><p>Introduction</p><ul><li>{LONG}<li>{LONG}</ul></div>",
     ["Title", "Introduction", LONG, LONG]),
    (f"<main><p>He said</p><blockquote><p>{LONG}<p>{LONG}</blockquote></main>", ["He said", LONG, LONG]),
    (f"<h1>Title</h1><article><p>{LONG}<ul><li><a href=x>Source</a></ul></article><div>Site</div>", ["Title", LONG, "Source"]),
    (f"<div><a href=a>Home</a> | <a href=b>News</a></div><h2><a href=c>Title</a></h2><div><p>{LONG}</div>", ["Title", LONG])])
def test_main_text_keeps_the_whole_article(html, lines):
    assert html_text.main_text(html).split("\n") == [line.strip() for line in lines]


@pytest.mark.parametrize("html, lines", [
    (f"<div class='content has-sidebar'><article><p>{LONG}</article></div><div class=sidebar>Other news</div>", [LONG]),
    (f"<div class=no-comments><p>{LONG}</div>", [LONG]),
    (f"<div id=content-sidebar-wrap><div class=menu>Home</div><main><p>{LONG}</main><div class=widget>{LONG * 3}</div></div>", [LONG]),
    (f"<div class=sidebar-layout><div><p>{LONG}</div><div class=comments-area><p>{LONG * 3}</div></div><p class=ad>Buy</p>", [LONG]),
    (f"<div class=notice><article><p>{LONG}</article></div><div class=related><a href=x>{LONG}</a></div>", [LONG]),
    (f"<article><p>{LONG}</article><div class=comments><article><p>{LONG * 3}</article></div>", [LONG])])
def test_main_text_inside_elements_named_like_furniture(html, lines):
    assert html_text.main_text(html).split("\n") == [line.strip() for line in lines]


def test_url_verdicts(spark):
    urls = ["http://a.bad.net/x", "https://EXAMPLE.net/en/1?q", "http://casinowin.example.org/casino", "nothing", None] + [
        f"http://casino{i}.net/casino" for i in range(20)] + [f"http://good.org/fr/news{i}" for i in range(20)]
    pages = spark.createDataFrame([(i, u, "<p>casino win casino win news") for i, u in enumerate(urls)],
                                  "page_id bigint, url string, html string")
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    found = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert (found[0].rule, found[0].verdict) == ("net/", "block")
    assert (found[1].host, found[1].path, found[1].rule, found[1].verdict) == ("example.net", "/en/1", "example.net/en/", "allow")
    assert found[2].host_words[:2] == ["casino", "win"] and found[2].verdict == "block"
    assert (found[4].host, found[4].path, found[4].rule) == ("", "", None) and len(found) == len(urls)
    assert url_filter.judge_urls(pages.where(F.lit(False)), rules).count() == 0


def test_toxicity_weighs_only_telling_words():
    # Made-up rows: slot 1 is in every text, slot 2 only in marked ones, slot 3 only in others.
    slots = [np.array([1, 2 if i % 4 == 0 else 3]) for i in range(200)]
    marks = np.array([float(i % 4 == 0) for i in range(200)])
    weights = toxicity.fit_linear(toxicity.SparseRows(slots), marks, np.ones(200))
    assert weights[1] == 0 and weights[2] > 0 > weights[3]


def test_toxicity_without_contrast_or_rows():
    for slots in ([], [np.array([1, 2]), np.array([], dtype=int), np.array([2])]):
        chain = toxicity.ToxicityChain()
        chain.fit(slots, np.zeros(len(slots)))
        assert chain.threshold == 0.5
        assert np.isfinite(chain.chances([np.array([1]), np.array([], dtype=int)])).all()


def test_kinds_of_abuse_on_held_out_texts(spark):
    """Two kinds of abuse, each with made-up words of its own, are told apart though labels only say toxic."""
    random = np.random.default_rng(4)
    kinds = [["grumblefoot", "snarkwit", "dunderpate"], ["vexation", "blightful", "scornheap"]]
    rows = []
    for i in range(600):
        words = random.choice([f"w{c}" for c in "abcdefghijklmnopqrstuvwxyz"], 12).tolist()
        kind = i % 4
        words += random.choice(kinds[kind], 2).tolist() if kind < 2 else []
        rows.append((i, " ".join(words), int(kind < 2), kind, 0.5))
    docs = spark.createDataFrame(rows + [(None, None, None, 3, 0.5), (5, rows[5][1], 1, 1, 0.5), (999, "w " * 500_000, None, 3, 0.5)],
                                 "doc_id int, text string, mark int, kind int, abuse_1 double")
    labels = docs.where("doc_id % 5 > 0").select("doc_id", F.col("mark").alias("toxic"))
    found = toxicity.toxicity(docs, labels).collect()
    assert len(found) == 603 and sum(r.doc_id == 5 for r in found) == 2
    held = [(r, rows[r.doc_id][3]) for r in found if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 5 == 0]
    right = [(r.toxic >= 0.5) == (kind < 2) and (kind > 1 or (r.abuse_1 > r.abuse_2) == (held_first(held) == kind)) for r, kind in held]
    assert sum(right) > 0.95 * len(right)
    assert toxicity.toxicity(docs.where("doc_id < 0"), labels).collect() == []


def held_first(held):
    """The kind that most texts with a high first chance have."""
    said = [kind for r, kind in held if kind < 2 and r.abuse_1 > r.abuse_2]
    return int(2 * sum(said) > len(said))
