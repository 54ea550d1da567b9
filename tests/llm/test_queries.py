"""The training-data queries over one small folder of made-up tables, each against a plain version."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from logloom.llm import queries
from tests.llm.test_learned import PATTERNS, PERSONAL, _valid

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LONG = " ".join(f"word{i} of" for i in range(60))
PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards watch in silence tonight"
TEXTS = [*PERSONAL, LONG, LONG, LONG + " end", LONG.upper(), f"Intro. {PASSAGE.upper()}! Outro.", f"{PASSAGE} {PASSAGE}",
         f"{LONG} {LONG} {LONG} {PASSAGE}", "short item", "a Short, item b", "é🙂 ñ", " \t\n ", "x"]
ITEMS = [(1, PASSAGE), (2, "short item"), (10, "Short item"), (3, None), (4, "never seen here"), (5, " .,")]
URLS = ["https://www.Example.NET/en/x?q=1", "http://a.example.com/de/#top", "ftp://site.org/fr/a/b", "example.net/en/", None, "", "x://",
        "http://notexample.com/de/", "http://b.net", "http://b.net?x/y", "http://example.net/EN/"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    docs = [(i * 3, text, None if i % 4 == 0 else "en", "web", 0) for i, text in enumerate(TEXTS)]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(3).write.parquet(
        root + "/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id bigint, text string").write.parquet(root + "/benchmark.parquet")
    spark.createDataFrame([(i * 3, i % 2, i % 3 % 2) for i in range(len(TEXTS))], "doc_id bigint, quality int, toxic int").write.parquet(
        root + "/labels.parquet")
    spark.createDataFrame([(i, u, "<p>some text") for i, u in enumerate(URLS)], "page_id bigint, url string, html string").write.parquet(
        root + "/pages.parquet")
    return root


def rows(query, spark, folder, key="doc_id"):
    found = query(spark, folder).collect()
    by_key = {r[key]: r for r in found}
    assert len(by_key) == len(found) == (len(URLS) if key == "page_id" else len(TEXTS))
    return [by_key[k] for k in sorted(by_key)]


def test_packing(spark, folder):
    pieces = queries.best_fit_packing(spark, folder).collect()
    places = defaultdict(list)
    for r in pieces:
        places[r.sequence_id].append((r.offset, r.length))
    for held in places.values():
        ends = [0]
        for offset, length in sorted(held):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 4096
    assert len(places) == -(-sum(r.length for r in pieces) // 4096)
    assert {r.doc_id for r in pieces} == {i * 3 for i in range(len(TEXTS))}


def test_personal_data(spark, folder):
    for r, text in zip(rows(queries.personal_data, spark, folder), TEXTS):
        spans = [(m.start(), order, kind, m.end()) for order, (kind, pattern) in enumerate(PATTERNS.items())
                 for m in re.finditer(pattern, text or "", re.A) if _valid(kind, m.group())]
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert Counter(kind for _, _, kind, _ in spans) == Counter({k: r[f"n_{k}"] for k in PATTERNS if r[f"n_{k}"]})
        assert set(listed) <= set(r.spans.split(",")) or not listed


def test_fingerprints(spark, folder):
    found = rows(queries.document_fingerprints, spark, folder)
    texts = [t or "" for t in TEXTS]
    for i, (r, text) in enumerate(zip(found, texts)):
        after, cut = texts[(i + 1) % len(texts)], len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        if edited == text:
            assert r.fingerprint == r.edited_fingerprint and r.near_edited == 1
        if after == text:
            assert r.near_next == 1


def test_near_duplicates(spark, folder):
    prints = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        size = min(4, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + size]).encode(), 42) for i in range(len(words) - size + 1)] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(TEXTS)))
    for i, j in combinations(range(len(TEXTS)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 4:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    found = rows(queries.near_duplicates, spark, folder)
    assert [(r.fingerprint, r.component_id) for r in found] == [(f"{p:016x}", g * 3) for p, g in zip(prints, group)]


def test_benchmark_contamination(spark, folder):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    for r, text in zip(rows(queries.benchmark_contamination, spark, folder), TEXTS):
        words, hit, items = split(text), set(), set()
        for item, passage in ITEMS:
            known = split(passage)
            size = min(13, len(known))
            windows = {tuple(known[i:i + size]) for i in range(len(known) - size + 1)} if known else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    items.add(str(item))
        assert (r.n_words, r.n_hit, r.n_items) == (len(words), len(hit), len(items))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert r.contaminated == (bool(hit) and 20 * len(hit) >= len(words))


def test_quality_and_toxicity(spark, folder):
    for r in rows(queries.document_quality, spark, folder):
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)
    assert all(0 <= r.toxic <= 1 for r in rows(queries.toxic_documents, spark, folder))


def test_shards(spark, folder):
    found = rows(queries.document_shards, spark, folder)
    slots = defaultdict(list)
    for r, text in zip(found, TEXTS):
        data = (text or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "rows", None)
        slots[r.shard].append(r.slot)
    counts = [len(slots[shard]) for shard in range(16)]
    assert sum(counts) == len(TEXTS) and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_url_rules(spark, folder):
    for r, url in zip(rows(queries.url_verdicts, spark, folder, "page_id"), URLS):
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (parts[1].translate(LOWER), parts[2]) if parts else ("", "")
        fitting = [rule for rule in queries.URL_RULES
                   if ("." + host).endswith("." + rule.split("/")[0]) and path.startswith("/" + rule.split("/", 1)[1])]
        rule = max(fitting, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == queries.URL_RULES.get(rule, r.verdict) and r.verdict in ("allow", "block")


def test_new_queries_run(spark, folder):
    assert len(rows(queries.token_alignment_counts, spark, folder)) == len(TEXTS)
    assert {r.lang for r in queries.set_phrases(spark, folder).collect()} <= {"en", "und"}
    assert queries.page_text(spark, folder).where(F.col("text") != "some text").count() == 0
