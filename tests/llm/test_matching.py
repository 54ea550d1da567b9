"""Near duplicates, fingerprints, benchmark passages and shards against plain versions."""

import random

import xxhash

import corpus_pipeline
from logloom.llm import decontaminate, minhash, sharding, simhash
from logloom.llm.components import connected_components


def _texts(seed=3):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 160))) for _ in range(60)]
    near = texts[0].split() or ["a"]
    for i in range(25):     # a group of near copies
        texts.append(" ".join([*near[:i % 5], "changed", *near[i % 5:]]))
    return [*texts, texts[3], texts[3], None, "", "  ", "One Two", "one two"]


def _plain_simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(len(words) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_all_pairs(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, key string")
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = [_plain_simhash(t) for t in texts]
    assert all(found[i].fingerprint % (1 << 64) == p for i, p in enumerate(prints))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == group


def test_one_of_each_group_with_null_and_repeated_ids(spark):
    texts = _texts()[1:7]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[2]), (1, texts[3]), (1, texts[4]),
            (2, texts[4]), (3, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in corpus_pipeline.one_of_each(spark, docs, "").collect()]
    assert len(kept) == 6 and set(kept) == {*rows} - {(2, texts[4])}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (99, 99), (7, 3)], "a bigint, b bigint")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {**dict.fromkeys(range(41), 0), 99: 99, 100: 99}


def test_fingerprints_estimate_shared_shingles(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    rows = {r.doc_id: r for r in minhash.edited_fingerprints(docs).collect()}
    assert len(rows) == len(texts) and len({rows[i].fingerprint for i in (3, 85, 86)}) == 1
    shingles = lambda t: {tuple(t.split()[i:i + 5]) for i in range(max(len(t.split()) - 4, 1))}
    errors = []
    for i, text in enumerate(texts[:60]):
        following = texts[i + 1]
        cut = len(text) // 4
        a, b = shingles(text), shingles(text[:len(text) - cut] + following[:cut])
        errors.append(abs(rows[i].near_edited - len(a & b) / len(a | b)))
    assert sum(errors) / len(errors) < 0.06


def test_fingerprints_of_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "c d e"), (1, "f"), (2, None)], "doc_id bigint, text string")
    assert minhash.edited_fingerprints(docs).count() == 4
    assert minhash.edited_fingerprints(docs.limit(0)).count() == 0


def test_benchmark_overlap_equals_plain_search(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["é", "Ünder"]
    items = [" ".join(rng.choices(words, k=n)) for n in (30, 13, 5, 2, 14)] + ["", None, "..."]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(20)]
    texts += [texts[0] + ". " + items[0].upper().replace("Ü", "ü").replace("É", "é"), f"x {items[1]}, {items[1]}", items[2], None, ""]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, n_hit int")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = lambda t: "".join(c if c.isalnum() else " " for c in (t or "").translate(lower)).split()
    for r in decontaminate.benchmark_overlap(docs, benchmark).collect():
        text, hit, found = split(texts[r.doc_id]), set(), set()
        for number, item in enumerate(map(split, items)):
            size = min(13, len(item))
            windows = [item[i:i + size] for i in range(len(item) - size + 1)] if item else []
            for at in range(len(text)):
                if text[at:at + size] in windows:
                    hit.update(range(at, at + size))
                    found.add(str(number))
        assert (r.n_words, r.n_hit, r.item_ids) == (len(text), len(hit), sorted(found))
        assert r.contaminated == (bool(hit) and 20 * len(hit) >= len(text))


def test_shards_hold_equal_numbers(spark):
    rows = [(i, "t" * (i % 5)) for i in range(500)] + [(7, "same")] * 400 + [(None, None)] * 50     # one id with many rows
    shards = sharding.assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), 16).collect()
    slots = {}
    for r in shards:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 16 and {len(s) for s in slots.values()} <= {59, 60}
