"""Token alignment against a plain search for common byte offsets, on texts made up for the test."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from logloom.llm import token_alignment as ta

TEXTS = [
    "Hello wörld, it's 2024!", "  two  spaces\tand\nlines\r\n", "", None, "日本語のテキスト 🙂 <|endoftext|> <s>",
    "▁ is not a space", "Hello wörld, it's 2024!", "word " * 3000, " " * 20000, "x" * 20000 + "é", "﻿mark no-break",
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(files, texts):
    """n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256 of each text, by loops."""
    import sentencepiece
    from tokenizers import Tokenizer

    a_model, b_model = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_model.encode_special_tokens = True
    byte_of = {chr(c): b for b, c in ta._byte_letters().items()}
    a_bytes = lambda i: bytes(byte_of[c] for c in a_model.id_to_token(i))
    b_bytes = lambda i: (bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i)
                         else b_model.id_to_piece(i).replace("▁", " ").encode())
    grouped = []
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        if not text or not b"".join(map(a_bytes, a)) == b"".join(map(b_bytes, b)) == (" " + text).encode():
            grouped.append((0, 0, []))
            continue
        a_ends, b_ends = (np.cumsum([len(f(i)) for i in ids]).tolist() for f, ids in ((a_bytes, a), (b_bytes, b)))
        groups, i, j = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            left, right = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
            groups.append((a[i:left], b[j:right]))
            i, j = left, right
        grouped.append((len(a), len(b), groups))
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for _, _, groups in grouped]
    documents = Counter(pair for found in links for pair in found)
    highest = {}
    for (x, _), n in documents.items():
        highest[x] = max(n, highest.get(x, 0))
    rows = []
    for (n_a, n_b, groups), found in zip(grouped, links):
        listed = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        rows.append((n_a, n_b, len(groups), sum(found.values()),
                     sum(n for pair, n in found.items() if documents[pair] == highest[pair[0]]),
                     sum(n * documents[pair] for pair, n in found.items()),
                     hashlib.sha256(listed.encode()).hexdigest() if groups else ""))
    return rows


@pytest.mark.parametrize("broadcast_pairs", [2_000_000, 5])
def test_alignment_equals_plain_search(spark, files, broadcast_pairs):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, row string, n_a int")
    found = ta.align_tokens(docs, *files, broadcast_pairs=broadcast_pairs).orderBy("doc_id").collect()
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert [tuple(r[n] for n in names) for r in found] == plain(files, TEXTS)


def test_empty_table_and_repeated_rows(spark, files):
    schema = "doc_id bigint, text string"
    assert ta.align_tokens(spark.createDataFrame([], schema), *files).collect() == []
    rows = ta.align_tokens(spark.createDataFrame([(None, "a b"), (None, "a b")], schema), *files).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].count_sum == 2 * rows[0].n_links


def test_overlap_links_count_common_bytes():
    a, b, common = ta.overlap_links(np.array([2, 3, 1]), np.array([1, 3, 2]))
    assert list(zip(a.tolist(), b.tolist(), common.tolist())) == [(0, 0, 1), (0, 1, 1), (1, 1, 2), (1, 2, 1), (2, 2, 1)]
    assert [g.tolist() for g in ta.shared_groups(a, b)] == [[0, 0, 0], [0, 0, 0]]


def test_product_equals_dense_product_in_small_blocks(monkeypatch):
    random = np.random.default_rng(3)
    left, right = random.integers(0, 3, (40, 30)), random.integers(0, 3, (30, 20))
    monkeypatch.setattr(ta, "_ENTRIES", 50)
    sparse = [ta.csr(np.repeat(*[np.nonzero(m)[0], m[np.nonzero(m)]]), np.repeat(np.nonzero(m)[1], m[np.nonzero(m)]), *m.shape)
              for m in (left, right)]
    row, column, value = ta.product(*sparse, 20)
    dense = np.zeros((40, 20), int)
    dense[row, column] = value
    assert (dense == left @ right).all()
