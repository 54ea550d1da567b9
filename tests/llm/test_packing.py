import os
import zlib

import numpy as np

from logloom.llm import packing

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_pieces_equal_whole_texts_and_fill_sequences(spark):
    """Odd texts, made up for the test: marks, other scripts, special-token strings, very long and empty ones."""
    from tokenizers import Tokenizer

    texts = ["", None, "It's the CAT'S!", "l'été ½ x²y a_b__c 漢字 <|endoftext|> x", "a\x1cb  c\td\n", "word " * 900,
             "word " * 900, "ab cd ef " * 20]
    docs = spark.createDataFrame([(i % 7, t, 5) for i, t in enumerate(texts)], "doc_id bigint, text string, length int")
    rows = packing.pack_documents(docs, VOCABULARY, capacity=500, keep_ids=True).collect()
    whole = Tokenizer.from_file(VOCABULARY)
    expected = sorted((i % 7, *whole.encode(t or "", add_special_tokens=False).ids, 1) for i, t in enumerate(texts))
    joined, ends = {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and len(r.ids) == r.length
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes())
        ends[r.sequence_id] = r.offset + r.length
        joined.setdefault((r.doc_id, r.start), []).append(r.ids)
    assert max(ends.values()) <= 500
    assert sum(map(len, (e[1:] for e in expected))) == sum(r.length for r in rows)
    short = sorted((key[0], *ids) for key, all_ids in joined.items() for ids in all_ids if key[1] == 0 and len(ids) < 500)
    assert short == [e for e in expected if len(e) - 1 < 500]
    assert len(ends) == -(-sum(ends.values()) // 500)


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), VOCABULARY).count() == 0


def test_best_fit_never_overfills():
    lengths = {7: 5, 5: 9, 3: 4, 2: 11, 1: 1}
    used, placed = {}, 0
    for length, rank, first, each, offset in packing.best_fit(lengths, 10):
        later = [r[1] for r in packing.best_fit(lengths, 10) if r[0] == length and r[1] > rank]
        count = min(later, default=lengths[length]) - rank
        placed += count
        for nth in range(count):
            sequence = first + nth // each
            used[sequence] = used.get(sequence, 0) + length
    assert placed == 30 and max(used.values()) <= 10 and sum(used.values()) == sum(k * n for k, n in lengths.items())
