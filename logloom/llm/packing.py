"""Packing tokenized documents into training sequences of a fixed capacity.

Documents and gaps are matched best fit: the longest documents first, each
into the smallest gap that holds it.  Documents of one length are
interchangeable, and so are sequences with one gap, so both sides are kept as
runs: a length with its number of documents, a gap with its range of
sequences.  There are at most ``capacity`` lengths, whatever the size of the
corpus.  Each superstep lets all documents of one length sweep over their
successor gaps at once, updates the gaps, and goes on with the next length.
Which document takes which place is settled by its rank among the documents
of its length: its number within its task, after those of the tasks before.
"""

from __future__ import annotations

import bisect
import functools
import os
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.common import broadcast_up_to, stored, text_or_empty

END_OF_DOCUMENT = 1
# Counts per length and task are broadcast up to this many (24 bytes each).
BROADCAST_COUNTS = 1_000_000
# Text is tokenized in slabs of about this many characters, to bound memory.
_SLAB = 1 << 20
# Each Python worker remembers the ids of words in about so many bytes.
_REMEMBERED_BYTES = 1 << 25
# What Python takes for a word and its ids besides their characters.
_ENTRY_BYTES = 180


# How the vocabulary splits a lower-cased word of Latin letters: endings after an
# apostrophe, runs of letters, single digits, runs of other marks.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_²³¹¼½¾]+|[0-9²³¹¼½¾]|(?:[^\w\s]|_)+")


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte: itself if it prints, else the next one from U+0100."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {b: 256 + i for i, b in enumerate(others)}


class WordIds:
    """Token ids of text, as little-endian unsigned 32-bit integers.

    For byte-level BPE vocabularies with word ends that lower-case text and
    drop white space: the ids of a text are those of its space-separated words
    in order.  Each word is looked up once and remembered.  New words made of
    Latin letters, digits and marks are split here and only their parts go to
    the BPE model, which is several times faster; all others go through the
    whole tokenizer.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.remembered = 0

    def part_ids(self, part: str) -> bytes:
        found = self.parts.get(part)
        if found is None:
            letters = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
            found = array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
            self.parts[part] = found
            self.remembered += len(part) + len(found) + _ENTRY_BYTES
        return found

    def word_ids(self, word: str) -> bytes:
        low = word.lower()
        if low.isascii() and low.isalpha():
            return self.part_ids(low)
        if low and low.isprintable() and max(low) < "\u0180" and "<|" not in low:
            return b"".join(map(self.part_ids, _PARTS.findall(low)))
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        found, start, known = [], 0, self.words
        while start < len(text):
            if self.remembered > _REMEMBERED_BYTES:
                self.words.clear()
                self.parts.clear()
                self.remembered = 0
            end = start + _SLAB
            if end < len(text):
                space = text.find(" ", end)
                end = len(text) if space < 0 else space
            for word in text[start:end].replace("\n", " ").split(" "):
                ids = known.get(word)
                if ids is None:
                    ids = known[word] = self.word_ids(word)
                    self.remembered += len(word) + len(ids) + _ENTRY_BYTES
                found.append(ids)
            start = end
        return b"".join(found)


@functools.cache
def word_ids_of(tokenizer_file: str) -> WordIds:
    """One table of word ids for all tasks of a Python worker."""
    return WordIds(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, id_column: str = "doc_id",
                 text_column: str = "text", keep_ids: bool = False) -> DataFrame:
    """Token pieces of each document, each at most ``capacity`` long.

    Returns doc_id, piece (from 0), start (ids before the piece), length,
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers), part and
    nth: the number of the task and that of the piece among those of its length
    in the task, from 0.  With ``keep_ids`` the ids themselves follow.  An end-of-document id follows each
    document, so an empty or null text gives one piece of length 1.  Only
    documents longer than ``capacity`` are cut.
    """
    key_type = docs.schema[id_column].dataType.simpleString()
    schema = f"doc_id {key_type}, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint"
    if keep_ids:
        schema += ", ids array<int>"

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, seen = word_ids_of(tokenizer_file), TaskContext.get().partitionId(), Counter()
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        for batch in batches:
            rows, piece, start, length, crc, nth, kept = [], [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = words.encode(text.as_py().decode("utf-8", "replace")) + end
                for number, first in enumerate(range(0, len(ids), 4 * capacity)):
                    cut = ids[first:first + 4 * capacity]
                    rows.append(row)
                    piece.append(number)
                    start.append(first // 4)
                    length.append(len(cut) // 4)
                    crc.append(zlib.crc32(cut))
                    nth.append(seen[len(cut)])
                    seen[len(cut)] += 1
                    if keep_ids:
                        kept.append(cut)
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                       pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
                       pa.array([part] * len(rows), pa.int32()), pa.array(nth, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
            if keep_ids:
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(kept), dtype="<i4")))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    texts = docs.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).cast("binary").alias("text"))
    return texts.mapInArrow(tokenize, schema)


def best_fit(lengths: dict[int, int], capacity: int) -> np.ndarray:
    """Places for documents given as a number per length.

    Returns one row per placed run, ordered by length and rank: length, rank
    of its first document among those of its length, first sequence, documents
    per sequence, and offset of the first document in each sequence.
    """
    gaps: dict[int, list[list[int]]] = {}   # gap -> runs [first sequence, sequences]
    sizes: list[int] = []                   # the gaps that exist, ascending
    opened, placed = 0, []

    def add(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                gaps[gap] = []
                bisect.insort(sizes, gap)
            gaps[gap].append([first, count])

    for length in sorted(lengths, reverse=True):
        left, rank = lengths[length], 0
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, count = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap]
                    sizes.pop(at)
            else:
                gap, first = capacity, opened
                count = -(-left // (capacity // length))
                opened += count
            each = gap // length
            full = min(count, left // each)
            if full:
                placed.append((length, rank, first, each, capacity - gap))
                add(gap - each * length, first, full)
                left, rank = left - full * each, rank + full * each
            if left and full < count:
                placed.append((length, rank, first + full, left, capacity - gap))
                add(gap - left * length, first + full, 1)
                full, rank, left = full + 1, rank + left, 0
            add(gap, first + full, count - full)
    return np.array(sorted(placed), dtype=np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, id_column: str = "doc_id",
                   text_column: str = "text", keep_ids: bool = False) -> DataFrame:
    """Packs all documents into sequences of at most ``capacity`` tokens.

    Returns the columns of ``token_pieces`` with sequence_id and offset, the
    place of the piece in its sequence.  The pieces of a sequence follow each
    other without gaps from 0.  Null and empty texts take one token; repeated
    rows are packed as often as they occur; an empty table gives no rows;
    other columns are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, capacity, id_column, text_column, keep_ids))
    # Pieces of a length are numbered within their task, so the pieces themselves need no shuffle to be ranked.
    counts = stored(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("count")))
    lengths = {r["length"]: r["count"] for r in counts.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    places = best_fit(lengths, capacity)
    # Lengths and ranks together order the runs, so one search finds the place.
    keys = (places[:, 0] << 48) + places[:, 1]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = places[np.searchsorted(keys, (length.to_numpy() << 48) + rank.to_numpy(), side="right") - 1]
        nth = rank.to_numpy() - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + nth // run[:, 3],
                             "offset": run[:, 4] + nth % run[:, 3] * length.to_numpy()})

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    ranked = pieces.join(broadcast_up_to(first, BROADCAST_COUNTS), ["length", "part"])
    return ranked.withColumn("place", place("length", F.col("first") + F.col("nth"))).select(
        *[c for c in pieces.columns if c not in ("part", "nth")], "place.sequence_id", "place.offset")
