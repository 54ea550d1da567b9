"""Aligning the tokens that two tokenizers make of the same text.

Both tokenizers cut the same bytes, so their tokens are compared by the bytes
they cover.  Token-byte incidence matrices in compressed sparse rows (CSR)
are multiplied row by row (Gustavson's product): tokens A times bytes, by
bytes times tokens B, links every two tokens that overlap.  Where both sides
end at one byte, the text is cut into groups; products of the group-token
incidences then link every two tokens that share a group.

Over a whole corpus, the number of documents that hold a linked pair of ids
tells how well the two ids translate into each other.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.common import broadcast_up_to, stored, text_or_empty

# How byte-level vocabularies of this kind split text before merging bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LONG_SPACE = re.compile(r"\s{1000}")
# Texts are aligned together in slabs of about this many bytes.
_SLAB = 1 << 20
# A product is summed up in blocks of about this many entries.
_ENTRIES = 1 << 22
# Pair counts are broadcast up to this many pairs (16 bytes each).
BROADCAST_PAIRS = 2_000_000


class Csr(NamedTuple):
    """Rows of a sparse matrix: the entries of row i are those from start[i] to start[i + 1]."""

    start: np.ndarray
    column: np.ndarray
    value: np.ndarray


def csr(row: np.ndarray, column: np.ndarray, rows: int, columns: int) -> Csr:
    """Counts (row, column) pairs into a matrix."""
    key, value = np.unique(row * columns + column, return_counts=True)
    return Csr(np.searchsorted(key // columns, np.arange(rows + 1)), key % columns, value)


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)


def product(left: Csr, right: Csr, columns: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of the entries of left times right, in order.

    Each row of the result is the sum of the rows of ``right`` that the row of
    ``left`` names.  Rows are taken in blocks, so that memory follows the size
    of the result rather than the number of terms.
    """
    width = np.diff(right.start)[left.column]
    terms = np.concatenate([[0], np.cumsum(width)])
    found, rows, first = [], len(left.start) - 1, 0
    while first < rows:
        last = int(np.searchsorted(terms[left.start], terms[left.start[first]] + _ENTRIES, side="right")) - 1
        last = min(max(last, first + 1), rows)
        entries = slice(left.start[first], left.start[last])
        row = np.repeat(np.arange(first, last), np.diff(left.start[first:last + 1]))
        at = _ranges(right.start[left.column[entries]], width[entries])
        key = np.repeat(row, width[entries]) * columns + right.column[at]
        value = np.repeat(left.value[entries], width[entries]) * right.value[at]
        if len(key):
            if np.any(key[1:] < key[:-1]):
                order = np.argsort(key, kind="stable")
                key, value = key[order], value[order]
            new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            found.append((key[new], np.add.reduceat(value, new)))
        first = last
    key = np.concatenate([k for k, _ in found]) if found else np.empty(0, np.int64)
    value = np.concatenate([v for _, v in found]) if found else np.empty(0, np.int64)
    return key // columns, key % columns, value


def overlap_links(a_bytes: np.ndarray, b_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens A and B that cover common bytes, and how many, for the byte lengths of both token rows."""
    size = int(a_bytes.sum())
    ones = np.ones(size, np.int64)
    a = Csr(np.concatenate([[0], np.cumsum(a_bytes)]), np.arange(size), ones)
    b = Csr(np.arange(size + 1), np.repeat(np.arange(len(b_bytes)), b_bytes), ones)
    return product(a, b, max(len(b_bytes), 1))


def shared_groups(a_token: np.ndarray, b_token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token A and each token B, from their overlap links in order.

    A group ends where both sides go on to their next token at once.
    """
    if not len(a_token):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    both = (np.diff(a_token) > 0) & (np.diff(b_token) > 0)
    group = np.concatenate([[0], np.cumsum(both)])
    first_a = np.flatnonzero(np.concatenate([[True], np.diff(a_token) > 0]))
    first_b = np.flatnonzero(np.concatenate([[True], np.diff(b_token) > 0]))
    return group[first_a], group[first_b]


class TokenizerPair:
    """A byte-level BPE vocabulary (A) and a SentencePiece model (B), with the bytes of their tokens."""

    def __init__(self, byte_bpe_file: str, piece_file: str):
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        with open(byte_bpe_file, encoding="utf-8") as file:
            vocabulary = json.load(file)
        special = {t["id"] for t in vocabulary["added_tokens"]}
        letters = {chr(c): b for b, c in _byte_letters().items()}
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary["model"]["vocab"].items()
                 if i not in special}
        # Ids follow the order of merges, so they serve as merge ranks.
        self.a = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        # The same ids, slower, for texts with longer white space than the fast encoder takes.
        self.a_any = Tokenizer.from_file(byte_bpe_file)
        self.a_any.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.a_size = np.array([len(t) for t in self.a_bytes])
        self.b_size = np.array([len(t) for t in self.b_bytes])
        # Text of each id and the mark after it: a comma, or the end of its side of the group.
        self.written = [f"{i}{mark}" for i in range(len(self.a_bytes)) for mark in ",|"]
        self.written += [f"{i}{mark}" for i in range(len(self.b_bytes)) for mark in ",;"]

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers; none if they do not keep every byte of a space and the text.

        Only B can fail to: byte-level tokens always give back their text.
        """
        b = self.b.encode(text)
        text = " " + text
        if len(text) == 1 or b"".join([self.b_bytes[i] for i in b]) != text.encode():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        if _LONG_SPACE.search(text):
            a = np.array(self.a_any.encode(text, add_special_tokens=False).ids)
        else:
            a = self.a.encode_to_numpy(text, disallowed_special=())
        return a.astype(np.int64), np.array(b, np.int64)


def _byte_letters() -> dict[int, int]:
    """The code point that stands for each byte: its own if it prints, else the next one from U+0100."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {b: b for b in prints} | {b: 256 + i for i, b in enumerate(others)}


@functools.cache
def tokenizer_pair(byte_bpe_file: str, piece_file: str) -> TokenizerPair:
    """One pair of tokenizers for all tasks of a Python worker."""
    return TokenizerPair(byte_bpe_file, piece_file)


def _aligned(pair: TokenizerPair, encoded: list[tuple[np.ndarray, np.ndarray]]) -> list[pa.Array]:
    """n_a, n_b, n_groups, n_links, groups_sha256 and links of each text."""
    n_a = np.array([len(a) for a, _ in encoded], dtype=np.int64)
    n_b = np.array([len(b) for _, b in encoded], dtype=np.int64)
    a_id, b_id = (np.concatenate(ids) for ids in zip(*encoded))
    a_token, b_token, _ = overlap_links(pair.a_size[a_id], pair.b_size[b_id])
    a_group, b_group = shared_groups(a_token, b_token)
    groups = int(a_group[-1]) + 1 if len(a_group) else 0
    a_text = np.repeat(np.arange(len(encoded)), n_a)
    group_text = a_text[np.searchsorted(a_group, np.arange(groups))]

    # Ids A of each text times groups, by groups times ids B: the linked ids of each text.
    a_ids, b_ids = len(pair.a_bytes), len(pair.b_bytes)
    text_id, row = np.unique(a_text * a_ids + a_id, return_inverse=True)
    entry, b, times = product(csr(row, a_group, len(text_id), max(groups, 1)),
                              csr(b_group, b_id, groups, b_ids), b_ids)
    text, a = text_id[entry] // a_ids, text_id[entry] % a_ids
    starts = np.searchsorted(text, np.arange(len(encoded) + 1))
    links = np.concatenate([[0], np.cumsum(times)])[starts]

    # Each group is written as its ids A, then its ids B.
    a_last = np.concatenate([a_group[1:] != a_group[:-1], [True]])[:len(a_id)]
    b_last = np.concatenate([b_group[1:] != b_group[:-1], [True]])[:len(b_id)]
    marks = np.empty(len(a_id) + len(b_id), np.int64)
    marks[np.arange(len(a_id)) + np.searchsorted(b_group, a_group)] = 2 * a_id + a_last
    marks[np.arange(len(b_id)) + np.searchsorted(a_group, b_group, side="right")] = 2 * (a_ids + b_id) + b_last
    digests, at = [], 0
    for size in (n_a + n_b).tolist():
        listed = "".join([pair.written[m] for m in marks[at:at + size].tolist()])[:-1]
        digests.append(hashlib.sha256(listed.encode()).hexdigest() if size else "")
        at += size

    offsets = pa.array(starts, pa.int32())
    return [pa.array(n_a), pa.array(n_b), pa.array(np.bincount(group_text, minlength=len(encoded)), pa.int64()),
            pa.array(np.diff(links), pa.int64()), pa.array(digests, pa.string()),
            *[pa.ListArray.from_arrays(offsets, pa.array(c, pa.int32())) for c in (a, b, times)]]


def token_links(docs: DataFrame, byte_bpe_file: str, piece_file: str, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Aligned tokens of each text.

    Returns doc_id, n_a, n_b (tokens), n_groups, n_links (pairs of token
    occurrences that share a group), groups_sha256 (of the groups, written as
    ``a1,a2|b1;a3|b2,b3``), and the linked ids: arrays a_id, b_id and times,
    each pair of ids once.  A null or empty text, and one that a tokenizer does
    not give back byte by byte, has no tokens and an empty groups_sha256.
    Rows may repeat, and other columns are ignored.
    """
    key_type = docs.schema[id_column].dataType.simpleString()
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "a_id", "b_id", "times"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_bpe_file, piece_file)
        for batch in batches:
            encoded, size, first = [], 0, 0
            for row, text in enumerate(batch.column(1)):
                encoded.append(pair.encode(text.as_py()))
                size += len(encoded[-1][0])
                if 4 * size > _SLAB or row + 1 == batch.num_rows:
                    ids = batch.column(0).slice(first, len(encoded))
                    yield pa.RecordBatch.from_arrays([ids, *_aligned(pair, encoded)], names=names)
                    encoded, size, first = [], 0, row + 1

    texts = docs.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text"))
    return texts.mapInArrow(
        align, f"doc_id {key_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
               "a_id array<int>, b_id array<int>, times array<int>")


def pair_counts(linked: DataFrame) -> DataFrame:
    """How many documents hold each linked pair of ids: a_id, b_id, documents and best.

    ``linked`` has one row per document and pair.  ``best`` marks the pairs
    whose count no other pair of their id A exceeds.
    """
    counts = linked.groupBy("a_id", "b_id").agg(F.count(F.lit(1)).alias("documents"))
    of_a = Window.partitionBy("a_id")
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(of_a))


def align_tokens(docs: DataFrame, byte_bpe_file: str, piece_file: str, id_column: str = "doc_id",
                 text_column: str = "text", broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """How the tokens of each document link up, weighed by the whole corpus.

    Returns the counts of ``token_links`` with n_best, the links whose pair of
    ids is the best of its id A, and count_sum, the sum over all links of the
    number of documents that hold their pair.  An empty table gives no rows.

    Pairs are counted from stored links, not from a second reading of the
    texts.  Counts of up to ``broadcast_pairs`` pairs are broadcast; of more,
    the pairs of many documents are, and the rest is joined by a shuffle in
    which no pair is frequent.
    """
    links = stored(token_links(docs, byte_bpe_file, piece_file, id_column, text_column)
                   .withColumn("row", F.monotonically_increasing_id()))
    pairs = links.select("row", F.inline(F.arrays_zip("a_id", "b_id", "times")))
    counts = stored(pair_counts(pairs))
    rare = counts
    weighed = None
    if counts.limit(broadcast_pairs + 1).count() > broadcast_pairs:
        # At most total / least pairs are held by that many documents.
        least = counts.agg(F.sum("documents")).first()[0] // broadcast_pairs + 1
        common, rare = F.broadcast(counts.where(F.col("documents") >= least)), counts.where(F.col("documents") < least)
        weighed = pairs.join(common, ["a_id", "b_id"])
        pairs = pairs.join(common, ["a_id", "b_id"], "left_anti")
    joined = pairs.join(broadcast_up_to(rare, broadcast_pairs), ["a_id", "b_id"])
    weighed = joined if weighed is None else weighed.unionByName(joined)
    sums = weighed.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    none = F.lit(0).cast("bigint")
    return links.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
