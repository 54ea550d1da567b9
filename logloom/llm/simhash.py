"""Near-duplicate texts by SimHash fingerprints and pivot distance tables.

Two fingerprints that differ in few bits are close to every third fingerprint
in nearly the same measure.  So each fingerprint carries its distances to a
set of reference fingerprints (pivots); a pair whose distances to any pivot
differ by more than the limit cannot be a link and is discarded, and only the
rest is compared bit by bit.

Pairs are looked up through blocks of bits: with at most ``max_bits``
differing bits spread over ``max_bits`` + 3 blocks, three blocks at least stay
equal.  Exact copies share one fingerprint and never pair up.  Groups of near
copies are first linked in chains, which costs one link per member; only pairs
that these chains leave apart are then searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from logloom.llm.common import saved, text_or_empty
from logloom.llm.components import connected_components

_SEED = 42
_CLEAN_BLOCKS = 3
_HASHES_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """The 64-bit fingerprint of a text, signed; 0 if it has no words.

    A bit is 1 if it is set in over half of the hashes of the word shingles,
    counting repeats.  Words are split at ASCII white space and A-Z are
    lower-cased.  A text of fewer words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    starts, ends = starts[:len(words) - size + 1], ends[size - 1:]
    ones, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), _HASHES_AT_ONCE):
        pairs = zip(starts[at:at + _HASHES_AT_ONCE].tolist(), ends[at:at + _HASHES_AT_ONCE].tolist())
        hashes = np.array([digest(joined[a:b], _SEED) for a, b in pairs], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """doc_id, text_hash and fingerprint (a signed 64-bit number) of each row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(found, pa.int64())],
                names=["doc_id", "text_hash", "fingerprint"])

    key_type = docs.schema[id_column].dataType.simpleString()
    text = text_or_empty(text_column)
    return docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                       text.cast("binary").alias("text")).mapInArrow(
        compute, f"doc_id {key_type}, text_hash bigint, fingerprint bigint")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _pivots(count: int) -> list[int]:
    """Reference fingerprints: hashes of 0, 1, 2, ..."""
    return [_signed(xxhash.xxh64_intdigest(str(i), _SEED)) for i in range(count)]


def _block_keys(max_bits: int) -> Column:
    """One key for each choice of blocks that may stay equal."""
    blocks = max_bits + _CLEAN_BLOCKS
    bounds = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(bounds, bounds[1:])]
    keys = []
    for number, chosen in enumerate(combinations(masks, _CLEAN_BLOCKS)):
        keys.append(F.struct(F.lit(number).alias("choice"),
                             F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(chosen)))).alias("bits")))
    return F.array(*keys)


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def linked_fingerprints(distinct: DataFrame, max_bits: int = 4, pivots: int = 12) -> DataFrame:
    """Groups of fingerprints linked by at most ``max_bits`` differing bits.

    ``distinct`` has one row per fingerprint.  Returns node and root (the
    smallest fingerprint of the group) for each fingerprint that has a link.
    Every link counts, also between groups that only one link connects.
    """
    in_block = Window.partitionBy("key").orderBy("fingerprint")
    shared = (
        distinct.select("fingerprint", F.explode(_block_keys(max_bits)).alias("key"))
        .select("key", "fingerprint", F.lag("fingerprint").over(in_block).alias("previous"),
                F.lead("fingerprint").over(in_block).alias("following"),
                F.first("fingerprint").over(in_block).alias("first"))
        .where("previous is not null or following is not null").drop("following")
    )
    shared = saved(shared)
    chains = saved(
        shared.select(F.col("fingerprint").alias("a"), F.explode(F.array("previous", "first")).alias("b"))
        .where(F.col("b").isNotNull() & (F.col("a") != F.col("b")) & (_distance("a", "b") <= max_bits)).distinct())
    chained = connected_components(chains)
    table = [F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(p))).cast("tinyint").alias(f"d{i}")
             for i, p in enumerate(_pivots(pivots))]
    members = saved(
        shared.join(chained, F.col("fingerprint") == F.col("node"), "left")
        .select("key", "fingerprint", F.coalesce("root", "fingerprint").alias("chain"), *table))
    left, right = members.alias("x"), members.alias("y")
    near = (F.col("x.key") == F.col("y.key")) & (F.col("x.fingerprint") < F.col("y.fingerprint")) \
        & (F.col("x.chain") != F.col("y.chain"))
    for i in range(pivots):
        near = near & (F.abs(F.col(f"x.d{i}") - F.col(f"y.d{i}")) <= max_bits)
    near = near & (_distance("x.fingerprint", "y.fingerprint") <= max_bits)
    across = left.join(right, near).select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"))
    return connected_components(chains.union(across.distinct()))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """The near-duplicate group of every document.

    Returns doc_id, text_hash, fingerprint (signed 64-bit), component_id, the
    smallest doc_id that links reach from the document, itself included, and
    root, the smallest fingerprint so reached.  Only root tells all groups
    apart: groups may share a component_id if ids are repeated or null.
    Null and empty texts have fingerprint 0 and link like any other; a group
    whose ids are all null has a null component_id.  Repeated rows are
    returned as often as they occur; other columns are ignored.
    """
    marked = saved(fingerprints(docs, shingle_words, id_column, text_column))
    distinct = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = linked_fingerprints(distinct, max_bits)
    rooted = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    rooted = saved(rooted)
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(lowest, "root").select("fingerprint", "component_id", "root")
    return marked.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "root")
