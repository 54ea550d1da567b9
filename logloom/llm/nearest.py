"""Nearest neighbours by cosine, found through an index of binary codes.

A learned rotation turns each vector into a code of bits, so that vectors at a
small angle differ in few bits.  Codes are split into substrings, and each
substring has its own index (multi-index hashing).  If two codes differ in at
most r bits, then by the pigeonhole principle one of their m substrings differs
in at most r / m bits; looking up all substrings that near finds every code
within r.  What is found is ranked by the original vectors.

How far to look follows from the neighbours already known: the radius is the
number of bits in which a vector as near as the worst of them may differ.  It
shrinks as better neighbours turn up.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.common import saved, scratch_path

SUBSTRING_BITS = 16
# Rotations per code: each gives as many bits as vectors have components.
ROTATIONS = 2
# Rounds of fitting a rotation to the signs it yields.
_FITTING = 20
# Vectors are indexed and searched in blocks of this many.
_BLOCK = 1 << 15


class Coder(NamedTuple):
    """A learned rotation, and how far codes stray from the angle between their vectors."""

    rotation: np.ndarray
    spread: float

    def bits(self) -> int:
        return self.rotation.shape[1] // SUBSTRING_BITS * SUBSTRING_BITS

    def codes(self, units: np.ndarray) -> np.ndarray:
        """One row of 16-bit substrings for each unit vector."""
        signs = (units @ self.rotation)[:, :self.bits()] > 0
        return np.packbits(signs, axis=1).view(np.uint16)

    def radius(self, cosine: np.ndarray) -> np.ndarray:
        """Bits in which the codes of vectors at this cosine may differ, but for rare exceptions."""
        share = np.arccos(np.clip(cosine, -1, 1)) / np.pi
        mean, bits = share * self.bits(), self.bits()
        radius = mean + self.spread * np.sqrt(bits * np.maximum(share * (1 - share), 1 / bits))
        return np.where(cosine <= -1, bits, np.minimum(np.ceil(radius), bits)).astype(int)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, also very long and very short ones."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def train_coder(sample: np.ndarray, missed: float = 0.01, seed: int = 7) -> Coder:
    """Learns rotations whose signs keep the shape of a sample of unit vectors.

    Each rotation starts at random and alternates with its signs: signs of the
    rotated sample, then the rotation that brings the sample nearest to them.
    The spread is such that of the nearest pairs in the sample all but the
    share ``missed`` lie within the radius of their cosine.
    """
    random, size = np.random.default_rng(seed), sample.shape[1]
    count = max(ROTATIONS, -(-4 * SUBSTRING_BITS // size))
    rotations = []
    for _ in range(count):
        rotation = np.linalg.qr(random.normal(size=(size, size)))[0]
        for _ in range(_FITTING):
            left, _, right = np.linalg.svd(sample.T @ np.where(sample @ rotation > 0, 1.0, -1.0))
            rotation = left @ right
        rotations.append(rotation)
    coder = Coder(np.hstack(rotations), 0.0)
    codes, some = coder.codes(sample), sample[:1000]
    cosine = some @ sample.T
    cosine[np.arange(len(some)), np.arange(len(some))] = -2
    near = np.argsort(-cosine, axis=1)[:, :5][:, :max(len(sample) - 1, 0)]
    apart = np.bitwise_count(codes[:len(some), None] ^ codes[near]).sum(axis=2)
    share = np.arccos(np.clip(np.take_along_axis(cosine, near, 1), -1, 1)) / np.pi
    stray = (apart - share * coder.bits()) / np.sqrt(coder.bits() * np.maximum(share * (1 - share), 1 / coder.bits()))
    return coder._replace(spread=max(float(np.quantile(stray, 1 - missed)), 0.0) if stray.size else 0.0)


@functools.cache
def _flips(bits: int) -> np.ndarray:
    """All changes of at most so many bits of a substring."""
    masks = np.arange(1 << SUBSTRING_BITS, dtype=np.uint16)
    return masks[np.bitwise_count(masks) <= bits]


class CodeIndex:
    """An index of a block of codes for each of their substrings."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.tables = codes, []
        # Whole codes are compared by their longest machine words.
        self.words = codes.view(np.uint64) if codes.shape[1] % 4 == 0 else codes
        for substring in codes.T:
            starts = np.concatenate([[0], np.cumsum(np.bincount(substring, minlength=1 << SUBSTRING_BITS))])
            self.tables.append((np.argsort(substring, kind="stable"), starts))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """The numbers of all codes that differ from ``code`` in at most ``radius`` bits.

        With r = a * m + b over m substrings, a near code differs by at most a
        bits in one of the first b + 1 substrings, or by less than a in one of
        the others.  Where so many substrings are to be looked up that
        comparing all codes is less work, all codes are compared.
        """
        each, rest = divmod(radius, len(self.tables))
        reach = [each if i <= rest else each - 1 for i in range(len(self.tables))]
        found = np.arange(len(self.codes))
        if each <= 3 and sum(len(_flips(r)) for r in reach if r >= 0) < len(self.codes):
            parts = []
            for (order, starts), value, bits in zip(self.tables, code, reach):
                if bits >= 0:
                    near = value ^ _flips(bits)
                    first, last = starts[near], starts[near.astype(np.int64) + 1]
                    parts += [order[a:b] for a, b in zip(first[last > first], last[last > first])]
            found = np.unique(np.concatenate(parts)) if parts else found[:0]
        words = self.words if len(found) == len(self.codes) else self.words[found]
        apart = np.bitwise_count(words ^ code.view(self.words.dtype)).sum(axis=1)
        return found[apart <= radius]


class Queries(NamedTuple):
    """A block of queries: their numbers, ids and unit vectors, and the k best neighbours known so far."""

    number: np.ndarray
    own: np.ndarray
    units: np.ndarray
    score: np.ndarray
    neighbour: np.ndarray


def _best(score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores and their ids, each id once, ties by smaller id."""
    order = np.lexsort((ids, -score))
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])][:k]
    return score[order], ids[order]


def _scores(units: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosines to one query, summed row by row, so that equal vectors get equal scores."""
    return np.clip((units * query).sum(axis=1), -1, 1)


def _is_vector(vector: Column) -> Column:
    """Whether a vector has a direction: not null nor all zeros, without null, infinite or NaN components."""
    usable = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    return F.coalesce(F.forall(vector, usable) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def _search(queries: Queries, coder: Coder, batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The k best neighbours of each query among the vectors of one partition."""
    codes, best, who = coder.codes(queries.units), queries.score.copy(), queries.neighbour.copy()

    def add(ids: np.ndarray, units: np.ndarray) -> None:
        index = CodeIndex(coder.codes(units))
        radius = coder.radius(best[:, -1])
        for i, own in enumerate(queries.own):
            near = index.within(codes[i], radius[i])
            near = near[ids[near] != own]
            score = _scores(units[near], queries.units[i])
            good = score >= best[i, -1]
            if good.any():
                known = best[i] > -np.inf
                score, found = _best(np.concatenate([best[i, known], score[good]]),
                                     np.concatenate([who[i, known], ids[near[good]]]), k)
                best[i, :len(score)], who[i, :len(score)] = score, found

    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= _BLOCK:
            table = pa.Table.from_batches(held).combine_chunks()
            add(table["id"].to_numpy(), unit_vectors(_matrix(table["vector"].chunk(0))))
            held, rows = [], 0
    if rows:
        table = pa.Table.from_batches(held).combine_chunks()
        add(table["id"].to_numpy(), unit_vectors(_matrix(table["vector"].chunk(0))))
    row, at = np.nonzero(best > -np.inf)
    yield pa.RecordBatch.from_arrays(
        [pa.array(queries.number[row]), pa.array(queries.own[row]), pa.array(who[row, at]), pa.array(best[row, at])],
        names=["query", "query_id", "id", "score"])


def _neighbours_in_sample(own: np.ndarray, units: np.ndarray, sample_ids: np.ndarray, sample: np.ndarray,
                          k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the k best neighbours of each query within the sample, where the search starts."""
    best, who = np.full((len(own), k), -np.inf), np.zeros((len(own), k), dtype=np.int64)
    for first in range(0, len(own), 1024):
        part = slice(first, first + 1024)
        cosine = np.where(own[part, None] == sample_ids, -2.0, units[part] @ sample.T)
        least = np.maximum(np.partition(cosine, -min(k, len(sample)), axis=1)[:, -min(k, len(sample))], -1.0)
        for i in range(len(cosine)):
            near = np.flatnonzero(cosine[i] >= least[i] - 1e-9)
            near = near[cosine[i, near] > -2]
            score, found = _best(_scores(sample[near], units[first + i]), sample_ids[near], k)
            best[first + i, :len(score)], who[first + i, :len(score)] = score, found
    return best, who


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                       vector_column: str = "embedding", sample_rows: int = 8192,
                       block_bytes: int = 1 << 25) -> DataFrame:
    """The k nearest vectors of every query, by cosine.

    ``is_query`` picks the rows to search for; all other rows are candidates,
    and so are the other queries.  Returns query_id, rank (from 1), vec_id and
    score, nearest first and ties by smaller id.  Ids are whole numbers.
    Vectors without a direction (null, zero, or with a null or non-finite
    component) and those with another number of components than most take no
    part.  Rows with one id count as one candidate, the nearest of them, and
    never as a neighbour of their own id; queries equal in id and vector are
    answered once.  Other columns are ignored, and an empty table gives no rows.

    The rotation is learned from ``sample_rows`` vectors; all are indexed and
    searched.  Queries go to the tasks in blocks of at most about
    ``block_bytes``; each task keeps k neighbours per query, however many
    vectors it reads.
    """
    spark = vectors.sparkSession
    usable = vectors.where(_is_vector(F.col(vector_column)) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"))
    schema = "query bigint, query_id bigint, id bigint, score double"
    found = spark.createDataFrame([], schema)
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is not None:
        usable = usable.where(F.size("vector") == sizes["size"])
        drawn = usable.orderBy(F.xxhash64("id", "vector")).limit(sample_rows).select("id", "vector").toArrow()
        sample_ids = drawn["id"].to_numpy()
        sample = unit_vectors(_matrix(drawn["vector"].combine_chunks()))
        coder = train_coder(sample)
        queries = saved(usable.where("is_query").select("id", "vector").distinct())
        blocks = -(-queries.count() * 8 * sizes["size"] // block_bytes)
        path = scratch_path(spark, "neighbours")
        for number in range(blocks):
            block = queries.where(F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)) == number).toArrow()
            if not block.num_rows:
                continue
            own, units = block["id"].to_numpy(), unit_vectors(_matrix(block["vector"].combine_chunks()))
            known = _neighbours_in_sample(own, units, sample_ids, sample, k)
            sent = spark.sparkContext.broadcast(
                (Queries(np.arange(len(own)) * blocks + number, own, units, *known), coder))

            def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                return _search(*sent.value, batches, k)

            # Few long tasks: each answers every query of the block with at most k rows.
            candidates = usable.select("id", "vector").coalesce(spark.sparkContext.defaultParallelism)
            candidates.mapInArrow(search, schema).write.mode("append").parquet(path)
            sent.unpersist()
        if blocks:
            found = spark.read.schema(schema).parquet(path)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    # Neighbours from the sample are found by every task.
    found = found.groupBy("query", "query_id", "id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")
