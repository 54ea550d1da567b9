"""Document fingerprints by one-permutation MinHash.

Every shingle of five words is hashed once.  The leading bits of a hash name
its bin and the smallest hash of each bin is kept.  An empty bin borrows from a
filled one that its own random order of bins reaches first, so two texts
borrow alike as far as they are alike.  Of each bin only the low-order bits
are stored; the estimate allows for bits that agree by chance.

Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.common import saved, text_or_empty
from logloom.operators.ranking import with_position

SHINGLE_WORDS = 5
_BIN_BITS = 7
_STORED_BITS = 8
_SHIFT = 64 - _BIN_BITS
_REST = (1 << _SHIFT) - 1
# Bins that an empty bin tries one by one before it ranks all filled bins.
_TRIES = 8
_WHITE_SPACE = "[ \\t-\\r]+"


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds the fingerprint of column ``text`` as an array of 128 numbers from 0 to 255.

    Letters are compared in lower case and words split at white space.  A text
    of fewer than five words is one shingle; a text without words gives zeros.
    """
    words, bins, filled = f"_{name}_words", f"_{name}_bins", f"_{name}_filled"

    def shingle(word: Column, at: Column) -> Column:
        return F.xxhash64(word, *[F.get(F.col(words), at + i) for i in range(1, SHINGLE_WORDS)])

    def is_filled(value: Column) -> Column:
        return value.bitwiseAND(F.lit(_REST)) != _REST

    # The largest number of each bin stands for "empty", so that sorting and
    # keeping the first number of each bin always leaves one number per bin.
    half = 1 << (_BIN_BITS - 1)
    empty = F.array(*[F.lit((b << _SHIFT) + _REST) for b in range(-half, half)])

    def borrowed(value: Column, at: Column) -> Column:
        tries = [F.get(F.col(bins), F.pmod(F.xxhash64(at, F.lit(i)), F.lit(2 * half)).cast("int"))
                 for i in range(_TRIES)]
        nearest = F.array_min(F.transform(F.col(filled), lambda other: F.struct(
            F.xxhash64(F.shiftright(other, _SHIFT), at).alias("order"), other.alias("value"))))
        return F.coalesce(*[F.when(is_filled(v), v) for v in (value, *tries)], nearest["value"], F.lit(0))

    last = F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(1))
    return (
        df.withColumn(words, F.transform(F.array_remove(F.split(F.lower(text), _WHITE_SPACE), ""),
                                       lambda word: F.xxhash64(word)))
        .withColumn(bins, F.sort_array(F.concat(F.slice(F.transform(F.col(words), shingle), F.lit(1), last), empty)))
        .withColumn(bins, F.filter(F.col(bins), lambda value, at: (at == 0) | (
            F.shiftright(value, _SHIFT) != F.shiftright(F.get(F.col(bins), at - 1), _SHIFT))))
        .withColumn(filled, F.filter(F.col(bins), is_filled))
        .withColumn(name, F.transform(F.col(bins), lambda value, at: borrowed(value, at)
                                      .bitwiseAND(F.lit((1 << _STORED_BITS) - 1)).cast("smallint")))
        .drop(words, bins, filled)
    )


def packed(fingerprint: str) -> Column:
    """A fingerprint as text, two hexadecimal digits per bin."""
    return F.lower(F.array_join(F.transform(F.col(fingerprint), lambda v: F.lpad(F.hex(v), 2, "0")), ""))


def likeness(a: str, b: str) -> Column:
    """The estimated share of shingles that two texts have in common, 0 to 1.

    Stored bits agree by chance once in 256 bins; the estimate takes that off.
    """
    same = F.aggregate(F.zip_with(F.col(a), F.col(b), lambda x, y: (x == y).cast("int")), F.lit(0),
                       lambda total, one: total + one)
    chance = 2.0 ** -_STORED_BITS
    return F.greatest(F.lit(0.0), (same / F.lit(float(1 << _BIN_BITS)) - chance) / (1 - chance))


def following_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars, and next_id: the next larger id; after the last the first.

    ``docs`` has doc_id and text.  Each id appears once, with the length of
    its longest text; a null id comes first.
    """
    lengths = docs.groupBy("doc_id").agg(F.max(F.length("text")).cast("bigint").alias("n_chars"))
    placed = saved(with_position(lengths, [F.col("doc_id").asc_nulls_first()]))
    last = placed.count()
    successors = placed.select(F.col("doc_id").alias("next_id"), F.col("position").alias("at"))
    return saved(placed.join(successors, F.col("at") == F.col("position") % F.lit(max(last, 1)) + 1)
                 .select("doc_id", "n_chars", "next_id"))


def edited_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy of it, compared.

    The edited copy has its last quarter (rounded down) replaced by as many
    characters from the start of the next document, in order of id; after the
    last comes the first.  Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next.

    Null texts count as empty.  Rows that share an id have the same next
    document; where the next id is shared, the row with the smallest hash of
    its text stands for it.  An empty table gives no rows; other columns are
    ignored.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text"))
    order = following_documents(texts)
    taken = order.select(F.col("doc_id").alias("for_id"), F.col("next_id"),
                         F.floor(F.col("n_chars") / 4).cast("int").alias("take"))
    starts = (
        texts.join(taken, F.col("doc_id").eqNullSafe(F.col("next_id")))
        .groupBy("for_id").agg(F.min_by(F.expr("left(text, take)"), F.xxhash64("text")).alias("start"))
    )
    edited = texts.join(starts, F.col("doc_id").eqNullSafe(F.col("for_id"))).select(
        "doc_id", "text", F.length("text").cast("bigint").alias("n_chars"),
        F.expr("concat(left(text, length(text) - length(text) div 4), left(start, cast(length(text) div 4 as int)))")
        .alias("edited"))
    edited = with_fingerprint(with_fingerprint(edited, "text", "own"), "edited", "changed")
    marked = saved(edited.select("doc_id", "n_chars", F.xxhash64("text").alias("text_hash"),
                                 F.sha2("edited", 256).alias("edited_sha256"), "own", "changed"))
    following = (
        marked.groupBy("doc_id").agg(F.min_by("own", "text_hash").alias("next_own"))
        .join(order.select(F.col("doc_id").alias("for_id"), "next_id"), F.col("doc_id").eqNullSafe(F.col("next_id")))
        .select("for_id", "next_own")
    )
    return marked.join(following, F.col("doc_id").eqNullSafe(F.col("for_id"))).select(
        "doc_id", "n_chars", "edited_sha256", packed("own").alias("fingerprint"),
        packed("changed").alias("edited_fingerprint"), likeness("own", "changed").alias("near_edited"),
        likeness("own", "next_own").alias("near_next"))
