"""Finding benchmark passages in documents by a prefix-filtered set join.

A benchmark item is cut into windows of 13 consecutive words.  A document can
only hold a window if it holds the window's rarest word, so only occurrences
of those words are joined.  The place of the word in its window gives the
place where the window would start; starts that do not fit into the document
are dropped, and the rest is compared word by word.

Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.common import broadcast_up_to, saved, text_or_empty

WINDOW_WORDS = 13
_BETWEEN_WORDS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Tables of up to so many words or texts are broadcast; larger ones shuffle.
_BROADCAST_ROWS = 500_000


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of characters beyond ASCII, with A-Z lower-cased."""
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def item_windows(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """item_id, window (its words) and window_hash for each window of each item.

    An item of fewer words than a window is one window; an item without words
    has none.
    """
    items = benchmark.select(F.col(id_column).alias("item_id"),
                             words_of(text_or_empty(text_column)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (WINDOW_WORDS - 1), F.lit(1)))
    cut = items.select("item_id", "words", F.explode(starts).alias("at")).select(
        "item_id", F.slice("words", F.col("at"), F.lit(WINDOW_WORDS)).alias("window"))
    return cut.withColumn("window_hash", F.xxhash64("window")).distinct()


def rare_words(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """The rarest word of each window that the texts may hold, with its probes.

    Words are counted over all texts.  A window with a word that no text has
    cannot occur and is left out.  Returns word and probes: offset of the word
    in the window, number of words, and hash of the window.
    """
    distinct = saved(windows.select("window_hash", "window").distinct())
    places = distinct.select("window_hash", F.size("window").alias("n"), F.posexplode("window").alias("offset", "word"))
    vocabulary = broadcast_up_to(saved(places.select("word").distinct()), _BROADCAST_ROWS)
    counts = texts.select(F.explode(words_of(F.col("text"))).alias("word")).join(vocabulary, "word").groupBy(
        "word").agg(F.count(F.lit(1)).alias("seen"))
    rarest = Window.partitionBy("window_hash").orderBy("seen", "word", "offset")
    found = places.join(saved(counts), "word", "left").select(
        "*", F.row_number().over(rarest).alias("rank"),
        F.min(F.coalesce("seen", F.lit(0))).over(Window.partitionBy("window_hash")).alias("least"))
    return found.where("rank = 1 and least > 0").groupBy("word").agg(
        F.collect_list(F.struct("offset", "n", "window_hash")).alias("probes"))


def contaminated_texts(texts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The texts that hold a benchmark window, each once.

    ``texts`` has text_hash and text, without nulls.  Returns text_hash,
    n_hit (words inside any occurrence) and item_ids (sorted as text).
    """
    windows = saved(item_windows(benchmark))
    probes = broadcast_up_to(saved(rare_words(texts, windows)), _BROADCAST_ROWS)
    split = texts.select("text_hash", words_of(F.col("text")).alias("words"))
    starts = (
        split.select("text_hash", F.size("words").alias("n_words"), F.posexplode("words").alias("at", "word"))
        .join(probes, "word")
        .select("text_hash", "n_words", "at", F.inline("probes"))
        .select("text_hash", (F.col("at") - F.col("offset")).alias("start"), "n", "window_hash", "n_words")
        .where("start >= 0 and start + n <= n_words")
        .groupBy("text_hash").agg(F.collect_set(F.struct("start", "n", "window_hash")).alias("starts"))
    )
    starts = broadcast_up_to(saved(starts), _BROADCAST_ROWS)
    confirmed = (
        texts.join(starts, "text_hash")
        .select("text_hash", words_of(F.col("text")).alias("words"), "starts")
        .select("text_hash", F.explode(F.filter(F.transform("starts", lambda s: F.struct(
            s["start"].alias("start"), s["window_hash"].alias("window_hash"),
            F.slice(F.col("words"), s["start"] + 1, s["n"]).alias("found"))),
            lambda s: F.xxhash64(s["found"]) == s["window_hash"])).alias("hit"))
        .select("text_hash", "hit.*")
        .join(windows, "window_hash").where(F.col("found") == F.col("window"))
    )
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "places", lambda p: F.sequence(p["start"], p["start"] + p["n"] - 1)))))
    return saved(
        confirmed.groupBy("text_hash").agg(
            F.collect_set(F.struct("start", F.size("window").alias("n"))).alias("places"),
            F.collect_set(F.col("item_id").cast("string")).alias("items"))
        .select("text_hash", covered.cast("bigint").alias("n_hit"), F.array_sort("items").alias("item_ids")))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether a twentieth of a text or more lies inside benchmark windows."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """How much of each document lies inside benchmark passages.

    Returns doc_id, n_words, n_hit, item_ids and contaminated.  Null and empty
    texts have no words; repeated rows are returned as often as they occur; an
    item without id counts towards n_hit only; without items nothing is hit;
    other columns are ignored.
    """
    text = text_or_empty(text_column)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    hits = contaminated_texts(texts.select("text_hash", "text"), benchmark)
    counted = texts.select("doc_id", "text_hash", F.size(words_of(F.col("text"))).cast("bigint").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return counted.join(broadcast_up_to(hits, _BROADCAST_ROWS), "text_hash", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        is_contaminated(n_hit, F.col("n_words")).alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is not contaminated, with all their columns."""
    text = text_or_empty(text_column)
    texts = docs.select(F.xxhash64(text).alias("text_hash"), text.alias("text"))
    hits = contaminated_texts(texts, benchmark)
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"))
    marked = rows.join(broadcast_up_to(hits.select("text_hash", "n_hit"), _BROADCAST_ROWS),
                       F.xxhash64("text") == F.col("text_hash"), "left")
    # Only texts with a hit are split into words again.
    keep = F.when(F.col("n_hit").isNull(), True).otherwise(
        ~is_contaminated(F.col("n_hit"), F.size(words_of(F.col("text")))))
    return marked.where(keep).select("row.*")
