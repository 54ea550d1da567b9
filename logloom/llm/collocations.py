"""Set phrases of a corpus: words that follow each other more often than chance explains.

Only the longest windows of words are counted: one per word, holding the word
and those that follow it, padded where its piece of text ends.  The counts of
all shorter phrases are margins of that one table: every occurrence of a
phrase begins exactly one window, so ROLLUP over the window's words sums each
shorter prefix up.  No phrase length needs a pass of its own.

Most windows of a corpus are rare.  They are counted per task before the only
large shuffle, and rare words of a window are merged into one mark right
after it, so that ROLLUP works on few rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.common import stored, text_or_empty

# Phrases do not reach over these marks and line ends.
PIECE_ENDS = b".,;:!?\n\x0B\f\r"
UNKNOWN_LANGUAGE = "und"
# Scores are whole numbers: this many times a * a / (l * r), rounded down.
SCORE_UNIT = 1_000_000
# A task counts so many different windows before it passes them on.
_COUNTED = 500_000
# Phrases of a language are first ranked in so many parts.
_RANKED_PARTS = 64
# Stands for the end of a piece, and later for words too rare to matter; no word contains it.
_MARK = "."
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + PIECE_ENDS,
                         b"abcdefghijklmnopqrstuvwxyz " + _MARK.encode() * len(PIECE_ENDS))


def _word_columns(order: int) -> list[str]:
    return [f"w{i}" for i in range(1, order + 1)]


def _unpadded(window: bytes, order: int) -> bytes:
    """A window as it is written, with nothing where the words after its piece would be."""
    last, *words = window.split(b" ")
    words.append(last)
    words = words[:words.index(_MARK.encode())]
    words += [b""] * (order - len(words))
    return b" ".join([words[-1], *words[:-1]])


def word_windows(docs: DataFrame, order: int, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Windows of ``order`` words with their number n, one for each word of a text and the words after it.

    ``window`` joins the words and the language by spaces, the last word
    first: what follows it tells which shorter phrase it continues.  Words after
    the end of the piece are empty.  A window may be returned several times,
    since each task counts its own texts.  A null lang reads ``und``.
    """
    mark = _MARK.encode()

    def rows(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            end = b" " + lang.encode()
            windows = pa.array([(_unpadded(w, order) if mark in w else w) + end for w in found], pa.binary())
            batch = pa.RecordBatch.from_arrays([windows.cast(pa.string()), pa.array(found.values(), pa.int64())],
                                               names=["window", "n"])
            yield from (batch.slice(i, 1 << 16) for i in range(0, len(windows), 1 << 16))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = text.as_py().translate(_LOWER).replace(mark, b" " + mark + b" ").split() + [mark] * order
                lead = [words[i:] for i in range(order)]
                counts[lang].update(map(b" ".join, zip(lead[-1], *lead[:-1])))
                if sum(map(len, counts.values())) > _COUNTED:
                    yield from rows(counts)
                    counts.clear()
        yield from rows(counts)

    texts = docs.select(F.coalesce(lang_column, F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                        text_or_empty(text_column).cast("binary").alias("text"))
    # Windows that begin at the end of a piece hold no word.
    return texts.mapInArrow(count, "window string, n bigint").where(~F.startswith("window", F.lit("  ")))


def phrase_counts(windows: DataFrame, order: int, min_count: int) -> DataFrame:
    """Occurrences of every phrase of up to ``order`` words that occurs ``min_count`` times.

    Returns lang, w1, w2, ..., words and n.  Words after the end of a phrase
    are null; the row without any word holds the number of all words.
    """
    names = _word_columns(order)
    prefix = F.expr("substring(window, instr(window, ' ') + 1)")
    # One shuffle brings windows with the same beginning together, for their own sums and that of the beginning.
    longest = windows.repartition(prefix).select("*", prefix.alias("prefix")).groupBy("prefix", "window").agg(
        F.sum("n").alias("n"))
    beginning = longest.withColumn("all", F.sum("n").over(Window.partitionBy("prefix")))
    # Rare phrases count only towards their beginnings, so their last words need not be told apart.
    parts = F.split("prefix", " ", order)
    last = [F.when(F.col("all") >= min_count, parts[order - 2]).otherwise(_MARK),
            F.when(F.col("n") >= min_count, F.substring_index("window", " ", 1)).otherwise(_MARK)]
    words = [parts[i] for i in range(order - 2)] + last
    merged = beginning.groupBy(parts[order - 1].alias("lang"), *[w.alias(name) for w, name in zip(words, names)]).agg(
        F.sum("n").alias("n"))
    listed = ", ".join(names)
    counts = windows.sparkSession.sql(
        f"SELECT lang, {listed}, sum(n) AS n FROM {{merged}} GROUP BY lang, ROLLUP({listed})", merged=merged)
    # A phrase that reaches into the padding is a shorter one, counted as such.
    filled = F.array(*names)
    whole = ~F.exists(filled, lambda w: F.coalesce(w.isin("", _MARK), F.lit(False)))
    return counts.withColumn("words", F.size(F.array_compact(filled))).where(
        ((F.col("n") >= min_count) | (F.col("words") == 0)) & whole)


def _exact(count: str) -> str:
    """A count as a decimal, whose products don't overflow as those of 64-bit numbers would."""
    return f"CAST({count} AS DECIMAL(15,0))"


def phrase_scores(counts: DataFrame, order: int) -> DataFrame:
    """Phrases of at least two words, with the score of their weakest cut.

    Returns lang, w1, w2, ..., words, a, l, r and score.  ``counts`` may leave
    out rare phrases, since the parts of a phrase occur at least as often as it does.
    """
    names = _word_columns(order)
    found = []
    for size in range(2, order + 1):
        scored = counts.where(F.col("words") == size).withColumnRenamed("n", "a")
        for cut in range(1, size):
            for part, first, last in (("l", 0, cut), ("r", cut, size)):
                own = names[:last - first]
                parts = counts.where(F.col("words") == last - first).select(
                    "lang", *[F.col(o).alias(w) for o, w in zip(own, names[first:last])], F.col("n").alias(f"{part}{cut}"))
                scored = scored.join(parts, ["lang", *names[first:last]])
            scored = scored.withColumn(f"s{cut}", F.expr(
                f"{SCORE_UNIT} * ({_exact('a')} * {_exact('a')}) div ({_exact(f'l{cut}')} * {_exact(f'r{cut}')})"))
        cuts = [F.struct(F.col(f"s{k}").alias("score"), F.lit(k).alias("cut"), F.col(f"l{k}").alias("l"),
                         F.col(f"r{k}").alias("r")) for k in range(1, size)]
        lowest = F.least(*cuts) if len(cuts) > 1 else cuts[0]
        found.append(scored.withColumn("lowest", lowest).select(
            "lang", *names, "words", "a", "lowest.l", "lowest.r", "lowest.score"))
    return reduce(DataFrame.unionByName, found)


def without_parts(phrases: DataFrame, order: int, covering_percent: int) -> DataFrame:
    """Drops the phrases that mostly occur inside one longer phrase.

    A phrase goes if any longer one that contains its words in a row has at
    least ``covering_percent`` of its occurrences, whether that one is dropped or not.
    """
    names = _word_columns(order)
    for size in range(2, order):
        inside = []
        for longer in range(size + 1, order + 1):
            for first in range(longer - size + 1):
                inside.append(phrases.where(F.col("words") == longer).select(
                    "lang", *[F.col(names[first + i]).alias(names[i]) for i in range(size)],
                    F.lit(size).alias("words"), F.col("a").alias("around")))
        around = reduce(DataFrame.unionByName, inside).groupBy("lang", *names[:size], "words").agg(
            F.max("around").alias("around"))
        covered = F.coalesce(100 * F.col("around") >= covering_percent * F.col("a"), F.lit(False))
        phrases = phrases.join(around, ["lang", *names[:size], "words"], "left").where(~covered).select(phrases.columns)
    return phrases


def set_phrases(docs: DataFrame, order: int = 3, min_count: int = 10, covering_percent: int = 50, top: int = 2000,
                text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: lang, rank (from 1), phrase, a, l, r, n and score.

    A phrase of 2 to ``order`` words that occurs a times is cut where its
    parts, with l and r occurrences, explain it best: score is a * a / (l * r)
    in millionths, lowest over all cuts, the first of equal ones.  n counts
    all words of the language.  Ties go to the more frequent phrase, then by
    byte order.  Case is ignored for A to Z only.  Null and empty texts have no
    words, repeated rows count each time, an empty table gives no rows, and
    other columns are ignored.
    """
    # Parts of a candidate are as frequent as it is, so rarer phrases are never looked up.
    counts = stored(phrase_counts(word_windows(docs, order, text_column, lang_column), order, min_count))
    total = counts.where("words = 0").select("lang", F.col("n").alias("total"))
    phrases = stored(phrase_scores(counts.where("words > 0"), order))
    kept = without_parts(phrases, order, covering_percent).withColumn("phrase", F.concat_ws(" ", *_word_columns(order)))
    order_by = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of a language are among the best of each of its parts, so no task sorts all its phrases.
    part = F.pmod(F.xxhash64("phrase"), F.lit(_RANKED_PARTS))
    kept = kept.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order_by))).where(
        F.col("place") <= top)
    best = Window.partitionBy("lang").orderBy(*order_by)
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(total), "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
