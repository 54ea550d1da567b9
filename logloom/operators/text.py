"""Word and number operators over tables of text lines."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.text import numbers, words


def _explode(lines: DataFrame, tokens, col: str, keep: Iterable[str], out: str) -> DataFrame:
    keep = list(keep)
    return lines.select(*keep, F.posexplode(tokens(F.col(col))).alias("_pos", out)).select(
        *keep, (F.col("_pos") + 1).cast("int").alias("position"), out
    )


def explode_words(lines: DataFrame, col: str = "value", keep: Iterable[str] = ("file_id", "line_no")) -> DataFrame:
    """One row per word occurrence, with its 1-based position in the line."""
    return _explode(lines, words, col, keep, "word")


def explode_numbers(lines: DataFrame, col: str = "value", keep: Iterable[str] = ("file_id", "line_no")) -> DataFrame:
    """One row per integer-looking match, with its 1-based position in the line."""
    return _explode(lines, numbers, col, keep, "number")


def word_tokens(lines: DataFrame, col: str = "value", keep: Iterable[str] = ()) -> DataFrame:
    """Word occurrences without positions (the cheaper form for counting)."""
    return lines.select(*keep, F.explode(words(F.col(col))).alias("word"))


def number_tokens(lines: DataFrame, col: str = "value", keep: Iterable[str] = ()) -> DataFrame:
    """Number matches without positions (the cheaper form for counting)."""
    return lines.select(*keep, F.explode(numbers(F.col(col))).alias("number"))


def count_tokens(tokens: DataFrame, key: str, by: Iterable[str] = ()) -> DataFrame:
    """Occurrences per distinct token (per group in ``by``, when given).

    Spark aggregates partially before the shuffle, so a frequent token costs
    one row per task, not one per occurrence.
    """
    return tokens.groupBy(*by, key).agg(F.count(F.lit(1)).alias("occurrences"))


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of each distinct word, compared by exact code points."""
    return count_tokens(word_tokens(lines, col), "word")


def number_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of each distinct number text ('007' and '7' differ)."""
    return count_tokens(number_tokens(lines, col), "number")


def merge_counts(*tables: DataFrame, key: str) -> DataFrame:
    """Merges frequency tables: occurrences of equal keys add up."""
    if not tables:
        raise ValueError("merge_counts needs at least one table")
    union = None
    for t in tables:
        part = t.select(key, F.col("occurrences").cast("bigint"))
        union = part if union is None else union.unionByName(part)
    return union.groupBy(key).agg(F.sum("occurrences").cast("bigint").alias("occurrences"))


def partial_counts(partials: DataFrame, kind: str, key: str) -> DataFrame:
    """Rows of a stored partial-count table of one kind, as a frequency table."""
    return partials.filter(F.col("kind") == kind).select(
        F.col("token").alias(key), F.col("occurrences").cast("bigint")
    )


def word_document_frequency(lines: DataFrame, col: str = "value", doc: str = "file_id") -> DataFrame:
    """Per word: the number of files holding it and its total occurrences.

    Counting first per (word, file) keeps the distinct-file count cheap even
    for words that occur in every file.
    """
    per_file = count_tokens(word_tokens(lines, col, keep=[doc]), "word", by=[doc])
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("occurrences").cast("bigint").alias("occurrences"),
    )


def file_stats(lines: DataFrame, col: str = "value", doc: str = "file_id") -> DataFrame:
    """Per file: lines, words, numbers and the longest line in code points."""
    v = F.col(col)
    staged = lines.select(
        doc,
        F.coalesce(F.size(words(v)), F.lit(0)).cast("bigint").alias("w"),
        F.coalesce(F.size(numbers(v)), F.lit(0)).cast("bigint").alias("n"),
        F.char_length(v).cast("bigint").alias("chars"),
    )
    out = staged.groupBy(doc).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("w").cast("bigint").alias("words"),
        F.sum("n").cast("bigint").alias("numbers"),
        F.max("chars").cast("bigint").alias("longest_line"),
    )
    return out.select(
        doc,
        "lines",
        F.coalesce("words", F.lit(0).cast("bigint")).alias("words"),
        F.coalesce("numbers", F.lit(0).cast("bigint")).alias("numbers"),
        "longest_line",
    )


def lines_with_collection(lines: DataFrame, files: DataFrame, doc: str = "file_id") -> DataFrame:
    """Gives each line the collection of its file; lines without a file drop out.

    The file table has one row per text file, far smaller than the lines, so
    Spark may broadcast it when its measured size is under the broadcast
    threshold; otherwise this is a sort-merge join on the file id.
    """
    return lines.join(files.select(doc, "collection"), on=doc, how="inner")


def file_keywords(lines: DataFrame, top: int = 10, col: str = "value", doc: str = "file_id") -> DataFrame:
    """The ``top`` words of each file by occurrences * ln(files / files with the word), ties by byte order.

    Words are counted per file before they meet their number of files, so a
    word of every file costs one row per file.  The best words of a file are
    chosen within each task before the last shuffle.
    """
    per_file = count_tokens(word_tokens(lines, col, keep=[doc]), "word", by=[doc])
    spread = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    files = per_file.select(F.count_distinct(doc)).scalar()
    score = F.round(F.col("occurrences") * F.ln(files / F.col("files")), 6)
    best = Window.partitionBy(doc).orderBy(F.desc("score"), "word")
    return per_file.join(spread, "word").select(doc, "word", "occurrences", score.alias("score")).select(
        doc, F.row_number().over(best).alias("rank"), "word", "occurrences", "score").where(F.col("rank") <= top)
