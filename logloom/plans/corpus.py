"""Queries over the text corpus and partial counts, with SQL stating each expected result.

The SQL constants (DuckDB dialect) state what each query returns without
sharing code with the Spark plans; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators import ranking, sketches, text
from logloom.sources.tables import read_table

# Words: maximal runs free of space, tab, LF, CR and form feed.
WORD_RE2 = r"[^ \t\n\r\f]+"
# Numbers: ASCII digits with at most one directly preceding minus.
NUMBER_RE2 = r"-?[0-9]+"

EXPLODE_WORDS_SQL = (
    "SELECT file_id, line_no, CAST(generate_subscripts(w, 1) AS INTEGER) AS position, unnest(w) AS word "
    f"FROM (SELECT file_id, line_no, regexp_extract_all(value, '{WORD_RE2}') AS w FROM corpus_lines)"
)

EXPLODE_NUMBERS_SQL = (
    "SELECT file_id, line_no, CAST(generate_subscripts(w, 1) AS INTEGER) AS position, unnest(w) AS number "
    f"FROM (SELECT file_id, line_no, regexp_extract_all(value, '{NUMBER_RE2}') AS w FROM corpus_lines)"
)

WORD_COUNT_SQL = (
    "SELECT word, count(*) AS occurrences FROM "
    f"(SELECT unnest(regexp_extract_all(value, '{WORD_RE2}')) AS word FROM corpus_lines) GROUP BY word"
)

NUMBER_COUNT_SQL = (
    "SELECT number, count(*) AS occurrences FROM "
    f"(SELECT unnest(regexp_extract_all(value, '{NUMBER_RE2}')) AS number FROM corpus_lines) GROUP BY number"
)

MERGE_WORD_COUNTS_SQL = (
    "SELECT token AS word, CAST(sum(occurrences) AS BIGINT) AS occurrences FROM count_partials "
    "WHERE kind = 'word' GROUP BY token"
)

MERGE_NUMBER_COUNTS_SQL = (
    "SELECT token AS number, CAST(sum(occurrences) AS BIGINT) AS occurrences FROM count_partials "
    "WHERE kind = 'number' GROUP BY token"
)

SORTED_WORD_REPORT_SQL = (
    "SELECT row_number() OVER (ORDER BY word) AS position, word, occurrences FROM (" + WORD_COUNT_SQL + ")"
)

WORD_COUNT_BY_COLLECTION_SQL = (
    "SELECT f.collection, w.word, count(*) AS occurrences FROM "
    f"(SELECT file_id, unnest(regexp_extract_all(value, '{WORD_RE2}')) AS word FROM corpus_lines) AS w "
    "JOIN corpus_files AS f ON f.file_id = w.file_id GROUP BY f.collection, w.word"
)

NUMBER_COUNT_BY_COLLECTION_SQL = (
    "SELECT f.collection, n.number, count(*) AS occurrences FROM "
    f"(SELECT file_id, unnest(regexp_extract_all(value, '{NUMBER_RE2}')) AS number FROM corpus_lines) AS n "
    "JOIN corpus_files AS f ON f.file_id = n.file_id GROUP BY f.collection, n.number"
)

WORD_DOCUMENT_FREQUENCY_SQL = (
    "SELECT word, count(DISTINCT file_id) AS files, count(*) AS occurrences FROM "
    f"(SELECT file_id, unnest(regexp_extract_all(value, '{WORD_RE2}')) AS word FROM corpus_lines) GROUP BY word"
)

CORPUS_FILE_STATS_SQL = (
    "SELECT file_id, count(*) AS lines, "
    f"CAST(coalesce(sum(len(regexp_extract_all(value, '{WORD_RE2}'))), 0) AS BIGINT) AS words, "
    f"CAST(coalesce(sum(len(regexp_extract_all(value, '{NUMBER_RE2}'))), 0) AS BIGINT) AS numbers, "
    "CAST(max(length(value)) AS BIGINT) AS longest_line FROM corpus_lines GROUP BY file_id"
)

WORD_COUNT_DISTINCT_ROWS_SQL = (
    "SELECT word, count(*) AS occurrences FROM (SELECT unnest(regexp_extract_all(value, "
    f"'{WORD_RE2}')) AS word FROM (SELECT DISTINCT file_id, line_no, value FROM corpus_lines)) GROUP BY word"
)

TOP_WORDS_SQL = (
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank, "
    "word, occurrences FROM (" + WORD_COUNT_SQL + ")) WHERE rank <= 100"
)

FILE_KEYWORDS_SQL = (
    "WITH c AS (SELECT file_id, word, count(*) AS occurrences FROM "
    f"(SELECT file_id, unnest(regexp_extract_all(value, '{WORD_RE2}')) AS word FROM corpus_lines) GROUP BY ALL), "
    "scored AS (SELECT file_id, word, occurrences, round(occurrences * ln((SELECT count(DISTINCT file_id) FROM c) / "
    "count(*) OVER (PARTITION BY word)), 6) AS score FROM c) "
    "SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY score DESC, word) AS INTEGER) AS rank, "
    "word, occurrences, score FROM scored QUALIFY rank <= 10"
)

WORD_COUNT_UPSERT_SQL = (
    "SELECT word, CAST(sum(occurrences) AS BIGINT) AS occurrences FROM ("
    "SELECT token AS word, occurrences FROM count_partials WHERE kind = 'word' UNION ALL "
    f"SELECT unnest(regexp_extract_all(value, '{WORD_RE2}')) AS word, 1 AS occurrences FROM corpus_lines"
    ") GROUP BY word"
)


def _lines(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return read_table(spark, folder, "corpus_lines").select(*cols)


def explode_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every word occurrence of every line, with file, line and position."""
    return text.explode_words(_lines(spark, folder, "file_id", "line_no", "value"))


def explode_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Every integer-looking match of every line, with file, line and position."""
    return text.explode_numbers(_lines(spark, folder, "file_id", "line_no", "value"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each distinct word over all lines."""
    return text.word_count(_lines(spark, folder, "value"))


def number_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each distinct number text over all lines."""
    return text.number_count(_lines(spark, folder, "value"))


def merge_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Partial word counts of earlier runs merged into one table."""
    partials = read_table(spark, folder, "count_partials").select("kind", "token", "occurrences")
    return text.merge_counts(text.partial_counts(partials, "word", "word"), key="word")


def merge_number_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Partial number counts of earlier runs merged into one table."""
    partials = read_table(spark, folder, "count_partials").select("kind", "token", "occurrences")
    return text.merge_counts(text.partial_counts(partials, "number", "number"), key="number")


def sorted_word_report(spark: SparkSession, folder: str) -> DataFrame:
    """The word counts numbered in UTF-8 byte order of the word."""
    return ranking.with_position(word_count(spark, folder), [F.col("word").asc()])


def word_count_by_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word per text collection."""
    lines = text.lines_with_collection(
        _lines(spark, folder, "file_id", "value"), read_table(spark, folder, "corpus_files")
    )
    return text.count_tokens(text.word_tokens(lines, keep=["collection"]), "word", by=["collection"])


def number_count_by_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each number text per text collection."""
    lines = text.lines_with_collection(
        _lines(spark, folder, "file_id", "value"), read_table(spark, folder, "corpus_files")
    )
    return text.count_tokens(text.number_tokens(lines, keep=["collection"]), "number", by=["collection"])


def word_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per word: files containing it and total occurrences."""
    return text.word_document_frequency(_lines(spark, folder, "file_id", "value"))


def corpus_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, words, numbers and longest line per text file."""
    return text.file_stats(_lines(spark, folder, "file_id", "value"))


def word_count_distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts with lines ingested twice (equal in every column) counted once."""
    lines = _lines(spark, folder, "file_id", "line_no", "value").dropDuplicates(["file_id", "line_no", "value"])
    return text.word_count(lines)


def top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k most frequent words (ties by word)."""
    return ranking.top_k(word_count(spark, folder), k, [F.col("occurrences").desc(), F.col("word").asc()])


def file_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most telling words of every text file."""
    return text.file_keywords(_lines(spark, folder, "file_id", "value"))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated vocabulary size (HyperLogLog++, 1% deviation)."""
    return sketches.approx_distinct(text.word_tokens(_lines(spark, folder, "value")), "word", "words_estimate")


def approx_heavy_hitter_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words with at least 0.1% of all occurrences, counts within 0.01%."""
    tokens = text.word_tokens(_lines(spark, folder, "value"))
    return sketches.heavy_hitters(tokens, "word", support=0.001, max_error=0.0001, out="occurrences_estimate")
