"""Folding new input into a stored summary, once per input row.

A stored summary is a table that grows by runs.  Each run adds, in one write,
the summary of its new rows and the identities of these rows; the summary as a
whole is the merge of all finished runs.  So a stopped run counts for nothing,
and a row that comes again, in a rerun or in another delivery, adds nothing.
Runs on one table must follow each other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators import logs, text
from logloom.sources.runs import finished_runs, read_runs, write_run

LINE_ID = ["line_id"]
FILE_LINE = ["file_id", "line_no"]
# ``kind`` is the folder within a run: its summary, or the identities of its rows.
TRAFFIC_SCHEMA = "ip string, total_bytes bigint, requests bigint, line_id bigint, kind string"
WORDS_SCHEMA = "word string, occurrences bigint, file_id bigint, line_no bigint, kind string"


def _fold(table: str, run: str, lines: DataFrame, identity: list[str], schema: str,
          summarise: Callable[[DataFrame], DataFrame]) -> bool:
    """Adds the summary of the lines that no finished run has; says whether the run was new."""
    spark = lines.sparkSession
    if run in finished_runs(spark, table):
        return False
    # With ids that grow, this range lets Parquet skip the identities of earlier runs.
    low, high = lines.agg(F.min(identity[0]), F.max(identity[0])).first()
    known = read_runs(spark, table, schema).where(
        (F.col("kind") == "lines") & F.col(identity[0]).between(F.lit(low), F.lit(high))).select(*identity)
    fresh = lines.join(known, identity, "left_anti")
    rows = summarise(fresh).withColumn("kind", F.lit("summary")).unionByName(
        fresh.select(*identity, F.lit("lines").alias("kind")), allowMissingColumns=True)
    return write_run(rows, table, run, partition_by=["kind"])


def add_traffic_summary(table: str, run: str, summary: DataFrame) -> bool:
    """Adds traffic summed elsewhere, such as the merged results of earlier jobs."""
    rows = summary.select("ip", "total_bytes", "requests", F.lit("summary").alias("kind"))
    return write_run(rows, table, run, partition_by=["kind"])


def upsert_traffic(table: str, run: str, lines: DataFrame) -> bool:
    """Adds the traffic of new log lines, known by ``line_id``, to the stored per-client summary."""
    return _fold(table, run, lines, LINE_ID, TRAFFIC_SCHEMA,
                 lambda fresh: logs.traffic_by_ip(logs.requests_table(fresh)).drop("avg_bytes"))


def stored_traffic(spark: SparkSession, table: str) -> DataFrame:
    """The stored summary: ip, total_bytes, requests and avg_bytes."""
    return logs.merge_traffic(read_runs(spark, table, TRAFFIC_SCHEMA).where("kind = 'summary'"))


def add_word_counts(table: str, run: str, counts: DataFrame) -> bool:
    """Adds words counted elsewhere, such as the merged results of earlier jobs."""
    return write_run(counts.select("word", "occurrences", F.lit("summary").alias("kind")), table, run,
                     partition_by=["kind"])


def upsert_word_counts(table: str, run: str, lines: DataFrame) -> bool:
    """Adds the words of new text lines, known by ``file_id`` and ``line_no``, to the stored frequency table."""
    return _fold(table, run, lines, FILE_LINE, WORDS_SCHEMA, text.word_count)


def stored_word_counts(spark: SparkSession, table: str) -> DataFrame:
    """The stored frequency table: word and occurrences."""
    return text.merge_counts(read_runs(spark, table, WORDS_SCHEMA).where("kind = 'summary'"), key="word")
