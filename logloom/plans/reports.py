"""Queries that write reports or stored tables and return what was written.

Outputs go to new folders under the shared checkpoint folder of the session
(``spark.checkpoint.dir``), so the returned rows are read back from files
any executor can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.render import traffic_summary
from logloom.operators import logs, text, upsert
from logloom.plans import access, jobs
from logloom.session import scratch_path
from logloom.sources.sinks import (
    delimited_sink,
    read_sequence_file,
    sequence_file_sink,
    snappy_text_sink,
)
from logloom.sources.tables import read_table, table_path

# The access-log report line: ip, total bytes and average bytes, comma-separated.
REPORT_COLUMNS = ["ip", "total_bytes", "avg_bytes"]


def delimited_report_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the client traffic table as ``ip,total,average`` lines; reads them back."""
    out = delimited_sink(access.traffic_by_ip(spark, folder), scratch_path(spark, "report"), sep=",",
                         columns=REPORT_COLUMNS, key=["ip"])
    return spark.read.text(out).select(F.col("value").alias("line"))


def snappy_text_sink_query(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the report lines as Snappy-compressed text; reads them back."""
    out = snappy_text_sink(access.traffic_by_ip(spark, folder), scratch_path(spark, "snappy"), sep=",",
                           columns=REPORT_COLUMNS, key=["ip"])
    return spark.read.text(out).select(F.col("value").alias("line"))


def sequence_file_export(spark: SparkSession, folder: str) -> DataFrame:
    """Exports ``ip -> total,average`` as block-compressed SequenceFiles; reads them back."""
    traffic = access.traffic_by_ip(spark, folder)
    pairs = traffic.select(
        F.col("ip").alias("key"), traffic_summary(F.col("total_bytes"), F.col("avg_bytes")).alias("value")
    )
    out = sequence_file_sink(pairs, scratch_path(spark, "seqfile"))
    return read_sequence_file(spark, out)


def access_log_report(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the access-log job over the access_log table; returns the client table."""
    rep = jobs.access_log_report(spark, table_path(folder, "access_log"), scratch_path(spark, "access-report"))
    return rep.traffic


def word_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the word-count job over corpus_lines; returns the counts read back."""
    return jobs.word_count_report(spark, table_path(folder, "corpus_lines"), scratch_path(spark, "words-"))[1]


def number_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the number-count job over corpus_lines; returns the counts read back."""
    return jobs.number_count_report(spark, table_path(folder, "corpus_lines"), scratch_path(spark, "numbers-"))[1]


def traffic_summary_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stores merged earlier summaries, then folds the access log into them."""
    table = scratch_path(spark, "traffic-summary")
    upsert.add_traffic_summary(table, "earlier", logs.merge_traffic(read_table(spark, folder, "traffic_partials")))
    upsert.upsert_traffic(table, "log", read_table(spark, folder, "access_log").select("line_id", "value"))
    return upsert.stored_traffic(spark, table)


def word_count_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stores merged earlier word counts, then folds the corpus lines into them."""
    table = scratch_path(spark, "word-counts")
    partials = read_table(spark, folder, "count_partials").select("kind", "token", "occurrences")
    upsert.add_word_counts(table, "earlier", text.merge_counts(text.partial_counts(partials, "word", "word"), key="word"))
    upsert.upsert_word_counts(table, "lines", read_table(spark, folder, "corpus_lines").select("file_id", "line_no", "value"))
    return upsert.stored_word_counts(spark, table)


# Expected-result SQL: the jobs return the rows of the plain queries they report on,
# and the upserts the merge of stored and new rows.
ACCESS_LOG_REPORT_SQL = access.TRAFFIC_BY_IP_SQL
TRAFFIC_SUMMARY_UPSERT_SQL = access.TRAFFIC_SUMMARY_UPSERT_SQL

# The report line is the client, a comma, then the traffic summary.
DELIMITED_REPORT_SINK_SQL = "SELECT ip || ',' || summary AS line FROM (" + access.TRAFFIC_REPORT_LINES_SQL + ")"
SNAPPY_TEXT_SINK_QUERY_SQL = DELIMITED_REPORT_SINK_SQL
SEQUENCE_FILE_EXPORT_SQL = "SELECT ip AS key, summary AS value FROM (" + access.TRAFFIC_REPORT_LINES_SQL + ")"
