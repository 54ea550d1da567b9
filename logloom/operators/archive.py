"""An archive of typed requests by day, filled from deliveries of raw log lines.

Every original line is archived once, however often and however late it is
delivered.  Lines that are not well formed, or whose time does not read, are
kept aside in the same folder, in the partition without a day: one write
stores a delivery as a whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators import logs
from logloom.operators.dedup import LINE_IDENTITY, dedup_log_lines
from logloom.operators.logtime import with_log_time
from logloom.sources.runs import finished_runs, read_runs, write_run

REQUEST_COLUMNS = ["line_id", "server", "log_time", "day", "ip", "request", "status", "bytes", "referer", "user_agent",
                   "browser"]
ARCHIVE_SCHEMA = ("line_id bigint, server string, file_path string, line_no bigint, log_time timestamp_ntz, ip string, "
                  "request string, status int, bytes bigint, referer string, user_agent string, browser string, "
                  "value string, day date")


def archive_delivery(log: DataFrame, archive: str, delivery: str) -> bool:
    """Adds a delivery of raw log lines to the archive; says whether it was new.

    Deliveries come in the order in which the collector received their lines,
    so of several copies of a line the one archived first is the original.
    Only the three columns that identify a line are read of earlier deliveries.
    """
    spark = log.sparkSession
    if delivery in finished_runs(spark, archive):
        return False
    fields = ["ip", "time_raw", "request", "status", "bytes_raw", "referer", "user_agent"]
    known = read_runs(spark, archive, ARCHIVE_SCHEMA).select(*LINE_IDENTITY)
    # Copies go first, whether well formed or not: bare lines take half the memory of split ones to sort.
    lines = dedup_log_lines(log.select("line_id", *LINE_IDENTITY, "received_at", "value")).join(
        known, LINE_IDENTITY, "left_anti")
    # The line itself is kept for those set aside.
    lines = lines.select("line_id", *LINE_IDENTITY, F.struct("value").alias("raw"), "value")
    fresh = with_log_time(logs.line_fields(lines, fields=fields, keep=["line_id", *LINE_IDENTITY, "raw"], browser=True))
    good = F.col("log_time").isNotNull()
    typed = fresh.withColumns({"status": F.col("status").cast("int"), "day": F.to_date("log_time"),
                               "value": F.when(~good, F.col("raw.value"))})
    names = [part.split()[0] for part in ARCHIVE_SCHEMA.split(", ")]
    # Days are gathered into few files, and very full days into several.
    return write_run(typed.select(*names).hint("rebalance", "day"), archive, delivery, partition_by=["day"])


def archived_requests(spark: SparkSession, archive: str) -> DataFrame:
    """The archived requests; a filter on ``day`` reads only the folders of that day."""
    return read_runs(spark, archive, ARCHIVE_SCHEMA).where("day IS NOT NULL").select(*REQUEST_COLUMNS)


def lines_set_aside(spark: SparkSession, archive: str) -> DataFrame:
    """The lines that are no requests or have no readable time: line_id and value."""
    return read_runs(spark, archive, ARCHIVE_SCHEMA).where("day IS NULL").select("line_id", "value")
