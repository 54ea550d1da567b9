"""Removing collector re-deliveries of log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A log line's identity: the file it was written to and its line number there.
LINE_IDENTITY = ["server", "file_path", "line_no"]


def dedup_log_lines(log: DataFrame, identity: list[str] = LINE_IDENTITY) -> DataFrame:
    """Keeps one row per line identity: the earliest received, then smallest id.

    The ``row_number() = 1`` filter lets Spark apply a per-task group limit
    before the shuffle, so only the first copy of each identity per task is
    exchanged.  Identities are near-unique, so no partition grows hot.
    """
    w = Window.partitionBy(*identity).orderBy(F.col("received_at").asc(), F.col("line_id").asc())
    return log.withColumn("_copy", F.row_number().over(w)).filter(F.col("_copy") == 1).drop("_copy")
