"""Reading plain and compressed text files as lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import repaired_utf8


def text_scan(spark: SparkSession, path: str, repair_utf8: bool = True, file_column: str | None = None) -> DataFrame:
    """One row per line (column ``value``) of a file, folder or glob.

    Lines end at LF, CR or CRLF; the terminator is not part of the value.  A
    leading UTF-8 byte-order mark is dropped, compressed files (such as
    ``.gz``) are decompressed by their extension, and files whose names start
    with ``_`` or ``.`` are skipped.  With ``repair_utf8`` invalid byte
    sequences become U+FFFD, as a UTF-8 decoder would read them, so two
    different broken bytes do not make two different keys.  ``file_column``
    names a column for the path of the file that a line comes from.

    Plain text splits into many tasks per file; a gzip file cannot be split
    and is read by one task, so large inputs should come as many files or in
    a splittable codec such as bzip2.
    """
    lines = spark.read.text(path)
    value = repaired_utf8(F.col("value")).alias("value") if repair_utf8 else F.col("value")
    return lines.select(*([F.col("_metadata.file_path").alias(file_column)] if file_column else []), value)
