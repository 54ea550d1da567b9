"""Writing reports: delimited text, Snappy text and SequenceFile containers.

Report folders are new, time-stamped folders: the stamp is appended to the
prefix, and an existing folder is refused rather than overwritten.
"""

from __future__ import annotations

import datetime as _dt
import time as _time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.render import delimited_line
from logloom.operators.ranking import sorted_report
from logloom.session import path_exists


def local_time_stamp(now: _dt.datetime | None = None) -> str:
    """``_yyyyMMddHHmmss`` in local time (the access-log report's suffix)."""
    now = now or _dt.datetime.now()
    return now.strftime("_%Y%m%d%H%M%S")


def epoch_millis_stamp(now_ms: int | None = None) -> str:
    """Epoch milliseconds (the word and number reports' suffix)."""
    return str(int(_time.time() * 1000) if now_ms is None else int(now_ms))


class OutputExistsError(FileExistsError):
    """The report folder exists already; reports never overwrite."""


def _refuse_existing(spark: SparkSession, folder: str) -> None:
    if path_exists(spark, folder):
        raise OutputExistsError(f"output folder exists: {folder}")


def render_lines(df: DataFrame, columns: list[str], sep: str) -> DataFrame:
    """The table as unquoted ``sep``-joined text lines (column ``value``)."""
    return df.select(delimited_line([F.col(c) for c in columns], sep).alias("value"))


def delimited_sink(
    df: DataFrame,
    prefix: str,
    sep: str = "\t",
    stamp: str | None = None,
    columns: list[str] | None = None,
    key: list[str] | None = None,
    single_file: bool = False,
    compression: str | None = None,
) -> str:
    """Writes unquoted delimited lines to ``prefix + stamp``; returns that folder.

    ``columns`` (default: all) are joined by ``sep`` with no header, quoting
    or escaping.  ``key`` orders the output by its columns' values (binary,
    i.e. UTF-8 byte order for text), not by the rendered line.
    """
    spark = df.sparkSession
    folder = prefix + (stamp if stamp is not None else local_time_stamp())
    _refuse_existing(spark, folder)
    columns = columns or df.columns
    staged = df
    if key:
        staged = sorted_report(df, [F.col(k) for k in key], single_file)
    elif single_file:
        staged = df.repartition(1)
    writer = render_lines(staged, columns, sep).write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(folder)
    return folder


def snappy_text_sink(df: DataFrame, prefix: str, sep: str = ",", stamp: str | None = None,
                     columns: list[str] | None = None, key: list[str] | None = None,
                     single_file: bool = False) -> str:
    """:func:`delimited_sink` writing Snappy-compressed text files."""
    return delimited_sink(df, prefix, sep, stamp, columns, key, single_file, compression="snappy")


# Hadoop classes of the SequenceFile export: output format, key and value
# type, and the block codec.
SEQUENCE_FILE_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
TEXT_CLASS = "org.apache.hadoop.io.Text"
SNAPPY_CODEC = "org.apache.hadoop.io.compress.SnappyCodec"


def sequence_file_sink(df: DataFrame, folder: str, key: str = "key", value: str = "value",
                       codec: str = SNAPPY_CODEC) -> str:
    """Writes (key, value) text pairs as block-compressed SequenceFiles (Snappy by default).

    Spark has no DataFrame writer for this container, so the two string
    columns are handed to Hadoop's output format through the RDD API; the
    Python side only passes strings through.  An existing folder is refused.
    """
    spark = df.sparkSession
    _refuse_existing(spark, folder)
    conf = {
        "mapreduce.output.fileoutputformat.compress": "true",
        "mapreduce.output.fileoutputformat.compress.type": "BLOCK",
        "mapreduce.output.fileoutputformat.compress.codec": codec,
    }
    pairs = df.select(F.col(key).cast("string"), F.col(value).cast("string")).rdd.map(tuple)
    pairs.saveAsNewAPIHadoopFile(folder, SEQUENCE_FILE_FORMAT, keyClass=TEXT_CLASS, valueClass=TEXT_CLASS, conf=conf)
    return folder


def read_sequence_file(spark: SparkSession, folder: str) -> DataFrame:
    """Reads text-keyed, text-valued SequenceFiles as (key, value) rows."""
    rdd = spark.sparkContext.sequenceFile(folder, TEXT_CLASS, TEXT_CLASS)
    return spark.createDataFrame(rdd, "key string, value string")
