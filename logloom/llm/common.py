"""Helpers shared by the training-data operators."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.session import checkpoint_dir, scratch_path


def text_or_empty(text: str | Column = "text") -> Column:
    """The text of a row, with null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def saved(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder and reads it from there.

    Later steps then see the very same rows however often they run, and a
    lost executor costs no recomputation.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like ``saved``, but as compressed Parquet, of which later steps read only the columns they need."""
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table of known size, written into the plan as one JSON literal."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(parsed))


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """Marks ``df`` for broadcasting if it has at most ``rows`` rows.

    A larger table is returned as it is, so that Spark joins it by a shuffle.
    ``df`` should be cheap to count, such as a saved table.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def with_group_rank(df: DataFrame, group: list[str], chunk: str, order: list[Column], name: str) -> DataFrame:
    """Numbers the rows of each group from 0, however large a group is.

    ``chunk`` names a column that splits every group into parts that fit one
    task, such as the input partition of a row.  Rows are numbered within
    each part, and each part starts where the part before it ends.  ``df``
    must be a saved table, since it is read twice.  Groups compare null as
    equal to null.
    """
    keys = [*group, chunk]
    before = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        .select(*[F.col(k).alias(f"_{k}") for k in keys],
                F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    inside = df.withColumn("_inside", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1)
    same = None
    for k in keys:
        equal = F.col(k).eqNullSafe(F.col(f"_{k}"))
        same = equal if same is None else same & equal
    return inside.join(starts, same).select(
        *df.columns, (F.col("_start") + F.col("_inside")).cast("bigint").alias(name))
