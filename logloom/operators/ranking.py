"""Ordering whole results and picking their top rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bits of monotonically_increasing_id() that hold the row index in a partition.
_ROW_BITS = 33


def sorted_report(df: DataFrame, key: list[Column], single_file: bool = False) -> DataFrame:
    """Orders a whole result by ``key`` (binary order: UTF-8 byte order for text).

    With ``single_file`` the rows go to one task after aggregation and are
    sorted there, for a report that must be one file (the aggregation itself
    stays parallel).  Otherwise the sort is distributed by range: partitions
    are ordered among themselves and inside, and no task sees all rows.
    """
    if single_file:
        return df.repartition(1).sortWithinPartitions(*key)
    return df.orderBy(*key)


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Sorts a whole table and numbers its rows 1, 2, ... in that order.

    The sort is distributed (range partitioning); no single task sees all
    rows.  The sorted table is checkpointed to the shared checkpoint folder so
    that counting rows per partition and numbering them read the very same
    partitions.  The per-partition counts hold one row per partition, so
    broadcasting them is bounded by the partition count, not the data.  The
    numbered partitions stay in sort order, so no second shuffle is needed.
    """
    from logloom.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    row_in_part = F.col("_mid") - F.shiftleft(part, _ROW_BITS)
    numbered = ordered.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    cols = [c for c in df.columns]
    return numbered.select(
        (F.col("_offset") + row_in_part + 1).cast("bigint").alias(name), *cols
    ).sortWithinPartitions(name)


def top_k(df: DataFrame, k: int, order: list[Column], name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by a merge
    of at most ``k`` rows per task, so the whole table is never sorted.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias(name), *df.columns)
