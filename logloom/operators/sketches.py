"""Approximate aggregates that use small, bounded memory per task.

* distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``);
* quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``);
* heavy hitters use Spark's frequent-items sketch (``approx_top_k``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, out: str, by: list[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct values of ``col`` (per group in ``by``), as a double.

    ``rsd`` is the relative standard deviation of the estimate; each task
    keeps a register array of fixed size whatever the data volume.
    """
    est = F.approx_count_distinct(col, rsd=rsd).cast("double").alias(out)
    if by:
        # Groups whose values are all null (for example servers without an
        # accepted line) are left out.
        return df.groupBy(*by).agg(est, F.count(col).alias("_n")).filter(F.col("_n") > 0).drop("_n")
    return df.agg(est)


def approx_quantiles(df: DataFrame, col: str, qs: list[float], accuracy: int = 10000, out: str = "value") -> DataFrame:
    """One row per quantile ``q``: a value of ``col`` whose rank is within n/accuracy.

    The values returned are non-decreasing in ``q``.
    """
    arr = F.percentile_approx(col, [float(q) for q in qs], accuracy).alias("_v")
    row = df.agg(arr)
    qcol = F.array(*[F.lit(float(q)) for q in qs])
    return row.select(F.explode(F.arrays_zip(qcol.alias("q"), F.col("_v").alias(out))).alias("_z")).select(
        F.col("_z.q").alias("q"), F.col(f"_z.{out}").alias(out)
    )


def heavy_hitters(df: DataFrame, key: str, support: float, max_error: float, out: str) -> DataFrame:
    """Keys holding at least ``support`` of all non-null rows, with approximate counts.

    Each task keeps a sketch of bounded size, so that few rows reach the
    shuffle however many distinct keys there are.  With N rows in all, a
    reported count is within ``max_error * N`` of the true one.  Every key with
    ``support * N`` rows is reported, and none with fewer than
    ``support * N / 2``, provided ``max_error <= support / 2``.
    """
    if max_error > support / 2:
        raise ValueError("max_error must be at most half of support")
    # The sketch errs by at most 3.5 / (tracked items) of all rows.
    tracked = math.ceil(3.5 / max_error)
    reported = math.ceil(1.0 / (support - max_error)) + 1
    found = df.where(F.col(key).isNotNull()).agg(
        F.call_function("approx_top_k", F.col(key), F.lit(reported), F.lit(tracked)).alias("top"), F.count(F.lit(1)).alias("rows"))
    return found.select("rows", F.inline("top")).where(
        F.col("count") >= F.col("rows") * F.lit(support - max_error)).select(
        F.col("item").alias(key), F.col("count").cast("bigint").alias(out))
