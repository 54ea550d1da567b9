"""Loading the input tables of a folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads table ``name`` from ``folder``.

    Column pruning and filters reach the Parquet scan, so callers should
    select only what they use.
    """
    return spark.read.parquet(table_path(folder, name))
