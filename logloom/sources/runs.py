"""Tables that grow by whole runs, each a Parquet folder of its own.

A run is one delivery, job or micro-batch with a name.  Spark marks the folder
of a run that wrote everything; only marked folders count, so a stopped run
leaves nothing behind that readers see, and may simply be started again.  A
run that is done is not written a second time.  Nothing is ever rewritten or
deleted.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARK = "_SUCCESS"


def finished_runs(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of each finished run, by name in ascending order."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/run=*/{SUCCESS_MARK}")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    found = {}
    for path in sorted(f.getPath().getParent().toString() for f in files or []):
        # Of two attempts that both ended, the first in order counts.
        found.setdefault(path.rsplit("/run=", 1)[1].rsplit(".", 1)[0], path)
    return found


def write_run(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> bool:
    """Adds the rows of a run, unless a run of that name is done; says whether it did."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", name):
        raise ValueError(f"not a name for a run: {name!r}")
    if name in finished_runs(df.sparkSession, root):
        return False
    # Each attempt has a folder of its own, so that it never meets the files of a stopped one.
    df.write.parquet(f"{root.rstrip('/')}/run={name}.{uuid.uuid4().hex}", partitionBy=partition_by)
    return True


def read_runs(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of all finished runs; no rows if there are none."""
    paths = list(finished_runs(spark, root).values())
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).select(empty.columns) if paths else empty
