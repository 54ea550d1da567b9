"""Rendering figures as report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def average(total: Column, count: Column) -> Column:
    """Unrounded ``total / count`` as a double; null when count is 0."""
    return F.try_divide(total.cast("double"), count.cast("double"))


def double_text(x: Column) -> Column:
    """A double as the shortest text that reads back as the same value.

    Between 0.001 and ten million it prints in plain notation with at least
    one digit after the point (``24.6``, ``12343.0``); outside that range in
    scientific notation (``1.0E7``).  Spark's cast produces this form.
    """
    return x.cast("string")


def traffic_summary(total_bytes: Column, avg_bytes: Column, delimiter: str = ",") -> Column:
    """``total<delimiter>average``; the request count is not printed."""
    return F.concat(total_bytes.cast("string"), F.lit(delimiter), double_text(avg_bytes))


def delimited_line(columns: list[Column], sep: str) -> Column:
    """Columns joined by ``sep`` with no quoting; null renders as empty text."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in columns])
