"""Operators over the UTC log time of accepted requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.logtime import log_time_utc, utc_hour, utc_micros

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def with_log_time(requests: DataFrame, raw: str = "time_raw", out: str = "log_time") -> DataFrame:
    """Adds the UTC log time; null where the time field does not read.

    The operators below leave such rows out by counting only non-null times
    and dropping groups without any after aggregating.  Filtering first would
    let Catalyst copy the (large) time expression into the filter as well as
    the projection.
    """
    return requests.withColumn(out, log_time_utc(F.col(raw)))


def _timed_count() -> Column:
    return F.count("log_time")


def hourly_traffic_by_ip(timed: DataFrame) -> DataFrame:
    """Requests and bytes per (UTC hour, client)."""
    return timed.groupBy(utc_hour(F.col("log_time")).alias("hour"), "ip").agg(
        _timed_count().alias("requests"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
    ).filter(F.col("requests") > 0)


def client_hourly_profile(timed: DataFrame) -> DataFrame:
    """Requests and bytes per client per UTC hour of the day (0 to 23).

    A client whose requests cluster in a few hours of every day runs on a
    schedule; crawlers and batch fetchers show up this way.
    """
    return timed.groupBy("ip", F.hour("log_time").alias("hour_of_day")).agg(
        _timed_count().alias("requests"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
    ).filter(F.col("requests") > 0)


def daily_traffic_by_server(timed: DataFrame) -> DataFrame:
    """Requests, bytes and distinct clients per (server, UTC day)."""
    return timed.groupBy("server", F.to_date("log_time").alias("day")).agg(
        _timed_count().alias("requests"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
        F.countDistinct("ip").alias("clients"),
    ).filter(F.col("requests") > 0)


def client_activity_span(timed: DataFrame) -> DataFrame:
    """First and last UTC log time, active UTC days and requests per client."""
    return timed.groupBy("ip").agg(
        F.min("log_time").alias("first_seen"),
        F.max("log_time").alias("last_seen"),
        F.countDistinct(F.to_date("log_time")).alias("active_days"),
        _timed_count().alias("requests"),
    ).filter(F.col("requests") > 0)


def _floor_seconds(micros):
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_SECOND))) / F.lit(MICROS_PER_SECOND)).cast("bigint")


def late_arrivals_by_server(timed: DataFrame) -> DataFrame:
    """Per server: timed lines, lines received over an hour late, largest delay."""
    delay = utc_micros(F.col("received_at")) - utc_micros(F.col("log_time"))
    staged = timed.select("server", delay.alias("delay_us"))
    return staged.groupBy("server").agg(
        F.count("delay_us").alias("lines"),
        F.coalesce(F.sum((F.col("delay_us") > MICROS_PER_HOUR).cast("bigint")), F.lit(0).cast("bigint")).alias(
            "late_lines"
        ),
        _floor_seconds(F.max("delay_us")).alias("max_delay_seconds"),
    ).filter(F.col("lines") > 0)


def client_sessions(timed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Splits each client's requests into sessions at gaps over ``gap_minutes``.

    A single client may send a large share of all lines, so sessions are not
    built with one window over each client's rows.  Time is cut into buckets
    exactly ``gap_minutes`` wide: two requests in one bucket are less than the
    gap apart, so a client's bucket always lies inside one session.

    1. requests aggregate per (client, bucket) into first and last time,
       count and bytes; partial aggregation collapses a busy client per task;
    2. a client's buckets are chained in time order, starting a new session
       where a bucket begins more than the gap after the previous one ended.
       This window sees at most one row per active bucket of a client, however
       many requests the client sent.
    """
    gap_us = int(gap_minutes) * 60 * MICROS_PER_SECOND
    micros = utc_micros(F.col("log_time"))
    bucket = ((micros - F.pmod(micros, F.lit(gap_us))) / F.lit(gap_us)).cast("bigint")
    segments = (
        timed.groupBy("ip", bucket.alias("bucket"))
        .agg(
            F.min("log_time").alias("start"),
            F.max("log_time").alias("end"),
            _timed_count().alias("n"),
            F.sum("bytes").cast("bigint").alias("b"),
        )
        .filter(F.col("n") > 0)
    )
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    w = Window.partitionBy("ip").orderBy("start")
    previous_end = F.lag("end").over(w)
    starts = F.when(previous_end.isNull() | (F.col("start") > previous_end + gap), 1).otherwise(0)
    chained = segments.withColumn(
        "sid", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return chained.groupBy("ip", "sid").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum("n").cast("bigint").alias("requests"),
        F.sum("b").cast("bigint").alias("total_bytes"),
    ).drop("sid")


def page_transitions(visits: DataFrame, gap_minutes: int = 30, part_hours: int = 3) -> DataFrame:
    """How often a request for one path follows one for another, within ``gap_minutes``, and for how many clients.

    ``visits`` has ip, path, log_time and the columns of a line's identity,
    which order requests of the same second.

    A single client may send a large share of all requests, so its rows are
    not put in order as a whole.  Time is cut into parts; the requests of the
    last minutes of each part are carried over into the next one, where they
    only serve as predecessors.
    """
    part_us, gap_us = part_hours * MICROS_PER_HOUR, gap_minutes * 60 * MICROS_PER_SECOND
    micros = utc_micros(F.col("log_time"))
    rows = visits.select("ip", "path", "server", "file_path", "line_no", micros.alias("at"))
    part = F.floor(F.col("at") / part_us)
    near_end = F.pmod("at", F.lit(part_us)) >= part_us - gap_us
    parts = F.when(near_end, F.array(part, part + 1)).otherwise(F.array(part))
    order = Window.partitionBy("ip", "part").orderBy("at", "server", "file_path", "line_no")
    steps = (
        rows.select("*", F.posexplode(parts).alias("carried", "part"))
        .select("ip", "carried", "at", F.col("path").alias("to_path"), F.lag("path").over(order).alias("from_path"),
                F.lag("at").over(order).alias("before"))
        .where((F.col("carried") == 0) & (F.col("at") - F.col("before") <= gap_us))
    )
    by_client = steps.groupBy("from_path", "to_path", "ip").agg(F.count(F.lit(1)).alias("steps"))
    return by_client.groupBy("from_path", "to_path").agg(
        F.sum("steps").alias("steps"), F.count(F.lit(1)).alias("clients"))


def bandwidth_percentile(timed: DataFrame, percent: int = 95, minutes: int = 5) -> DataFrame:
    """Per server and UTC month: total bytes, and the largest and the ``percent``-th percentile volume of an interval.

    A month has all its intervals, also those without requests.  These have
    the lowest volumes, so the percentile is found by counting down from the
    largest one, and empty intervals are never created.
    """
    width = minutes * 60 * MICROS_PER_SECOND
    month = F.trunc("log_time", "month")
    volumes = timed.where(F.col("log_time").isNotNull()).groupBy(
        "server", month.alias("month"), F.floor(utc_micros(F.col("log_time")) / width).alias("interval")
    ).agg(F.sum("bytes").alias("volume"))
    intervals = F.day(F.last_day("month")) * (24 * 60 // minutes)
    # The smallest whole number of intervals that is at least the given share, counted from below.
    from_below = F.floor((intervals * percent + 99) / 100)
    downwards = Window.partitionBy("server", "month").orderBy(F.desc("volume"))
    ranked = volumes.select("*", F.row_number().over(downwards).alias("rank"))
    at_percentile = F.when(F.col("rank") == intervals - from_below + 1, F.col("volume"))
    return ranked.groupBy("server", "month").agg(
        F.sum("volume").cast("bigint").alias("total_bytes"), F.max("volume").cast("bigint").alias("peak_bytes"),
        F.coalesce(F.max(at_percentile), F.lit(0)).cast("bigint").alias(f"p{percent}_bytes"))


def daily_report_corrections(timed: DataFrame) -> DataFrame:
    """Per server and UTC day with late lines: the figures as published at the day's end, and as they are now."""
    day = F.to_date("log_time")
    rows = timed.where(F.col("log_time").isNotNull()).select(
        "server", day.alias("day"), "bytes", (F.to_date("received_at") <= day).alias("in_time"))
    found = rows.groupBy("server", "day").agg(
        F.count_if("in_time").alias("published_requests"),
        F.coalesce(F.sum(F.when(F.col("in_time"), F.col("bytes"))), F.lit(0)).cast("bigint").alias("published_bytes"),
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("total_bytes"))
    return found.where("requests > published_requests")
