"""Access-log operators: validate, split, clean, label and aggregate requests.

The input is a table of log lines with a ``value`` column (one raw line) and
any other columns the caller wants carried along, such as ``line_id``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions import fields as fx
from logloom.functions import logline as lx
from logloom.functions.render import average, traffic_summary


def parse_access_log(
    lines: DataFrame,
    value: str = "value",
    keep: Iterable[str] | None = None,
    fields: Iterable[str] | None = None,
) -> DataFrame:
    """Keep the well-formed lines and split each into its text fields.

    ``keep`` lists input columns carried to the output (default: all but
    ``value``); ``fields`` selects which of the nine fields to extract
    (default: all, in line order).  The line is matched against the grammar
    once, for the test and the fields together (see ``packed_fields``).
    """
    keep = [c for c in lines.columns if c != value] if keep is None else list(keep)
    wanted = lx.FIELD_NAMES if fields is None else list(fields)
    v = F.col(value)
    # The one-element inline makes the match a generated column: the
    # acceptance filter stays above it instead of being copied below the
    # projection, so each line is matched once.
    packed = F.struct(v.alias("_value"), lx.packed_fields(v, wanted).alias("_packed"))
    staged = lines.select(*keep, F.inline(F.array(packed))).filter(F.col("_packed") != F.col("_value"))
    exprs = lx.unpack_fields(F.col("_packed"), wanted)
    return staged.select(*keep, *[exprs[f].alias(f) for f in wanted])


def rejected_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """The lines :func:`parse_access_log` drops, unchanged (null included)."""
    return lines.filter(~lx.is_log_line(F.col(value)))


def with_response_bytes(requests: DataFrame, raw: str = "bytes_raw", out: str = "bytes") -> DataFrame:
    """Adds the byte count of the size field (0 when it is not plain digits)."""
    return requests.withColumn(out, fx.response_bytes(F.col(raw)))


def with_browser_family(requests: DataFrame, agent: str = "user_agent", out: str = "browser") -> DataFrame:
    """Adds the browser family taken from the start of the user agent."""
    return requests.withColumn(out, fx.browser_family(F.col(agent)))


def requests_table(lines: DataFrame, keep: Iterable[str] = (), fields: Iterable[str] = ("ip", "bytes_raw"),
                   browser: bool = False, value: str = "value") -> DataFrame:
    """Accepted requests with ``bytes`` (and ``browser`` when asked).

    Only the fields needed are extracted, so the common reports match each
    line against the grammar once.
    """
    wanted = list(fields)
    if "bytes_raw" not in wanted:
        wanted.append("bytes_raw")
    if browser and "user_agent" not in wanted:
        wanted.append("user_agent")
    parsed = parse_access_log(lines, value=value, keep=list(keep), fields=wanted)
    parsed = with_response_bytes(parsed)
    if browser:
        parsed = with_browser_family(parsed)
    return parsed


def line_fields(lines: DataFrame, fields: Iterable[str] = ("ip", "bytes_raw"), keep: Iterable[str] = (),
                browser: bool = False, value: str = "value") -> DataFrame:
    """Every line, with the chosen fields for accepted lines and nulls otherwise.

    Adds ``accepted`` and, for accepted lines, ``bytes`` (and ``browser``).
    The aggregations below count only non-null values and drop empty groups
    afterwards, so they can take this table directly: each line is then
    matched against the grammar exactly once.  (A row filter on acceptance
    would be copied by the optimizer below the projection, matching each
    accepted line twice.)
    """
    keep = list(keep)
    wanted = list(fields)
    if "bytes_raw" not in wanted:
        wanted.append("bytes_raw")
    if browser and "user_agent" not in wanted:
        wanted.append("user_agent")
    v = F.col(value)
    staged = lines.select(*keep, v.alias("_value"), lx.packed_fields(v, wanted).alias("_packed"))
    ok = F.coalesce(F.col("_packed") != F.col("_value"), F.lit(False))
    exprs = lx.unpack_fields(F.col("_packed"), wanted)
    out = staged.select(*keep, ok.alias("accepted"), *[F.when(ok, exprs[f]).alias(f) for f in wanted])
    out = out.withColumn("bytes", F.when(F.col("accepted"), fx.response_bytes(F.col("bytes_raw"))))
    if browser:
        out = out.withColumn("browser", F.when(F.col("accepted"), fx.browser_family(F.col("user_agent"))))
    return out


def _with_average(df: DataFrame) -> DataFrame:
    return df.withColumn("avg_bytes", average(F.col("total_bytes"), F.col("requests")))


def traffic_by_ip(requests: DataFrame) -> DataFrame:
    """Total bytes, request count and unrounded average bytes per client.

    Takes accepted requests, or all lines from :func:`line_fields` (rows
    without a client count nowhere).
    """
    out = requests.groupBy("ip").agg(
        F.sum("bytes").cast("bigint").alias("total_bytes"),
        F.count("ip").alias("requests"),
    ).filter(F.col("requests") > 0)
    return _with_average(out)


def traffic_by_ip_and_browser(requests: DataFrame) -> DataFrame:
    """Requests and bytes per (client, browser family), from one pass."""
    return requests.groupBy("ip", "browser").agg(
        F.count("ip").alias("requests"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
    ).filter(F.col("requests") > 0)


def browser_counts(requests: DataFrame) -> DataFrame:
    """Accepted requests per browser family; only families that occur."""
    return requests.groupBy("browser").agg(F.count("browser").alias("requests")).filter(F.col("requests") > 0)


def traffic_from_ip_browser(summary: DataFrame) -> DataFrame:
    """Rolls an (ip, browser) summary up to the per-client traffic table."""
    out = summary.groupBy("ip").agg(
        F.sum("total_bytes").cast("bigint").alias("total_bytes"),
        F.sum("requests").cast("bigint").alias("requests"),
    )
    return _with_average(out)


def browsers_from_ip_browser(summary: DataFrame) -> DataFrame:
    """Rolls an (ip, browser) summary up to requests per browser family."""
    return summary.groupBy("browser").agg(F.sum("requests").cast("bigint").alias("requests"))


def merge_traffic(*tables: DataFrame) -> DataFrame:
    """Merges traffic summaries: totals and counts add, averages are re-derived.

    Each input needs ``ip``, ``total_bytes`` and ``requests``; other columns
    are ignored.  Merging is associative, so summaries of any split of the
    data merge to the summary of the whole.
    """
    if not tables:
        raise ValueError("merge_traffic needs at least one table")
    union = None
    for t in tables:
        part = t.select("ip", F.col("total_bytes").cast("bigint"), F.col("requests").cast("bigint"))
        union = part if union is None else union.unionByName(part)
    out = union.groupBy("ip").agg(
        F.sum("total_bytes").cast("bigint").alias("total_bytes"),
        F.sum("requests").cast("bigint").alias("requests"),
    )
    return _with_average(out)


def without_repeated_runs(partials: DataFrame) -> DataFrame:
    """Stored summaries with runs that were loaded twice counted once: ip, total_bytes and requests."""
    return partials.select("run_label", "ip", "total_bytes", "requests").distinct().drop("run_label")


def traffic_comparison(before: DataFrame, now: DataFrame) -> DataFrame:
    """Each client's traffic in two periods, 0 where it sent nothing, and the change in bytes."""
    figure = lambda side, name: F.coalesce(F.col(f"{side}.{name}"), F.lit(0).cast("bigint"))
    both = before.alias("before").join(now.alias("now"), "ip", "full_outer")
    return both.select(
        "ip", figure("before", "total_bytes").alias("previous_bytes"), figure("before", "requests").alias("previous_requests"),
        figure("now", "total_bytes").alias("bytes"), figure("now", "requests").alias("requests"),
        (figure("now", "total_bytes") - figure("before", "total_bytes")).alias("bytes_change"))


def stored_summary_audit(partials: DataFrame) -> DataFrame:
    """Per stored run: its rows and clients, and what is wrong with them.

    ``repeated_rows`` come from loading a run again, ``conflicting_clients``
    have several figures in one run, and ``damaged_rows`` have a negative
    total, as 32-bit totals that overflowed do.  Equal rows are counted first,
    then the figures of each client, so no distinct count multiplies rows.
    """
    equal = partials.groupBy("run_label", "ip", "total_bytes", "requests").agg(F.count(F.lit(1)).alias("rows"))
    clients = equal.groupBy("run_label", "ip").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("figures"),
        F.sum(F.when(F.col("total_bytes") < 0, F.col("rows")).otherwise(0)).alias("damaged"))
    return clients.groupBy("run_label").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("clients"),
        (F.sum("rows") - F.sum("figures")).alias("repeated_rows"),
        F.count_if(F.col("figures") > 1).alias("conflicting_clients"), F.sum("damaged").alias("damaged_rows"))


def traffic_report_lines(traffic: DataFrame, delimiter: str = ",") -> DataFrame:
    """Each client's ``total<delimiter>average`` as the report prints it."""
    return traffic.select("ip", traffic_summary(F.col("total_bytes"), F.col("avg_bytes"), delimiter).alias("summary"))


def status_code_counts(requests: DataFrame) -> DataFrame:
    """Requests and bytes per response status text."""
    return requests.groupBy("status").agg(
        F.count("status").alias("requests"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
    ).filter(F.col("requests") > 0)


def referer_counts(requests: DataFrame) -> DataFrame:
    """Requests per referer text, compared exactly."""
    return requests.groupBy("referer").agg(F.count("referer").alias("requests")).filter(F.col("requests") > 0)


def browser_family_traffic(requests: DataFrame) -> DataFrame:
    """Requests, bytes, distinct clients and average bytes per family."""
    out = requests.groupBy("browser").agg(
        F.count("browser").alias("requests"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
        F.countDistinct("ip").alias("clients"),
    ).filter(F.col("requests") > 0)
    return out.withColumn("avg_bytes", average(F.col("total_bytes"), F.col("requests"))).select(
        "browser", "requests", "total_bytes", "clients", "avg_bytes"
    )


def error_rate_by_client(requests: DataFrame) -> DataFrame:
    """Requests, error requests (status 400-599) and their share per client."""
    out = requests.groupBy("ip").agg(
        F.count("ip").alias("requests"),
        F.sum(fx.is_error_status(F.col("status")).cast("bigint")).alias("error_requests"),
    ).filter(F.col("requests") > 0)
    return out.withColumn("error_share", average(F.col("error_requests"), F.col("requests")))


def requested_paths(requests: DataFrame) -> DataFrame:
    """Requests per URL path, for requests shaped ``METHOD PATH PROTOCOL``."""
    paths = requests.select(fx.request_path(F.col("request")).alias("path"))
    return paths.groupBy("path").agg(F.count("path").alias("requests")).filter(F.col("requests") > 0)


def line_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row: all lines, accepted and rejected lines, distinct clients."""
    ip = F.regexp_extract(F.col(value), lx.LOG_LINE_REGEX, 1)
    staged = lines.select(F.coalesce(ip, F.lit("")).alias("ip"))
    return staged.agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((F.col("ip") != "").cast("bigint")).alias("accepted_lines"),
        F.sum((F.col("ip") == "").cast("bigint")).alias("rejected_lines"),
        F.countDistinct(F.when(F.col("ip") != "", F.col("ip"))).alias("clients"),
    ).select(
        "lines",
        F.coalesce("accepted_lines", F.lit(0).cast("bigint")).alias("accepted_lines"),
        F.coalesce("rejected_lines", F.lit(0).cast("bigint")).alias("rejected_lines"),
        "clients",
    )


def log_ingest_validation(log: DataFrame) -> DataFrame:
    """Per log file: lines, distinct line numbers, re-deliveries, accepted, rejected."""
    staged = log.select("server", "file_path", "line_no", lx.is_log_line(F.col("value")).alias("ok"))
    out = staged.groupBy("server", "file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("line_no").alias("distinct_lines"),
        F.sum(F.col("ok").cast("bigint")).alias("accepted_lines"),
    )
    return out.select(
        "server",
        "file_path",
        "lines",
        "distinct_lines",
        (F.col("lines") - F.col("distinct_lines")).alias("redelivered"),
        "accepted_lines",
        (F.col("lines") - F.col("accepted_lines")).alias("rejected_lines"),
    )


# Why a line was rejected: the first rule, in this order, that it breaks.
REJECTION_RULES = [
    ("null", None),
    ("empty", r"\A[ \t\n\x0B\f\r]*\z"),
    ("trailing_blank", r"[ \t\n\x0B\f\r]\z"),
    ("client_not_ipN", r"\A(?!ip[0-9]+ )"),
    ("bad_time", r"\A\S+ \S+ \S+ (?!\[[\w:/]+\s[+-][0-9]{4}\] )"),
    ("bad_request", r"\A\S+ \S+ \S+ \[[^\]]*\] (?!\"[^\n\r\x{85}\x{2028}\x{2029}]+?\" [0-9]{3} )"),
    ("truncated", r"[^\"]\z"),
    ("bad_agent", r"\"(\"|[^\"]*\"[^\"]*)\"\z|\"\"\z"),
]


def rejection_reason(value) -> F.Column:
    """The first rule a rejected line breaks (``other`` when none of the listed)."""
    expr = F.when(value.isNull(), F.lit("null"))
    for name, pattern in REJECTION_RULES[1:]:
        expr = expr.when(value.rlike(pattern), F.lit(name))
    return expr.otherwise(F.lit("other"))


def rejection_reasons(log: DataFrame) -> DataFrame:
    """Rejected lines per server, UTC arrival day and first broken rule."""
    rejected = rejected_lines(log.select("server", "received_at", "value"))
    return rejected.groupBy(
        "server", F.to_date("received_at").alias("day"), rejection_reason(F.col("value")).alias("reason")
    ).agg(F.count(F.lit(1)).alias("lines"))
