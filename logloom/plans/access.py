"""Queries over the access log, with SQL stating each expected result.

Each constant states, independently of the Spark code, what a query returns;
the tests run it over the same tables and compare.  DuckDB's regular
expressions (RE2) differ from Java's: ``\\s`` lacks the vertical tab and ``.``
lets CR, U+0085, U+2028 and U+2029 through, so every class is spelled out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.fields import request_path
from logloom.operators import archive, clients, dedup, logs, logtime, ranking, sketches
from logloom.session import scratch_path
from logloom.sources.tables import read_table


# Whitespace as the log grammar defines it, its complement, and "any character
# but a line terminator".
WS = r"[\t\n\x0B\f\r ]"
NOT_WS = r"[^\t\n\x0B\f\r ]"
NOT_EOL = r"[^\n\r\x{85}\x{2028}\x{2029}]"

LOG_LINE_RE2 = (
    "^(ip[0-9]+) (" + NOT_WS + "+) (" + NOT_WS + r"+) \[([A-Za-z0-9_:/]+" + WS + r"[+-][0-9]{4})\] "
    '"(' + NOT_EOL + '+?)" ([0-9]{3}) (' + NOT_WS + '+) "([^"]*)" "([^"]+)"$'
)

LOG_TIME_RE2 = (
    "[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}"
    + WS
    + "[+-][0-9]{4}"
)

_FIELDS = ["ip", "ident", "auth_user", "time_raw", "request", "status", "bytes_raw", "referer", "user_agent"]

# Common steps: accepted lines split into fields, then bytes and browser family,
# then the UTC log time (null where the time field does not read).
REQUESTS_CTE = (
    "parsed AS (SELECT line_id, server, file_path, line_no, received_at, "
    + ", ".join(f"regexp_extract(value, '{LOG_LINE_RE2}', {i}) AS {f}" for i, f in enumerate(_FIELDS, start=1))
    + f" FROM access_log WHERE regexp_full_match(value, '{LOG_LINE_RE2}')), "
    "requests AS (SELECT *, "
    "CASE WHEN regexp_full_match(bytes_raw, '[0-9]+') THEN coalesce(TRY_CAST(bytes_raw AS BIGINT), 0) ELSE 0 END AS bytes, "
    f"coalesce(nullif(regexp_extract(user_agent, '^([^/+(]+)[/+(]{NOT_EOL}*$', 1), ''), 'Other') AS browser "
    "FROM parsed), "
    "timed_all AS (SELECT *, CASE WHEN regexp_full_match(time_raw, '" + LOG_TIME_RE2 + "') "
    "AND substr(time_raw, 19, 2) <= '59' AND substr(time_raw, 23, 2) <= '18' AND substr(time_raw, 25, 2) <= '59' "
    "THEN try_strptime(substr(time_raw, 1, 20), '%d/%b/%Y:%H:%M:%S') - to_minutes("
    "(CASE WHEN substr(time_raw, 22, 1) = '+' THEN 1 ELSE -1 END) * "
    "(CAST(substr(time_raw, 23, 2) AS INTEGER) * 60 + CAST(substr(time_raw, 25, 2) AS INTEGER))) END AS log_time "
    "FROM requests), "
    "timed AS (SELECT * FROM timed_all WHERE log_time IS NOT NULL)"
)


def _with(body: str) -> str:
    return "WITH " + REQUESTS_CTE + " " + body


def java_double_sql(x: str) -> str:
    """SQL rendering a non-negative DOUBLE as the report prints it.

    DuckDB prints the same shortest digits, but in plain notation up to 1e16;
    from ten million (and below 0.001) the report uses ``d.dddE<exponent>``.
    """
    s = f"CAST({x} AS VARCHAR)"
    whole, frac = f"split_part({s}, '.', 1)", f"split_part({s}, '.', 2)"
    big = f"rtrim({whole} || {frac}, '0')"
    small = f"rtrim(ltrim({frac}, '0'), '0')"
    mant = f"split_part({s}, 'e', 1)"
    return (
        f"(CASE WHEN {x} = 0 THEN '0.0' "
        f"WHEN contains({s}, 'e') THEN (CASE WHEN contains({mant}, '.') THEN {mant} ELSE {mant} || '.0' END) "
        f"|| 'E' || CAST(CAST(split_part({s}, 'e', 2) AS INTEGER) AS VARCHAR) "
        f"WHEN {x} >= 10000000 THEN left({big}, 1) || '.' || coalesce(nullif(substr({big}, 2), ''), '0') "
        f"|| 'E' || CAST(length({whole}) - 1 AS VARCHAR) "
        f"WHEN {x} < 0.001 THEN left({small}, 1) || '.' || coalesce(nullif(substr({small}, 2), ''), '0') "
        f"|| 'E-' || CAST(length({frac}) - length(ltrim({frac}, '0')) + 1 AS VARCHAR) "
        f"WHEN contains({s}, '.') THEN {s} ELSE {s} || '.0' END)"
    )


PARSE_ACCESS_LOG_SQL = _with("SELECT line_id, " + ", ".join(_FIELDS) + " FROM parsed")

REJECTED_LOG_LINES_SQL = (
    f"SELECT line_id, value FROM access_log WHERE NOT coalesce(regexp_full_match(value, '{LOG_LINE_RE2}'), false)"
)

RESPONSE_BYTES_SQL = _with("SELECT line_id, ip, bytes_raw, bytes FROM requests")

BROWSER_FAMILY_SQL = _with("SELECT line_id, user_agent, browser FROM requests")

TRAFFIC_BY_IP_SQL = _with(
    "SELECT ip, CAST(sum(bytes) AS BIGINT) AS total_bytes, count(*) AS requests, "
    "CAST(sum(bytes) AS DOUBLE) / count(*) AS avg_bytes FROM requests GROUP BY ip"
)

BROWSER_COUNTS_SQL = _with("SELECT browser, count(*) AS requests FROM requests GROUP BY browser")

TRAFFIC_BY_IP_AND_BROWSER_SQL = _with(
    "SELECT ip, browser, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes "
    "FROM requests GROUP BY ip, browser"
)

SORTED_TRAFFIC_REPORT_SQL = _with(
    "SELECT row_number() OVER (ORDER BY ip) AS position, ip, CAST(sum(bytes) AS BIGINT) AS total_bytes, "
    "count(*) AS requests, CAST(sum(bytes) AS DOUBLE) / count(*) AS avg_bytes FROM requests GROUP BY ip"
)

DISTINCT_CLIENTS_SQL = (
    f"SELECT count(*) AS lines, "
    f"count(*) FILTER (WHERE coalesce(regexp_full_match(value, '{LOG_LINE_RE2}'), false)) AS accepted_lines, "
    f"count(*) FILTER (WHERE NOT coalesce(regexp_full_match(value, '{LOG_LINE_RE2}'), false)) AS rejected_lines, "
    f"count(DISTINCT CASE WHEN regexp_full_match(value, '{LOG_LINE_RE2}') "
    f"THEN regexp_extract(value, '{LOG_LINE_RE2}', 1) END) AS clients FROM access_log"
)

TOP_CLIENTS_BY_BYTES_SQL = _with(
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC, ip) AS INTEGER) AS rank, * FROM ("
    "SELECT ip, CAST(sum(bytes) AS BIGINT) AS total_bytes, count(*) AS requests, "
    "CAST(sum(bytes) AS DOUBLE) / count(*) AS avg_bytes FROM requests GROUP BY ip)) WHERE rank <= 20"
)

TOP_REQUESTED_PATHS_SQL = _with(
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY requests DESC, path) AS INTEGER) AS rank, path, requests "
    "FROM (SELECT split_part(string_split(request, ' ')[2], '?', 1) AS path, count(*) AS requests FROM requests "
    "WHERE len(string_split(request, ' ')) = 3 AND list_position(string_split(request, ' '), '') IS NULL "
    "GROUP BY 1)) WHERE rank <= 50"
)

STATUS_CODE_COUNTS_SQL = _with(
    "SELECT status, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes FROM requests GROUP BY status"
)

BROWSER_FAMILY_TRAFFIC_SQL = _with(
    "SELECT browser, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes, count(DISTINCT ip) AS clients, "
    "CAST(sum(bytes) AS DOUBLE) / count(*) AS avg_bytes FROM requests GROUP BY browser"
)

REFERER_COUNTS_SQL = _with("SELECT referer, count(*) AS requests FROM requests GROUP BY referer")

ERROR_RATE_BY_CLIENT_SQL = _with(
    "SELECT ip, count(*) AS requests, count(*) FILTER (WHERE status BETWEEN '400' AND '599') AS error_requests, "
    "CAST(count(*) FILTER (WHERE status BETWEEN '400' AND '599') AS DOUBLE) / count(*) AS error_share "
    "FROM requests GROUP BY ip"
)

DEDUP_LOG_LINES_SQL = (
    "SELECT line_id, server, file_path, line_no, received_at, value FROM access_log "
    "QUALIFY row_number() OVER (PARTITION BY server, file_path, line_no ORDER BY received_at, line_id) = 1"
)

TRAFFIC_BY_IP_DEDUPLICATED_SQL = TRAFFIC_BY_IP_SQL.replace(
    "FROM access_log WHERE", "FROM (" + DEDUP_LOG_LINES_SQL + ") AS access_log WHERE", 1
)

LOG_INGEST_VALIDATION_SQL = (
    "SELECT server, file_path, count(*) AS lines, count(DISTINCT line_no) AS distinct_lines, "
    "count(*) - count(DISTINCT line_no) AS redelivered, "
    f"count(*) FILTER (WHERE coalesce(regexp_full_match(value, '{LOG_LINE_RE2}'), false)) AS accepted_lines, "
    f"count(*) FILTER (WHERE NOT coalesce(regexp_full_match(value, '{LOG_LINE_RE2}'), false)) AS rejected_lines "
    "FROM access_log GROUP BY server, file_path"
)

HOURLY_TRAFFIC_BY_IP_SQL = _with(
    "SELECT date_trunc('hour', log_time) AS hour, ip, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes "
    "FROM timed GROUP BY 1, 2"
)

DAILY_TRAFFIC_BY_SERVER_SQL = _with(
    "SELECT server, CAST(log_time AS DATE) AS day, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes, "
    "count(DISTINCT ip) AS clients FROM timed GROUP BY 1, 2"
)

CLIENT_SESSIONS_SQL = _with(
    "SELECT ip, min(log_time) AS session_start, max(log_time) AS session_end, count(*) AS requests, "
    "CAST(sum(bytes) AS BIGINT) AS total_bytes FROM (SELECT *, sum(new_session) OVER (PARTITION BY ip ORDER BY log_time "
    "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM (SELECT *, CASE WHEN lag(log_time) OVER w IS NULL "
    "OR log_time - lag(log_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session FROM timed "
    "WINDOW w AS (PARTITION BY ip ORDER BY log_time))) GROUP BY ip, sid"
)

LATE_ARRIVALS_BY_SERVER_SQL = _with(
    "SELECT server, count(*) AS lines, count(*) FILTER (WHERE received_at - log_time > INTERVAL 1 HOUR) AS late_lines, "
    "CAST(floor(max(epoch_us(received_at) - epoch_us(log_time)) / 1000000.0) AS BIGINT) AS max_delay_seconds "
    "FROM timed GROUP BY server"
)

CLIENT_ACTIVITY_SPAN_SQL = _with(
    "SELECT ip, min(log_time) AS first_seen, max(log_time) AS last_seen, count(DISTINCT CAST(log_time AS DATE)) "
    "AS active_days, count(*) AS requests FROM timed GROUP BY ip"
)

TRAFFIC_REPORT_LINES_SQL = _with(
    "SELECT ip, CAST(CAST(sum(bytes) AS BIGINT) AS VARCHAR) || ',' || "
    + java_double_sql("CAST(sum(bytes) AS DOUBLE) / count(*)")
    + " AS summary FROM requests GROUP BY ip"
)

_FIELDS3 = "^" + NOT_WS + "+ " + NOT_WS + "+ " + NOT_WS + "+ "
REJECTION_REASONS_SQL = (
    "SELECT server, CAST(received_at AS DATE) AS day, CASE "
    "WHEN value IS NULL THEN 'null' "
    f"WHEN regexp_full_match(value, '{WS}*') THEN 'empty' "
    f"WHEN regexp_matches(value, '{WS}$') THEN 'trailing_blank' "
    "WHEN NOT regexp_matches(value, '^ip[0-9]+ ') THEN 'client_not_ipN' "
    f"WHEN regexp_matches(value, '{_FIELDS3}') AND NOT regexp_matches(value, "
    f"'{_FIELDS3}\\[[A-Za-z0-9_:/]+{WS}[+-][0-9]{{4}}\\] ') THEN 'bad_time' "
    f"WHEN regexp_matches(value, '{_FIELDS3}\\[[^\\]]*\\] ') AND NOT regexp_matches(value, "
    f"'{_FIELDS3}\\[[^\\]]*\\] \"{NOT_EOL}+?\" [0-9]{{3}} ') THEN 'bad_request' "
    "WHEN regexp_matches(value, '[^\"]$') THEN 'truncated' "
    "WHEN regexp_matches(value, '\"(\"|[^\"]*\"[^\"]*)\"$|\"\"$') THEN 'bad_agent' "
    "ELSE 'other' END AS reason, count(*) AS lines FROM access_log "
    f"WHERE NOT coalesce(regexp_full_match(value, '{LOG_LINE_RE2}'), false) GROUP BY 1, 2, 3"
)

CLIENT_HOURLY_PROFILE_SQL = _with(
    "SELECT ip, CAST(hour(log_time) AS INTEGER) AS hour_of_day, count(*) AS requests, "
    "CAST(sum(bytes) AS BIGINT) AS total_bytes FROM timed GROUP BY 1, 2"
)


def _with_originals(body: str) -> str:
    """Like ``_with``, over the first copy of each line."""
    return _with(body).replace("FROM access_log WHERE", "FROM (" + DEDUP_LOG_LINES_SQL + ") AS access_log WHERE", 1)


REQUEST_ARCHIVE_SQL = _with_originals(
    "SELECT line_id, server, log_time, CAST(log_time AS DATE) AS day, ip, request, CAST(status AS INTEGER) AS status, "
    "bytes, referer, user_agent, browser FROM timed"
)

PAGE_TRANSITIONS_SQL = _with_originals(
    "SELECT from_path, path AS to_path, count(*) AS steps, count(DISTINCT ip) AS clients FROM ("
    "SELECT ip, path, log_time, lag(path) OVER w AS from_path, lag(log_time) OVER w AS before FROM ("
    "SELECT *, split_part(string_split(request, ' ')[2], '?', 1) AS path FROM timed "
    "WHERE len(string_split(request, ' ')) = 3 AND list_position(string_split(request, ' '), '') IS NULL) "
    "WINDOW w AS (PARTITION BY ip ORDER BY log_time, server, file_path, line_no)) "
    "WHERE log_time - before <= INTERVAL 30 MINUTE GROUP BY 1, 2"
)

BANDWIDTH_95TH_PERCENTILE_SQL = _with_originals(
    "SELECT * FROM (WITH months AS (SELECT server, CAST(date_trunc('month', log_time) AS DATE) AS month FROM timed GROUP BY ALL), "
    "intervals AS (SELECT server, month, unnest(generate_series(CAST(month AS TIMESTAMP), "
    "month + INTERVAL 1 MONTH - INTERVAL 5 MINUTE, INTERVAL 5 MINUTE)) AS start FROM months), "
    "volumes AS (SELECT i.server, i.month, coalesce(sum(t.bytes), 0) AS volume FROM intervals AS i LEFT JOIN timed AS t "
    "ON t.server = i.server AND time_bucket(INTERVAL 5 MINUTE, t.log_time) = i.start GROUP BY i.server, i.month, i.start) "
    "SELECT server, month, CAST(sum(volume) AS BIGINT) AS total_bytes, CAST(max(volume) AS BIGINT) AS peak_bytes, "
    "CAST(list_sort(list(volume))[CAST((count(*) * 95 + 99) // 100 AS BIGINT)] AS BIGINT) AS p95_bytes "
    "FROM volumes GROUP BY server, month)"
)

DAILY_REPORT_CORRECTIONS_SQL = _with_originals(
    "SELECT server, CAST(log_time AS DATE) AS day, count(*) FILTER (WHERE late = 0) AS published_requests, "
    "CAST(coalesce(sum(bytes) FILTER (WHERE late = 0), 0) AS BIGINT) AS published_bytes, count(*) AS requests, "
    "CAST(sum(bytes) AS BIGINT) AS total_bytes FROM (SELECT *, CASE WHEN received_at >= date_trunc('day', log_time) "
    "+ INTERVAL 1 DAY THEN 1 ELSE 0 END AS late FROM timed) GROUP BY 1, 2 HAVING sum(late) > 0"
)

MONTHLY_TRAFFIC_COMPARISON_SQL = (
    "SELECT ip, CAST(sum(b0) AS BIGINT) AS previous_bytes, CAST(sum(r0) AS BIGINT) AS previous_requests, "
    "CAST(sum(b1) AS BIGINT) AS bytes, CAST(sum(r1) AS BIGINT) AS requests, CAST(sum(b1) - sum(b0) AS BIGINT) AS bytes_change "
    "FROM (SELECT ip, total_bytes AS b0, requests AS r0, 0 AS b1, 0 AS r1 FROM "
    "(SELECT DISTINCT run_label, ip, total_bytes, requests FROM traffic_partials) UNION ALL "
    "SELECT ip, 0, 0, total_bytes, requests FROM (" + TRAFFIC_BY_IP_DEDUPLICATED_SQL + ")) GROUP BY ip"
)

STORED_SUMMARY_AUDIT_SQL = (
    "SELECT run_label, count(*) AS rows, count(DISTINCT ip) AS clients, "
    "count(*) - count(DISTINCT (ip, total_bytes, requests)) AS repeated_rows, "
    "(SELECT count(*) FROM (SELECT ip FROM traffic_partials AS q WHERE q.run_label = p.run_label GROUP BY ip "
    "HAVING count(DISTINCT (total_bytes, requests)) > 1)) AS conflicting_clients, "
    "count(*) FILTER (WHERE total_bytes < 0) AS damaged_rows FROM traffic_partials AS p GROUP BY run_label"
)

MERGE_TRAFFIC_SQL = (
    "SELECT ip, CAST(sum(total_bytes) AS BIGINT) AS total_bytes, CAST(sum(requests) AS BIGINT) AS requests, "
    "CAST(sum(total_bytes) AS DOUBLE) / sum(requests) AS avg_bytes FROM traffic_partials GROUP BY ip"
)

TRAFFIC_SUMMARY_UPSERT_SQL = (
    "WITH " + REQUESTS_CTE + ", new_rows AS (SELECT ip, CAST(sum(bytes) AS BIGINT) AS total_bytes, "
    "count(*) AS requests FROM requests GROUP BY ip), both_sides AS (SELECT ip, total_bytes, requests "
    "FROM traffic_partials UNION ALL SELECT ip, total_bytes, requests FROM new_rows) "
    "SELECT ip, CAST(sum(total_bytes) AS BIGINT) AS total_bytes, CAST(sum(requests) AS BIGINT) AS requests, "
    "CAST(sum(total_bytes) AS DOUBLE) / sum(requests) AS avg_bytes FROM both_sides GROUP BY ip"
)


# Queries over a folder of input tables.  Each takes (spark, folder) and
# returns a DataFrame; nothing is collected to the driver.


def _log(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return read_table(spark, folder, "access_log").select(*cols)


def _requests(spark: SparkSession, folder: str, fields=("ip", "bytes_raw"), keep=(), browser=False) -> DataFrame:
    lines = _log(spark, folder, *keep, "value")
    return logs.requests_table(lines, keep=keep, fields=fields, browser=browser)


def _lines(spark: SparkSession, folder: str, fields=("ip", "bytes_raw"), keep=(), browser=False) -> DataFrame:
    """Every log line with the fields needed, null where the line is rejected."""
    return logs.line_fields(_log(spark, folder, *keep, "value"), fields=fields, keep=keep, browser=browser)


def _timed(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    return logtime.with_log_time(_lines(spark, folder, fields=("ip", "bytes_raw", "time_raw"), keep=keep))


def _originals(spark: SparkSession, folder: str, fields=("ip", "bytes_raw", "time_raw")) -> DataFrame:
    """The first copy of every log line, with its fields and log time, null where the line or its time does not read.

    Lines are parsed first, so that only their short fields are shuffled.
    """
    copies = ["line_id", "server", "file_path", "line_no", "received_at"]
    parsed = logs.line_fields(_log(spark, folder, *copies, "value"), fields=fields, keep=copies)
    return dedup.dedup_log_lines(logtime.with_log_time(parsed))


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted log lines split into their nine text fields, with line_id."""
    return logs.parse_access_log(_log(spark, folder, "line_id", "value"), keep=["line_id"])


def rejected_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine table: the lines that are not well formed, unchanged."""
    return logs.rejected_lines(_log(spark, folder, "line_id", "value"))


def response_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted request's size field and its byte count."""
    return _requests(spark, folder, fields=("ip", "bytes_raw"), keep=("line_id",)).select(
        "line_id", "ip", "bytes_raw", "bytes"
    )


def browser_family(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted request's user agent and browser family."""
    lines = _log(spark, folder, "line_id", "value")
    parsed = logs.parse_access_log(lines, keep=["line_id"], fields=["user_agent"])
    return logs.with_browser_family(parsed).select("line_id", "user_agent", "browser")


def traffic_by_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Total bytes, requests and average bytes per client (the flagship report)."""
    return logs.traffic_by_ip(_lines(spark, folder))


def browser_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted requests per browser family."""
    return logs.browser_counts(_lines(spark, folder, fields=(), browser=True))


def traffic_by_ip_and_browser(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per (client, browser family) from one pass."""
    return logs.traffic_by_ip_and_browser(_lines(spark, folder, browser=True))


def traffic_report_lines(spark: SparkSession, folder: str, delimiter: str = ",") -> DataFrame:
    """Each client's total and average bytes rendered as report text."""
    return logs.traffic_report_lines(traffic_by_ip(spark, folder), delimiter)


def sorted_traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    """The client traffic table numbered in ascending byte order of ip."""
    return ranking.with_position(traffic_by_ip(spark, folder), [F.col("ip").asc()])


def distinct_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, accepted and rejected lines, and distinct clients of the log."""
    return logs.line_counts(_log(spark, folder, "value"))


def top_clients_by_bytes(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k clients with the most bytes (ties by ip)."""
    return ranking.top_k(traffic_by_ip(spark, folder), k, [F.col("total_bytes").desc(), F.col("ip").asc()])


def top_requested_paths(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The k most requested URL paths (ties by path)."""
    counts = logs.requested_paths(_lines(spark, folder, fields=("request",)))
    return ranking.top_k(counts, k, [F.col("requests").desc(), F.col("path").asc()])


def status_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per status code."""
    return logs.status_code_counts(_lines(spark, folder, fields=("status", "bytes_raw")))


def browser_family_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, bytes, distinct clients and average bytes per browser family."""
    return logs.browser_family_traffic(_lines(spark, folder, browser=True))


def referer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per referring page."""
    return logs.referer_counts(_lines(spark, folder, fields=("referer",)))


def error_rate_by_client(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, error requests and error share per client."""
    return logs.error_rate_by_client(_lines(spark, folder, fields=("ip", "status")))


def dedup_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per original log line, collector re-deliveries removed."""
    log = _log(spark, folder, "line_id", "server", "file_path", "line_no", "received_at", "value")
    return dedup.dedup_log_lines(log)


def traffic_by_ip_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Per-client traffic counting each original log line once."""
    copies = ["line_id", "server", "file_path", "line_no", "received_at"]
    # Lines are parsed first, so that only their short fields are shuffled.
    parsed = logs.line_fields(_log(spark, folder, *copies, "value"), keep=copies)
    return logs.traffic_by_ip(dedup.dedup_log_lines(parsed))


def log_ingest_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file: lines, distinct lines, re-deliveries, accepted, rejected."""
    return logs.log_ingest_validation(_log(spark, folder, "server", "file_path", "line_no", "value"))


def hourly_traffic_by_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per client per UTC hour of log time."""
    return logtime.hourly_traffic_by_ip(_timed(spark, folder))


def daily_traffic_by_server(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, bytes and distinct clients per server per UTC day."""
    return logtime.daily_traffic_by_server(_timed(spark, folder, keep=("server",)))


def client_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Client sessions split at more than 30 minutes of inactivity."""
    return logtime.client_sessions(_timed(spark, folder))


def late_arrivals_by_server(spark: SparkSession, folder: str) -> DataFrame:
    """Per server: lines received more than an hour after their log time."""
    return logtime.late_arrivals_by_server(_timed(spark, folder, keep=("server", "received_at")))


def client_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last log time, active days and requests per client."""
    return logtime.client_activity_span(_timed(spark, folder))


def approx_distinct_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct clients (HyperLogLog++, 1% deviation)."""
    return sketches.approx_distinct(_lines(spark, folder, fields=("ip",)), "ip", "clients_estimate")


def approx_distinct_clients_by_server(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct clients per server."""
    req = _lines(spark, folder, fields=("ip",), keep=("server",))
    return sketches.approx_distinct(req, "ip", "clients_estimate", by=["server"])


def approx_response_bytes_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of response bytes."""
    req = _lines(spark, folder, fields=("bytes_raw",))
    return sketches.approx_quantiles(req, "bytes", [0.5, 0.9, 0.99], out="bytes")


def approx_heavy_hitter_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Clients with at least 1% of accepted requests, counts within 0.1%."""
    req = _lines(spark, folder, fields=("ip",))
    return sketches.heavy_hitters(req, "ip", support=0.01, max_error=0.001, out="requests_estimate")


def merge_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Per-client traffic summaries of earlier runs merged into one."""
    return logs.merge_traffic(read_table(spark, folder, "traffic_partials"))


def _client_features(spark: SparkSession, folder: str) -> DataFrame:
    lines = _log(spark, folder, "value")
    req = logs.parse_access_log(lines, keep=[], fields=["ip", "status", "bytes_raw", "request", "referer", "user_agent"])
    return clients.client_features(logs.with_browser_family(logs.with_response_bytes(req)))


def crawler_client_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Crawler score and prediction for every client, learnt from client_labels."""
    labels = read_table(spark, folder, "client_labels").select("ip", "is_crawler")
    return clients.crawler_scores(_client_features(spark, folder), labels)


def client_traffic_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clients grouped by request volume, bytes, error share and family mix."""
    return clients.traffic_clusters(_client_features(spark, folder))


def rejection_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines per server, arrival day and first rule they break."""
    return logs.rejection_reasons(_log(spark, folder, "server", "received_at", "value"))


def client_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per client per UTC hour of the day."""
    return logtime.client_hourly_profile(_timed(spark, folder))


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often a request for one path follows another path of the same client within 30 minutes."""
    requests = _originals(spark, folder, fields=("ip", "request", "time_raw")).where("log_time IS NOT NULL")
    paths = requests.withColumn("path", request_path(F.col("request"))).where("path IS NOT NULL")
    return logtime.page_transitions(paths)


def bandwidth_95th_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Each server's monthly 95th percentile of bytes sent per five minutes."""
    return logtime.bandwidth_percentile(_originals(spark, folder))


def daily_report_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Daily figures of each server that lines received after the day's end have changed."""
    return logtime.daily_report_corrections(_originals(spark, folder))


def monthly_traffic_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's traffic in the log next to that of the stored summaries of the month before."""
    before = logs.merge_traffic(logs.without_repeated_runs(read_table(spark, folder, "traffic_partials")))
    return logs.traffic_comparison(before, traffic_by_ip_deduplicated(spark, folder))


def stored_summary_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated, contradicting and damaged rows of every stored run."""
    return logs.stored_summary_audit(read_table(spark, folder, "traffic_partials"))


def request_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archives the whole log by day and returns the archived requests."""
    path = scratch_path(spark, "archive")
    columns = ("line_id", "server", "file_path", "line_no", "received_at", "value")
    archive.archive_delivery(_log(spark, folder, *columns), path, "whole-log")
    return archive.archived_requests(spark, path)
