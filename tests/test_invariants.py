"""Laws that hold whatever the data: reconciliation, roll-ups, merges, order."""

from pyspark.sql import functions as F

from logloom.operators import logs, text
from logloom.plans import access, corpus


def _log(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/odd/access_log.parquet")


def test_accepted_plus_rejected_is_all(spark, data_dir):
    log = _log(spark, data_dir)
    accepted = logs.parse_access_log(log.select("line_id", "value"), keep=["line_id"])
    rejected = logs.rejected_lines(log.select("line_id", "value"))
    assert accepted.count() + rejected.count() == log.count()
    assert accepted.join(rejected, "line_id").count() == 0


def test_rollups_agree(spark, data_dir):
    folder = f"{data_dir}/odd"
    both = access.traffic_by_ip_and_browser(spark, folder)
    t1 = sorted(tuple(r) for r in logs.traffic_from_ip_browser(both).collect())
    t2 = sorted(tuple(r) for r in access.traffic_by_ip(spark, folder).collect())
    assert t1 == t2
    b1 = sorted(tuple(r) for r in logs.browsers_from_ip_browser(both).collect())
    b2 = sorted(tuple(r) for r in access.browser_counts(spark, folder).collect())
    assert b1 == b2
    accepted = logs.parse_access_log(_log(spark, data_dir).select("value"), keep=[], fields=["ip"]).count()
    assert sum(r.requests for r in access.browser_counts(spark, folder).collect()) == accepted


def test_merge_of_split_equals_whole(spark, data_dir):
    reqs = logs.requests_table(_log(spark, data_dir).select("line_id", "value"), keep=["line_id"])
    whole = sorted(tuple(r) for r in logs.traffic_by_ip(reqs).collect())
    odd = logs.traffic_by_ip(reqs.filter(F.col("line_id") % 2 == 1))
    even = logs.traffic_by_ip(reqs.filter(F.col("line_id") % 2 == 0))
    assert sorted(tuple(r) for r in logs.merge_traffic(odd, even).collect()) == whole


def test_word_counts_merge_of_split_equals_whole(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/odd/corpus_lines.parquet")
    whole = sorted(tuple(r) for r in text.word_count(lines).collect())
    a = text.word_count(lines.filter(F.col("file_id") % 2 == 0))
    b = text.word_count(lines.filter(F.col("file_id") % 2 == 1))
    assert sorted(tuple(r) for r in text.merge_counts(a, b, key="word").collect()) == whole


def test_partition_count_changes_nothing(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/odd/corpus_lines.parquet")
    a = sorted(tuple(r) for r in text.word_count(lines).collect())
    b = sorted(tuple(r) for r in text.word_count(lines.repartition(13)).collect())
    assert a == b


def test_sorted_report_positions(spark, data_dir):
    rows = corpus.sorted_word_report(spark, f"{data_dir}/sf0.001").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    words = [r.word.encode("utf-8") for r in rows]
    assert words == sorted(words)


def test_sessions_cover_all_rows(spark, data_dir):
    folder = f"{data_dir}/odd"
    sessions = access.client_sessions(spark, folder)
    per_ip = {r.ip: r.n for r in sessions.groupBy("ip").agg(F.sum("requests").alias("n")).collect()}
    span = {r.ip: r.requests for r in access.client_activity_span(spark, folder).collect()}
    assert per_ip == span


def test_sessions_split_hot_client_across_hours(spark):
    # Made-up requests of one client: a run crossing an hour boundary, then a gap.
    rows = [("ipX", t, 1) for t in ["2026-11-01 00:50:00", "2026-11-01 01:10:00", "2026-11-01 01:40:00",
                                     "2026-11-01 02:10:01", "2026-11-01 02:10:01", "2026-11-01 02:40:01"]]
    df = spark.createDataFrame(rows, "ip string, ts string, bytes long").select(
        "ip", F.col("ts").cast("timestamp_ntz").alias("log_time"), "bytes"
    )
    from logloom.operators.logtime import client_sessions

    out = sorted((str(r.session_start), str(r.session_end), r.requests) for r in client_sessions(df).collect())
    assert out == [
        ("2026-11-01 00:50:00", "2026-11-01 01:40:00", 3),
        ("2026-11-01 02:10:01", "2026-11-01 02:40:01", 3),
    ]


def test_positions_across_many_partitions(spark):
    from logloom.operators.ranking import with_position

    df = spark.range(0, 5000).select(F.format_string("w%05d", (F.col("id") * 7919) % 5000).alias("word"))
    rows = with_position(df.repartition(13), [F.col("word").asc()]).collect()
    assert [r.position for r in rows] == list(range(1, 5001))
    assert [r.word for r in rows] == sorted(r.word for r in rows)


def test_time_reports_ignore_session_time_zone(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for tz in ["UTC", "Asia/Kolkata", "America/Los_Angeles"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append((
                sorted(tuple(r) for r in access.hourly_traffic_by_ip(spark, folder).collect()),
                sorted(tuple(r) for r in access.client_sessions(spark, folder).collect()),
                sorted(tuple(r) for r in access.daily_traffic_by_server(spark, folder).collect()),
            ))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
