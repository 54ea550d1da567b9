"""The access-log job's unit cases: size handling, merging, report text."""

from pyspark.sql import functions as F

from logloom.operators import logs

# Made-up log lines for the test; client and size vary.
LINE = (
    '{ip} - - [17/Nov/2026:09:15:02 +0100] "GET /catalogue/lamps?page=3 HTTP/2" 200 {size} '
    '"https://shop.example.org/catalogue" "Lynx/2.9 (Linux; text mode)"'
)


def _traffic(spark, ip, size):
    lines = spark.createDataFrame([(LINE.format(ip=ip, size=size),)], "value string")
    traffic = logs.traffic_by_ip(logs.requests_table(lines))
    return [tuple(r) for r in traffic.select("ip", "total_bytes", "requests").collect()]


def test_size_counts(spark):
    assert _traffic(spark, "ip77", "8190") == [("ip77", 8190, 1)]


def test_dash_size_counts_zero_bytes(spark):
    assert _traffic(spark, "ip78", "-") == [("ip78", 0, 1)]


def test_letters_size_counts_zero_bytes(spark):
    assert _traffic(spark, "ip78", "unknown") == [("ip78", 0, 1)]


def test_merge_partials(spark):
    a = spark.createDataFrame([("ip1", 123, 3)], "ip string, total_bytes bigint, requests bigint")
    b = spark.createDataFrame([("ip1", 23, 4)], "ip string, total_bytes bigint, requests bigint")
    out = logs.merge_traffic(a, b).collect()
    assert [(r.ip, r.total_bytes, r.requests) for r in out] == [("ip1", 146, 7)]
    assert out[0].avg_bytes == 146 / 7


def test_line_through_report(spark):
    lines = spark.createDataFrame([(LINE.format(ip="ip77", size="8190"),)], "value string")
    out = logs.traffic_report_lines(logs.traffic_by_ip(logs.requests_table(lines))).collect()
    assert [(r.ip, r.summary) for r in out] == [("ip77", "8190,8190.0")]


def test_summary_text(spark):
    t = spark.createDataFrame([("x", 123, 5)], "ip string, total_bytes bigint, requests bigint")
    t = t.withColumn("avg_bytes", F.col("total_bytes") / F.col("requests"))
    assert logs.traffic_report_lines(t).first().summary == "123,24.6"
    assert logs.traffic_report_lines(t, "\t").first().summary == "123\t24.6"
