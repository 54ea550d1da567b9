"""Cases that must not lose data or break later runs."""

import datetime as dt

import pytest

from logloom.operators import logtime

# A log line made up for these tests; client and time vary.
LINE = '{ip} - - [{time} +0000] "GET /a HTTP/1.1" 200 10 "-" "Lynx/2.9"'


@pytest.fixture()
def west_coast(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_times_across_a_clock_change(spark, west_coast):
    """02:10 UTC does not exist in Los Angeles on 8 March 2026."""
    first, second = dt.datetime(2026, 3, 8, 1, 50), dt.datetime(2026, 3, 8, 2, 50)
    timed = spark.createDataFrame(
        [("s", "ip1", 1, first, first), ("s", "ip1", 1, second, second + dt.timedelta(minutes=65))],
        "server string, ip string, bytes bigint, log_time timestamp_ntz, received_at timestamp_ntz")
    hours = {r.hour for r in logtime.hourly_traffic_by_ip(timed).collect()}
    assert hours == {dt.datetime(2026, 3, 8, 1), dt.datetime(2026, 3, 8, 2)}
    assert logtime.client_sessions(timed).count() == 2
    late = logtime.late_arrivals_by_server(timed).first()
    assert (late.late_lines, late.max_delay_seconds) == (1, 65 * 60)
