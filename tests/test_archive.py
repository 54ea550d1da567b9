"""The request archive filled in several deliveries, and the decoder of broken text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logloom.functions.text import repaired_utf8
from logloom.operators import archive
from logloom.operators.archive import archive_delivery, archived_requests, lines_set_aside
from logloom.sources.runs import finished_runs, read_runs, write_run

COLUMNS = ["line_id", "server", "file_path", "line_no", "received_at", "value"]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_deliveries_make_the_same_archive_as_the_whole_log(spark, data_dir, scratch, name):
    log = spark.read.parquet(f"{data_dir}/{name}/access_log.parquet").select(*COLUMNS)
    assert archive_delivery(log, f"{scratch}/whole", "all")
    cuts = [dt.datetime(2026, 11, day) for day in (1, 9, 10, 30)]
    parts = f"{scratch}/parts"
    for i, (low, high) in enumerate(zip([dt.datetime(1900, 1, 1), *cuts], [*cuts, dt.datetime(2100, 1, 1)])):
        part = log.where((F.col("received_at") >= F.lit(low).cast("timestamp_ntz")) & (F.col("received_at") < F.lit(high).cast("timestamp_ntz")))
        if i == 2:
            # A stopped attempt leaves files without Spark's mark; they must not count.
            log.select(F.lit("made up").alias("value")).write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{parts}/run=part-2.stopped")
        assert archive_delivery(part, parts, f"part-{i}")
        assert not archive_delivery(part, parts, f"part-{i}")
    rows = lambda df: sorted(map(repr, df.collect()))
    assert rows(archived_requests(spark, parts)) == rows(archived_requests(spark, f"{scratch}/whole"))
    assert rows(lines_set_aside(spark, parts)) == rows(lines_set_aside(spark, f"{scratch}/whole"))
    first = log.select("server", "file_path", "line_no").distinct().count()
    assert archived_requests(spark, parts).count() + lines_set_aside(spark, parts).count() == first


def test_copies_are_dropped_before_lines_are_split(spark, data_dir, scratch, monkeypatch):
    sorted_columns, dedup = [], archive.dedup_log_lines
    monkeypatch.setattr(archive, "dedup_log_lines", lambda lines: (sorted_columns.extend(lines.columns), dedup(lines))[1])
    archive_delivery(spark.read.parquet(f"{data_dir}/sf0.001/access_log.parquet"), scratch + "/a", "all")
    assert sorted(sorted_columns) == sorted(COLUMNS)


def test_one_day_reads_only_its_folders(spark, data_dir, scratch):
    log = spark.read.parquet(f"{data_dir}/sf0.001/access_log.parquet").select(*COLUMNS)
    archive_delivery(log, scratch + "/a", "all")
    day = archived_requests(spark, scratch + "/a").where("day = DATE '2026-11-05'")
    assert day.count()
    assert "PartitionFilters: [isnotnull(day" in day._jdf.queryExecution().executedPlan().toString()


def test_runs(spark, scratch):
    root = scratch + "/runs"
    assert finished_runs(spark, root) == {} and read_runs(spark, root, "id bigint").count() == 0
    assert write_run(spark.range(3), root, "b") and write_run(spark.range(2), root, "a")
    assert not write_run(spark.range(9), root, "b")
    assert list(finished_runs(spark, root)) == ["a", "b"] and read_runs(spark, root, "id bigint").count() == 5
    with pytest.raises(ValueError):
        write_run(spark.range(1), root, "../x")


def test_broken_sequences_read_as_one_mark_each(spark):
    cases = {b"caf\xE9 ": "caf� ", b"\xED\xA0\xBD\xED\xB8\x80": "��", b"a\xED\xA0z": "a�z", b"\xE2\x82": "�",
             b"\xE2\x82\xED\xA0\x80": "��", b"\xF0\x9F\x98x": "�x", b"\xFF\xFE": "��", "é🙂 �".encode(): "é🙂 �",
             b"\xC0\xAF": "��", b"": "", b"\xF4\x90\x80": "���", b"\xED\x9F": "�"}
    table = spark.createDataFrame([(bytearray(k),) for k in cases], "value binary").select(F.col("value").cast("string"))
    assert [r[0] for r in table.select(repaired_utf8(F.col("value"))).collect()] == list(cases.values())
