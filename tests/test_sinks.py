"""Report writers: exact bytes, order, folder stamp, codecs, refusal to overwrite."""

import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F

from logloom.plans import jobs
from logloom.sources import sinks
from logloom.sources.text import text_scan
from tests.conftest import java_double


def _traffic(spark):
    # Made-up client traffic for the test.
    rows = [("ip2", 5, 2), ("ip10", 10000000, 1), ("ip1", 123, 5), ("ip1x", 0, 1)]
    df = spark.createDataFrame(rows, "ip string, total_bytes long, requests long")
    return df.withColumn("avg_bytes", F.col("total_bytes") / F.col("requests"))


def _files(folder, pattern="part-*"):
    return sorted(glob.glob(os.path.join(folder, pattern)))


def test_delimited_single_file_exact_bytes(spark, scratch):
    folder = sinks.delimited_sink(_traffic(spark), os.path.join(scratch, "rep"), sep=",", stamp="_20260102030405",
                                  columns=["ip", "total_bytes", "avg_bytes"], key=["ip"], single_file=True)
    assert folder.endswith("rep_20260102030405")
    files = _files(folder)
    assert len(files) == 1
    with open(files[0], "rb") as fh:
        assert fh.read() == b"ip1,123,24.6\nip10,10000000,1.0E7\nip1x,0,0.0\nip2,5,2.5\n"


def test_delimited_refuses_existing_folder(spark, scratch):
    prefix = os.path.join(scratch, "rep")
    sinks.delimited_sink(_traffic(spark), prefix, stamp="_1")
    with pytest.raises(sinks.OutputExistsError):
        sinks.delimited_sink(_traffic(spark), prefix, stamp="_1")


def test_no_quoting(spark, scratch):
    # Made-up words with quotes and commas, which must be written as they are.
    df = spark.createDataFrame([('a"b', 1), ("c,d", 2)], "word string, occurrences long")
    folder = sinks.delimited_sink(df, os.path.join(scratch, "w"), sep="\t", stamp="1", key=["word"], single_file=True)
    with open(_files(folder)[0], "rb") as fh:
        assert fh.read() == b'a"b\t1\nc,d\t2\n'


def test_ordered_part_files(spark, scratch):
    df = spark.range(0, 5000).select(F.format_string("w%05d", "id").alias("word"), F.lit(1).alias("occurrences"))
    folder = sinks.delimited_sink(df.repartition(7), os.path.join(scratch, "o"), stamp="1", key=["word"])
    lines = []
    for f in _files(folder):
        with open(f, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    assert lines == sorted(lines) and len(lines) == 5000


def test_stamps():
    import datetime as dt

    assert sinks.local_time_stamp(dt.datetime(2026, 1, 2, 3, 4, 5)) == "_20260102030405"
    assert sinks.epoch_millis_stamp(1700000000123) == "1700000000123"


def test_snappy_round_trip(spark, scratch):
    folder = sinks.snappy_text_sink(_traffic(spark), os.path.join(scratch, "s"), stamp="_1",
                                    columns=["ip", "total_bytes", "avg_bytes"], key=["ip"])
    data = _files(folder)
    assert data and all(f.endswith(".snappy") for f in data)
    back = sorted(r.value for r in spark.read.text(folder).collect())
    expected = sorted(f"{r.ip},{r.total_bytes},{java_double(r.avg_bytes)}" for r in _traffic(spark).collect())
    assert back == expected


def test_sequence_file_round_trip(spark, scratch):
    pairs = spark.createDataFrame([("ip1", "123,24.6"), ("ip2", "5,2.5")], "key string, value string")
    folder = sinks.sequence_file_sink(pairs, os.path.join(scratch, "seq"))
    files = _files(folder)
    assert files
    for f in files:
        with open(f, "rb") as fh:
            head = fh.read(200)
        assert head[:3] == b"SEQ"
        assert b"org.apache.hadoop.io.Text" in head
        # Header: version byte, key and value class names, then the two flags
        # "compressed" and "block-compressed".
        pos = head.index(b"org.apache.hadoop.io.Text", head.index(b"org.apache.hadoop.io.Text") + 1)
        flags = head[pos + len(b"org.apache.hadoop.io.Text"): pos + len(b"org.apache.hadoop.io.Text") + 2]
        assert flags == b"\x01\x01"
        assert b"SnappyCodec" in head
    back = sorted(tuple(r) for r in sinks.read_sequence_file(spark, folder).collect())
    assert back == [("ip1", "123,24.6"), ("ip2", "5,2.5")]
    with pytest.raises(sinks.OutputExistsError):
        sinks.sequence_file_sink(pairs, folder)


def test_text_scan_line_ends_gzip_bom_hidden(spark, scratch):
    d = os.path.join(scratch, "in")
    os.makedirs(d)
    with open(os.path.join(d, "a.txt"), "wb") as fh:
        fh.write("﻿one\r\ntwo\rthree\n\nfour".encode("utf-8"))
    with gzip.open(os.path.join(d, "b.txt.gz"), "wb") as fh:
        fh.write(b"five\nsix\n")
    for hidden in ("_SUCCESS", ".hidden"):
        with open(os.path.join(d, hidden), "wb") as fh:
            fh.write(b"skip me\n")
    got = sorted(r.value for r in text_scan(spark, d).collect())
    assert got == sorted(["one", "two", "three", "", "four", "five", "six"])


def test_word_count_job_writes_sorted_tab_report(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    with open(os.path.join(src, "t.txt"), "w", encoding="utf-8") as fh:
        fh.write("b a\tb\n10 9 Z a\n")
    folder, back = jobs.word_count_report(spark, src, os.path.join(scratch, "wc-"), stamp="1700000000000", as_text=True)
    assert folder.endswith("wc-1700000000000")
    with open(_files(folder)[0], "rb") as fh:
        assert fh.read() == b"10\t1\n9\t1\nZ\t1\na\t2\nb\t2\n"
    assert sorted(tuple(r) for r in back.collect()) == [("10", 1), ("9", 1), ("Z", 1), ("a", 2), ("b", 2)]


def test_access_log_job_outputs_and_reconciles(spark, scratch, data_dir):
    prefix = os.path.join(scratch, "access")
    rep = jobs.access_log_report(spark, f"{data_dir}/odd/access_log.parquet", prefix, stamp="_20260101000000")
    assert rep.accepted + rep.rejected == rep.lines
    log = spark.read.parquet(f"{data_dir}/odd/access_log.parquet")
    assert rep.lines == log.count()
    report = _files(rep.folder)
    assert len(report) == 1
    with open(report[0], "rb") as fh:
        lines = fh.read().decode("utf-8").splitlines()
    ips = [line.split(",")[0] for line in lines]
    assert [i.encode() for i in ips] == sorted(i.encode() for i in ips)
    assert spark.read.parquet(rep.rejected_folder).count() == rep.rejected
    with pytest.raises(sinks.OutputExistsError):
        jobs.access_log_report(spark, f"{data_dir}/odd/access_log.parquet", prefix, stamp="_20260101000000")


def test_job_command_fails_with_status(scratch):
    assert jobs.main(["word-count-report", os.path.join(scratch, "missing"), os.path.join(scratch, "out"), "--text"]) == 1


def test_job_part_files_are_ordered(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    with open(os.path.join(src, "t.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(f"w{i:04d} w{(i * 37) % 500:04d}" for i in range(500)) + "\n")
    folder, back = jobs.word_count_report(spark, src, os.path.join(scratch, "wc-"), stamp="1", as_text=True,
                                          single_file=False)
    words = []
    for f in _files(folder):
        with open(f, encoding="utf-8") as fh:
            words.extend(line.split("\t")[0] for line in fh.read().splitlines())
    assert words == sorted(words) and len(words) == 500
    assert back.count() == 500


def test_text_scan_repairs_invalid_utf8(spark, scratch):
    from logloom.operators import text

    d = os.path.join(scratch, "bad")
    os.makedirs(d)
    # Made-up corrupted text for the test: two different invalid bytes.
    with open(os.path.join(d, "a.txt"), "wb") as fh:
        fh.write(b"ab\xff cd\nab\xfe\n")
    lines = text_scan(spark, d)
    counts = {r.word: r.occurrences for r in text.word_count(lines).collect()}
    assert counts == {"ab\ufffd": 2, "cd": 1}


def test_job_command_succeeds(scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    with open(os.path.join(src, "t.txt"), "w", encoding="utf-8") as fh:
        fh.write("-1 2 2\n")
    assert jobs.main(["number-count-report", src, os.path.join(scratch, "n-"), "--text"]) == 0
    [folder] = [name for name in os.listdir(scratch) if name.startswith("n-")]
    with open(_files(os.path.join(scratch, folder))[0], "rb") as fh:
        assert fh.read() == b"-1\t1\n2\t2\n"


def _two_broken_lines(scratch):
    """A text file with two lines that are no log lines, made up for the test."""
    os.makedirs(os.path.join(scratch, "logs"))
    with open(os.path.join(scratch, "logs", "web.log"), "w", encoding="utf-8") as fh:
        fh.write("broken\nbroken too\n")
    return os.path.join(scratch, "logs")


def test_rejected_text_lines_name_their_file(spark, scratch):
    rep = jobs.access_log_report(spark, _two_broken_lines(scratch), os.path.join(scratch, "out"), stamp="", as_text=True)
    rows = spark.read.parquet(rep.rejected_folder).orderBy("value").collect()
    assert [r.value for r in rows] == ["broken", "broken too"]
    assert all(r.file.endswith("/logs/web.log") for r in rows)


def test_no_report_if_lines_are_missing(spark, scratch, monkeypatch):
    fields = jobs.logs.line_fields
    monkeypatch.setattr(jobs.logs, "line_fields", lambda *args, **named: fields(*args, **named).limit(1))
    with pytest.raises(jobs.ReconciliationError):
        jobs.access_log_report(spark, _two_broken_lines(scratch), os.path.join(scratch, "out"), stamp="", as_text=True)
    assert not os.path.exists(os.path.join(scratch, "out"))
