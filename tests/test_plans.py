"""Physical plans: pruned scans, partial aggregation, no Python on the hot path."""

import re

import pytest

from logloom.plans import access, corpus


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


AGGREGATING = [
    (access.traffic_by_ip, "access_log"),
    (access.browser_counts, "access_log"),
    (access.traffic_by_ip_and_browser, "access_log"),
    (access.status_code_counts, "access_log"),
    (access.hourly_traffic_by_ip, "access_log"),
    (access.client_sessions, "access_log"),
    (access.log_ingest_validation, "access_log"),
    (corpus.word_count, "corpus_lines"),
    (corpus.number_count, "corpus_lines"),
    (corpus.word_count_by_collection, "corpus_lines"),
    (corpus.word_document_frequency, "corpus_lines"),
]


@pytest.mark.parametrize("query,table", AGGREGATING, ids=[q.__name__ for q, _ in AGGREGATING])
def test_partial_aggregation_and_no_python(spark, data_dir, query, table):
    plan = _plan(query(spark, f"{data_dir}/sf0.001"))
    assert "partial_" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_flagship_reads_only_the_line_and_matches_once(spark, data_dir):
    df = access.traffic_by_ip(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"regexp_replace\(value", plan)) == 1
    assert "struct<value:string>" in _plan(df)


def test_word_count_reads_only_the_text(spark, data_dir):
    assert "ReadSchema: struct<value:string>" in _plan(corpus.word_count(spark, f"{data_dir}/sf0.001"))


def test_dedup_limits_copies_before_the_shuffle(spark, data_dir):
    plan = access.dedup_log_lines(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_row_level_parse_matches_once(spark, data_dir):
    df = access.parse_access_log(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"regexp_replace\(value", plan)) == 1
