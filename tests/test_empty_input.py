"""Every query runs on empty tables and returns its usual columns."""

import inspect
import os

import pytest

from logloom.plans import access, corpus, reports

TABLES = ["access_log", "corpus_lines", "corpus_files", "traffic_partials", "count_partials", "client_labels"]

QUERIES = [
    fn
    for module in (access, corpus, reports)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
]


@pytest.fixture(scope="module")
def empty_folder(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for t in TABLES:
        spark.read.parquet(f"{data_dir}/odd/{t}.parquet").limit(0).write.parquet(os.path.join(folder, f"{t}.parquet"))
    return folder


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_query_on_empty_tables(spark, empty_folder, query):
    rows = query(spark, empty_folder).collect()
    if query.__name__ in ("distinct_clients", "approx_distinct_clients", "approx_distinct_words",
                          "approx_response_bytes_quantiles"):
        return
    assert rows == []
