"""Each query against SQL stating its expected result, run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from logloom.plans import access, corpus, reports

TABLES = ["access_log", "corpus_lines", "corpus_files", "traffic_partials", "count_partials", "client_labels"]

PAIRS = [
    (name[:-4].lower(), module)
    for module in (access, corpus)
    for name in dir(module)
    if name.endswith("_SQL") and name.isupper() and hasattr(module, name[:-4].lower())
] + [(name[:-4].lower(), reports) for name in dir(reports) if name.endswith("_SQL") and name.isupper()]


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append("nan" if math.isnan(v) else round(v, 9))
        else:
            out.append(v)
    return repr(tuple(out))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name,module", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_sql(spark, folder, duck, name, module):
    df = getattr(module, name)(spark, folder)
    sql = duck.sql(getattr(module, name.upper() + "_SQL"))
    assert df.columns == sql.columns
    got = sorted(_norm(r) for r in df.collect())
    expected = sorted(_norm(r) for r in sql.fetchall())
    assert got == expected
