"""Approximate aggregates against exact answers computed by brute force."""

import math

from pyspark.sql import functions as F

from logloom.operators import sketches
from logloom.plans import access, corpus


def test_approx_distinct_within_bound(spark, data_dir):
    folder = f"{data_dir}/odd"
    est = access.approx_distinct_clients(spark, folder).first().clients_estimate
    exact = access.distinct_clients(spark, folder).first().clients
    assert abs(est - exact) <= 0.05 * exact
    words = corpus.approx_distinct_words(spark, folder).first().words_estimate
    assert abs(words - corpus.word_count(spark, folder).count()) <= 0.05 * corpus.word_count(spark, folder).count()


def test_approx_distinct_by_server(spark, data_dir):
    from logloom.operators import logs

    folder = f"{data_dir}/odd"
    est = {r.server: r.clients_estimate for r in access.approx_distinct_clients_by_server(spark, folder).collect()}
    lines = spark.read.parquet(f"{folder}/access_log.parquet").select("server", "value")
    parsed = logs.parse_access_log(lines, keep=["server"], fields=["ip"])
    exact = {r.server: r.n for r in parsed.groupBy("server").agg(F.countDistinct("ip").alias("n")).collect()}
    assert set(est) == set(exact)
    for server, n in exact.items():
        assert abs(est[server] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark):
    # Made-up skewed keys: one key a third of all rows, a few frequent, a long tail.
    rows = [("hot",)] * 3000 + [(f"k{i % 7}",) for i in range(2100)] + [(f"t{i}",) for i in range(3900)]
    df = spark.createDataFrame(rows, "k string").repartition(5)
    n = len(rows)
    exact = {}
    for (k,) in rows:
        exact[k] = exact.get(k, 0) + 1
    out = {r.k: r.est for r in sketches.heavy_hitters(df, "k", support=0.01, max_error=0.001, out="est").collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in out
        if c < 0.005 * n:
            assert k not in out
    for k, est in out.items():
        assert abs(est - exact[k]) <= 0.001 * n


def test_heavy_hitter_clients_on_log(spark, data_dir):
    folder = f"{data_dir}/odd"
    traffic = {r.ip: r.requests for r in access.traffic_by_ip(spark, folder).collect()}
    n = sum(traffic.values())
    out = {r.ip: r.requests_estimate for r in access.approx_heavy_hitter_clients(spark, folder).collect()}
    for ip, c in traffic.items():
        if c >= 0.01 * n:
            assert ip in out and abs(out[ip] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert ip not in out


def test_quantiles_positions(spark, data_dir):
    folder = f"{data_dir}/odd"
    values = sorted(r.bytes for r in access.response_bytes(spark, folder).collect())
    n = len(values)
    rows = access.approx_response_bytes_quantiles(spark, folder).orderBy("q").collect()
    assert [r.q for r in rows] == [0.5, 0.9, 0.99]
    prev = None
    for r in rows:
        target = math.ceil(r.q * n)
        positions = [i + 1 for i, v in enumerate(values) if v == r.bytes]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n
        assert prev is None or r.bytes >= prev
        prev = r.bytes


def test_clusters_assign_every_client_once(spark, data_dir):
    folder = f"{data_dir}/odd"
    clusters = access.client_traffic_clusters(spark, folder)
    rows = clusters.collect()
    ips = [r.ip for r in rows]
    assert len(ips) == len(set(ips)) == access.traffic_by_ip(spark, folder).count()
    assert {r.cluster for r in rows} <= set(range(4))
    assert all(r.distance >= 0 for r in rows) and rows[0].iterations >= 1


def test_heavy_hitter_words_on_corpus(spark, data_dir):
    folder = f"{data_dir}/odd"
    counts = {r.word: r.occurrences for r in corpus.word_count(spark, folder).collect()}
    n = sum(counts.values())
    out = {r.word: r.occurrences_estimate for r in corpus.approx_heavy_hitter_words(spark, folder).collect()}
    for word, c in counts.items():
        if c >= 0.001 * n:
            assert word in out and abs(out[word] - c) <= 0.0001 * n
        if c < 0.0005 * n:
            assert word not in out
