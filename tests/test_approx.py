"""Approximate answers stay within their stated error bounds against exact computations."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from faultline.functions.times import utc_day
from faultline.operators import probes as P
from faultline.operators import reports as R
from faultline.plans import feeds
from faultline.sources.tables import read_feed


def test_distinct_hosts_estimate_bound(spark, data_root):
    for scale in ("sf0.01", "odd"):
        tables = os.path.join(data_root, scale)
        alarms = R.alarm_view(read_feed(spark, tables, "zabbix"), read_feed(spark, tables, "tci"))
        exact = {(r.feed, r.site, r.day): r.n for r in alarms.groupBy(
            "feed", "site", utc_day(F.col("event_time")).alias("day")).agg(
            F.count_distinct("host_name").alias("n")).collect()}
        approx = {(r.feed, r.site, r.day): r.hosts_estimate for r in feeds.distinct_hosts_approx(spark, tables).collect()}
        assert set(exact) == set(approx)
        for key, n in exact.items():
            bound = 1 if n < 10 else 0.1 * n
            assert abs(approx[key] - n) <= bound, (key, n, approx[key])


def test_quantile_ranks_within_bound(spark, sf001):
    samples = P.counted_samples(read_feed(spark, sf001, "nqa"))
    values = {}
    for r in samples.select(*P.PATH, "value").collect():
        values.setdefault(tuple(r[:4]), []).append(r.value)
    for r in P.value_quantiles(samples).collect():
        vals = sorted(values[tuple(r[:4])])
        n = len(vals)
        assert r.samples == n
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert got in vals
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks), (q, got, n)


def test_frequent_names_bound(spark, sf001):
    alarms = R.alarm_view(read_feed(spark, sf001, "zabbix"), read_feed(spark, sf001, "tci"))
    creates = alarms.where((F.col("zabbix_action") == "create") & F.col("trigger_name").isNotNull())
    total = creates.count()
    exact = {r.trigger_name: r["count"] for r in creates.groupBy("trigger_name").count().collect()}
    got = {r.trigger_name: r.creates_estimate for r in R.frequent_trigger_names(alarms).collect()}
    for name, n in exact.items():
        if n >= 0.015 * total:
            assert name in got
        if n < 0.005 * total:
            assert name not in got
    assert all(abs(got[k] - exact[k]) <= 0.005 * total for k in got)
