"""Bucketed runs, sessions and connected components agree with direct computations."""

from __future__ import annotations

import datetime as dt
import random


from faultline.functions.times import MICROS_PER_MINUTE
from faultline.operators import probes as P
from faultline.operators.correlation import fault_clusters, incidents
from faultline.operators.graph import connected_components

T0 = dt.datetime(2026, 3, 2)


def _brute_outages(samples):
    by_path = {}
    for path, t, value in samples:
        by_path.setdefault(path, {})
        by_path[path][t] = by_path[path].get(t, False) or value == 0
    out = set()
    for path, points in by_path.items():
        start, count = None, 0
        for t in sorted(points):
            if points[t]:
                start, count = (t, 1) if start is None else (start, count + 1)
            elif start is not None:
                out.add((path, start, t, count))
                start, count = None, 0
        if start is not None:
            out.add((path, start, None, count))
    return out


def test_outages_across_buckets(spark, monkeypatch):
    rng = random.Random(7)
    rows = []
    for p in range(3):
        for i in range(300):
            t = T0 + dt.timedelta(minutes=rng.randrange(0, 600))
            value = rng.choice([0, 0, 1, 3, 9])
            rows.append((f"t{p}", "v", "s", "d", int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), value))
    rows.append(("t0", "v", "s", "d", rows[0][4], 0))  # a repeated time: down wins
    df = spark.createDataFrame(rows, "tenantId string, vrf string, source_ip string, destination_ip string, "
                                     "timestamp long, value long")
    samples = P.counted_samples(df)
    monkeypatch.setattr("faultline.operators.sequences.DEFAULT_BUCKET_MICROS", 7 * MICROS_PER_MINUTE)
    import faultline.operators.probes as probes_mod
    import faultline.operators.sequences as seq_mod
    original = seq_mod.nearest_marked

    def small_buckets(points, keys, time_col, marks, bucket_micros=None, inclusive=False):
        return original(points, keys, time_col, marks, 7 * MICROS_PER_MINUTE, inclusive)

    monkeypatch.setattr(probes_mod, "nearest_marked", small_buckets)
    got = {((r.tenantId, r.vrf, r.source_ip, r.destination_ip), r.outage_start, r.outage_end, r.down_samples)
           for r in P.outages(samples).collect()}
    brute = _brute_outages([((r[0], r[1], r[2], r[3]), dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r[4]), r[5])
                            for r in rows])
    assert got == brute


def test_incidents_with_ties_and_gaps(spark):
    rng = random.Random(3)
    times = sorted(rng.randrange(0, 4 * 3600) for _ in range(400))
    rows = [("s1", "zabbix", f"h{rng.randrange(5)}", T0 + dt.timedelta(seconds=t)) for t in times]
    rows += [("s1", "nqa", "p", T0 + dt.timedelta(seconds=times[10]))]
    rows += [("s2", "tci", "h", T0), ("s2", "tci", "h", T0 + dt.timedelta(seconds=600)),
             ("s2", "tci", "h", T0 + dt.timedelta(seconds=1201))]
    df = spark.createDataFrame(rows, "site string, feed string, entity string, event_time timestamp")
    got = {(r.site, r.incident_start, r.incident_end, r.signals) for r in incidents(df).collect()}
    brute = set()
    for site in ("s1", "s2"):
        pts = sorted(t for s, _, _, t in rows if s == site)
        start = prev = None
        count = 0
        for t in pts:
            if prev is not None and (t - prev).total_seconds() > 600:
                brute.add((site, start, prev, count))
                start, count = None, 0
            start = start or t
            count += 1
            prev = t
        brute.add((site, start, prev, count))
    assert got == brute
    s2 = [r for r in incidents(df).collect() if r.site == "s2"]
    assert sorted(r.signals for r in s2) == [1, 2]


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(200)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(150)]
    edges += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(150, 199)]  # a long chain
    got = {r.id: r.component for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id string"),
        spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == _union_find(nodes, edges)


def test_fault_clusters_link_through_chains(spark):
    rows = [("zabbix", "s", "a", T0), ("tci", "s", "b", T0 + dt.timedelta(seconds=50)),
            ("zabbix", "s", "c", T0 + dt.timedelta(seconds=100)), ("zabbix", "s", "d", T0 + dt.timedelta(seconds=161)),
            ("zabbix", "t", "a", T0 + dt.timedelta(seconds=5)), ("nqa", "s", "p", T0)]
    df = spark.createDataFrame(rows, "feed string, site string, entity string, event_time timestamp")
    got = {(r.feed, r.entity): (r.component, r.component_size) for r in fault_clusters(df).collect()}
    assert got == {("zabbix", "a"): ("tci:b", 3), ("tci", "b"): ("tci:b", 3), ("zabbix", "c"): ("tci:b", 3),
                   ("zabbix", "d"): ("zabbix:d", 1)}


def test_cross_feed_matches_pairwise_counts(spark):
    from faultline.operators.correlation import cross_feed
    rng = random.Random(5)
    rows = []
    for i in range(300):
        t = T0 + dt.timedelta(seconds=rng.randrange(0, 2 * 3600))
        rows.append(("nqa", "probe_down", rng.choice(["s1", "s2"]), rng.choice(["p1", "p2", "p3", None]), None, t))
    for i in range(120):
        t = T0 + dt.timedelta(seconds=rng.randrange(0, 2 * 3600))
        rows.append(("zabbix", "icmp_unavailable", rng.choice(["s1", "s2", "s3"]), f"h{i % 7}", i, t))
    # Exact-boundary partners and a repeated alarm.
    edge = T0 + dt.timedelta(hours=3)
    rows += [("tci", "compute_agent", "s1", "h", 999, edge), ("tci", "compute_agent", "s1", "h", 999, edge),
             ("nqa", "probe_down", "s1", "p9", None, edge + dt.timedelta(seconds=300)),
             ("nqa", "probe_down", "s1", "p8", None, edge - dt.timedelta(seconds=300)),
             ("nqa", "probe_down", "s1", "p7", None, edge + dt.timedelta(seconds=301))]
    df = spark.createDataFrame(rows, "feed string, rule string, site string, entity string, event_id long, "
                                     "event_time timestamp")
    got = sorted((r.feed, r.event_id, r.site, r.alarm_time, r.probe_downs, r.probe_paths, r.first_down)
                 for r in cross_feed(df).collect())
    probes = [r for r in rows if r[1] == "probe_down"]
    expected = []
    for feed, _, site, _, event_id, t in rows:
        if feed == "nqa":
            continue
        near = [p for p in probes if p[2] == site and abs((p[5] - t).total_seconds()) <= 300]
        if near:
            expected.append((feed, event_id, site, t, len(near), len({p[3] for p in near if p[3] is not None}),
                             min(p[5] for p in near)))
    assert got == sorted(expected)


def test_fault_clusters_on_stored_feeds(spark, data_root):
    import os

    from faultline.plans import feeds
    for scale in ("sf0.01", "odd"):
        tables = os.path.join(data_root, scale)
        signals = [r for r in feeds.match_fault_rules(spark, tables).collect()
                   if r.feed in ("zabbix", "tci") and r.site is not None and r.entity is not None
                   and r.event_time is not None]
        nodes = sorted({f"{r.feed}:{r.entity}" for r in signals})
        by_site = {}
        for r in signals:
            by_site.setdefault(r.site, []).append((r.event_time, f"{r.feed}:{r.entity}"))
        edges = []
        for points in by_site.values():
            points.sort()
            for i, (t, a) in enumerate(points):
                for t2, b in points[i + 1:]:
                    if (t2 - t).total_seconds() > 60:
                        break
                    if a != b:
                        edges.append((a, b))
        expected = _union_find(nodes, edges)
        sizes = {}
        for n, c in expected.items():
            sizes[c] = sizes.get(c, 0) + 1
        got = {f"{r.feed}:{r.entity}": (r.component, r.component_size)
               for r in feeds.alarm_correlation_components(spark, tables).collect()}
        assert got == {n: (c, sizes[c]) for n, c in expected.items()}
