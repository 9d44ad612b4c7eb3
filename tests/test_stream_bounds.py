"""Streams meet their lateness bounds: on-time data gives exactly the batch answer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from faultline import schemas as S
from faultline.operators import lifecycles as L
from faultline.operators import messages as M
from faultline.operators.rules import default_rules, matched_rules
from faultline.plans import streams as SP
from faultline.sources.tables import read_messages


def _lateness(spark, sf):
    """Each valid message's event with its lateness in arrival order."""
    events = M.events_from_messages(read_messages(spark, sf), keep=("topic", "partition", "offset", "timestamp"))
    rows = events.withColumn("_rules", matched_rules(default_rules())).collect()
    rows.sort(key=lambda r: (r.timestamp, r.topic, r.partition, r.offset))
    latest = None
    out = []
    for r in rows:
        late = None
        if r.event_time is not None:
            late = dt.timedelta(0) if latest is None else max(latest - r.event_time, dt.timedelta(0))
            latest = r.event_time if latest is None else max(latest, r.event_time)
        out.append((r, late))
    return out


def test_lifecycles_exact_for_on_time_problems(spark, sf001):
    events = _lateness(spark, sf001)
    allowance = dt.timedelta(hours=6)
    on_time_keys = {}
    for r, late in events:
        if r.feed in S.ALARM_FEEDS and r.event_id is not None:
            ok = late is None or late <= allowance
            on_time_keys[(r.feed, r.event_id)] = on_time_keys.get((r.feed, r.event_id), True) and ok
    msgs = M.events_from_messages(read_messages(spark, sf001))
    alarms = msgs.where(F.col("feed").isin(*S.ALARM_FEEDS)).select(
        "feed", "event_id", F.col("entity").alias("host_name"), "zabbix_action", "event_time")
    batch = {(r.feed, r.event_id): tuple(r) for r in L.lifecycles(alarms).collect()}
    stream = {(r.feed, r.event_id): tuple(r) for r in SP.stream_alarm_lifecycles(spark, sf001).collect()}
    for key, row in batch.items():
        if on_time_keys.get(key, True):
            assert stream.get(key) == row, key
    assert set(stream) <= set(batch)


def test_window_counts_between_bounds(spark, sf001):
    events = _lateness(spark, sf001)
    low, high = {}, {}
    for r, late in events:
        if r.event_time is None:
            continue
        start = r.event_time.replace(minute=r.event_time.minute - r.event_time.minute % 15, second=0, microsecond=0)
        for rule in r._rules:
            key = (r.site, r.feed, rule, start)
            high[key] = high.get(key, 0) + 1
            if late <= dt.timedelta(hours=1):
                low[key] = low.get(key, 0) + 1
    got = {(r.site, r.feed, r.rule, r.window_start): r.signals
           for r in SP.stream_windowed_fault_counts(spark, sf001).collect()}
    assert set(got) <= set(high)
    for key, n in low.items():
        assert low[key] <= got.get(key, 0) <= high[key], key


def test_correlation_pairs_within_bounds(spark, sf001):
    events = _lateness(spark, sf001)
    signalling = [(r, late) for r, late in events if r._rules and r.site is not None and r.event_time is not None]
    alarms = [(r, late) for r, late in signalling if r.feed in S.ALARM_FEEDS]
    probes = [(r, late) for r, late in signalling if r.feed == S.NQA]
    batch, sure = set(), set()
    for a, la in alarms:
        for p, lp in probes:
            if a.site == p.site and abs((p.event_time - a.event_time).total_seconds()) <= 300:
                key = (a.topic, a.partition, a.offset, p.topic, p.partition, p.offset)
                batch.add(key)
                if la <= dt.timedelta(hours=1) and lp <= dt.timedelta(hours=1):
                    sure.add(key)
    got = {(r.alarm_topic, r.alarm_partition, r.alarm_offset, r.probe_topic, r.probe_partition, r.probe_offset)
           for r in SP.stream_cross_feed_correlation(spark, sf001).collect()}
    assert sure <= got <= batch


def test_outages_exact_when_on_time(spark, sf001):
    events = _lateness(spark, sf001)
    probe = M.probe_events_from_messages(read_messages(spark, sf001),
                                         keep=("topic", "partition", "offset")).collect()
    path_of = {(r.topic, r.partition, r.offset): tuple(r[c] for c in S.PROBE_PATH) for r in probe}
    points = {}
    for r, late in events:
        key = (r.topic, r.partition, r.offset)
        if r.feed != S.NQA or key not in path_of or r.value is None or r.value < 0 or late is None:
            continue
        path = path_of[key]
        if any(p is None for p in path):
            continue
        down, worst = points.setdefault(path, {}).get(r.event_time, (False, dt.timedelta(0)))
        points[path][r.event_time] = (down or r.value == 0, max(worst, late))
    expected = set()
    for path, pts in points.items():
        times = sorted(pts)
        i = 0
        while i < len(times):
            if not pts[times[i]][0]:
                i += 1
                continue
            j = i
            while j < len(times) and pts[times[j]][0]:
                j += 1
            involved = times[max(i - 1, 0):min(j + 1, len(times))]
            if all(pts[t][1] <= dt.timedelta(hours=1) for t in involved):
                end = times[j] if j < len(times) else None
                expected.add((*path, times[i], end, j - i))
            i = j
    got = {tuple(r) for r in SP.stream_probe_outages(spark, sf001).collect()}
    assert expected
    assert expected <= got
