"""Event times, tag maps and the fault rules on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from faultline.functions.tags import tag_entries_to_map
from faultline.functions.times import epoch_millis_time, iso_utc, parse_iso_time, utc_day
from faultline.operators import rules as R


def test_iso_time_forms(spark):
    texts = ["2024-01-05T10:00:00Z", "2024-01-05T10:00:00", "2024-01-05T10:00:00+02:00", "2024-01-05T10:00:00+02",
             "2024-01-05T10:00:00+0530", "2024-01-05T10:00:00-01:00", "", None, "garbage", " 2024-01-05T10:00:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.x for r in df.select(parse_iso_time(F.col("t")).alias("x")).collect()]
    h = dt.datetime(2024, 1, 5, 10)
    assert got == [h, h, h - dt.timedelta(hours=2), h - dt.timedelta(hours=2),
                   h - dt.timedelta(hours=5, minutes=30), h + dt.timedelta(hours=1), None, None, None, None]


def test_epoch_millis_and_rendering(spark):
    df = spark.createDataFrame([(900001,), (1772500000000,)], "ms long")
    rows = df.select(epoch_millis_time(F.col("ms")).alias("t")).select(
        "t", iso_utc(F.col("t")).alias("iso"), utc_day(F.col("t")).alias("d")).collect()
    assert rows[0].t == dt.datetime(1970, 1, 1, 0, 15, 0, 1000)
    assert rows[0].iso == "1970-01-01T00:15:00Z" and rows[0].d == dt.date(1970, 1, 1)


def test_tag_entries_last_wins_and_null_names(spark):
    schema = "tags array<struct<tag:string,value:string>>"
    df = spark.createDataFrame([([("a", "1"), ("a", "2"), (None, "x")],), ([("a", None), (None, "y")],), ([],), (None,)],
                               schema)
    got = [r.m for r in df.select(tag_entries_to_map(F.col("tags")).alias("m")).collect()]
    assert got == [{"a": "2"}, {"a": None}, {}, None]


def _events(spark, rows):
    return spark.createDataFrame(rows, "feed string, site string, entity string, event_id long, event_time timestamp, "
                                       "zabbix_action string, trigger_name string, metrictype string, value long")


def test_rules_match_exactly(spark):
    rows = [
        ("zabbix", "s", "h", 1, None, "create", "host-1 is Unavailable by ICMPping", None, None),
        ("tci", "s", "h", 2, None, "create", "host-1 is Unavailable by ICMPping", None, None),
        ("tci", "s", "h", 3, None, "create", "Zabbix agent on X compute-1", None, None),
        ("tci", "s", "h", 4, None, "create", "zabbix agent on X compute-1", None, None),
        ("zabbix", "s", "h", 5, None, " create", "Unavailable by ZabbixProxyPortCheck", None, None),
        ("zabbix", "s", "h", 6, None, "create", "Internet NQA Target not reachable from x Unavailable by ICMPping",
         None, None),
        ("nqa", "s", "p", None, None, None, None, "CPENqaProbe", 0),
        ("nqa", "s", "p", None, None, None, None, "cpenqaprobe", 0),
        ("zabbix", "s", "h", 7, None, "create", None, None, None),
    ]
    got = sorted(((r.event_id, r.rule) for r in R.match_rules(_events(spark, rows)).collect()), key=repr)
    assert got == sorted([(1, "icmp_unavailable"), (3, "compute_agent"), (6, "icmp_unavailable"),
                          (6, "internet_target_unreachable"), (None, "probe_down")], key=repr)


def test_like_patterns_treat_underscore_literally(spark):
    df = spark.createDataFrame([("create", "axb"), ("create", "a_b"), ("close", "a\\b")],
                               "zabbix_action string, trigger_name string")
    kept = R.filter_alarms(df, "zabbix", patterns=["a_b", "a\\b"]).collect()
    assert sorted(r.trigger_name for r in kept) == ["a\\b", "a_b"]


def test_probe_status(spark):
    df = spark.createDataFrame([(v,) for v in [0, 1, 5, 6, 7, -1, None]], "value long")
    got = [r.s for r in df.select(R.probe_status(F.col("value")).alias("s")).collect()]
    assert got == ["down", "up", "up", "up", "high", "unknown", "unknown"]


def test_tag_filters(spark):
    df = spark.createDataFrame(
        [(1, "create", "h", "t", {"vnf-type": "hevpe"}), (2, "create", "h", "t", {"VNF-Type": " hevpe "}),
         (3, "create", "h", "t", {}), (4, "create", "h", "t", None),
         (5, "close", "h", "t", {"VNF-Type": "vfw-mgmt", "TRIGGER": "NodeDown"})],
        "event_id long, zabbix_action string, host_name string, trigger_name string, event_tags map<string,string>")
    rows = R.filter_tags(df, "zabbix").collect()
    assert [(r.event_id, r.matched) for r in rows] == [(5, ["TRIGGER:NodeDown", "VNF-Type:vfw-mgmt"])]
