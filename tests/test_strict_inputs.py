"""Inputs that look right at first sight: text after a JSON object, impossible times, envelope members of other types."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from faultline import schemas as S
from faultline.functions.times import epoch_millis_time, parse_iso_time
from faultline.operators import lifecycles as L
from faultline.operators.generate import validate_specs
from faultline.operators.messages import check_contract, with_route
from faultline.operators.sequences import nearest_marked
from faultline.sources.envelopes import read_envelopes, unreadable_files
from faultline.streaming.upsert import merge_batch, next_version, read_state

# Made up: one good object, then the ways in which text can go on after it.
GOOD = '{"metrictype": "x", "value": 1}'
BAD = [GOOD + GOOD, GOOD + "}", GOOD + "," + GOOD, GOOD + " x", GOOD + ',"end of text"', GOOD + '],["x"', GOOD + ',"end of text"] tail',
       '{"metrictype": "x", "metrictype": "y"} x', GOOD + ",0]", '{"metrictype": "a\tb"}', "[1]", ""]


def test_messages_hold_exactly_one_object(spark):
    df = spark.createDataFrame([(i, t.encode()) for i, t in enumerate([GOOD, f" {GOOD}\n", *BAD])], "i int, value binary")
    reasons = [r["reason"] for r in with_route(df).orderBy("i").collect()]
    assert reasons[:2] == [None, None] and set(reasons[2:]) == {"not_json_object"}
    valid = [r["valid"] for r in check_contract(df, {"metrictype": "string", "value": "integer"}).orderBy("i").collect()]
    assert valid == [True, True] + [False] * len(BAD)


def test_templates_hold_exactly_one_object(spark):
    rows = [(str(i), t, "{}", 1, None, None) for i, t in enumerate([GOOD, *BAD])]
    specs = spark.createDataFrame(rows, "feed string, template string, field_spec string, amount long, period_start timestamp, period_end timestamp")
    assert [r["valid"] for r in validate_specs(specs).orderBy("feed").collect()] == [True] + [False] * len(BAD)


def test_impossible_times_are_null(spark):
    millis = [2**63 - 1, -2**63, 1_772_000_000_000_000_000, 1_772_000_000_000]
    df = spark.createDataFrame([(m,) for m in millis], "m long").select(epoch_millis_time(F.col("m")).isNull())
    assert [r[0] for r in df.collect()] == [True, True, True, False]
    texts = ["2026-03-02T10:00:00ZZ", "2026-03-02T10:00:00+02:00+02", "2026-03-02t10:00:00z", "2026-03-02T10:00:00+0530", "2026-03-02T10:00:00+02",
             "2026-03-02T10:00:00", "2026-02-30T10:00:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_iso_time(F.col("t")).isNull())
    assert [r[0] for r in df.collect()] == [True, True, True, False, False, False, True]


def test_envelope_members_count_by_type(spark):
    document = '{"text": "[1,2]", "a": ["{x", "[y", {"k": 1}, null, 2], "n": 5}'
    rows = [("good", document), ("twice", document + document)]
    files = spark.createDataFrame([(p, None, len(t), t.encode()) for p, t in rows], "path string, modificationTime timestamp, length long, content binary")
    found = [(r["envelope_key"], json.loads(r["record"]) if r["record"] else None) for r in read_envelopes(files).orderBy("position").collect()]
    assert found == [("a", "{x"), ("a", "[y"), ("a", {"k": 1}), ("a", None), ("a", 2)]
    assert [r["path"] for r in unreadable_files(files).collect()] == ["twice"]


def test_later_deliveries_are_merged(spark, sf0001, scratch):
    from faultline.sources.tables import read_feed

    facts = L.state_facts(read_feed(spark, sf0001, S.ZABBIX), S.ZABBIX).where("event_id is not null").checkpoint()
    whole = L.state_from_facts(facts)
    parts = [facts.where("event_id % 3 = 0"), facts.where("event_id % 3 > 0"), facts.where("event_id % 3 = 0")]
    for part in parts:
        merge_batch(spark, part, next_version(spark, f"{scratch}/state"), f"{scratch}/state", f"{scratch}/seen")
    merged = read_state(spark, f"{scratch}/state").select(whole.columns)
    assert merged.exceptAll(whole).count() == 0 == whole.exceptAll(merged).count()


@pytest.mark.parametrize("inclusive", [False, True])
def test_neighbours_in_busy_hours(spark, inclusive):
    times = [(i * 7919) % 4001 for i in range(1500)]
    df = spark.createDataFrame([("k", t, t % 5 == 0) for t in times], "k string, s int, mark boolean").withColumn("t", F.timestamp_seconds("s"))
    found = nearest_marked(df, ["k"], "t", {"m": F.col("mark")}, inclusive=inclusive).select("s", F.unix_seconds("m_before"), F.unix_seconds("m_after"))
    marked = sorted(t for t in times if t % 5 == 0)
    for s, before, after in found.collect():
        assert before == max((t for t in marked if t < s or (inclusive and t == s)), default=None)
        assert after == min((t for t in marked if t > s), default=None)
