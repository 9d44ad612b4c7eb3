"""Generated incidents are found again; the rule table matches like testing every rule."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from faultline import schemas as S
from faultline.operators import correlation, rules
from faultline.operators.events import unify_events
from faultline.operators.ruletable import match_rule_table
from faultline.plans import generation


@pytest.mark.parametrize("incidents, hours", [(1500, 24 * 14), (40, 1), (7, 0.01), (0, 5)])
def test_generated_incidents_are_found_again(spark, sf0001, scratch, incidents, hours):
    start = datetime(2026, 3, 2, tzinfo=UTC)
    end = start + timedelta(hours=hours)
    made = generation.generate_incident_scenarios(spark, sf0001, incidents, start, end, out_dir=scratch).checkpoint()
    feeds = [made.where(F.col("feed") == generation.TEMPLATES[f]).select(F.from_json("record", S.feed_schema(f)).alias("r")).select("r.*") for f in S.FEEDS]
    events = unify_events(*feeds)
    found = correlation.incidents(rules.match_rules(events)).collect()
    by_incident = defaultdict(list)
    for r in made.orderBy("incident", "feed", "position").collect():
        by_incident[r["incident"]].append((r["feed"], r["position"], json.loads(r["record"])))
    assert len(found) == len(by_incident) == incidents
    assert all(r["feeds"] == ["nqa", "tci", "zabbix"] and r["signals"] == 6 for r in found)
    when = lambda text: datetime.fromisoformat(text)
    ids = set()
    for records in by_incident.values():
        tci, zabbix, nqa = ([r for f, _, r in records if f == name] for name in ("TCI", "Zabbix_events", "nqa_raw"))
        opened, closed = ([when(tci[i]["event_datetime"]), when(zabbix[i]["action_datetime"])] for i in (0, 1))
        down = [datetime.fromtimestamp(r["timestamp"] / 1000, UTC) for r in nqa]
        assert start <= min(opened) and max(opened) < down[0] and down == sorted(down) and down[-1] < min(closed) and max(closed) < end
        assert zabbix[1]["event_datetime"] == zabbix[0]["action_datetime"] and zabbix[1]["event_recovery_datetime"] == zabbix[1]["action_datetime"]
        assert all(a[k] == b[k] for a, b in (tci, zabbix) for k in ("event_id", "trigger_id", "trigger_name", "host_name"))
        assert not ids & {tci[0]["event_id"], zabbix[0]["event_id"]}
        ids |= {tci[0]["event_id"], zabbix[0]["event_id"]}
    written = [json.loads(r["value"]) for r in spark.read.text(f"{scratch}/nqa_raw", wholetext=True).collect()]
    assert sum(len(d["nqa_raw_generated"]) for d in written) == 4 * incidents


def test_rule_table_matches_like_testing_every_rule(spark):
    names = ["", "a", "ab_c", "abXc", "sw-00000001 is down", "sw-00000002 is down", "line\nbreak down", "back\\slash", "100%", "ÄÖ déjà", None]
    events = [(f, n, a, {"k": "v"} if i % 2 else None, i) for i, n in enumerate(names) for f in ("zabbix", "tci") for a in ("create", None)]
    patterns = ["", "%", "%%", "a%", "ab_c", "%sw-00000001%", "sw-%down", "%down", "line%down", "back\\slash", "%\\%", "%\\", "100%", "%ÄÖ%à", "%is down%is down%", None]
    table = [(i, f"rule {i % 3}", f, a, p, t, v) for i, (p, (f, a, t, v)) in enumerate(
        (p, c) for p in patterns for c in [("zabbix", None, None, None), ("tci", "create", None, None), ("tci", None, "k", "v"), ("tci", None, "k", None), ("TCI", None, None, None), (None, None, None, None)])]
    table += table[:1]
    expected = sorted((f, r[0], i) for f, n, a, tags, i in events for r in table
                      if n is not None and r[4] is not None and r[2] == f and (r[3] is None or r[3] == a)
                      and (r[5] is None or (tags or {}).get(r[5]) is not None and (tags or {}).get(r[5]) == r[6])
                      and re.fullmatch(".*".join(map(re.escape, r[4].split("%"))), n, re.DOTALL))
    df = spark.createDataFrame(events, "feed string, trigger_name string, zabbix_action string, tags map<string,string>, event_id long")
    df = df.select("*", *[F.lit(None).cast("string").alias(c) for c in ("site", "entity", "event_time")])
    rule_rows = spark.createDataFrame(table, "rule_id long, rule_name string, feed string, action string, trigger_pattern string, tag_name string, tag_value string")
    assert sorted((r["feed"], r["rule_id"], r["event_id"]) for r in match_rule_table(df, rule_rows).collect()) == expected
