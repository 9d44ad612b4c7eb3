"""Alarm state merging, record generation and envelope files."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
from pyspark.sql import functions as F

from faultline import schemas as S
from faultline.operators import generate as G
from faultline.operators import lifecycles as L
from faultline.plans import generation as GP
from faultline.sources import envelopes as E
from faultline.sources.tables import read_feed


def _state_rows(df):
    return sorted(tuple(r) for r in df.select(*L.STATE_COLUMNS).collect())


def test_state_merge_is_order_and_replay_independent(spark, sf001):
    zabbix = read_feed(spark, sf001, S.ZABBIX)
    facts = L.state_facts(zabbix, S.ZABBIX).cache()
    whole = _state_rows(L.state_from_facts(facts))
    empty_state = spark.createDataFrame([], "feed string, event_id bigint, state string, state_time timestamp, "
                                            "state_rank int, first_seen timestamp, distinct_rows bigint")
    empty_seen = spark.createDataFrame([], "feed string, event_id bigint, row_hash string")
    parts = facts.randomSplit([0.3, 0.3, 0.4], seed=5)
    state, seen = empty_state, empty_seen
    for part in [parts[2], parts[0], parts[1], parts[0]]:  # out of order, and one delivery replayed
        state, new_rows = L.merge_state(state, seen, part)
        state = state.checkpoint()
        seen = seen.unionByName(new_rows).checkpoint()
    assert _state_rows(state) == whole


def test_spec_validation(spark):
    specs = spark.createDataFrame([
        ("ok", '{"a": 1, "b": "x"}', '{"a": [1, 2], "b": "RAND_TIME_ISO8601", "zz": [1]}', 5, None, None),
        ("bad", '[1]', '{"a": [], "b": "RAND_TIME_NANO", "c": 3}', -1, dt.datetime(2026, 1, 2), None),
        ("nospec", '{"a": 1}', None, 1, dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 1)),
        ("notobj", '{"a": 1}', '"x"', 1, None, None)],
        "feed string, template string, field_spec string, amount long, period_start timestamp, period_end timestamp")
    rows = {r.feed: r for r in G.validate_specs(specs).collect()}
    assert rows["ok"].valid and rows["ok"].ignored_fields == ["zz"]
    assert rows["bad"].reasons == ["bad_amount", "bad_period", "empty_pool", "template_not_object", "unknown_token"]
    assert rows["nospec"].reasons == ["bad_period", "spec_missing"]
    assert rows["notobj"].reasons == ["spec_not_object"] and rows["notobj"].ignored_fields == []


def _spec_table(spark):
    template = json.dumps({"id": 1, "kind": "x", "tags": {"a": "b", "c": "d"}, "t": 0, "iso": "", "nested": [1, {"z": None}]})
    spec = json.dumps({"kind": ["p", "q", "r"], "tags": [{"TRIGGER": "NodeDown"}, {"VNF-Type": "hevpe"}],
                       "t": "RAND_TIME_MILLI", "iso": "RAND_TIME_ISO8601", "missing": [1]})
    return spark.createDataFrame([("f", template, spec, 3000, dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 16)),
                                  ("g", template, spec, 3000, None, None)],
                                 "feed string, template string, field_spec string, amount long, "
                                 "period_start timestamp, period_end timestamp")


def test_generated_records_follow_the_spec(spark):
    now_us = 1_800_000_000_000_000
    specs, records = GP.generated_records(spark, _spec_table(spark), seed=42, now_us=now_us)
    rows = records.collect()
    assert len(rows) == 6000
    lo = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp() * 1000)
    hi = int(dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc).timestamp() * 1000)
    counts = {}
    for r in rows:
        rec = json.loads(r.record)
        assert list(rec) == ["id", "kind", "tags", "t", "iso", "nested"]
        assert rec["id"] == 1 and rec["nested"] == [1, {"z": None}]
        assert rec["kind"] in ("p", "q", "r") and rec["tags"] in ({"TRIGGER": "NodeDown"}, {"VNF-Type": "hevpe"})
        assert rec["iso"].endswith("Z")
        if r.feed == "f":
            assert lo <= rec["t"] < hi
            iso = dt.datetime.strptime(rec["iso"], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=dt.timezone.utc)
            assert lo <= iso.timestamp() * 1000 < hi
        else:
            assert 0 <= rec["t"] < now_us // 1000
        counts[(r.feed, rec["kind"])] = counts.get((r.feed, rec["kind"]), 0) + 1
    for (feed, kind), n in counts.items():
        assert abs(n - 1000) <= 5 * 1000 ** 0.5
    # Same seed, different partitioning: same rows; different feeds draw independently.
    again = GP.generated_records(spark, _spec_table(spark), seed=42, now_us=now_us)[1].repartition(3)
    assert records.exceptAll(again).count() == 0
    kinds = {(r.feed, r.record_id): json.loads(r.record)["kind"] for r in rows}
    assert sum(kinds[("f", i)] == kinds[("g", i)] for i in range(3000)) < 1500


def test_draw_matches_duckdb(spark):
    df = spark.range(5).select(F.pmod(G.draw(42, "nqa_raw", "value", F.col("id")), F.lit(7)).alias("v"))
    assert [r.v for r in df.orderBy(F.monotonically_increasing_id()).collect()] == [1, 2, 4, 5, 5]
    con = duckdb.connect()
    sql = ("SELECT ('0x' || substr(md5(concat_ws(':', '42', 'nqa_raw', 'value', i::VARCHAR)), 1, 15))::BIGINT % 7 "
           "FROM range(5) t(i) ORDER BY i")
    assert [r[0] for r in con.sql(sql).fetchall()] == [1, 2, 4, 5, 5]


def test_envelope_write_and_read_round_trip(spark, scratch):
    records = spark.createDataFrame([(i, json.dumps({"n": i, "s": "é", "z": None})) for i in range(5)],
                                    "record_id long, record string")
    E.write_envelopes(spark, records, f"{scratch}/five", "X_generated", 2)
    files = E.read_binary_files(spark, f"{scratch}/five", "*.txt")
    assert files.count() == 3
    back = E.read_envelopes(files).collect()
    assert sorted(json.loads(r.record)["n"] for r in back) == list(range(5))
    assert {r.envelope_key for r in back} == {"X_generated"}
    empty = records.where("false")
    E.write_envelopes(spark, empty, f"{scratch}/none", "X_generated", 2)
    docs = E.read_binary_files(spark, f"{scratch}/none", "*.txt").collect()
    assert len(docs) == 1 and json.loads(bytes(docs[0].content)) == {"X_generated": []}


def test_envelope_reader_takes_every_array_and_reports_bad_files(spark):
    # Made-up envelope documents, one truncated and one not UTF-8.
    docs = [("a", b'{"x_generated": [{"b": 1, "a": 2}, {"b": 1, "a": 2}], "other": [3, "s", null], "k": 5}'),
            ("b", b'{"X_GENERATED": []}'), ("c", b'{"x_generated": [{"a": 1}'), ("d", b"\xff")]
    files = spark.createDataFrame([(p, dt.datetime(2026, 1, 1), len(c), c) for p, c in docs],
                                  "path string, modificationTime timestamp, length long, content binary")
    rows = sorted((r.path, r.envelope_key, r.position, r.record) for r in E.read_envelopes(files).collect())
    assert rows == [("a", "other", 0, "3"), ("a", "other", 1, '"s"'), ("a", "other", 2, "null"),
                    ("a", "x_generated", 0, '{"b":1,"a":2}'), ("a", "x_generated", 1, '{"b":1,"a":2}')]
    assert sorted(r.path for r in E.unreadable_files(files).collect()) == ["c", "d"]


def test_write_envelope_files_rank_order(spark, sf001, scratch):
    placed = GP.write_envelope_files(spark, sf001, rows_per_file=100, out_dir=scratch).collect()
    tci = read_feed(spark, sf001, S.TCI)
    assert len(placed) == tci.count()
    ranks = sorted((r.shard * 100 + r.position, r.record) for r in placed)
    assert [r for r, _ in ranks] == list(range(len(placed)))
    ids = [json.loads(rec)["event_id"] for _, rec in ranks]
    non_null = [i for i in ids if i is not None]
    assert non_null == sorted(non_null) and ids[:len(non_null)] == non_null
    files = E.read_binary_files(spark, scratch, "*.txt")
    assert files.count() == (len(placed) + 99) // 100


def test_wildcard_fill_and_epoch_seconds(spark):
    specs = spark.createDataFrame(
        [("f", '{"name": "", "t": 0}', '{"name": ["%Unavailable%"], "t": "RAND_TIME_MILLI"}', 20,
          dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 3))],
        "feed string, template string, field_spec string, amount long, period_start timestamp, period_end timestamp")
    kept = G.load_specs(spark, specs)
    filled = G.load_specs(spark, specs, wildcard_fill="host-1 ", epoch_unit="s")
    a = [json.loads(r.record) for r in G.generate_feed(spark, kept[0], 1, 0).collect()]
    b = [json.loads(r.record) for r in G.generate_feed(spark, filled[0], 1, 0).collect()]
    assert {x["name"] for x in a} == {"%Unavailable%"} and {x["name"] for x in b} == {"host-1 Unavailablehost-1 "}
    lo = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp()
    assert all(lo <= x["t"] < lo + 86400 for x in b)


def test_envelope_with_repeated_names_is_reported(spark):
    # Made-up envelope documents for the test.
    docs = [("a", b'{"x_generated": [{"a": 1}], "x_generated": [{"a": 2}]}'),
            ("b", b'{"x_generated": [{"a": 1, "a": 2}]} trailing'), ("c", b'{"x_generated": [{"t": {"k": 1, "k": 2}}]}')]
    files = spark.createDataFrame([(p, dt.datetime(2026, 1, 1), len(c), c) for p, c in docs],
                                  "path string, modificationTime timestamp, length long, content binary")
    assert sorted((r.path, r.reason) for r in E.unreadable_files(files).collect()) == [
        ("a", "repeated_key"), ("b", "not_json_object")]
    rows = E.read_envelopes(files).collect()
    assert [(r.path, json.loads(r.record)) for r in rows] == [("c", {"t": {"k": 2}})]
