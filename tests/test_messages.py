"""Routing, validation and typed parsing of hand-built messages, including broken ones."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from faultline import schemas as S
from faultline.operators import messages as M


def _messages(spark, values, keys=None):
    keys = keys or [b"k"] * len(values)
    rows = [(k, v, "t", 0, i, None, 0) for i, (k, v) in enumerate(zip(keys, values))]
    return spark.createDataFrame(rows, S.MESSAGE_SCHEMA)


def _nqa(**over):
    rec = {"interval": 300, "metrictype": "FOSNqaProbe", "metric": "Average", "tenantId": "t1",
           "destination_ip": "192.0.2.2", "vrf": "V", "source_ip": "192.0.2.1", "dc": "dc-a",
           "timestamp": 1772500000000, "value": 0}
    rec.update(over)
    return rec


def _enc(obj):
    return json.dumps(obj).encode()


def test_routing_reasons(spark):
    # Made-up broken message values for the test.
    values = [None, b"\xff\xfe", b'{"a": 1, "a": 2}', b"{bad", b"[1]", b"null", b"", b"{}",
              _enc(_nqa()), _enc({"action_datetime": "x", "zabbix_action": "create"}), _enc({"zabbix_action": "close"})]
    rows = M.route_messages(_messages(spark, values)).orderBy("offset").collect()
    assert [(r.feed, r.reason) for r in rows] == [
        ("unknown", "null_value"), ("unknown", "invalid_utf8"), ("unknown", "repeated_key"),
        ("unknown", "not_json_object"), ("unknown", "not_json_object"), ("unknown", "not_json_object"),
        ("unknown", "not_json_object"), ("unknown", "no_feed_fields"),
        ("nqa", None), ("zabbix", None), ("tci", None)]


@pytest.mark.parametrize("value, ok", [(1, True), (1.0, True), (1e3, True), (None, True), (1.5, False),
                                       ("1", False), (True, False), (2 ** 70, False)])
def test_integer_fit(spark, value, ok):
    msgs = _messages(spark, [_enc(_nqa(value=value))])
    row = M.validate_records(msgs).collect()[0]
    assert row.valid is ok
    assert row.violations == ([] if ok else ["type:value"])
    parsed = M.parse_feed_messages(msgs, S.NQA).collect()[0]
    assert parsed.corrupt is (not ok)
    if ok:
        assert parsed.value == (None if value is None else int(value))
    else:
        assert parsed.value is None


def test_extra_and_absent_fields(spark):
    rec = _nqa(extra_field=1)
    del rec["metric"]
    row = M.validate_records(_messages(spark, [_enc(rec)])).collect()[0]
    assert row.violations == ["extra:extra_field"]
    parsed = M.parse_feed_messages(_messages(spark, [_enc(rec)]), S.NQA).collect()[0]
    assert parsed.corrupt is False and parsed.metric is None


def test_alarm_tag_shapes(spark):
    zabbix_ok = {"action_datetime": "2026-03-02T00:00:00Z", "event_tags": {"A": "1", "B": None}}
    zabbix_bad = {"action_datetime": "2026-03-02T00:00:00Z", "event_tags": {"A": 1}}
    tci_ok = {"zabbix_action": "create", "event_tags": [{"tag": "A", "value": None, "other": 3}, {"tag": "A", "value": "2"}]}
    tci_bad = {"zabbix_action": "create", "event_tags": [{"tag": 1, "value": "x"}]}
    tci_not_objects = {"zabbix_action": "create", "event_tags": ["A"]}
    rows = M.validate_records(_messages(spark, [_enc(x) for x in (zabbix_ok, zabbix_bad, tci_ok, tci_bad,
                                                                     tci_not_objects)])).orderBy("offset").collect()
    assert [r.violations for r in rows] == [[], ["type:event_tags"], [], ["type:event_tags"], ["type:event_tags"]]
    tci = M.parse_feed_messages(_messages(spark, [_enc(tci_ok)]), S.TCI).collect()[0]
    assert [(e.tag, e.value) for e in tci.event_tags] == [("A", None), ("A", "2")]


def test_text_kept_exactly(spark):
    rec = {"action_datetime": "", "zabbix_site": " DC-A ", "trigger_name": "é %_\\\\", "host_in_maintenance": None}
    row = M.parse_feed_messages(_messages(spark, [_enc(rec)]), S.ZABBIX).collect()[0]
    assert row.action_datetime == "" and row.zabbix_site == " DC-A " and row.trigger_name == "é %_\\\\"
    assert row.corrupt is False


def test_every_message_in_events_or_quarantine(spark):
    values = [None, b"{}", _enc(_nqa()), _enc(_nqa(value="1")), _enc(_nqa()), b"\xff"]
    msgs = _messages(spark, values)
    events = M.events_from_messages(msgs).select("offset").collect()
    bad = M.quarantine(msgs).select("offset", "reasons").collect()
    assert sorted([r.offset for r in events] + [r.offset for r in bad]) == list(range(len(values)))
    assert {r.offset for r in events} == {2, 4}


def test_decode_messages(spark):
    # Made-up key and value bytes, one not valid UTF-8.
    msgs = _messages(spark, [b"\xff", None, "é".encode()], keys=[None, b"\xff", b"k"])
    rows = M.decode_messages(msgs).orderBy("offset").collect()
    assert [(r.key, r.value) for r in rows] == [(None, None), (None, None), ("k", "é")]


def test_multiplex_round_trip(spark, sf0001):
    from faultline.sources.tables import read_feeds
    zabbix, tci, nqa = read_feeds(spark, sf0001)
    msgs = M.multiplex_feeds(zabbix, tci, nqa)
    assert msgs.count() == zabbix.count() + tci.count() + nqa.count()
    back = (msgs.select(F.from_json("value", S.feed_schema(S.NQA)).alias("r"), "value")
            .where(F.col("value").contains('"metrictype"')).select("r.*"))
    assert back.exceptAll(nqa).count() == 0 and nqa.exceptAll(back).count() == 0


def test_flat_contract(spark):
    # The sample contract: optional integer, number and string fields, nothing else.
    contract = {"myField1": "integer", "myField2": "number", "myField3": "string"}
    values = [b'{"myField1": 1, "myField2": 2.5, "myField3": "x"}', b'{"myField1": 1.0}', b"{}",
              b'{"myField1": 1.5}', b'{"myField1": "1"}', b'{"myField1": true}', b'{"myField1": null}',
              b'{"myField3": "x", "other": 1}', b'{"myField1": 1, "myField1": 2}', b"[1]"]
    rows = M.check_contract(_messages(spark, values), contract).orderBy("offset").collect()
    assert [r.violations for r in rows] == [[], [], [], ["type:myField1"], ["type:myField1"], ["type:myField1"], [],
                                            ["extra:other"], ["not_json_object"], ["not_json_object"]]


def test_text_after_the_object_is_not_one_object(spark):
    # Made-up message values for the test.
    values = [b'{"metrictype": "x"} extra', b'{"metrictype": "x"}\n  ', b'{"metrictype": "x"} {"a": 1}']
    rows = M.route_messages(_messages(spark, values)).orderBy("offset").collect()
    assert [(r.feed, r.reason) for r in rows] == [("unknown", "not_json_object"), ("nqa", None),
                                                  ("unknown", "not_json_object")]


def test_profile_of_empty_table(spark):
    from faultline.operators.reports import field_profile
    empty = spark.createDataFrame([], "a string, b long")
    rows = sorted(tuple(r) for r in field_profile(empty, "t").collect())
    assert rows == [("t", "a", 0, 0, 0, 0), ("t", "b", 0, 0, 0, 0)]


def test_nested_repeated_key_is_readable(spark):
    # Made-up message values for the test.
    values = [b'{"action_datetime": "2026-03-02T00:00:00Z", "event_tags": {"A": "1", "A": "2"}}',
              b'{"action_datetime": "x", "action_datetime": "y"}']
    msgs = _messages(spark, values)
    assert [(r.feed, r.reason) for r in M.route_messages(msgs).orderBy("offset").collect()] == [
        ("zabbix", None), ("unknown", "repeated_key")]
    assert [r.tags for r in M.events_from_messages(msgs).collect()] == [{"A": "2"}]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys", "false") == "false"
