"""Demultiplexing and traffic views on hand-built messages."""

from __future__ import annotations

import datetime as dt

from faultline import schemas as S
from faultline.operators import traffic as TR

T0 = dt.datetime(2026, 3, 2, 10, 0, 5)


def _messages(spark, rows):
    return spark.createDataFrame([(k, v, t, p, o, T0 + dt.timedelta(minutes=o), 0) for k, v, t, p, o in rows],
                                 S.MESSAGE_SCHEMA)


def test_demultiplex_routes_and_keeps_bytes(spark):
    # Made-up message values for the test.
    rows = [(b"h", b'{"action_datetime": "x"}', "netmon.events", 0, 0),
            (b"h", b'{"zabbix_action": "create"}', "netmon.events", 0, 1),
            (None, b'{"metrictype": "CPENqaProbe"}', "netmon.events", 1, 2),
            (b"k", None, "netmon.events", 1, 3),
            (b"k", b'{"metrictype": "x"}', "netmon.probes.nqa", 0, 4)]
    out = {(r.partition, r.offset): (r.target_topic, r.key, r.value)
           for r in TR.demultiplex(_messages(spark, rows)).collect()}
    assert out == {(0, 0): ("netmon.alarms.zabbix", b"h", b'{"action_datetime": "x"}'),
                   (0, 1): ("netmon.alarms.tci", b"h", b'{"zabbix_action": "create"}'),
                   (1, 2): ("netmon.probes.nqa", None, b'{"metrictype": "CPENqaProbe"}'),
                   (1, 3): ("netmon.deadletter", b"k", None)}


def test_hot_keys_and_audit(spark):
    rows = [(b"a", b"1", "t", 0, 0), (b"a", b"1", "t", 0, 1), (b"b", b"2", "t", 0, 2), (None, None, "t", 0, 3),
            (b"\xff", b"3", "t", 0, 4), (b"b", b"22", "t", 1, 5)]
    msgs = _messages(spark, rows)
    hot = [(r.rank, r.key, r.messages, r.share) for r in TR.hot_keys(msgs).orderBy("rank").collect()]
    assert hot == [(1, b"a", 2, 2 / 6), (2, b"b", 2, 2 / 6), (3, b"\xff", 1, 1 / 6)]
    audit = {r.key: (r.messages, r.bytes, r.null_values, r.repeated) for r in TR.delivery_audit(msgs).collect()}
    assert audit == {b"a": (2, 2, 0, 1), b"b": (2, 3, 0, 0), None: (1, 0, 1, 0), b"\xff": (1, 1, 0, 0)}
    dedup = {(r.key, r.value): (r.offset, r.copies) for r in TR.dedupe_redelivered(msgs).collect()}
    assert dedup[(b"a", b"1")] == (0, 2) and dedup[(None, None)] == (3, 1)


def test_file_topic_layout_and_key_placement(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    from faultline.sources.topics import Transport, read_topic, write_topic
    msgs = spark.createDataFrame([(f"k{i % 5}", f'{{"n": {i}}}') for i in range(50)] + [(None, "{}")],
                                 "key string, value string")
    transport = Transport("parquet", f"{scratch}/topics", partitions=4)
    write_topic(msgs, transport, "t1")
    back = read_topic(spark, transport, ["t1"], streaming=False)
    assert back.columns == [f.name for f in S.MESSAGE_SCHEMA.fields]
    assert back.count() == 51
    placement = {}
    for r in back.collect():
        placement.setdefault(r.key, set()).add(r.partition)
    assert all(len(p) == 1 for p in placement.values())
    with pytest.raises(AnalysisException, match="(?i)kafka"):
        read_topic(spark, Transport("kafka", options={"kafka.bootstrap.servers": "broker.invalid:9092"}),
                   ["t1"], streaming=False)
