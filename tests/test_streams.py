"""Streaming jobs agree with their batch forms, resume after a stop and replay on reset."""

from __future__ import annotations

from pyspark.sql import functions as F

from faultline import schemas as S
from faultline.operators import lifecycles as L
from faultline.operators import messages as M
from faultline.operators.correlation import windowed_counts
from faultline.plans import streams as SP
from faultline.sources.tables import read_messages
from faultline.sources.topics import Transport, read_topic
from faultline.streaming import basic as B
from faultline.streaming import upsert as U


def _stream(spark, topic_dir):
    return read_topic(spark, Transport("parquet", topic_dir, {"recursiveFileLookup": "true"}), streaming=True)


def test_ingest_stream_equals_batch_and_resumes(spark, sf0001, scratch):
    msgs = read_messages(spark, sf0001)
    topic = f"{scratch}/topic"
    msgs.where("offset % 2 = 0").write.parquet(f"{topic}/a")
    B.ingest_events(_stream(spark, topic), f"{scratch}/events", f"{scratch}/cp").awaitTermination()
    msgs.where("offset % 2 = 1").write.parquet(f"{topic}/b")
    B.ingest_events(_stream(spark, topic), f"{scratch}/events", f"{scratch}/cp").awaitTermination()
    B.ingest_events(_stream(spark, topic), f"{scratch}/events", f"{scratch}/cp").awaitTermination()
    cols = ["topic", "partition", "offset", "feed", "event_time", "site", "entity", "event_id", "value"]
    stream = spark.read.parquet(f"{scratch}/events").select(*cols)
    batch = M.events_from_messages(msgs).select(*cols)
    assert stream.count() == batch.count()
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_consume_resume_and_reset(spark, sf0001, scratch):
    msgs = read_messages(spark, sf0001)
    topic = f"{scratch}/topic"
    msgs.limit(100).write.parquet(f"{topic}/a")
    B.consume_topic(_stream(spark, topic), f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 100
    msgs.subtract(msgs.limit(100)).write.parquet(f"{topic}/b")
    B.consume_topic(_stream(spark, topic), f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == msgs.count()
    B.consume_topic(_stream(spark, topic), f"{scratch}/replay", f"{scratch}/cp2").awaitTermination()
    assert spark.read.parquet(f"{scratch}/replay").count() == msgs.count()


def test_stream_signals_equal_batch(spark, sf001):
    stream = SP.stream_fault_signals(spark, sf001)
    events = M.events_from_messages(read_messages(spark, sf001))
    from faultline.operators.rules import match_rules
    batch = match_rules(events, keep=(*M.COORDINATES, "feed", "site", "entity", "event_time"))
    cols = ["topic", "partition", "offset", "rule", "feed", "site", "entity", "event_time"]
    assert stream.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(stream.select(*cols)).count() == 0


def test_stream_windows_within_bounds(spark, sf001):
    stream = {tuple(r[:4]): r.signals for r in SP.stream_windowed_fault_counts(spark, sf001).collect()}
    msgs = read_messages(spark, sf001)
    from faultline.streaming.basic import signal_stream
    batch = {tuple(r[:4]): r.signals for r in windowed_counts(signal_stream(msgs)).collect()}
    assert set(stream) <= set(batch)
    assert all(stream[k] <= batch[k] for k in stream)
    assert sum(stream.values()) >= 0.9 * sum(batch.values())


def test_stream_lifecycles_and_state_match_batch_on_messages(spark, sf001):
    events = M.events_from_messages(read_messages(spark, sf001))
    alarms = events.where(F.col("feed").isin(*S.ALARM_FEEDS)).select(
        "feed", "event_id", F.col("entity").alias("host_name"), "zabbix_action", "event_time")
    batch = {(r.feed, r.event_id): tuple(r) for r in L.lifecycles(alarms).collect()}
    stream = {(r.feed, r.event_id): tuple(r) for r in SP.stream_alarm_lifecycles(spark, sf001).collect()}
    assert set(stream) <= set(batch)
    same = sum(stream[k] == batch[k] for k in stream)
    assert same >= 0.95 * len(batch)
    state = SP.stream_alarm_state_upsert(spark, sf001)
    facts = U.alarm_facts(read_messages(spark, sf001))
    expected = L.state_from_facts(facts).select(*L.STATE_COLUMNS)
    assert state.exceptAll(expected).count() == 0 and expected.exceptAll(state).count() == 0


def test_stream_outages_close_to_batch(spark, sf001):
    from faultline.operators import probes as P
    stream = {tuple(r) for r in SP.stream_probe_outages(spark, sf001).collect()}
    probe = M.probe_events_from_messages(read_messages(spark, sf001))
    samples = P.counted_samples(probe.select(*S.PROBE_PATH, F.lit(0).alias("x"),
                                             F.unix_millis("event_time").alias("timestamp"), "value")
                                .drop("x"))
    batch = {tuple(r) for r in P.outages(samples).select(*S.PROBE_PATH, "outage_start", "outage_end",
                                                         "down_samples").collect()}
    assert len(stream & batch) >= 0.8 * len(batch)


def _run_in_two_deliveries(spark, sf, scratch, start):
    msgs = read_messages(spark, sf)
    cut = msgs.selectExpr("percentile_approx(unix_micros(timestamp), 0.5) AS m").first().m
    topic = f"{scratch}/topic"
    msgs.where(F.unix_micros("timestamp") <= cut).write.parquet(f"{topic}/a")
    start(_stream(spark, topic), f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    msgs.where(F.unix_micros("timestamp") > cut).write.parquet(f"{topic}/b")
    start(_stream(spark, topic), f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    whole = f"{scratch}/whole"
    msgs.write.parquet(f"{whole}/all")
    start(_stream(spark, whole), f"{scratch}/out-whole", f"{scratch}/cp-whole").awaitTermination()
    return f"{scratch}/out", f"{scratch}/out-whole"


def test_outage_state_survives_restart(spark, sf001, scratch):
    from faultline.streaming import stateful
    split, whole = _run_in_two_deliveries(spark, sf001, scratch, stateful.probe_outages)
    cols = [*S.PROBE_PATH, "outage_start", "outage_end", "down_samples"]
    keys = [*S.PROBE_PATH, "outage_start"]
    a = stateful.latest_versions(spark.read.schema(stateful.OUTAGE_OUT).parquet(split), keys, cols)
    b = stateful.latest_versions(spark.read.schema(stateful.OUTAGE_OUT).parquet(whole), keys, cols)
    assert a.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_lifecycle_state_survives_restart(spark, sf001, scratch):
    from faultline.streaming import stateful
    split, whole = _run_in_two_deliveries(spark, sf001, scratch, stateful.alarm_lifecycles)
    cols = ["feed", "event_id", "host_name", "opened", "closed", "duration_s"]
    a = stateful.current_lifecycles(spark.read.schema(stateful.LIFECYCLE_OUT).parquet(split))
    b = stateful.current_lifecycles(spark.read.schema(stateful.LIFECYCLE_OUT).parquet(whole))
    assert a.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
