"""Jobs from files to topics and back, on stored tables and on topics that are empty, bad or stored as folders."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from faultline.operators import generate as G
from faultline.plans import generation, streams, topics
from faultline.session import fresh_dir
from faultline.sources import topics as T

STREAMS = [streams.consume_alarm_topic, streams.stream_ingest_topic, streams.stream_fault_signals, streams.stream_demultiplex_topic,
           streams.stream_cross_feed_correlation, streams.stream_windowed_fault_counts, streams.stream_alarm_lifecycles,
           streams.stream_probe_outages, streams.stream_alarm_state_upsert]


def parsed(rows) -> Counter:
    return Counter(json.dumps(json.loads(r), sort_keys=True) for r in rows)


@pytest.mark.parametrize("job", STREAMS)
def test_streams_read_folders_and_return_no_rows_for_bad_messages(spark, sf0001, scratch, job):
    messages = spark.read.parquet(f"{sf0001}/monitor_messages.parquet")
    messages.selectExpr("key", "cast('{bad' as binary) value", "'other' topic", "partition", "offset", "timestamp", "timestampType").limit(20).repartition(
        3).write.parquet(f"{scratch}/monitor_messages.parquet")
    assert job(spark, scratch).count() == (20 if job is streams.consume_alarm_topic else 0)


def test_generated_files_hold_the_returned_records(spark, sf0001, scratch):
    records = generation.generate_feed_files(spark, sf0001, out_dir=f"{scratch}/out", rows_per_file=300)
    by_feed = {}
    for r in records.collect():
        by_feed.setdefault(r["feed"], []).append(r["record"])
    for feed, rows in by_feed.items():
        documents = [json.loads(r["value"]) for r in spark.read.text(f"{scratch}/out/{feed}", wholetext=True).collect()]
        assert all(set(d) == {f"{feed}_generated"} and len(d[f"{feed}_generated"]) <= 300 for d in documents)
        assert parsed(rows) == parsed(json.dumps(x) for d in documents for x in d[f"{feed}_generated"])


def test_published_files_reach_the_topic(spark, sf0001, scratch):
    transport = T.Transport("parquet", f"{scratch}/topics")
    published = generation.publish_feed_files(spark, sf0001, transport=transport)
    expected = parsed(r["record"] for r in generation.read_envelope_files(spark, sf0001).collect())
    assert parsed(r["value"] for r in published.collect()) == expected
    assert parsed(r["value"].decode() for r in T.read_topic(spark, transport, streaming=False).collect()) == expected


def test_a_round_trip_shows_lost_messages(spark, sf0001, monkeypatch):
    whole = topics.round_trip_feeds(spark, sf0001).collect()
    assert whole and all(r["generated"] == r["published"] == r["received"] and not r["missing"] and not r["extra"] for r in whole)
    layout = T._file_layout
    monkeypatch.setattr(T, "_file_layout", lambda df, transport: layout(df, transport).where("crc32(value) % 5 > 0"))
    for r in topics.round_trip_feeds(spark, sf0001).collect():
        assert r["published"] == r["received"] == r["generated"] - r["missing"]
        assert r["missing"] > 0 or r["generated"] < 30


def test_a_generated_stream_goes_on_unchanged_on_another_day(spark, sf0001, monkeypatch):
    run_dir, day = fresh_dir(spark, "restarted"), 86_400 * 1_000_000
    today = G.now_micros()
    first = {(r["feed"], r["record_id"]): r["value"] for r in streams.publish_generated_stream(spark, sf0001, run_dir=run_dir).collect()}
    monkeypatch.setattr(G, "now_micros", lambda: today + day)
    later = {(r["feed"], r["record_id"]): r["value"] for r in streams.publish_generated_stream(spark, sf0001, run_dir=run_dir).collect()}
    assert len(later) > len(first) and first.items() <= later.items()
    monkeypatch.setattr(G, "now_micros", lambda: today)
    batch = {(r["feed"], r["record_id"]): r["record"] for r in generation.generate_feed_files(spark, sf0001).collect()}
    assert batch.items() <= later.items()


def test_converted_envelopes_keep_every_routable_record(spark, sf0001, scratch):
    converted = generation.convert_envelopes_to_parquet(spark, sf0001, out_dir=scratch)
    unroutable = spark.read.parquet(f"{scratch}/unroutable")
    assert converted.count() + unroutable.count() == generation.read_envelope_files(spark, sf0001).count()
