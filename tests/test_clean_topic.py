"""A topic copied without redelivered messages."""

from __future__ import annotations

from collections import defaultdict
from datetime import UTC, datetime, timedelta

from faultline.plans.streams import stream_clean_topic
from faultline.sources.topics import Transport

SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
START = datetime(2026, 3, 2, tzinfo=UTC)


def check(messages, written, allowance=3600):
    """Every group is there, close copies are not, and each row is an unchanged input row."""
    groups, kept = defaultdict(list), defaultdict(list)
    for rows, out in ((messages, groups), (written, kept)):
        for r in rows:
            out[r["topic"], r["key"], r["value"]].append(r)
    assert groups.keys() == kept.keys()
    for group, rows in kept.items():
        times = sorted(r["timestamp"].timestamp() for r in rows)
        assert all(b - a > allowance for a, b in zip(times, times[1:]))
        assert {tuple(r) for r in rows} <= {tuple(r) for r in groups[group]}
        assert len({(r["partition"], r["offset"]) for r in rows}) == len(rows)


def test_stored_topic(spark, sf0001):
    messages = spark.read.parquet(f"{sf0001}/monitor_messages.parquet").select("topic", "partition", "offset", "timestamp", "key", "value")
    written = stream_clean_topic(spark, sf0001).collect()
    check(messages.collect(), written)
    assert len(written) < messages.count()


def test_copies_across_restarts_and_late_messages(spark, scratch):
    # Minutes of made-up deliveries in each run: copies close by, copies hours later, and messages that come days late.
    runs = [[("a", 0), ("a", 5), ("b", 0), (None, 1), ("", 1)], [("a", 59), ("b", 61), ("far", 9000), (None, 2)],
            [("late", -5000), ("a", 30), ("b", 30), ("late", -4990)], [("late", -4941), ("far", 9060), ("b", 121)]]
    everything, offset = [], 0
    for number, run in enumerate(runs):
        rows = []
        for text, minute in run:
            rows.append(("t", 0, offset, START + timedelta(minutes=minute), None, None if text is None else text.encode()))
            offset += 1
        frame = spark.createDataFrame(rows, SCHEMA)
        frame.coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        everything += frame.collect()
        written = stream_clean_topic(spark, "unused", f"{scratch}/run", source=Transport("parquet", f"{scratch}/topic")).collect()
        check(everything, written)
    assert sum(r["value"] == b"b" for r in written) == 2 and sum(r["value"] == b"late" for r in written) == 1


def test_repeated_batch_changes_nothing(spark, scratch):
    from faultline.streaming.clean import write_new
    batches = [spark.createDataFrame([("t", 0, 10 * n + i, START, b"k", b"%d" % (i + n)) for i in range(3)], SCHEMA) for n in range(2)]
    target = Transport("parquet", f"{scratch}/topic")
    for number in (0, 1, 1):
        write_new(batches[number], number, target, f"{scratch}/written", 3600)
    assert sorted(r["offset"] for r in spark.read.schema(SCHEMA).parquet(f"{scratch}/topic").collect()) == [0, 1, 2, 12]
