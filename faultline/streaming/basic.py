"""Stateless and windowed stream jobs: consume, ingest, signals, window counts, demultiplex."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultline import schemas as S
from faultline.functions.times import utc_day
from faultline.operators import messages as M
from faultline.operators import traffic as TR
from faultline.operators.correlation import WINDOW
from faultline.operators.rules import match_rules
from faultline.sources.topics import Transport, write_topic_stream

AVAILABLE_NOW = {"availableNow": True}
EVENT_FIELDS = [n for n, _ in S.EVENT_COLUMNS]


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None, partition_by=(),
               mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
              .outputMode(mode))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def consume_topic(messages: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store every message with key and value decoded as UTF-8 text (null when not UTF-8).

    Progress lives in ``checkpoint``; restarting resumes after the last
    committed batch. To replay from the earliest offset, start again with a
    new checkpoint and a new sink folder: a file sink keeps its own log of
    committed batches and would otherwise skip them.
    """
    decoded = messages.select("topic", "partition", "offset", "timestamp",
                              M.utf8_text(F.col("key")).alias("key"), M.utf8_text(F.col("value")).alias("value"))
    return _file_sink(decoded, sink, checkpoint, trigger)


def ingest_events(messages: DataFrame, events_path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Append valid messages to the event table, partitioned by feed and UTC event date."""
    events = M.events_from_messages(messages).withColumn("event_date", utc_day(F.col("event_time")))
    return _file_sink(events, events_path, checkpoint, trigger, ("feed", "event_date"))


def ingest_quarantine(messages: DataFrame, quarantine_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Append unroutable and invalid messages, unchanged, with their reasons."""
    return _file_sink(M.quarantine(messages), quarantine_path, checkpoint, trigger)


def fault_signals(messages: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append one row per (message, matching rule) to the signal table."""
    events = M.events_from_messages(messages, keep=M.COORDINATES)
    signals = match_rules(events, keep=(*M.COORDINATES, "feed", "site", "entity", "event_time"))
    return _file_sink(signals.select(*M.COORDINATES, "rule", "feed", "site", "entity", "event_time"),
                      sink, checkpoint, trigger)


def signal_stream(messages: DataFrame) -> DataFrame:
    events = M.events_from_messages(messages, keep=("topic", "partition", "offset", "timestamp"))
    return match_rules(events, keep=("topic", "partition", "offset", "feed", "site", "entity", "event_time"))


def windowed_fault_counts(messages: DataFrame, sink: str, checkpoint: str, allowance: str = "1 hour",
                          window: str = WINDOW, trigger: dict | None = None) -> StreamingQuery:
    """Signals per site, feed, rule and window, each window written once it can no longer change.

    The watermark trails the latest event time by ``allowance``; later data is
    dropped and state older than the watermark is released.
    """
    w = F.window("event_time", window)
    counts = (signal_stream(messages).withWatermark("event_time", allowance)
              .groupBy(w.alias("w"), "site", "feed", "rule").agg(F.count(F.lit(1)).alias("signals"))
              .select("site", "feed", "rule", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "signals"))
    return _file_sink(counts, sink, checkpoint, trigger)


def demultiplex(messages: DataFrame, transport: Transport, checkpoint: str,
                source_topic: str = TR.MIXED_TOPIC, trigger: dict | None = None) -> StreamingQuery:
    """Continuously publish each message of the mixed topic to its feed's topic (dead letters included).

    Delivery is at least once: after a restart a message may be published again.
    """
    split = TR.demultiplex(messages, source_topic)
    out = split.select(F.col("target_topic").alias("topic"), "key", "value", "partition", "offset")
    if not transport.is_kafka:
        out = out.withColumnRenamed("partition", "source_partition").withColumnRenamed("offset", "source_offset")
        writer = (out.select("topic", "key", "value", "source_partition", "source_offset")
                  .writeStream.format(transport.format).partitionBy("topic").option("path", transport.path))
        return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()
    return write_topic_stream(out.select("topic", "key", "value"), transport, checkpoint, trigger=trigger)
