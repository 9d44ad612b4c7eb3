"""Streaming jobs run over a stored topic until it is drained, then read back.

Each job starts its Structured Streaming query on the stored topic (a file
source in the Kafka layout) with ``availableNow``, so it processes all that
is there and stops, exactly as a live job would after catching up. Sinks and
checkpoints go to a fresh folder under the shared folder; running the query
again with the same checkpoint would resume, and with a new one would replay.
Each job reads the topic that ``source`` names instead when one is given, such
as a Kafka topic.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultline import schemas as S
from faultline.operators import generate as G
from faultline.operators import lifecycles as L
from faultline.operators.correlation import windowed_counts
from faultline.session import fresh_dir, use_utc
from faultline.sources.topics import Transport, read_topic, stored_topic
from faultline.streaming import basic as B
from faultline.streaming import generated as GS
from faultline.streaming.clean import clean_topic
from faultline.streaming import joins as J
from faultline.streaming import stateful as ST
from faultline.streaming import upsert as U

EVENT_FIELDS = [n for n, _ in S.EVENT_COLUMNS]
_COORDINATES = "topic string, partition int, offset bigint"


def _source(spark: SparkSession, tables_dir: str, source: Transport | None, max_per_trigger: int | None = None,
            max_files_per_trigger: int | None = None, skip_errors: bool = False) -> DataFrame:
    use_utc(spark)
    return read_topic(spark, source or stored_topic(tables_dir), streaming=True, max_per_trigger=max_per_trigger,
                      max_files_per_trigger=max_files_per_trigger, skip_errors=skip_errors)


def _written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """What a stream has written so far, which may be nothing."""
    return spark.read.schema(schema).parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def consume_alarm_topic(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                        source: Transport | None = None) -> DataFrame:
    """Every message of the topic with key and value decoded to text, stored with checkpointed progress.

    Running again with the same ``run_dir`` resumes after the stored progress;
    a new ``run_dir`` (the default) is a reset that replays from the earliest
    offset into a new sink and checkpoint.
    """
    run_dir = run_dir or fresh_dir(spark, "consume")
    _run(B.consume_topic(_source(spark, tables_dir, source, skip_errors=True), f"{run_dir}/messages", f"{run_dir}/checkpoint"))
    return _written(spark, f"{run_dir}/messages", "topic string, partition int, offset bigint, timestamp timestamp, key string, value string")


def stream_ingest_topic(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                        max_per_trigger: int = 1_000_000, max_files_per_trigger: int = 100,
                        source: Transport | None = None) -> DataFrame:
    """The event table and quarantine kept up to date from the topic, exactly once across restarts.

    Each micro-batch takes at most ``max_per_trigger`` messages from Kafka (or
    ``max_files_per_trigger`` files from a file topic), so a backlog is worked
    off in bounded steps.
    """
    run_dir = run_dir or fresh_dir(spark, "stream-ingest")
    limits = (max_per_trigger, max_files_per_trigger)
    _run(B.ingest_events(_source(spark, tables_dir, source, *limits), f"{run_dir}/events", f"{run_dir}/cp-events"))
    _run(B.ingest_quarantine(_source(spark, tables_dir, source, *limits), f"{run_dir}/quarantine",
                             f"{run_dir}/cp-quarantine"))
    events = _written(spark, f"{run_dir}/events", f"{_COORDINATES}, " + ", ".join(f"{n} {t.simpleString()}" for n, t in S.EVENT_COLUMNS) + ", event_date date")
    return events.select("topic", "partition", "offset", *EVENT_FIELDS)


def stream_fault_signals(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                         source: Transport | None = None) -> DataFrame:
    """Fault signals appended to a signal table as messages arrive; unreadable or invalid ones are quarantined."""
    run_dir = run_dir or fresh_dir(spark, "stream-signals")
    _run(B.fault_signals(_source(spark, tables_dir, source), f"{run_dir}/signals", f"{run_dir}/checkpoint"))
    _run(B.ingest_quarantine(_source(spark, tables_dir, source), f"{run_dir}/quarantine", f"{run_dir}/cp-quarantine"))
    return _written(spark, f"{run_dir}/signals", f"{_COORDINATES}, rule string, feed string, site string, entity string, event_time timestamp")


def stream_windowed_fault_counts(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                                 source: Transport | None = None) -> DataFrame:
    """Fault signals per 15-minute window from the live topic, tolerating an hour of lateness.

    Windows the watermark has closed are written by the stream, once each.
    When the topic is drained, the windows still open are finalised from the
    stored topic in one batch pass, so every window is reported.
    """
    run_dir = run_dir or fresh_dir(spark, "stream-windows")
    query = B.windowed_fault_counts(_source(spark, tables_dir, source), f"{run_dir}/windows", f"{run_dir}/checkpoint")
    _run(query)
    closed = spark.read.schema("site string, feed string, rule string, window_start timestamp, "
                               "window_end timestamp, signals long").parquet(f"{run_dir}/windows")
    watermark = (query.lastProgress or {}).get("eventTime", {}).get("watermark", "1970-01-01T00:00:00.000Z")
    wm = F.to_timestamp(F.lit(watermark))
    # An event may be dated well after its arrival, so open windows are picked by event time alone.
    messages = read_topic(spark, source or stored_topic(tables_dir), streaming=False)
    still_open = windowed_counts(B.signal_stream(messages)).where(F.col("window_end") > wm)
    return closed.where(F.col("window_end") <= wm).unionByName(still_open)


def stream_alarm_lifecycles(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                            source: Transport | None = None) -> DataFrame:
    """Alarm lifecycles built from the live topic, emitted as opens and closes become known."""
    run_dir = run_dir or fresh_dir(spark, "stream-lifecycles")
    _run(ST.alarm_lifecycles(_source(spark, tables_dir, source), f"{run_dir}/changes", f"{run_dir}/checkpoint"))
    changes = spark.read.schema(ST.LIFECYCLE_OUT).parquet(f"{run_dir}/changes")
    return ST.current_lifecycles(changes)


def stream_probe_outages(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                         source: Transport | None = None) -> DataFrame:
    """Probe outages detected on the live topic; open ones have no end yet."""
    run_dir = run_dir or fresh_dir(spark, "stream-outages")
    _run(ST.probe_outages(_source(spark, tables_dir, source), f"{run_dir}/changes", f"{run_dir}/checkpoint"))
    changes = spark.read.schema(ST.OUTAGE_OUT).parquet(f"{run_dir}/changes")
    return ST.latest_versions(changes, [*S.PROBE_PATH, "outage_start"],
                              [*S.PROBE_PATH, "outage_start", "outage_end", "down_samples"])


def stream_cross_feed_correlation(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                                  source: Transport | None = None) -> DataFrame:
    """Alarm and probe-down signal pairs at one site within five minutes, from the live topic."""
    run_dir = run_dir or fresh_dir(spark, "stream-correlation")
    _run(J.alarm_probe_pairs(_source(spark, tables_dir, source), f"{run_dir}/pairs", f"{run_dir}/checkpoint"))
    return _written(spark, f"{run_dir}/pairs", "alarm_topic string, alarm_partition int, alarm_offset bigint, probe_topic string, probe_partition int, "
                                               "probe_offset bigint, site string, alarm_time timestamp, probe_time timestamp")


def stream_demultiplex_topic(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                             source: Transport | None = None) -> DataFrame:
    """The mixed topic split continuously into per-feed topics and a dead-letter topic."""
    run_dir = run_dir or fresh_dir(spark, "stream-demux")
    transport = Transport("parquet", f"{run_dir}/topics")
    _run(B.demultiplex(_source(spark, tables_dir, source), transport, f"{run_dir}/checkpoint"))
    out = _written(spark, transport.path, "key binary, value binary, source_partition int, source_offset bigint, topic string")
    return out.select(F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"),
                      F.col("topic").alias("target_topic"), "key", "value")


def stream_alarm_state_upsert(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                              source: Transport | None = None) -> DataFrame:
    """The alarm state table merged from the live topic, batch by batch, idempotently."""
    run_dir = run_dir or fresh_dir(spark, "stream-state")
    _run(U.alarm_state(_source(spark, tables_dir, source), f"{run_dir}/state", f"{run_dir}/seen", f"{run_dir}/checkpoint"))
    return U.read_state(spark, f"{run_dir}/state").select(*L.STATE_COLUMNS)


def stream_clean_topic(spark: SparkSession, tables_dir: str, run_dir: str | None = None, allowance_s: int = 3600,
                       max_files_per_trigger: int = 100, max_per_trigger: int = 1_000_000, source: Transport | None = None) -> DataFrame:
    """The live topic copied without redelivered messages, so that jobs behind it count each fault once."""
    run_dir = run_dir or fresh_dir(spark, "stream-clean")
    messages = _source(spark, tables_dir, source, max_per_trigger, max_files_per_trigger)
    _run(clean_topic(messages, Transport("parquet", f"{run_dir}/topic"), f"{run_dir}/written", f"{run_dir}/checkpoint", allowance_s))
    return _written(spark, f"{run_dir}/topic", S.MESSAGE_SCHEMA).select("topic", "partition", "offset", "timestamp", "key", "value")


def publish_generated_stream(spark: SparkSession, tables_dir: str, seed: int = 42, rows_per_batch: int = 50000,
                             run_dir: str | None = None) -> DataFrame:
    """Generate records continuously and publish each micro-batch to the topic.

    Runs one micro-batch per start until every valid feed has at least its
    ``amount`` records, restarting from the checkpoint each time; the ids
    continue across restarts.
    """
    from faultline.plans.generation import _specs
    run_dir = run_dir or fresh_dir(spark, "stream-generated")
    specs = G.load_specs(spark, _specs(spark, tables_dir))
    # The time bound of the first start holds for all later ones, so restarts on another day change no record.
    started = f"{run_dir}/started"
    spark.createDataFrame([(G.now_micros(),)], "now_us bigint").write.mode("ignore").parquet(started)
    now_us = spark.read.parquet(started).first()["now_us"]
    transport = Transport("parquet", f"{run_dir}/topics")
    target = max([s.amount for s in specs] + [1])
    for _ in range(math.ceil(target / rows_per_batch)):
        records = GS.generated_stream(spark, specs, seed, rows_per_batch, now_us)
        _run(GS.publish_generated(records, transport, f"{run_dir}/checkpoint", "generated.records"))
    published = _written(spark, transport.path, "key binary, value binary, topic string")
    key = F.split(F.col("key").cast("string"), ":")
    return published.select(F.element_at(key, 1).alias("feed"), F.element_at(key, 2).cast("bigint").alias("record_id"),
                            F.col("value").cast("string").alias("value"))
