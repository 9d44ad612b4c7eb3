"""Jobs over the message topic: routing, validation, ingestion and traffic analytics.

The topic is the stored one in the folder of tables, or the one that ``source`` names, such as a Kafka topic.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import schemas as S
from faultline.functions.times import utc_day
from faultline.operators import messages as M
from faultline.operators import traffic as TR
from faultline.operators.reprocess import replace_messages
from faultline.session import fresh_dir, use_utc
from faultline.sources.tables import read_feeds, read_messages
from faultline.sources.topics import Transport, read_period, read_topic, stored_topic, write_topic

EVENT_FIELDS = [n for n, _ in S.EVENT_COLUMNS]


def _messages(spark: SparkSession, tables_dir: str, source: Transport | None = None) -> DataFrame:
    use_utc(spark)
    return read_messages(spark, tables_dir) if source is None else read_topic(spark, source, streaming=False)


def route_messages(spark: SparkSession, tables_dir: str, source: Transport | None = None) -> DataFrame:
    """Each message's feed, decided from its JSON fields, and why unreadable ones are unknown."""
    return M.route_messages(_messages(spark, tables_dir, source))


def validate_records(spark: SparkSession, tables_dir: str, source: Transport | None = None) -> DataFrame:
    """Each message checked against its feed's fields and types, with every violation."""
    return M.validate_records(_messages(spark, tables_dir, source))


def parse_zabbix_messages(spark: SparkSession, tables_dir: str, source: Transport | None = None) -> DataFrame:
    """Monitoring-alarm messages with typed fields and a corrupt flag."""
    return M.parse_feed_messages(_messages(spark, tables_dir, source), S.ZABBIX)


def parse_tci_messages(spark: SparkSession, tables_dir: str, source: Transport | None = None) -> DataFrame:
    """Cloud-infrastructure alarm messages with typed fields and a corrupt flag."""
    return M.parse_feed_messages(_messages(spark, tables_dir, source), S.TCI)


def parse_nqa_messages(spark: SparkSession, tables_dir: str, source: Transport | None = None) -> DataFrame:
    """Probe messages with typed fields and a corrupt flag."""
    return M.parse_feed_messages(_messages(spark, tables_dir, source), S.NQA)


def quarantine_bad_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None, source: Transport | None = None) -> DataFrame:
    """Messages that cannot be routed or fail validation, unchanged, with their reasons.

    The quarantine is stored under ``out_dir`` (a fresh folder in the shared folder by default) and
    returned as stored.
    """
    out_dir = out_dir or fresh_dir(spark, "quarantine")
    M.quarantine(_messages(spark, tables_dir, source)).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def write_ingest(classified: DataFrame, events_path: str, quarantine_path: str) -> None:
    """Store the event table (partitioned by feed and UTC event date) and the quarantine.

    Both are replaced as a whole, so a rerun over the same input leaves them unchanged.
    """
    events = M.keep_where(classified, F.col("valid"),
                          [*M.COORDINATES, *[F.col(f"event.{n}").alias(n) for n in EVENT_FIELDS]])
    (events.withColumn("event_date", utc_day(F.col("event_time")))
     .write.mode("overwrite").partitionBy("feed", "event_date").parquet(events_path))
    bad = M.keep_where(classified, ~F.col("valid"),
                       [*M.COORDINATES, "timestamp", "key", "value", F.col("route_feed").alias("feed"),
                        F.col("violations").alias("reasons")])
    bad.write.mode("overwrite").parquet(quarantine_path)


def ingest_monitoring_topic(spark: SparkSession, tables_dir: str, out_dir: str | None = None, source: Transport | None = None) -> DataFrame:
    """Route, validate and parse every message into the event table, quarantining the rest.

    The two tables are written by two passes over the topic, each parsing the
    messages again: classification is deterministic, and parsing twice costs
    less than storing and re-reading a parsed copy of the whole topic.
    Returns the event table as stored.
    """
    out_dir = out_dir or fresh_dir(spark, "ingest")
    classified = M.classify_messages(_messages(spark, tables_dir, source))
    write_ingest(classified, f"{out_dir}/events", f"{out_dir}/quarantine")
    # With no valid message there are no files to take a schema from.
    schema = classified.select(*M.COORDINATES, *[F.col(f"event.{n}").alias(n) for n in EVENT_FIELDS]).schema
    return spark.read.schema(schema).parquet(f"{out_dir}/events")


def recover_quarantined_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None, source: Transport | None = None) -> DataFrame:
    """Ingest the topic, then mend the quarantined messages that need no guess and add them to the event table.

    The others stay in the quarantine. A rerun replaces both tables, so it adds nothing. Returns the recovered
    events with their repairs.
    """
    out_dir = out_dir or fresh_dir(spark, "ingest")
    ingest_monitoring_topic(spark, tables_dir, out_dir, source)
    recovered, rest = M.split_recoverable(spark.read.parquet(f"{out_dir}/quarantine"))
    recovered.write.mode("overwrite").parquet(f"{out_dir}/recovered")
    remaining = fresh_dir(spark, "remaining")  # a table can't be replaced while it is read
    rest.write.parquet(remaining)
    spark.read.parquet(remaining).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    recovered = spark.read.parquet(f"{out_dir}/recovered")
    (recovered.drop("repairs").withColumn("event_date", utc_day(F.col("event_time")))
     .write.mode("append").partitionBy("feed", "event_date").parquet(f"{out_dir}/events"))
    return recovered


def reprocess_topic_period(spark: SparkSession, tables_dir: str, out_dir: str, start: datetime | None = None,
                           end: datetime | None = None, source: Transport | None = None) -> DataFrame:
    """Process the messages that arrived in [start, end) again, to repair the tables after a faulty run.

    ``out_dir`` is the folder that :func:`ingest_monitoring_topic` wrote. Only these messages' rows change, in the event
    table as in the quarantine. A missing bound leaves that side open. Returns the period's events as stored.
    """
    use_utc(spark)
    messages = read_period(spark, source or stored_topic(tables_dir), start, end)
    return replace_messages(spark, messages, f"{out_dir}/events", f"{out_dir}/quarantine")


def delivery_audit(spark: SparkSession, tables_dir: str, source: Transport | None = None) -> DataFrame:
    """Messages, bytes, null values and repeated values per topic and key."""
    return TR.delivery_audit(_messages(spark, tables_dir, source))


def dedupe_redelivered_messages(spark: SparkSession, tables_dir: str, source: Transport | None = None) -> DataFrame:
    """One row per group of redelivered copies: the earliest delivery and the number of copies."""
    return TR.dedupe_redelivered(_messages(spark, tables_dir, source))


def topic_traffic_profile(spark: SparkSession, tables_dir: str, source: Transport | None = None) -> DataFrame:
    """Message counts, bytes, missing keys and values and offset range per topic, partition and hour."""
    return TR.traffic_profile(_messages(spark, tables_dir, source))


def hot_message_keys(spark: SparkSession, tables_dir: str, source: Transport | None = None) -> DataFrame:
    """The ten busiest keys per topic and their share of its traffic."""
    return TR.hot_keys(_messages(spark, tables_dir, source))


def late_arrival_report(spark: SparkSession, tables_dir: str, source: Transport | None = None) -> DataFrame:
    """How far arrival lags event time, per topic, feed and hour of arrival."""
    events = M.events_from_messages(_messages(spark, tables_dir, source), keep=("topic", "timestamp"))
    return TR.late_arrivals(events)


def demultiplex_topic(spark: SparkSession, tables_dir: str, transport: Transport | None = None, source: Transport | None = None) -> DataFrame:
    """Split the mixed topic into one topic per feed plus a dead-letter topic, and publish them.

    Messages keep their key, so one key stays on one target partition.
    """
    split = TR.demultiplex(_messages(spark, tables_dir, source))
    transport = transport or Transport("parquet", fresh_dir(spark, "topics"))
    write_topic(split.select(F.col("target_topic").alias("topic"), "key", "value"), transport)
    return split


def multiplex_feeds(spark: SparkSession, tables_dir: str, topic: str = "netmon.events",
                    transport: Transport | None = None) -> DataFrame:
    """The three feed tables as keyed JSON messages, published to one topic."""
    use_utc(spark)
    messages = M.multiplex_feeds(*read_feeds(spark, tables_dir))
    transport = transport or Transport("parquet", fresh_dir(spark, "topics"))
    write_topic(messages, transport, topic)
    return messages


def round_trip_feeds(spark: SparkSession, tables_dir: str, seed: int = 42,
                     transport: Transport | None = None) -> DataFrame:
    """Generate every feed, publish one topic per feed, read it all back and compare.

    Records are compared as parsed JSON (canonical text with sorted keys), as
    multisets, by a grouped count on each side and one join. ``published`` is counted as the messages leave.
    """
    from faultline.plans.generation import _specs, generated_records
    specs, records = generated_records(spark, _specs(spark, tables_dir), seed)
    transport = transport or Transport("parquet", fresh_dir(spark, "roundtrip"))
    topics = {s.feed: f"generated.{s.feed}" for s in specs}
    outgoing = records.select(F.concat(F.lit("generated."), F.col("feed")).alias("topic"),
                              F.col("feed").alias("key"), F.col("record").alias("value"))
    delivered = write_topic(outgoing, transport, counted=tuple(topics.values()))
    received = read_topic(spark, transport, list(topics.values()), streaming=False)

    def canonical(text):
        return F.to_json(F.try_parse_json(text))

    sent = records.groupBy("feed", canonical(F.col("record")).alias("rec")).agg(F.count(F.lit(1)).alias("n_sent"))
    got = (received.select(F.regexp_replace("topic", r"^generated\.", "").alias("feed"),
                           canonical(F.col("value").cast("string")).alias("rec"))
           .groupBy("feed", "rec").agg(F.count(F.lit(1)).alias("n_got")))
    both = sent.join(got, ["feed", "rec"], "full").fillna(0, ["n_sent", "n_got"])
    per_feed = both.groupBy("feed").agg(
        F.sum("n_sent").alias("generated"), F.sum("n_got").alias("received"),
        F.sum(F.greatest(F.col("n_sent") - F.col("n_got"), F.lit(0))).alias("missing"),
        F.sum(F.greatest(F.col("n_got") - F.col("n_sent"), F.lit(0))).alias("extra"))
    valid = spark.createDataFrame([(feed, delivered[topic]) for feed, topic in topics.items()], "feed string, published bigint")
    return (valid.join(per_feed, "feed", "left")
            .select("feed", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                              for c in ("generated", "published", "received", "missing", "extra")]))


def topic_schema_inventory(spark: SparkSession, tables_dir: str, source: Transport | None = None) -> DataFrame:
    """The fields and JSON types that each feed's messages really carry, to notice changes of their schema."""
    return M.field_inventory(_messages(spark, tables_dir, source))
