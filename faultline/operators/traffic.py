"""Message-topic traffic: deliveries, redelivered copies, busy keys, lateness, demultiplexing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline import schemas as S
from faultline.functions.times import MICROS_PER_SECOND, utc_hour
from faultline.operators.messages import UNKNOWN, keep_where, with_route
from faultline.session import temporary_setting

# Target topic of each routed feed when a mixed topic is split.
FEED_TOPICS = {S.ZABBIX: "netmon.alarms.zabbix", S.TCI: "netmon.alarms.tci", S.NQA: "netmon.probes.nqa",
               UNKNOWN: "netmon.deadletter"}
MIXED_TOPIC = "netmon.events"


def _value_bytes():
    return F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint")


def delivery_audit(messages: DataFrame) -> DataFrame:
    """Messages, bytes, null values and repeated values per (topic, key).

    Messages are first counted per distinct (topic, key, value), a map-side
    aggregation that collapses copies, so a hot key is never gathered whole.
    Values are told apart by a SHA-256 hash; the payloads stay where they are.
    """
    hashed = messages.select("topic", "key", "timestamp", _value_bytes().alias("bytes"), F.sha2("value", 256).alias("value"))
    per_value = hashed.groupBy("topic", "key", "value", "bytes").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    return per_value.groupBy("topic", "key").agg(
        F.sum("n").alias("messages"),
        F.sum(F.col("n") * F.col("bytes")).alias("bytes"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_values"),
        (F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)) - F.count("value")).alias("repeated"),
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))


def dedupe_redelivered(messages: DataFrame) -> DataFrame:
    """One row per group of copies (equal topic, key and value): its earliest delivery and the group size."""
    first = F.min(F.struct("timestamp", "partition", "offset"))
    return (messages.groupBy("topic", "key", "value")
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
            .select("topic", F.col("_first.partition").alias("partition"), F.col("_first.offset").alias("offset"),
                    F.col("_first.timestamp").alias("timestamp"), "key", "value", "copies"))


def traffic_profile(messages: DataFrame) -> DataFrame:
    return (messages.groupBy("topic", "partition", utc_hour(F.col("timestamp")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("messages"), F.sum(_value_bytes()).alias("bytes"),
                 F.count_if(F.col("key").isNull()).alias("null_keys"),
                 F.count_if(F.col("value").isNull()).alias("null_values"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset")))


def hot_keys(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest non-null keys per topic and their share of the topic's messages."""
    per_key = messages.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("messages"))
    totals = per_key.groupBy("topic").agg(F.sum("messages").alias("_total"))
    w = Window.partitionBy("topic").orderBy(F.col("messages").desc(), F.col("key").asc())
    ranked = (per_key.where(F.col("key").isNotNull()).withColumn("rank", F.row_number().over(w))
              .where(F.col("rank") <= k))
    return (ranked.join(totals, "topic")
            .select("topic", "rank", "key", "messages", (F.col("messages") / F.col("_total")).alias("share")))


def late_arrivals(events: DataFrame, late_seconds: int = 300) -> DataFrame:
    """Arrival lag (message time minus event time) per topic, feed and UTC hour of arrival."""
    lag = (F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("event_time"))) / F.lit(float(MICROS_PER_SECOND))
    timed = events.where(F.col("event_time").isNotNull()).withColumn("lag_s", lag)
    return (timed.groupBy("topic", "feed", utc_hour(F.col("timestamp")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("lag_s") > late_seconds).alias("late"),
                 F.max("lag_s").alias("max_lag_s")))


def demultiplex(messages: DataFrame, source_topic: str = MIXED_TOPIC, feed_topics=None) -> DataFrame:
    """Each message of the mixed topic with the topic of its feed (dead letters for unroutable ones)."""
    feed_topics = feed_topics or FEED_TOPICS
    target = None
    for feed, topic in feed_topics.items():
        cond = F.col("feed") == F.lit(feed)
        target = F.when(cond, F.lit(topic)) if target is None else target.when(cond, F.lit(topic))
    routed = with_route(messages.where(F.col("topic") == F.lit(source_topic)))
    return keep_where(routed, F.lit(True), ["partition", "offset", target.alias("target_topic"), "key", "value"])


def lost_records(records: DataFrame, messages: DataFrame) -> DataFrame:
    """Records that the topic holds less often than the files do, and whether each is ``lost``.

    ``records`` has ``path``, ``envelope_key``, ``position`` and ``record``. Records are equal when they are equal as parsed JSON. Of n
    equal records, of which the topic holds m, the last n - m in order of their place are lost. Equal records are
    counted for each array first, so a record that many files hold is not gathered in one task.
    """
    with temporary_setting(records.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        found = records.withColumn("_same", _parsed_hash(F.col("record")))
        received = messages.select(_parsed_hash(F.col("value").cast("string")).alias("_same")).groupBy("_same").agg(F.count(F.lit(1)).alias("_received"))
    array = ["_same", "path", "envelope_key"]
    earlier = Window.partitionBy("_same").orderBy("path", "envelope_key").rowsBetween(Window.unboundedPreceding, -1)
    arrays = (found.groupBy(*array).agg(F.count(F.lit(1)).alias("_n")).withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
              .join(received, "_same", "left").select(*array, (F.coalesce("_received", F.lit(0)) - F.col("_before")).alias("_kept")))
    place = F.row_number().over(Window.partitionBy(*array).orderBy("position"))
    return (found.withColumn("_place", place).join(arrays, array)
            .select("path", "envelope_key", "position", "record", (F.col("_place") > F.col("_kept")).alias("lost")))


def _parsed_hash(text: Column) -> Column:
    return F.sha2(F.coalesce(F.to_json(F.try_parse_json(text)), text, F.lit("")), 256)
