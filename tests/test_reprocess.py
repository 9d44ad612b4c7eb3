"""Processing a period of the topic again after a faulty run."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import functions as F

from faultline.operators.reprocess import EVENT_TABLE, QUARANTINE
from faultline.plans.topics import ingest_monitoring_topic, reprocess_topic_period
from tests.compare import multiset

START, END = datetime(2026, 3, 9, tzinfo=UTC), datetime(2026, 3, 10, tzinfo=UTC)


def stored(spark, folder):
    events = spark.read.schema(EVENT_TABLE).parquet(f"{folder}/events")
    bad = spark.read.schema(QUARANTINE).parquet(f"{folder}/quarantine")
    return multiset(events.collect(), events.columns), multiset(bad.collect(), bad.columns)


def test_only_the_period_is_repaired(spark, sf0001, scratch):
    ingest_monitoring_topic(spark, sf0001, f"{scratch}/right")
    right = stored(spark, f"{scratch}/right")
    messages = spark.read.parquet(f"{sf0001}/monitor_messages.parquet")
    period = messages.where((F.col("timestamp") >= F.lit(START)) & (F.col("timestamp") < F.lit(END))).select("topic", "partition", "offset")

    # A made-up faulty run: the period's events have a wrong day and site, one in five is missing and one in five is
    # in quarantine as well; its quarantined messages are missing.
    keys = ["topic", "partition", "offset"]
    events = spark.read.schema(EVENT_TABLE).parquet(f"{scratch}/right/events")
    bad = spark.read.schema(QUARANTINE).parquet(f"{scratch}/right/quarantine")
    ours = events.join(period, keys, "left_semi").select(events.columns)
    wrong = ours.where("offset % 5 > 0").withColumn("site", F.lit("nowhere")).withColumn("event_date", F.lit("1999-01-01").cast("date"))
    faulty = events.join(period, keys, "left_anti").select(events.columns).unionByName(wrong)
    faulty.write.partitionBy("feed", "event_date").parquet(f"{scratch}/faulty/events")
    doubled = messages.join(ours.where("offset % 5 = 1"), keys, "left_semi").select(
        *keys, "timestamp", "key", "value", F.lit("tci").alias("feed"), F.array(F.lit("made up")).alias("reasons"))
    bad.join(period, keys, "left_anti").select(bad.columns).unionByName(doubled).write.parquet(f"{scratch}/faulty/quarantine")
    assert stored(spark, f"{scratch}/faulty") != right and ours.count() > 0

    for _ in range(2):
        result = reprocess_topic_period(spark, sf0001, f"{scratch}/faulty", START, END)
        assert multiset(result.collect(), result.columns) == multiset(ours.collect(), result.columns)
        assert stored(spark, f"{scratch}/faulty") == right


def test_open_and_empty_periods(spark, sf0001, scratch):
    ingest_monitoring_topic(spark, sf0001, scratch)
    before = stored(spark, scratch)
    assert reprocess_topic_period(spark, sf0001, scratch, datetime(1990, 1, 1, tzinfo=UTC), datetime(1990, 1, 2, tzinfo=UTC)).count() == 0
    parts = [reprocess_topic_period(spark, sf0001, scratch, None, START).count(), reprocess_topic_period(spark, sf0001, scratch, START, None).count()]
    assert sum(parts) == sum(before[0].values()) and min(parts) > 0
    assert stored(spark, scratch) == before
