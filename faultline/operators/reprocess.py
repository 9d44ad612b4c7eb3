"""Replacing what a set of messages left in the event table and the quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import schemas as S
from faultline.functions.times import utc_day
from faultline.operators import messages as M
from faultline.session import fresh_dir

PARTITIONS = ("feed", "event_date")
EVENT_TABLE = (", ".join(["topic string, partition int, offset bigint", *[f"{n} {t.simpleString()}" for n, t in S.EVENT_COLUMNS]])
               + ", event_date date")
QUARANTINE = ("topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary, feed string, "
              "reasons array<string>")


def _near(table: DataFrame, bounds) -> DataFrame:
    # Offsets of a period lie close together, so most row groups are skipped by their statistics.
    return table.where(F.col("offset").between(bounds["low"], bounds["high"]))


def replace_messages(spark: SparkSession, messages: DataFrame, events_path: str, quarantine_path: str) -> DataFrame:
    """Process ``messages`` again and replace their rows, and only theirs, in both stored tables.

    Rows belong to a message by topic, partition and offset, wherever they are stored. Only those parts of the event
    table are rewritten that hold such rows before or after. All new content is complete in the shared folder before
    the first table changes, and running again with the same messages ends in the same tables. Returns the messages'
    events.
    """
    coordinates = list(M.COORDINATES)
    staged = fresh_dir(spark, "reprocess")
    messages.select(coordinates).distinct().write.parquet(f"{staged}/messages")
    ids = spark.read.schema("topic string, partition int, offset bigint").parquet(f"{staged}/messages")
    bounds = ids.agg(F.min("offset").alias("low"), F.max("offset").alias("high")).first()
    stored = spark.read.schema(EVENT_TABLE).parquet(events_path)
    if bounds["low"] is None:
        return stored.where(F.lit(False)).drop("event_date")

    events = M.events_from_messages(messages).withColumn("event_date", utc_day(F.col("event_time")))
    events.write.parquet(f"{staged}/new")
    new = spark.read.schema(EVENT_TABLE).parquet(f"{staged}/new")
    before = _near(stored, bounds).join(ids, coordinates, "left_semi").select(*PARTITIONS).distinct()
    touched = before.union(new.select(*PARTITIONS)).distinct().collect()  # one row for each feed and day
    chosen = F.lit(False)
    for part in touched:
        chosen = chosen | (F.col("feed").eqNullSafe(part["feed"]) & F.col("event_date").eqNullSafe(F.lit(part["event_date"])))
    kept = stored.where(chosen).join(ids, coordinates, "left_anti").select(stored.columns)
    kept.unionByName(new).write.parquet(f"{staged}/events")
    quarantined = spark.read.schema(QUARANTINE).parquet(quarantine_path)
    (quarantined.join(ids, coordinates, "left_anti").select(quarantined.columns)
     .unionByName(M.quarantine(messages)).write.parquet(f"{staged}/quarantine"))

    whole = spark.read.schema(EVENT_TABLE).parquet(f"{staged}/events")
    (whole.repartition(*PARTITIONS, F.pmod("offset", F.lit(16))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS).parquet(events_path))
    filled = {(r["feed"], r["event_date"]) for r in whole.select(*PARTITIONS).distinct().collect()}
    for feed, day in {(r["feed"], r["event_date"]) for r in touched} - filled:
        # A part that lost its last row gets an empty file, as overwriting leaves parts without new rows alone.
        part = f"{events_path}/feed={feed}/event_date={day or '__HIVE_DEFAULT_PARTITION__'}"
        spark.createDataFrame([], stored.drop(*PARTITIONS).schema).write.mode("overwrite").parquet(part)
    spark.read.schema(QUARANTINE).parquet(f"{staged}/quarantine").write.mode("overwrite").parquet(quarantine_path)
    written = spark.read.schema(EVENT_TABLE).parquet(events_path)
    return _near(written, bounds).join(ids, coordinates, "left_semi").select(*coordinates, *M.EVENT_NAMES)
