"""Generating feed records continuously and publishing each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultline.operators import generate as G
from faultline.sources.topics import Transport, write_topic_stream


def generated_stream(spark: SparkSession, specs: list[G.FeedSpec], seed: int, rows_per_batch: int,
                     now_us: int) -> DataFrame:
    """An unbounded stream of records of every feed: record ids 0, 1, 2, ... per feed.

    The rate source numbers rows from 0 across micro-batches and keeps its
    position in the checkpoint, so a restart continues the ids with no gap or
    repeat, and the same seed gives the same records as a batch run.
    """
    ids = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch)
           .option("numPartitions", spark.sparkContext.defaultParallelism).load()
           .select(F.col("value").alias("record_id")))
    if not specs:
        return ids.where(F.lit(False)).select(F.lit(None).cast("string").alias("feed"), "record_id",
                                              F.lit(None).cast("string").alias("record"))
    per_feed = ids.select("record_id", F.explode(F.array(*[F.lit(s.feed) for s in specs])).alias("feed"))
    record = None
    for s in specs:
        cond = F.col("feed") == F.lit(s.feed)
        expr = G.record_json(s, seed, F.col("record_id"), now_us)
        record = F.when(cond, expr) if record is None else record.when(cond, expr)
    return per_feed.select("feed", "record_id", record.alias("record"))


def publish_generated(records: DataFrame, transport: Transport, checkpoint: str, topic: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Publish each micro-batch of generated records to ``topic``, keyed by feed and record id."""
    messages = records.select(F.concat_ws(":", "feed", F.col("record_id").cast("string")).alias("key"),
                              F.col("record").alias("value"))
    return write_topic_stream(messages, transport, checkpoint, topic, trigger)
