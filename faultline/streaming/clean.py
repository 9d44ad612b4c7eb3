"""Copying a live topic without its redelivered messages.

Which copies were written is remembered beside the clean topic, as one short row for each written message, in a folder
for each hour of message time. A micro-batch looks only at the hours near its own messages. So its memory is bounded by
them, not by the topic's age, while a message that comes days late still finds the copies of its own hour. Nothing
reads an hour's folder again once no messages of that time arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultline.sources.topics import Transport, as_messages
from faultline.streaming.basic import AVAILABLE_NOW

_WRITTEN = "content binary, second double, hour bigint, batch bigint"
_MESSAGE = ("timestamp", "partition", "offset", "key", "value")


def content_hash() -> Column:
    """The same for messages with equal topic, key and value, where null equals only null."""
    parts = [F.coalesce(F.sha2(F.col(c).cast("binary"), 256), F.lit("-")) for c in ("topic", "key", "value")]
    return F.unhex(F.sha2(F.concat_ws(" ", *parts), 256))


def _near_hours(first: DataFrame, written_path: str, allowance_s: int) -> list[str]:
    """The folders of the hours that hold times at most the allowance away from a message."""
    spark = first.sparkSession
    hours = first.select(F.explode(F.sequence(F.floor((F.col("second") - allowance_s) / 3600), F.floor((F.col("second") + allowance_s) / 3600))).alias("h"))
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    root = hadoop(written_path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    paths = [f"{written_path}/hour={r['h']}" for r in hours.distinct().collect()]
    return [p for p in paths if files.exists(hadoop(p))]


def write_new(batch: DataFrame, batch_id: int, target: Transport, written_path: str, allowance_s: int) -> None:
    """Write a micro-batch's messages that have no written copy within the allowance; of copies in the batch the first.

    A repeated batch makes the same choice again, as it leaves out what it wrote itself. Files of the first try are
    replaced; a broker gets these messages twice.
    """
    spark = batch.sparkSession
    second = F.coalesce(F.col("timestamp").cast("double"), F.lit(0.0))
    first = (batch.groupBy("topic", content_hash().alias("content")).agg(F.min(F.struct(second.alias("second"), *_MESSAGE)).alias("m"))
             .select("topic", "content", "m.*").persist())
    paths = _near_hours(first, written_path, allowance_s)
    new = first
    if paths:
        written = (spark.read.schema(_WRITTEN).option("basePath", written_path).parquet(*paths)
                   .where(F.col("batch") < batch_id).select(F.col("content").alias("known"), F.col("second").alias("at")))
        new = first.join(written, (F.col("content") == F.col("known")) & (F.abs(F.col("second") - F.col("at")) <= allowance_s), "left_anti")
    new = new.persist()
    if target.is_kafka:
        as_messages(new).write.format("kafka").options(**target.options).save()
    else:
        new.select("topic", *_MESSAGE).write.mode("overwrite").format(target.format).save(f"{target.path}/batch={batch_id}")
    (new.select("content", "second", F.floor(F.col("second") / 3600).alias("hour"), F.lit(batch_id).cast("bigint").alias("batch"))
     .repartition("hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch").parquet(written_path))
    new.unpersist()
    first.unpersist()


def clean_topic(messages: DataFrame, target: Transport, written_path: str, checkpoint: str, allowance_s: int = 3600,
                trigger: dict | None = None) -> StreamingQuery:
    """Copy each message to the clean topic unless a copy at most ``allowance_s`` seconds away has been written.

    Copies have equal topic, key and value. At least one of them is written, and no two that are so close. Messages
    without copies are always written, however late. A missing timestamp counts as 1970.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_new(batch, batch_id, target, written_path, allowance_s)

    return messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()
