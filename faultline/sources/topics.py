"""Message topics through a transport: Kafka when its connector is installed, else files.

A transport is a Spark data source name and its options. With ``kafka`` the
options are the connector's (``kafka.bootstrap.servers``,
``kafka.security.protocol``, ``kafka.sasl.mechanism``,
``kafka.sasl.jaas.config``...), supplied by the caller; nothing is stored in
this library. A file transport keeps each topic as Parquet files with the
Kafka source columns, which is what the tests and offline runs use.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from faultline import schemas as S


@dataclass(frozen=True)
class Transport:
    """Where topics live: ``format`` is ``kafka`` or a file format; ``path`` is the folder of file topics."""

    format: str = "parquet"
    path: str | None = None
    options: dict = field(default_factory=dict)
    partitions: int = 8

    @property
    def is_kafka(self) -> bool:
        return self.format == "kafka"


def stored_topic(tables_dir: str, name: str = "monitor_messages") -> Transport:
    """A topic kept as one stored table in a folder of tables, be the table a file or a folder.

    Streams take a single file only where its path is a pattern.
    """
    return Transport("parquet", f"{tables_dir.rstrip('/')}/{name}.parque[t]")


def _key_partition(transport: Transport):
    # Keyed placement: one key always lands on one partition, as a Kafka producer does.
    return F.when(F.col("key").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(F.col("key")), F.lit(transport.partitions))).cast("int")


def as_messages(df: DataFrame, topic: str | None = None) -> DataFrame:
    """key and value as bytes, plus the topic column when given."""
    cols = [F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")]
    if topic is not None:
        cols.insert(0, F.lit(topic).alias("topic"))
    elif "topic" in df.columns:
        cols.insert(0, F.col("topic"))
    return df.select(*cols)


def _file_layout(df: DataFrame, transport: Transport) -> DataFrame:
    return df.select("topic", _key_partition(transport).alias("partition"), "key", "value",
                     F.current_timestamp().alias("timestamp"))


def write_topic(df: DataFrame, transport: Transport, topic: str | None = None, counted: tuple[str, ...] = ()) -> dict[str, int]:
    """Publish messages (key, value[, topic]) and wait for delivery; a failed delivery fails the job.

    Returns how many messages were handed to the broker or the files for each of the ``counted`` topics. They are
    counted on their way out, not from the input.
    """
    messages = as_messages(df, topic)
    messages = messages if transport.is_kafka else _file_layout(messages, transport)
    handed_over = Observation()
    if counted:
        messages = messages.observe(handed_over, *[F.count_if(F.col("topic") == F.lit(t)).alias(f"n{i}") for i, t in enumerate(counted)])
    writer = messages.write.options(**transport.options)
    if transport.is_kafka:
        writer.format("kafka").save()
    else:
        writer.mode("append").partitionBy("topic").format(transport.format).save(transport.path)
    return {t: handed_over.get[f"n{i}"] for i, t in enumerate(counted)}


def delivery_metrics(messages: DataFrame, name: str = "delivery") -> DataFrame:
    """Attach per-batch message and byte counts, reported in the query's progress as ``observedMetrics``."""
    return messages.observe(name, F.count(F.lit(1)).alias("messages"),
                            F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("bytes"))


def write_topic_stream(df: DataFrame, transport: Transport, checkpoint: str, topic: str | None = None,
                       trigger: dict | None = None, query_name: str | None = None):
    """Start a stream publishing messages; returns the running query.

    Each micro-batch's message and byte counts appear in the query progress.
    """
    messages = delivery_metrics(as_messages(df, topic))
    if transport.is_kafka:
        writer = messages.writeStream.format("kafka").options(**transport.options)
    else:
        writer = (_file_layout(messages, transport).writeStream.format(transport.format)
                  .partitionBy("topic").option("path", transport.path))
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_topic(spark: SparkSession, transport: Transport, topics: list[str] | None = None,
               streaming: bool = True, max_per_trigger: int | None = None,
               max_files_per_trigger: int | None = None, skip_errors: bool = False) -> DataFrame:
    """Messages in the Kafka source layout, from the earliest offset when no progress is stored.

    Lost or expired offsets and damaged files fail the query; with
    ``skip_errors`` they are logged and skipped. For Kafka, ``max_per_trigger`` caps the messages of one micro-batch. File topics cap
    a micro-batch by ``max_files_per_trigger`` files instead.
    """
    if transport.is_kafka:
        reader = spark.readStream if streaming else spark.read
        reader = (reader.format("kafka").options(**transport.options)
                  .option("startingOffsets", "earliest").option("failOnDataLoss", str(not skip_errors).lower()))
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        if max_per_trigger and streaming:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load().select(*S.MESSAGE_SCHEMA.fieldNames())
    if streaming:
        reader = (spark.readStream.schema(_file_schema(spark, transport)).options(**transport.options)
                  .option("ignoreCorruptFiles", str(skip_errors).lower()))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.format(transport.format).load(transport.path)
    else:
        df = spark.read.options(**transport.options).format(transport.format).load(transport.path)
    df = _with_message_columns(df)
    if topics:
        df = df.where(F.col("topic").isin(*topics))
    return df


def read_period(spark: SparkSession, transport: Transport, start: datetime | None = None, end: datetime | None = None,
                topics: list[str] | None = None) -> DataFrame:
    """The messages whose timestamp lies in [start, end); a missing bound leaves that side open.

    A broker finds the first offset from ``start`` on, so older messages are not read. It isn't asked for an end: where
    senders set the timestamps, messages of the period may follow later ones. The timestamps themselves decide.
    """
    if transport.is_kafka and start is not None:
        since = {"startingTimestamp": str(int(start.timestamp() * 1000)), "startingOffsetsByTimestampStrategy": "latest"}
        transport = replace(transport, options=transport.options | since)
    messages = read_topic(spark, transport, topics, streaming=False)
    if start is not None:
        messages = messages.where(F.col("timestamp") >= F.lit(start))
    return messages if end is None else messages.where(F.col("timestamp") < F.lit(end))


def _file_schema(spark: SparkSession, transport: Transport):
    return spark.read.options(**transport.options).format(transport.format).load(transport.path).schema


def _with_message_columns(df: DataFrame) -> DataFrame:
    cols = []
    for f in S.MESSAGE_SCHEMA.fields:
        cols.append(F.col(f.name).cast(f.dataType).alias(f.name) if f.name in df.columns
                    else F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
