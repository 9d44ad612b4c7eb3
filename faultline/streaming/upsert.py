"""Merging a stream of alarm actions into a current-state table, idempotently.

Each micro-batch ``n`` reads the state of the latest committed batch before
``n`` and the rows seen before ``n``, merges, and writes state version ``n``
and the rows first seen in ``n``. A replayed batch rebuilds the same version
from the same inputs, so a restart never changes the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultline import schemas as S
from faultline.operators import lifecycles as L
from faultline.operators import messages as M
from faultline.session import temporary_setting
from faultline.streaming.basic import AVAILABLE_NOW

_STATE_SCHEMA = ("feed string, event_id bigint, state string, state_time timestamp, state_rank int, "
                 "first_seen timestamp, distinct_rows bigint")
_SEEN_SCHEMA = "feed string, event_id bigint, row_hash string"


def _committed_versions(spark: SparkSession, root: str, prefix: str) -> list[int]:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[len(prefix):]))
    return sorted(out)


def read_state(spark: SparkSession, state_root: str, before: int | None = None) -> DataFrame:
    """The state table as of the latest committed batch (before ``before`` when given)."""
    versions = [v for v in _committed_versions(spark, state_root, "v=") if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], _STATE_SCHEMA)
    return spark.read.parquet(f"{state_root}/v={versions[-1]}")


def next_version(spark: SparkSession, state_root: str) -> int:
    """The number for a delivery that comes after all that the state table holds."""
    return max(_committed_versions(spark, state_root, "v="), default=-1) + 1


def _read_seen(spark: SparkSession, seen_root: str, before: int) -> DataFrame:
    batches = [v for v in _committed_versions(spark, seen_root, "batch=") if v < before]
    if not batches:
        return spark.createDataFrame([], _SEEN_SCHEMA)
    return spark.read.parquet(*[f"{seen_root}/batch={b}" for b in batches])


def alarm_facts(messages: DataFrame) -> DataFrame:
    """Counted alarm actions of valid messages, with a hash identifying the whole message record."""
    events = M.events_from_messages(messages.withColumn("raw_value", F.col("value")), keep=("raw_value",))
    alarms = events.where(F.col("feed").isin(*S.ALARM_FEEDS))
    # Of a key repeated inside the record the last value counts, as when the record is read.
    with temporary_setting(messages.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        alarms = alarms.withColumn("record", F.try_parse_json(F.col("raw_value").cast("string")))
    record = F.to_json("record")
    return (alarms.select("feed", "event_id", "event_time", F.col("zabbix_action").alias("action"),
                          F.sha2(record, 256).alias("row_hash"))
            .where(F.col("event_id").isNotNull() & F.col("event_time").isNotNull()
                   & F.col("action").isin(*L.ACTION_RANK)))


def merge_batch(spark: SparkSession, facts: DataFrame, batch_id: int, state_root: str, seen_root: str) -> None:
    """Merge one batch of facts into state version ``batch_id`` (replaces any earlier attempt)."""
    # The delivery is read by several steps of the merge; keep it for the duration.
    facts = facts.persist()
    if not [v for v in _committed_versions(spark, state_root, "v=") if v < batch_id]:
        # The first delivery: its own state, and all its rows are new.
        new_state = L.state_from_facts(facts)
        new_rows = facts.select("feed", "event_id", "row_hash").distinct()
    else:
        seen = _read_seen(spark, seen_root, batch_id)
        relevant_seen = seen.join(facts.select("feed", "event_id").distinct(), ["feed", "event_id"], "left_semi")
        new_state, new_rows = L.merge_state(read_state(spark, state_root, batch_id), relevant_seen, facts)
    new_rows.write.mode("overwrite").parquet(f"{seen_root}/batch={batch_id}")
    new_state.write.mode("overwrite").parquet(f"{state_root}/v={batch_id}")
    facts.unpersist()


def alarm_state(messages: DataFrame, state_root: str, seen_root: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Merge every micro-batch of alarm actions into the versioned state table."""
    spark = messages.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, batch_id, state_root, seen_root)

    return (alarm_facts(messages).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())
