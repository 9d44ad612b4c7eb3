"""Envelope files: JSON documents ``{"<feed>_generated": [record, ...]}``.

One document is one file and cannot be split, so writers bound each
document by ``rows_per_file`` records; readers take every top-level array of
every readable document, whatever its name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.jsonvalues import json_type, whole_object
from faultline.operators.ordering import global_rank
from faultline.operators.messages import keep_where, utf8_text
from faultline.session import temporary_setting

BINARY_FILE_COLUMNS = ("path", "modificationTime", "length", "content")


def read_binary_files(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """Files under ``path`` in Spark's binary-file layout (path, modificationTime, length, content)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(path))


def _document(files: DataFrame, *keep: str) -> DataFrame:
    text = utf8_text(F.col("content"))
    docs = files.select("path", *keep, text.alias("_text")).select("path", *keep, "_text", F.json_object_keys("_text").alias("_keys"))
    # Keys repeated inside records keep their last value; repeated top-level names are checked below.
    with temporary_setting(files.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        docs = docs.withColumn("_doc", whole_object(F.col("_text")))
    repeated = F.size("_keys") > F.size(F.array_distinct("_keys"))
    reason = (F.when(F.col("_text").isNull(), F.lit("invalid_utf8"))
              .when(F.col("_keys").isNull() | F.col("_doc").isNull(), F.lit("not_json_object"))
              .when(repeated, F.lit("repeated_key")))
    return docs.withColumn("_reason", reason)


def unreadable_files(files: DataFrame) -> DataFrame:
    """Files that are not UTF-8 text holding one JSON object with distinct top-level names, with the reason."""
    return _document(files).where(F.col("_reason").isNotNull()).select("path", F.col("_reason").alias("reason"))


def examined_files(files: DataFrame, *keep: str) -> DataFrame:
    """Every file's top-level ``names`` and the ``reason`` why it can't be read, if any, with the columns in ``keep``."""
    return _document(files, *keep).select("path", *keep, F.col("_keys").alias("names"), F.col("_reason").alias("reason"))


def _has_type(value: Column, kind: str) -> Column:
    return F.coalesce(json_type(value).startswith(kind), F.lit(False))


def read_envelopes(files: DataFrame) -> DataFrame:
    """One row per element of every top-level array: path, envelope_key, position, record.

    Records keep their original field order: member texts come from the JSON
    reader, which copies nested values verbatim in compact form; elements that
    are not objects or arrays are rendered from the parsed value.
    """
    doc = keep_where(_document(files), F.col("_reason").isNull(),
                     ["path", "_text", F.try_variant_get("_doc", "$", "map<string,variant>").alias("_values")])
    members = doc.select("path", "_values", F.posexplode(F.from_json("_text", "map<string,string>")).alias("_m", "envelope_key", "_raw"))
    arrays = members.where(_has_type(F.try_element_at("_values", F.col("envelope_key")), "ARRAY<"))
    with temporary_setting(files.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        elements = arrays.select(
            "path", "envelope_key",
            F.posexplode(F.arrays_zip(F.from_json("_raw", "array<string>").alias("text"),
                                      F.try_variant_get(F.try_parse_json("_raw"), "$", "array<variant>").alias("parsed")))
            .alias("position", "_e"))
    text = F.col("_e.text")
    structured = _has_type(F.col("_e.parsed"), "OBJECT<") | _has_type(F.col("_e.parsed"), "ARRAY<")
    record = F.when(structured, text).otherwise(F.to_json(F.col("_e.parsed")))
    return elements.select("path", "envelope_key", F.col("position").cast("bigint"), record.alias("record"))


def envelope_documents(records: DataFrame, envelope_key: str, rows_per_file: int,
                       order: str = "record_id") -> DataFrame:
    """Records (with a dense 0-based ``order`` column) grouped into documents of at most ``rows_per_file``.

    Returns (shard, document). Each shard gathers at most ``rows_per_file``
    records, so no task holds more than one bounded document.
    """
    shard = F.floor(F.col(order) / F.lit(rows_per_file)).cast("bigint")
    grouped = (records.groupBy(shard.alias("shard"))
               .agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col("record").alias("r"))))
                    .alias("_items")))
    head = '{"' + envelope_key.replace("\\", "\\\\").replace('"', '\\"') + '":['
    body = F.array_join(F.transform("_items", lambda x: x["r"]), ",")
    return grouped.select("shard", F.concat(F.lit(head), body, F.lit("]}")).alias("document"))


def write_envelopes(spark: SparkSession, records: DataFrame, path: str, envelope_key: str,
                    rows_per_file: int, order: str = "record_id") -> None:
    """Write each shard's document as a file of its own under ``path``, replacing earlier output.

    Zero records give a single empty envelope.
    """
    docs = envelope_documents(records, envelope_key, rows_per_file, order)
    if records.isEmpty():
        head = '{"' + envelope_key.replace("\\", "\\\\").replace('"', '\\"') + '":[]}'
        docs = spark.range(1).select(F.lit(0).cast("bigint").alias("shard"), F.lit(head).alias("document"))
    docs.select("document").write.mode("overwrite").option("maxRecordsPerFile", 1).text(path)


def rank_records(records: DataFrame, order_cols: list[Column], rows_per_file: int) -> DataFrame:
    """Records ranked 0.. by ``order_cols`` and placed at (shard, position)."""
    ranked = global_rank(records, order_cols, "rank")
    return ranked.select(F.floor(F.col("rank") / F.lit(rows_per_file)).cast("bigint").alias("shard"),
                         F.pmod(F.col("rank"), F.lit(rows_per_file)).cast("bigint").alias("position"),
                         "rank", "record")
