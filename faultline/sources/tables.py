"""Parquet tables stored by name in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline import schemas as S


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_feed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """A feed table, projected to its wire fields in wire order."""
    df = read_table(spark, tables_dir, S.FEED_TABLES[feed])
    return df.select(*[n for n, _ in S.FEED_FIELDS[feed]])


def read_feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(read_feed(spark, tables_dir, f) for f in S.FEEDS)


def read_messages(spark: SparkSession, tables_dir: str, name: str = "monitor_messages") -> DataFrame:
    """A stored topic in the Kafka source layout."""
    return read_table(spark, tables_dir, name).select(*S.MESSAGE_SCHEMA.fieldNames())
