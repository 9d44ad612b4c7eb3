"""Alarm reports: creations by site and day, severities, triggers, tags, hosts, updates, profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline import schemas as S
from faultline.functions.rows import distinct_rows
from faultline.functions.times import parse_iso_time, utc_day
from faultline.operators.events import event_time_of, tags_of


def _alarm_view(df: DataFrame, feed: str, extra: list[Column] | None = None) -> DataFrame:
    return df.select(F.lit(feed).alias("feed"), F.col("zabbix_site").alias("site"),
                     event_time_of(feed, F.col).alias("event_time"), "event_id", "host_name",
                     "zabbix_action", "trigger_id", "trigger_name", "event_nseverity",
                     "host_in_maintenance", *(extra or []))


def alarm_view(zabbix: DataFrame, tci: DataFrame) -> DataFrame:
    """Both alarm feeds with site and event time, in one table; repeats kept."""
    return _alarm_view(zabbix, S.ZABBIX).unionByName(_alarm_view(tci, S.TCI))


def _creates(alarms: DataFrame) -> DataFrame:
    return alarms.where(F.coalesce(F.col("zabbix_action") == "create", F.lit(False)))


def severity_distribution(alarms: DataFrame) -> DataFrame:
    return (_creates(alarms)
            .groupBy("feed", "site", utc_day(F.col("event_time")).alias("day"),
                     F.col("event_nseverity").alias("severity"))
            .agg(F.count(F.lit(1)).alias("creates")))


def maintenance_report(alarms: DataFrame) -> DataFrame:
    return (_creates(alarms)
            .groupBy("feed", "site", utc_day(F.col("event_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("creates"),
                 F.count_if(F.col("host_in_maintenance")).alias("in_maintenance"),
                 F.count_if(F.col("host_in_maintenance").isNull()).alias("maintenance_unknown")))


def distinct_hosts_estimate(alarms: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hosts per feed, site and UTC day (mergeable, map-side)."""
    return (alarms.groupBy("feed", "site", utc_day(F.col("event_time")).alias("day"))
            .agg(F.approx_count_distinct("host_name", rsd).cast("double").alias("hosts_estimate")))


def trigger_catalog(alarms: DataFrame) -> DataFrame:
    """Per trigger: rows, the distinct names it was reported under, first and last seen, hosts.

    Names are made distinct per trigger in a map-side aggregation before they
    are gathered, so only one copy of each name travels to the trigger's task.
    """
    keyed = alarms.where(F.col("trigger_id").isNotNull())
    totals = keyed.groupBy("feed", "trigger_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"), F.count_distinct("host_name").alias("hosts"))
    names = (keyed.where(F.col("trigger_name").isNotNull())
             .select("feed", "trigger_id", "trigger_name").distinct()
             .groupBy("feed", "trigger_id").agg(F.array_sort(F.collect_list("trigger_name")).alias("names")))
    out = totals.join(names, ["feed", "trigger_id"], "left")
    names_col = F.coalesce(F.col("names"), F.array().cast("array<string>"))
    return out.select("feed", "trigger_id", "rows", names_col.alias("names"),
                      F.size(names_col).cast("bigint").alias("name_count"), "first_seen", "last_seen", "hosts")


def tag_rows(zabbix: DataFrame, tci: DataFrame) -> DataFrame:
    """Both alarm feeds as (feed, event_id, zabbix_action, host_name, trigger_name, tags)."""
    def one(df: DataFrame, feed: str) -> DataFrame:
        return df.select(F.lit(feed).alias("feed"), "event_id", "zabbix_action", "host_name", "trigger_name",
                         tags_of(feed, F.col).alias("tags"))
    return one(zabbix, S.ZABBIX).unionByName(one(tci, S.TCI))


def tag_inventory(tagged: DataFrame) -> DataFrame:
    pairs = tagged.select("feed", "event_id", F.explode("tags").alias("tag", "value"))
    return pairs.groupBy("feed", "tag", "value").agg(F.count(F.lit(1)).alias("rows"),
                                                    F.count_distinct("event_id").alias("events"))


def top_hosts(alarms: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts per site with the most creates (both feeds pooled).

    The rank filter lets Spark keep only the top rows of each site within every
    partition before the shuffle (window group limit).
    """
    counts = (_creates(alarms).where(F.col("host_name").isNotNull() & F.col("site").isNotNull())
              .groupBy("site", "host_name").agg(F.count(F.lit(1)).alias("creates")))
    w = Window.partitionBy("site").orderBy(F.col("creates").desc(), F.col("host_name").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("site", "rank", "host_name", "creates"))


def frequent_trigger_names(alarms: DataFrame, share: float = 0.01) -> DataFrame:
    """Trigger names behind at least ``share`` of all creates.

    Counts are exact: a grouped count with map-side combining costs one row per
    distinct name and partition, so no sketch is needed for the bound.
    """
    creates = _creates(alarms).where(F.col("trigger_name").isNotNull())
    total = creates.select(F.count(F.lit(1))).scalar()
    counts = creates.groupBy("trigger_name").agg(F.count(F.lit(1)).alias("creates_estimate"))
    return counts.where(F.col("creates_estimate") >= F.lit(share) * total)


def update_history(zabbix: DataFrame, tci: DataFrame) -> DataFrame:
    """Distinct alarm rows carrying an update, with the update's parsed time."""
    def one(df: DataFrame, feed: str) -> DataFrame:
        updates = df.where(F.col("event_update_action").isNotNull() & (F.col("event_update_action") != ""))
        return distinct_rows(updates).select(
            F.lit(feed).alias("feed"), "event_id", "host_name",
            parse_iso_time(F.col("event_update_datetime")).alias("update_time"),
            F.col("event_update_action").alias("update_action"),
            F.col("event_update_message").alias("update_message"))
    return one(zabbix, S.ZABBIX).unionByName(one(tci, S.TCI))


def field_profile(df: DataFrame, table_name: str, skip: tuple[str, ...] = ("event_tags",)) -> DataFrame:
    """Nulls, empty strings and distinct values of every scalar column of a table.

    The table is unpivoted to (column, value) and counted per distinct value
    first, a map-side aggregation, so a very common value costs no more than
    a rare one; the per-column totals come from those counts.
    """
    cols = [f for f in df.schema.fields if f.name not in skip]
    text_cols = {f.name for f in cols if f.dataType.simpleString() == "string"}
    long = df.select(*[F.col(f.name).cast("string").alias(f.name) for f in cols]).unpivot(
        [], [f.name for f in cols], "column_name", "cell")
    per_value = long.groupBy("column_name", "cell").agg(F.count(F.lit(1)).alias("n"))
    is_text = F.col("column_name").isin(*text_cols) if text_cols else F.lit(False)
    profile = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("cell").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(is_text & (F.col("cell") == ""), F.col("n"))), F.lit(0)).alias("empty"),
        F.count("cell").alias("distinct_values"))
    # Every column gets a row, with zeros when the table is empty.
    names = df.sparkSession.createDataFrame([(f.name,) for f in cols], "column_name string")
    return names.join(profile, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "empty", "distinct_values")])
