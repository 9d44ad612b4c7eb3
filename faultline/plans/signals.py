"""Fault-signal jobs: ingest the topic, match the rules and count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators.events import unify_events
from faultline.operators.messages import events_from_messages
from faultline.operators.rules import match_rules
from faultline.session import use_utc
from faultline.sources.tables import read_feeds, read_messages


def count_signals(signals: DataFrame) -> DataFrame:
    """Signals per (site, feed, rule); a null site is its own group."""
    return signals.groupBy("site", "feed", "rule").agg(F.count(F.lit(1)).alias("signals"))


def fault_signals(events: DataFrame) -> DataFrame:
    """One row per (event, matching rule) with feed, rule, site, entity, event_id and event_time."""
    return match_rules(events).select("feed", "rule", "site", "entity", "event_id", "event_time")


def fault_signal_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fault signals per site, feed and rule over every valid message of the topic.

    Messages are routed, validated and unified in one pass; quarantined messages
    are left out and redelivered copies count each time. The count is a partial
    aggregate before the shuffle, so hot sites cost no more than others.
    """
    use_utc(spark)
    needed = ("feed", "site", "trigger_name", "zabbix_action", "metrictype", "value")
    events = events_from_messages(read_messages(spark, tables_dir), keep=(), columns=needed)
    return count_signals(match_rules(events, keep=("feed", "site")))


def feed_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fault signals of the three stored feed tables."""
    use_utc(spark)
    return fault_signals(unify_events(*read_feeds(spark, tables_dir)))
