"""One event table from the three feeds: event time, tags and relevant fields.

The unified layout keeps what the fault rules and the analytics read:
feed, event_time, site, entity, the alarm identifiers and the probe reading.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline import schemas as S
from faultline.functions.tags import tag_entries_to_map
from faultline.functions.times import epoch_millis_time, iso_utc, parse_iso_time

# Which wire field carries the event time of each feed.
TIME_FIELD = {S.ZABBIX: "action_datetime", S.TCI: "event_datetime", S.NQA: "timestamp"}

Getter = Callable[[str], Column]


def event_time_of(feed: str, get: Getter) -> Column:
    """The UTC event time of a feed row: ISO text for alarms, epoch milliseconds for probes."""
    raw = get(TIME_FIELD[feed])
    return epoch_millis_time(raw) if feed == S.NQA else parse_iso_time(raw)


def tags_of(feed: str, get: Getter) -> Column:
    if feed == S.ZABBIX:
        return get("event_tags")
    if feed == S.TCI:
        return tag_entries_to_map(get("event_tags"))
    return F.lit(None).cast("map<string,string>")


def probe_entity(get: Getter) -> Column:
    """tenantId/vrf/source_ip/destination_ip; null when any part is null."""
    parts = [get(c) for c in S.PROBE_PATH]
    return F.concat(parts[0], F.lit("/"), parts[1], F.lit("/"), parts[2], F.lit("/"), parts[3])


def unified_columns(feed: str, get: Getter) -> dict[str, Column]:
    """The unified event columns of one feed, reading wire fields through ``get``."""
    alarm = feed in S.ALARM_FEEDS

    def alarm_field(name: str, dtype: str) -> Column:
        return get(name) if alarm else F.lit(None).cast(dtype)

    def probe_field(name: str, dtype: str) -> Column:
        return F.lit(None).cast(dtype) if alarm else get(name)

    return {
        "feed": F.lit(feed),
        "event_time": event_time_of(feed, get),
        "site": get("zabbix_site") if alarm else get("dc"),
        "entity": get("host_name") if alarm else probe_entity(get),
        "event_id": alarm_field("event_id", "bigint"),
        "trigger_id": alarm_field("trigger_id", "bigint"),
        "trigger_name": alarm_field("trigger_name", "string"),
        "zabbix_action": alarm_field("zabbix_action", "string"),
        "event_nseverity": alarm_field("event_nseverity", "bigint"),
        "host_in_maintenance": alarm_field("host_in_maintenance", "boolean"),
        "tags": tags_of(feed, get),
        "metrictype": probe_field("metrictype", "string"),
        "value": probe_field("value", "bigint"),
    }


def _cast_event(cols: dict[str, Column]) -> list[Column]:
    return [cols[name].cast(dtype).alias(name) for name, dtype in S.EVENT_COLUMNS]


def unify_feed(df: DataFrame, feed: str) -> DataFrame:
    """One typed feed table reduced to the unified event layout."""
    return df.select(*_cast_event(unified_columns(feed, F.col)))


def unify_events(zabbix: DataFrame, tci: DataFrame, nqa: DataFrame) -> DataFrame:
    """All three feeds as one event table (a union; repeats kept)."""
    return (unify_feed(zabbix, S.ZABBIX)
            .unionByName(unify_feed(tci, S.TCI))
            .unionByName(unify_feed(nqa, S.NQA)))


def normalize_event_time(df: DataFrame, feed: str) -> DataFrame:
    """Feed name, the raw time text, the UTC event time and its ISO rendering."""
    raw = F.col(TIME_FIELD[feed]).cast("string")
    t = event_time_of(feed, F.col)
    return df.select(F.lit(feed).alias("feed"), raw.alias("raw_time"), t.alias("event_time"),
                     iso_utc(t).alias("event_time_iso"))


def normalize_alarm_tags(df: DataFrame, feed: str) -> DataFrame:
    """Feed, event id, action and the alarm's tags as one map shape."""
    return df.select(F.lit(feed).alias("feed"), "event_id", "zabbix_action",
                     tags_of(feed, F.col).alias("tags"))
