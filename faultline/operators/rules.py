"""Fault rules and the alarm and probe filters they are made of.

Matching is case-sensitive on untrimmed text and null never matches. In
trigger-name patterns only ``%`` is a wildcard.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline import schemas as S
from faultline.functions.patterns import equals_any, fits, fits_any
from faultline.functions.tags import tag_entries_to_map

# Alarm actions that count for the alarm filters.
DEFAULT_ACTIONS = ("create", "close")

# Trigger-name patterns per alarm feed, as the feed descriptions give them, with
# the name of the fault rule each one raises.
ALARM_RULE_PATTERNS = {
    S.ZABBIX: (("icmp_unavailable", "%Unavailable by ICMPping%"),
               ("proxy_port_unavailable", "Unavailable by ZabbixProxyPortCheck"),
               ("internet_target_unreachable", "Internet NQA Target not reachable from%")),
    S.TCI: (("icmp_unavailable", "is Unavailable by ICMPping"),
            ("compute_agent", "Zabbix agent on%compute%")),
}
DEFAULT_PATTERNS = {feed: tuple(p for _, p in rules) for feed, rules in ALARM_RULE_PATTERNS.items()}

# Tag pairs that mark relevant alarms.
DEFAULT_TAG_PAIRS = (("TRIGGER", "NodeDown"), ("VNF-Type", "hevpe"), ("VNF-Type", "vfw-mgmt"))

# Probe types whose samples count: customer-premises and fabric probes.
PROBE_TYPES = ("CPENqaProbe", "FOSNqaProbe")

# Top of the documented ping range; a larger value is abnormally high.
HIGH_THRESHOLD = 6


@dataclass(frozen=True)
class Rule:
    """A named fault condition over unified events of one feed."""

    feed: str
    name: str
    condition: Column


def _alarm_rule(feed: str, name: str, pattern: str) -> Rule:
    cond = (F.col("feed") == F.lit(feed)) & equals_any(F.col("zabbix_action"), ["create"]) \
        & fits(F.col("trigger_name"), pattern)
    return Rule(feed, name, cond)


def default_rules() -> list[Rule]:
    """Fault rules: the alarm patterns (on creates) and probe-down samples."""
    alarm_rules = [_alarm_rule(feed, name, pattern)
                   for feed, named in ALARM_RULE_PATTERNS.items() for name, pattern in named]
    return alarm_rules + [
        Rule(S.NQA, "probe_down", (F.col("feed") == F.lit(S.NQA)) & (F.col("value") == F.lit(0))
             & equals_any(F.col("metrictype"), PROBE_TYPES)),
    ]


def matched_rules(rules: list[Rule]) -> Column:
    """The names of the rules an event matches, as an array (empty for none)."""
    return F.array_compact(F.array(*[F.when(F.coalesce(r.condition, F.lit(False)), F.lit(r.name))
                                     for r in rules]))


def match_rules(events: DataFrame, rules: list[Rule] | None = None,
                keep: tuple[str, ...] = ("feed", "site", "entity", "event_id", "event_time")) -> DataFrame:
    """One row per (event, matching rule); one scan, no shuffle."""
    rules = rules if rules is not None else default_rules()
    return events.select(*keep, F.explode(matched_rules(rules)).alias("rule"))


def filter_alarms(df: DataFrame, feed: str, actions=DEFAULT_ACTIONS, patterns=None) -> DataFrame:
    """Alarm rows whose action is one of ``actions`` and whose trigger name fits a pattern."""
    patterns = DEFAULT_PATTERNS[feed] if patterns is None else patterns
    return df.where(equals_any(F.col("zabbix_action"), actions) & fits_any(F.col("trigger_name"), patterns))


def tag_pairs_present(tags: Column, pairs=DEFAULT_TAG_PAIRS) -> Column:
    """The pairs the tag map holds, as sorted KEY:VALUE texts."""
    hits = [F.when(F.coalesce(F.try_element_at(tags, F.lit(k)) == F.lit(v), F.lit(False)), F.lit(f"{k}:{v}"))
            for k, v in pairs]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*hits))))


def filter_tags(df: DataFrame, feed: str, pairs=DEFAULT_TAG_PAIRS, mode: str = "any") -> DataFrame:
    """Alarms whose tags hold ``pairs``, with the matching pairs.

    ``mode`` "any" keeps a row holding at least one pair, "all" only rows holding every pair.
    """
    tags = F.col("event_tags") if feed == S.ZABBIX else tag_entries_to_map(F.col("event_tags"))
    out = df.select(F.lit(feed).alias("feed"), "event_id", "zabbix_action", "host_name", "trigger_name",
                    tags.alias("tags"))
    out = out.withColumn("matched", tag_pairs_present(F.col("tags"), pairs))
    needed = len({f"{k}:{v}" for k, v in pairs}) if mode == "all" else 1
    return out.where(F.size("matched") >= needed)


def probe_status(value: Column, high_threshold: int = HIGH_THRESHOLD) -> Column:
    """down for 0, up for 1..threshold, high above it, unknown for negative or null."""
    return (F.when(value == 0, F.lit("down"))
            .when((value >= 1) & (value <= high_threshold), F.lit("up"))
            .when(value > high_threshold, F.lit("high"))
            .otherwise(F.lit("unknown")))


def classify_probes(nqa: DataFrame, types=PROBE_TYPES, high_threshold: int = HIGH_THRESHOLD) -> DataFrame:
    """Samples of the listed probe types, each labelled down, up, high or unknown."""
    return nqa.where(equals_any(F.col("metrictype"), types)).withColumn(
        "status", probe_status(F.col("value"), high_threshold))


def any_of(conditions: list[Column]) -> Column:
    return reduce(or_, conditions) if conditions else F.lit(False)


def description_conditions(actions=DEFAULT_ACTIONS, pairs=DEFAULT_TAG_PAIRS) -> list[Rule]:
    """Rules that require every relevant field the feed descriptions list, all at once.

    Monitoring alarms: an action in ``actions``, a relevant trigger name and a
    relevant tag pair. Cloud alarms: an action in ``actions`` and a relevant
    trigger name. Probes: a listed probe type reporting down.
    """
    out = []
    for feed, named in ALARM_RULE_PATTERNS.items():
        for name, pattern in named:
            cond = ((F.col("feed") == F.lit(feed)) & equals_any(F.col("zabbix_action"), actions)
                    & fits(F.col("trigger_name"), pattern))
            if feed == S.ZABBIX:
                cond = cond & (F.size(tag_pairs_present(F.col("tags"), pairs)) > 0)
            out.append(Rule(feed, name, cond))
    out.append(Rule(S.NQA, "probe_down", (F.col("feed") == F.lit(S.NQA)) & (F.col("value") == F.lit(0))
                    & equals_any(F.col("metrictype"), PROBE_TYPES)))
    return out
