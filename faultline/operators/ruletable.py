"""Fault rules kept in a table, applied to every alarm in one pass however many there are.

A condition for each rule would test every alarm against every rule. Here the rules are indexed by a short piece of
their pattern's fixed text. Only trigger names that hold the piece are tested against the whole pattern, and each
distinct name is tested once, not each alarm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lengths of the pieces by which patterns are indexed. A pattern uses the largest that its fixed text allows.
PIECES = (8, 4, 2, 1)


def _pieces(texts: Column, length: int) -> Column:
    """Every piece of ``length`` characters of an array of texts; null for a text that is shorter."""
    def of_one(text: Column) -> Column:
        last = F.char_length(text) - length + 1
        return F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.when(i <= last, F.substring(text, i, F.lit(length))))

    return F.flatten(F.transform(texts, of_one))


def _indexed(rules: DataFrame) -> DataFrame:
    """Each distinct (``feed``, ``trigger_pattern``) with the piece of its fixed text that the fewest patterns share."""
    patterns = rules.select("feed", "trigger_pattern").where(F.col("feed").isNotNull() & F.col("trigger_pattern").isNotNull()).distinct()
    fixed = F.split("trigger_pattern", "%")
    longest = F.array_max(F.transform(fixed, F.char_length))
    pieces = F.when(longest < 1, F.array(F.lit("")))
    for length in PIECES:
        pieces = pieces.when(longest >= length, _pieces(fixed, length))
    found = patterns.select("*", F.explode(F.array_distinct(F.array_compact(pieces))).alias("piece"))
    shared = found.groupBy("feed", "piece").agg(F.count(F.lit(1)).alias("patterns"))
    return (found.join(shared, ["feed", "piece"]).groupBy("feed", "trigger_pattern")
            .agg(F.min(F.struct("patterns", "piece"))["piece"].alias("piece")))


def fitting_patterns(names: DataFrame, rules: DataFrame) -> DataFrame:
    """(``feed``, ``trigger_name``, ``trigger_pattern``) for every distinct name and pattern of a feed that fit.

    The whole name must fit. Only ``%`` is a wildcard, for any text.
    """
    names = names.select("feed", "trigger_name").where(F.col("trigger_name").isNotNull()).distinct()
    pieces = F.array_distinct(F.array_compact(F.concat(F.array(F.lit("")), *[_pieces(F.array("trigger_name"), n) for n in PIECES])))
    like = F.replace(F.replace("trigger_pattern", F.lit("\\"), F.lit("\\\\")), F.lit("_"), F.lit("\\_"))
    return (names.select("*", F.explode(pieces).alias("piece")).join(_indexed(rules), ["feed", "piece"])
            .where(F.like("trigger_name", like)).select("feed", "trigger_name", "trigger_pattern"))


def match_rule_table(events: DataFrame, rules: DataFrame) -> DataFrame:
    """One row for each unified alarm event and each rule that it matches.

    ``rules`` has ``rule_id``, ``rule_name``, ``feed``, ``action``, ``trigger_pattern``, ``tag_name`` and ``tag_value``. A null action or
    tag name sets no condition; any other null on either side of a comparison never matches. Rules that are equal
    and events that are repeated count each time.
    """
    fitting = fitting_patterns(events, rules).join(rules, ["feed", "trigger_pattern"]).drop("trigger_pattern")
    action = F.col("action").isNull() | (F.col("zabbix_action") == F.col("action"))
    tag = F.col("tag_name").isNull() | (F.try_element_at("tags", F.col("tag_name")) == F.col("tag_value"))
    return (events.join(fitting, ["feed", "trigger_name"]).where(action & tag)
            .select("feed", "rule_id", "rule_name", "site", "entity", "event_id", "event_time"))
