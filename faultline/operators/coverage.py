"""How downtime of probe paths and alarms cover each other: downtime of sites, outages without alarms, value of rules.

Nothing here pairs alarms with probes. Times are compared through running totals and next times, which are split by
site and hour, so a site with a large share of all rows is worked on by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_SECOND
from faultline.operators.probes import PATH
from faultline.operators.ruletable import match_rule_table
from faultline.operators.sequences import nearest_marked, running_totals, sessionize


def _down_points(samples: DataFrame) -> DataFrame:
    """Each path's distinct times, whether it was down then, and the sites that saw it down."""
    down = F.col("value") == 0
    return samples.where(F.col("t").isNotNull()).groupBy(*PATH, "t").agg(F.max(down).alias("down"), F.collect_set(F.when(down, F.col("dc"))).alias("sites"))


def site_downtime(samples: DataFrame, max_gap_s: int = 900) -> DataFrame:
    """For each site and UTC day how long any path was down, all paths' downtime added up, and the most paths down at once.

    A path is down from a down time to its next time, at most ``max_gap_s`` long. Downtime is split by hour, and each
    hour of a site is swept in order of time.
    """
    points = nearest_marked(_down_points(samples), PATH, "t", {"next": F.lit(True)}).where("down")
    start = F.unix_micros("t")
    longest = start + max_gap_s * MICROS_PER_SECOND
    spans = points.select(F.explode("sites").alias("site"), start.alias("start"), F.least(F.coalesce(F.unix_micros("next_after"), longest), longest).alias("end"))
    hours = F.sequence(F.floor(F.col("start") / MICROS_PER_HOUR), F.floor((F.col("end") - 1) / MICROS_PER_HOUR))
    spans = spans.select("site", "start", "end", F.explode(hours).alias("hour"))
    changes = F.array(F.struct(F.greatest("start", F.col("hour") * MICROS_PER_HOUR).alias("at"), F.lit(1).alias("change")),
                      F.struct(F.least("end", (F.col("hour") + 1) * MICROS_PER_HOUR).alias("at"), F.lit(-1).alias("change")))
    changes = spans.select("site", "hour", F.inline(changes)).groupBy("site", "hour", "at").agg(F.sum("change").alias("change"))
    in_hour = Window.partitionBy("site", "hour").orderBy("at")
    steps = changes.select("site", "hour", "at", F.sum("change").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)).alias("paths"),
                           (F.lead("at").over(in_hour) - F.col("at")).alias("lasts")).where("paths > 0")
    day = F.date_from_unix_date(F.floor(F.col("hour") * MICROS_PER_HOUR / MICROS_PER_DAY).cast("int"))
    peak = F.max(F.struct("paths", (-F.col("at")).alias("before")))
    return (steps.groupBy("site", day.alias("day"))
            .agg((F.sum("lasts") / MICROS_PER_SECOND).alias("down_s"), (F.sum(F.col("lasts") * F.col("paths")) / MICROS_PER_SECOND).alias("path_down_s"), peak.alias("_peak"))
            .select("site", "day", "down_s", "path_down_s", F.col("_peak.paths").alias("peak_paths"), F.timestamp_micros(-F.col("_peak.before")).alias("peak_start")))


def _moved(time: str | Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + seconds * MICROS_PER_SECOND)


def unalarmed_outages(samples: DataFrame, alarms: DataFrame, tolerance_s: int = 300) -> DataFrame:
    """Outages without an alarm at any of their sites, from ``tolerance_s`` before the start to as long after the end.

    ``alarms`` has ``site`` and ``event_time``; rows that lack one don't count. Outages wholly before the first or after the
    last alarm are left out, as alarms may not have been kept then; so without alarms there are no rows.
    """
    alarms = alarms.where(F.col("site").isNotNull() & F.col("event_time").isNotNull()).select("site", "event_time", F.lit(1).alias("alarm")).distinct()
    kept = alarms.agg(F.min("event_time").alias("first"), F.max("event_time").alias("last")).first()
    points = nearest_marked(_down_points(samples), PATH, "t", {"up": ~F.col("down")}).where("down")
    outages = points.groupBy(*PATH, "up_before").agg(
        F.min("t").alias("outage_start"), F.min("up_after").alias("outage_end"), F.count(F.lit(1)).alias("down_samples"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("sites")))).alias("sites")).drop("up_before")
    ended_before = F.coalesce(F.col("outage_end") < F.lit(kept["first"]), F.lit(False))
    outages = outages.where(~ended_before & (F.col("outage_start") <= F.lit(kept["last"]))).checkpoint()
    asked = outages.select(*PATH, "outage_start", "outage_end", F.explode("sites").alias("site"), _moved("outage_start", -tolerance_s).alias("since"))
    answered = running_totals(alarms.withColumnRenamed("event_time", "since"), asked, ["site"], "since", {"next_alarm": ("first", "alarm", "since", False)})
    in_time = F.col("next_alarm").isNotNull() & (F.col("outage_end").isNull() | (F.col("next_alarm") <= _moved("outage_end", tolerance_s)))
    return outages.join(answered.where(in_time), [*PATH, "outage_start"], "left_anti").select(*PATH, "outage_start", "outage_end", "down_samples", "sites")


def backtest_rules(alarms: DataFrame, downs: DataFrame, rules: DataFrame, tolerance_s: int = 300) -> DataFrame:
    """How well each rule's alarms coincide with probes that are down at the site, at most ``tolerance_s`` away.

    ``alarms`` are unified alarm events, ``downs`` has ``site`` and ``event_time``, and ``rules`` is a rule table. A rule's
    matches that lie close together cover one stretch of time, in which each down counts once.
    """
    located = F.col("site").isNotNull() & F.col("event_time").isNotNull()
    matches = (match_rule_table(alarms, rules).where(located).groupBy("rule_id", "site", "event_time").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    downs = downs.where(located).groupBy("site", "event_time").agg(F.count(F.lit(1)).alias("downs")).checkpoint()
    all_downs = downs.agg(F.coalesce(F.sum("downs"), F.lit(0))).first()[0]

    # Each time at a site is looked up once, however many rules match then.
    times = matches.select("site", "event_time").distinct().withColumn("since", _moved("event_time", -tolerance_s))
    nearby = running_totals(downs, times, ["site"], "event_time", {"next_down": ("first", "downs", "since", False)})
    confirmed = nearby.where(F.col("next_down") <= _moved("event_time", tolerance_s)).select("site", "event_time", F.lit(True).alias("confirmed"))
    precision = (matches.join(confirmed, ["site", "event_time"], "left").groupBy("rule_id")
                 .agg(F.sum("n").alias("matches"), F.coalesce(F.sum(F.when(F.col("confirmed"), F.col("n"))), F.lit(0)).alias("confirmed")))

    stretches = (sessionize(matches.select("rule_id", "site", "event_time"), ["rule_id", "site"], "event_time", 2 * tolerance_s)
                 .groupBy("rule_id", "site", "session_start").agg(F.max("event_time").alias("last"))
                 .select("rule_id", "site", _moved("session_start", -tolerance_s).alias("since"), _moved("last", tolerance_s).alias("until")))
    covered = running_totals(downs, stretches, ["site"], "event_time", {"before": ("total", "downs", "since", True), "upto": ("total", "downs", "until", False)})
    found = covered.groupBy("rule_id").agg(F.sum(F.col("upto") - F.col("before")).alias("downs_found"))
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("matches", "confirmed", "downs_found")]
    return (rules.select("rule_id", "rule_name").join(precision, "rule_id", "left").join(found, "rule_id", "left")
            .select("rule_id", "rule_name", *counts)
            .select("rule_id", "rule_name", "matches", "confirmed", F.try_divide("confirmed", "matches").alias("precision"),
                    "downs_found", F.try_divide("downs_found", F.lit(all_downs)).alias("recall")))
