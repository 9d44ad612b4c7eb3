"""Probe-path analytics: outages, availability, hourly statistics, status, quantiles, anomalies.

A probe path is (tenantId, vrf, source_ip, destination_ip). A sample counts
when its path, timestamp and value are set and the value is at least 0;
exact repeated rows count once. Time is the timestamp read as epoch
milliseconds. Value 0 is down; 1 or more is a ping time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline import schemas as S
from faultline.functions.patterns import equals_any
from faultline.functions.times import epoch_millis_time, utc_day, utc_hour
from faultline.operators.events import unified_columns
from faultline.operators.rules import HIGH_THRESHOLD, PROBE_TYPES
from faultline.operators.sequences import nearest_marked

PATH = list(S.PROBE_PATH)


def counted_samples(nqa: DataFrame) -> DataFrame:
    """Counted probe samples (distinct rows) with their event time ``t``."""
    cond = F.col("timestamp").isNotNull() & F.col("value").isNotNull() & (F.col("value") >= 0)
    for c in PATH:
        cond = cond & F.col(c).isNotNull()
    return nqa.where(cond).dropDuplicates().withColumn("t", epoch_millis_time(F.col("timestamp")))


def path_points(samples: DataFrame, high_threshold: int = HIGH_THRESHOLD) -> DataFrame:
    """One row per (path, distinct time): down if any sample then is 0, high if any is above the threshold."""
    return samples.groupBy(*PATH, "t").agg(
        F.max(F.col("value") == 0).alias("down"),
        F.max(F.col("value") > high_threshold).alias("high"))


def outages(samples: DataFrame) -> DataFrame:
    """Maximal runs of down times per path: start, the first later up time, and the run length.

    Each down time is labelled with the latest up time before it; all down
    times sharing that label form one run. The neighbour search is bucketed by
    hour, so a busy path does not end up in a single task.
    """
    points = nearest_marked(path_points(samples), PATH, "t", {"up": ~F.col("down")})
    return (points.where("down")
            .groupBy(*PATH, F.col("up_before"))
            .agg(F.min("t").alias("outage_start"), F.min("up_after").alias("outage_end"),
                 F.count(F.lit(1)).alias("down_samples"))
            .drop("up_before"))


def availability_daily(samples: DataFrame) -> DataFrame:
    return (samples.groupBy(*PATH, utc_day(F.col("t")).alias("day"))
            .agg(F.count(F.lit(1)).alias("samples"), F.count_if(F.col("value") == 0).alias("down"))
            .withColumn("availability", F.lit(1.0) - F.col("down") / F.col("samples")))


def hourly_stats(samples: DataFrame, high_threshold: int = HIGH_THRESHOLD) -> DataFrame:
    ping = F.when(F.col("value") >= 1, F.col("value"))
    return (samples.groupBy(*PATH, utc_hour(F.col("t")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("samples"), F.count_if(F.col("value") == 0).alias("down"),
                 F.count(ping).alias("pings"), F.min(ping).alias("min_ping"), F.max(ping).alias("max_ping"),
                 F.avg(ping).alias("avg_ping"), F.count_if(F.col("value") > high_threshold).alias("high")))


def current_status(samples: DataFrame, high_threshold: int = HIGH_THRESHOLD) -> DataFrame:
    """Each path's latest state, and since when it has been down if it is down."""
    points = path_points(samples, high_threshold)
    last = points.groupBy(*PATH).agg(F.max(F.struct("t", "down", "high")).alias("_last"))
    status = last.select(*PATH, F.col("_last.t").alias("last_time"),
                         F.when(F.col("_last.down"), F.lit("down")).when(F.col("_last.high"), F.lit("high"))
                         .otherwise(F.lit("up")).alias("status"))
    still_down = outages(samples).where(F.col("outage_end").isNull()).select(*PATH, F.col("outage_start").alias("since"))
    return (status.join(still_down, PATH, "left")
            .select(*PATH, "last_time", "status",
                    F.when(F.col("status") == "down", F.col("since")).alias("down_since")))


def value_quantiles(samples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile per path (relative rank error 1/accuracy)."""
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return (samples.groupBy(*PATH).agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
            .select(*PATH, "samples", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


def _ping_counts(samples: DataFrame) -> DataFrame:
    """How often each path has each ping value; a busy path shrinks to its different values."""
    return samples.where(F.col("value") >= 1).groupBy(*PATH, "value").agg(F.count(F.lit(1)).alias("n"))


def fit_ping_baseline(samples: DataFrame) -> DataFrame:
    """Each path's normal ping behaviour: median and median absolute deviation of its ping values."""
    counts = _ping_counts(samples)
    medians = counts.groupBy(*PATH).agg(F.sum("n").alias("pings"), F.percentile("value", 0.5, F.col("n")).alias("median"))
    deviations = (counts.join(medians.select(*PATH, "median"), PATH)
                  .groupBy(*PATH).agg(F.percentile(F.abs(F.col("value") - F.col("median")), 0.5, F.col("n")).alias("mad")))
    return medians.join(deviations, PATH)


def score_pings(samples: DataFrame, baseline: DataFrame, k: float = 5.0, prior_pings: int = 10,
                prior_threshold: int = HIGH_THRESHOLD) -> DataFrame:
    """Flag ping values far above their path's baseline.

    A path's own threshold is median + k * max(MAD, 1) (a robust z-score; MAD is
    scaled by 1.4826 to match a standard deviation). It is averaged with
    ``prior_threshold``, which weighs as much as ``prior_pings`` pings, so a path
    with few pings leans on the general threshold and one with many on its own.
    """
    own = F.col("median") + F.lit(k) * F.greatest(F.col("mad") * F.lit(1.4826), F.lit(1.0))
    threshold = (own * F.col("pings") + F.lit(float(prior_threshold * prior_pings))) / (F.col("pings") + F.lit(prior_pings))
    return (samples.where(F.col("value") >= 1).join(baseline, PATH, "left")
            .select(*PATH, F.col("t").alias("event_time"), "value", "median", "mad",
                    threshold.alias("threshold"), (F.col("value") > threshold).alias("anomalous")))


def lower_medians(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Per key the least ``value`` that at least half of its values don't exceed, as ``baseline``.

    ``counts`` has ``keys``, a positive whole ``value`` and how often it occurs (``n``). Values are first summed by
    their eight leading bits; only those that share the median's are then put in order, so no task sorts all
    values of a key.
    """
    low_bits = "greatest(length(bin(value)) - 8, 0)"
    counts = counts.withColumn("_lead", F.expr(f"shiftleft(shiftright(value, {low_bits}), {low_bits})"))
    leads = counts.groupBy(*keys, "_lead").agg(F.sum("n").alias("_in"))
    upto = Window.partitionBy(*keys).orderBy("_lead").rowsBetween(Window.unboundedPreceding, 0)
    middle = (leads.select(*keys, "_lead", "_in", F.sum("_in").over(upto).alias("_upto"),
                           F.sum("_in").over(Window.partitionBy(*keys)).alias("_all"))
              .where((F.col("_upto") * 2 >= F.col("_all")) & ((F.col("_upto") - F.col("_in")) * 2 < F.col("_all")))
              .select(*keys, "_lead", (F.col("_upto") - F.col("_in")).alias("_before"), "_all"))
    within = Window.partitionBy(*keys).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    return (counts.join(middle, [*keys, "_lead"])
            .withColumn("_upto", F.col("_before") + F.sum("n").over(within))
            .where(F.col("_upto") * 2 >= F.col("_all"))
            .groupBy(*keys).agg(F.min("value").alias("baseline")))


def high_latency_signals(samples: DataFrame, high_threshold: int = HIGH_THRESHOLD, factor: int = 3) -> DataFrame:
    """A signal for each ping above ``high_threshold`` and above ``factor`` times its path's median ping."""
    exact = lambda c: F.col(c).cast("decimal(20,0)")  # the product may exceed 64 bits
    baseline = lower_medians(_ping_counts(samples), PATH)
    high = samples.where(equals_any(F.col("metrictype"), PROBE_TYPES) & (F.col("value") > high_threshold))
    columns = unified_columns(S.NQA, F.col)
    return (high.join(baseline, PATH).where(exact("value") > exact("baseline") * F.lit(factor))
            .select(columns["feed"].alias("feed"), F.lit("probe_high_latency").alias("rule"),
                    *[columns[c].alias(c) for c in ("site", "entity", "event_id", "event_time")], "value", "baseline"))
