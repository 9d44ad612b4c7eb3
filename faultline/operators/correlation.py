"""Correlating fault signals in time: windows, incidents, cross-feed matches and fault clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline import schemas as S
from faultline.functions.times import MICROS_PER_SECOND
from faultline.operators.graph import connected_components
from faultline.operators.sequences import nearest_marked, running_totals, sessionize

WINDOW = "15 minutes"


def windowed_counts(signals: DataFrame, window: str = WINDOW) -> DataFrame:
    """Signals per site, feed, rule and tumbling UTC window."""
    timed = signals.where(F.col("event_time").isNotNull())
    w = F.window("event_time", window)
    return (timed.groupBy("site", "feed", "rule", w.alias("w"))
            .agg(F.count(F.lit(1)).alias("signals"))
            .select("site", "feed", "rule", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "signals"))


def site_anomalies(signals: DataFrame, window: str = WINDOW, history_hours: int = 24, factor: float = 3) -> DataFrame:
    """Windows in which a site has far more signals than in its windows of the hours before.

    ``level`` is the mean of the site's earlier windows that hold signals and start at most ``history_hours``
    before. Signals are counted first, so a site has one row per window however busy it is.
    """
    located = signals.where(F.col("site").isNotNull() & F.col("event_time").isNotNull())
    counts = (located.groupBy("site", F.window("event_time", window).alias("w")).agg(F.count(F.lit(1)).alias("signals"))
              .select("site", F.col("w.start").alias("window_start"), "signals"))
    recent = (Window.partitionBy("site").orderBy(F.unix_seconds("window_start")).rangeBetween(-history_hours * 3600, -1))
    return (counts.withColumn("level", F.coalesce(F.avg("signals").over(recent), F.lit(0.0)))
            .where(F.col("signals") > F.greatest(F.col("level"), F.lit(1.0)) * F.lit(float(factor)))
            .select("site", "window_start", "signals", "level"))


def leaders(signals: DataFrame, lag_seconds: int = 300) -> DataFrame:
    """How often each host or probe path has a signal shortly before others at its site, and how often after them.

    For each signal, running counts of the site's signals tell how many come within ``lag_seconds`` after and
    before it; those of the same host or path are taken off. So no pairs are made.
    """
    node = ["site", "feed", "entity"]
    points = (signals.where(F.col("site").isNotNull() & F.col("entity").isNotNull() & F.col("event_time").isNotNull())
              .select(*node, F.col("event_time").alias("t")).distinct())
    shifted = lambda seconds: F.timestamp_micros(F.unix_micros("t") + F.lit(seconds * MICROS_PER_SECOND))

    def neighbours(keys: list[str]) -> DataFrame:
        times = points.groupBy(*keys, "t").agg(F.count(F.lit(1)).alias("n"))
        asked = times.select(*keys, "t", shifted(-lag_seconds).alias("since"), shifted(lag_seconds).alias("until"))
        found = running_totals(times, asked, keys, "t", {
            "_until": ("total", "n", "until", False), "_at": ("total", "n", "t", False),
            "_before": ("total", "n", "t", True), "_since": ("total", "n", "since", True)})
        return found.select(*keys, "t", (F.col("_until") - F.col("_at")).alias("later"),
                            (F.col("_before") - F.col("_since")).alias("earlier"))

    def total(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(*node, F.lit(max(sign, 0)).alias("signals"), (F.col("later") * sign).alias("led"),
                           (F.col("earlier") * sign).alias("followed"))

    at_site = points.join(neighbours(["site"]), ["site", "t"])
    sums = (total(at_site, 1).unionByName(total(neighbours(node), -1)).groupBy(*node)
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("signals", "led", "followed")]))
    return sums.withColumn("lead_share", F.try_divide(F.col("led"), F.col("led") + F.col("followed")))


def cross_feed(signals: DataFrame, tolerance_seconds: int = 300) -> DataFrame:
    """Each alarm signal with the probe-down signals at its site within the tolerance.

    Computed without pairing alarms with probe signals, so a site with very
    many probe downs costs no more than a quiet one:

    - probe_downs is the number of probe signals up to ``t + tol`` minus those
      before ``t - tol`` (running counts per site);
    - first_down is the first probe signal at or after ``t - tol``;
    - probe_paths counts paths with a probe signal in the window. Each path's
      down times are merged into coverage intervals ``[first - tol, last + tol]``
      (times closer than ``2 * tol`` merge), disjoint per path, so the count is
      the intervals started by ``t`` minus those ended before ``t``.

    All three are bucketed running computations per site. Identical alarm
    signals are answered once and kept as repeated rows.
    """
    tol_us = tolerance_seconds * MICROS_PER_SECOND
    located = signals.where(F.col("site").isNotNull() & F.col("event_time").isNotNull())
    alarm_cols = ["feed", "rule", "event_id", "entity", "site", "event_time"]
    alarms = located.where(F.col("feed").isin(*S.ALARM_FEEDS)).select(*alarm_cols)
    probes = (located.where(F.col("rule") == "probe_down")
              .groupBy("site", F.col("event_time").alias("t"), "entity").agg(F.count(F.lit(1)).alias("n")))
    points = probes.groupBy("site", "t").agg(F.sum("n").alias("n"))

    def shifted(col: str, micros: int):
        return F.timestamp_micros(F.unix_micros(F.col(col)) + F.lit(micros))

    queries = (alarms.select("site", F.col("event_time").alias("t")).distinct()
               .withColumn("hi", shifted("t", tol_us)).withColumn("lo", shifted("t", -tol_us)))
    # A path's point opens a coverage interval when its previous point is more than 2 * tol
    # earlier (or there is none), and closes one when its next point is more than 2 * tol later.
    paths = probes.where(F.col("entity").isNotNull()).select("site", "entity", "t").distinct()
    neighbours = nearest_marked(paths, ["site", "entity"], "t", {"_p": F.lit(True)})
    gap = 2 * tol_us
    opens = F.col("_p_before").isNull() | ((F.unix_micros("t") - F.unix_micros("_p_before")) > F.lit(gap))
    closes = F.col("_p_after").isNull() | ((F.unix_micros("_p_after") - F.unix_micros("t")) > F.lit(gap))
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    events = (points.select("site", "t", F.col("n").alias("points"), zero.alias("starts"), zero.alias("ends"))
              .unionByName(neighbours.where(opens).select("site", shifted("t", -tol_us).alias("t"), zero.alias("points"),
                                                          one.alias("starts"), zero.alias("ends")))
              .unionByName(neighbours.where(closes).select("site", shifted("t", tol_us).alias("t"), zero.alias("points"),
                                                           zero.alias("starts"), one.alias("ends"))))
    answered = (running_totals(events, queries, ["site"], "t", {
        "_upto_hi": ("total", "points", "hi", False), "_before_lo": ("total", "points", "lo", True),
        "_started": ("total", "starts", "t", False), "_ended": ("total", "ends", "t", True),
        "first_down": ("first", "points", "lo", False)})
                .select(F.col("site").alias("_qsite"), F.col("t").alias("_qt"),
                        (F.col("_upto_hi") - F.col("_before_lo")).alias("probe_downs"),
                        (F.col("_started") - F.col("_ended")).alias("probe_paths"), "first_down")
                .where(F.col("probe_downs") > 0))
    joined = alarms.join(answered, (F.col("site") == F.col("_qsite")) & (F.col("event_time") == F.col("_qt")))
    return joined.select("feed", "rule", "event_id", "entity", "site", F.col("event_time").alias("alarm_time"),
                         F.col("probe_downs").cast("bigint").alias("probe_downs"),
                         F.col("probe_paths").cast("bigint").alias("probe_paths"), "first_down")


def incidents(signals: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Signals per site grouped into incidents separated by quiet gaps longer than ``gap_seconds``."""
    located = signals.where(F.col("site").isNotNull() & F.col("event_time").isNotNull())
    labelled = sessionize(located, ["site"], "event_time", gap_seconds, out_col="incident_start")
    return (labelled.groupBy("site", "incident_start")
            .agg(F.max("event_time").alias("incident_end"), F.count(F.lit(1)).alias("signals"),
                 F.array_sort(F.collect_set("feed")).alias("feeds"),
                 F.count_distinct("entity").alias("entities")))


def fault_clusters(signals: DataFrame, link_seconds: int = 60) -> DataFrame:
    """Alarming hosts that fault together, joined transitively.

    Two nodes (feed, entity) are linked when both have a signal at one site
    within ``link_seconds`` of each other. Any such pair is also connected
    through the chain of consecutive signals between them, so linking
    consecutive signals is enough: signals are cut into sessions with that
    gap, every node of a session is tied to the session's smallest node, and
    connected components join the sessions. No pairs are enumerated.
    """
    alarm = signals.where(F.col("feed").isin(*S.ALARM_FEEDS) & F.col("site").isNotNull()
                          & F.col("entity").isNotNull() & F.col("event_time").isNotNull())
    alarm = alarm.select("site", "event_time", F.concat(F.col("feed"), F.lit(":"), F.col("entity")).alias("node"),
                         "feed", "entity")
    nodes = alarm.groupBy("node").agg(F.first("feed").alias("feed"), F.first("entity").alias("entity"))
    sessions = sessionize(alarm.select("site", "event_time", "node"), ["site"], "event_time", link_seconds,
                          out_col="session")
    members = sessions.select("site", "session", "node").distinct()
    hubs = members.groupBy("site", "session").agg(F.min("node").alias("hub"))
    edges = (members.join(hubs, ["site", "session"])
             .select(F.col("node").alias("src"), F.col("hub").alias("dst")))
    labels = connected_components(nodes.select(F.col("node").alias("id")), edges)
    sized = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (nodes.join(labels, nodes["node"] == labels["id"])
            .join(sized, "component")
            .select("feed", "entity", "component", "component_size"))
