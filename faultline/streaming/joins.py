"""Stream-stream correlation of alarm signals with probe-down signals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultline import schemas as S
from faultline.functions.times import MICROS_PER_SECOND
from faultline.operators import messages as M
from faultline.operators.rules import default_rules, matched_rules
from faultline.streaming.basic import AVAILABLE_NOW


def _signalling(events: DataFrame) -> DataFrame:
    # One row per message that raises at least one signal (a message matching two rules pairs once).
    return events.where((F.size(matched_rules(default_rules())) > 0) & F.col("site").isNotNull()
                        & F.col("event_time").isNotNull())


def alarm_probe_pairs(messages: DataFrame, sink: str, checkpoint: str, tolerance_seconds: int = 300,
                      allowance: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Pairs of alarm and probe-down signals at one site within the tolerance, appended as found.

    An interval join on two watermarked sides: each side's state is kept for
    the allowance plus the tolerance and then released. Both sides are keyed by
    site and a stretch of time twice the tolerance long, so a busy site is
    spread over many tasks. An alarm lies in one stretch; a probe signal is
    copied into the one or two that hold alarms it can match.
    """
    def stretch(time: str, shift: int = 0):
        return F.floor((F.unix_micros(time) + F.lit(shift * MICROS_PER_SECOND)) / F.lit(2 * tolerance_seconds * MICROS_PER_SECOND))

    events = _signalling(M.events_from_messages(messages))
    alarms = (events.where(F.col("feed").isin(*S.ALARM_FEEDS))
              .select(F.col("topic").alias("alarm_topic"), F.col("partition").alias("alarm_partition"),
                      F.col("offset").alias("alarm_offset"), F.col("site").alias("alarm_site"),
                      F.col("event_time").alias("alarm_time"), stretch("event_time").alias("alarm_stretch"))
              .withWatermark("alarm_time", allowance))
    probes = (events.where(F.col("feed") == S.NQA)
              .select(F.col("topic").alias("probe_topic"), F.col("partition").alias("probe_partition"),
                      F.col("offset").alias("probe_offset"), F.col("site").alias("probe_site"),
                      F.col("event_time").alias("probe_time"),
                      F.explode(F.sequence(stretch("event_time", -tolerance_seconds),
                                           stretch("event_time", tolerance_seconds))).alias("probe_stretch"))
              .withWatermark("probe_time", allowance))
    cond = F.expr(f"alarm_site = probe_site AND alarm_stretch = probe_stretch "
                  f"AND probe_time >= alarm_time - INTERVAL {tolerance_seconds} SECONDS "
                  f"AND probe_time <= alarm_time + INTERVAL {tolerance_seconds} SECONDS")
    pairs = alarms.join(probes, cond).select(
        "alarm_topic", "alarm_partition", "alarm_offset", "probe_topic", "probe_partition", "probe_offset",
        F.col("alarm_site").alias("site"), "alarm_time", "probe_time")
    return (pairs.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())
