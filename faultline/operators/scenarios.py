"""Made-up incidents that show in all three feeds, for trying out correlation jobs against known answers.

Each incident has a place of its own on its site's timeline. Its alarms open, its probes fail, then its alarms close.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import schemas as S
from faultline.operators.generate import FeedSpec, draw, iso_text

#: Incidents of a site begin in different stretches of its time, each this long.
STRETCH = 3600
#: Longest time without signals inside an incident; incidents of a site are further apart.
GAP = 600
#: Failed probe samples of an incident.
SAMPLES = 4
#: What each feed's records must have for an incident to be found in them.
NEEDED = {
    S.ZABBIX: ("zabbix_site", "zabbix_action", "host_name", "trigger_name", "event_id", "event_datetime", "event_recovery_datetime", "action_datetime"),
    S.TCI: ("zabbix_site", "zabbix_action", "host_name", "trigger_name", "event_id", "event_datetime", "event_recovery_datetime"),
    S.NQA: ("dc", "metrictype", "timestamp", "value"),
}


def _quoted(text: Column) -> Column:
    return F.concat(F.lit('"'), text, F.lit('"'))


def _timelines(spark: SparkSession, incidents: int, start: int, end: int, seed: int) -> DataFrame:
    """(``incident``, ``site``, ``step``, ``begin``): whole seconds; an incident lasts 9 steps after its first alarm.

    Sites are as many as the period needs to keep incidents apart.
    """
    stretches = max(1, (end - start) // STRETCH)
    sites = -(-incidents // stretches)
    room = min(end - start, STRETCH) - (GAP + 1 if stretches > 1 else 0)
    step = min(room // 20, GAP)
    if step < 1:
        raise ValueError("the period must be at least 20 seconds long")
    number = F.col("id")
    stretch = F.floor(number / F.lit(sites)) if sites else number
    late = F.pmod(draw(seed, "incident", "begin", number), F.lit(room - 9 * step))
    return spark.range(incidents).select(
        number.alias("incident"), F.format_string("made-up-%05d", F.pmod(number, F.lit(max(sites, 1)))).alias("site"),
        F.lit(step).alias("step"), (F.lit(start) + stretch * STRETCH + late).alias("begin"))


def _positions(times: DataFrame, count: int) -> DataFrame:
    return times.select("*", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("position"))


def _record(template: FeedSpec, feed: str, values: dict[str, Column]) -> Column:
    """The template as JSON text with some of its fields replaced, in the template's order."""
    missing = [n for n in NEEDED[feed] if n not in dict(template.fields)]
    if missing:
        raise ValueError(f"the template of {template.feed} lacks {', '.join(missing)}")
    parts = [F.lit("{")]
    for i, (name, default) in enumerate(template.fields):
        parts += [F.lit(("," if i else "") + json.dumps(name, ensure_ascii=False) + ":"), values.get(name, F.lit(default))]
    return F.concat(*parts, F.lit("}"))


def incident_records(spark: SparkSession, templates: dict[str, FeedSpec], incidents: int, start: datetime, end: datetime, seed: int) -> DataFrame:
    """(``incident``, ``feed``, ``position``, ``record``) of coherent incidents between ``start`` and ``end``.

    ``templates`` holds an example record of each feed by :mod:`faultline.schemas` name; ``feed`` is the template's own
    name. In each alarm feed an incident is one problem, created and closed; between the creations and the closes,
    one probe path at the site is down. The same seed gives the same records.
    """
    times = _timelines(spark, incidents, int(start.timestamp()), int(end.timestamp()), seed)
    step, begin, position, closes = F.col("step"), F.col("begin"), F.col("position"), F.col("position") == 1
    out = []
    for k, (feed, trigger) in enumerate(((S.ZABBIX, "%s is Unavailable by ICMPping"), (S.TCI, "is Unavailable by ICMPping"))):
        created = begin + k * step
        at = _quoted(iso_text(F.when(closes, begin + (7 + k) * step).otherwise(created)))
        host = F.concat(F.lit("host-"), F.col("incident"), F.lit("."), F.col("site"), F.lit(".example"))
        values = {"zabbix_site": _quoted(F.col("site")), "zabbix_action": F.when(closes, F.lit('"close"')).otherwise(F.lit('"create"')),
                  "host_name": _quoted(host), "trigger_name": _quoted(F.format_string(trigger, host) if "%s" in trigger else F.lit(trigger)),
                  "event_id": (2 * F.col("incident") + k + 1).cast("string"), "event_datetime": at}
        if feed == S.ZABBIX:
            values |= {"event_datetime": _quoted(iso_text(created)), "action_datetime": at}
        recovery = dict(templates[feed].fields).get("event_recovery_datetime", '""')
        values["event_recovery_datetime"] = F.when(closes, at).otherwise(F.lit(recovery))
        out.append(_positions(times, 2).select("incident", F.lit(templates[feed].feed).alias("feed"), position.cast("bigint").alias("position"),
                                               _record(templates[feed], feed, values).alias("record")))
    values = {"dc": _quoted(F.col("site")), "metrictype": F.lit('"CPENqaProbe"'), "value": F.lit("0"),
              "timestamp": ((begin + (2 + position) * step) * 1000).cast("string")}
    out.append(_positions(times, SAMPLES).select("incident", F.lit(templates[S.NQA].feed).alias("feed"), position.cast("bigint").alias("position"),
                                                 _record(templates[S.NQA], S.NQA, values).alias("record")))
    return out[0].unionByName(out[1]).unionByName(out[2])
