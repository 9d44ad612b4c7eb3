"""Stateful stream jobs: alarm lifecycles and probe outages, with per-key state.

Both keep state with ``applyInPandasWithState``, outages for each path and
lifecycles for groups of problems, as a call for each single problem would take
far longer than the problem itself. They append a changelog: every time a key's result changes, a new version of the row is
written with a growing sequence number (outages also write retractions when
a late sample moves or splits a provisional outage). The current result is
the latest version of each row, see :func:`current_lifecycles` and
:func:`latest_versions`. State holds the problems still open and, of the rest,
only what data within the late-data allowance can still change.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from faultline import schemas as S
from faultline.operators import messages as M
from faultline.streaming.basic import AVAILABLE_NOW

LIFECYCLE_OUT = ("feed string, event_id long, host_name string, opened timestamp, closed timestamp, "
                 "duration_s long, seq long")
LIFECYCLE_STATE = "problems string"
#: Problems are dealt over this many groups by hash. A checkpoint holds only for the number it began with.
PROBLEM_GROUPS = 1024

OUTAGE_OUT = ("tenantId string, vrf string, source_ip string, destination_ip string, outage_start timestamp, "
              "outage_end timestamp, down_samples long, deleted boolean, seq long")
OUTAGE_STATE = ("settled long, anchor_down boolean, anchor_start long, anchor_count long, pending string, "
                "emitted string, seq long")

# The state functions below run in Python workers. Shipping this module's code with them (rather
# than a reference to it) lets them run on executors where the library is not installed; they use
# only this module, numpy, pandas and the standard library.
_PATH_FIELDS = tuple(S.PROBE_PATH)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _micros(series: pd.Series) -> list:
    """Timestamps as epoch microseconds (None for missing)."""
    ts = pd.to_datetime(series)
    return [None if missing else us for us, missing in zip(ts.dt.as_unit("us").astype("int64").tolist(), ts.isna().tolist())]


def _times(micros: list) -> np.ndarray:
    """Epoch microseconds (None for missing) as timestamps."""
    return np.array(["NaT" if us is None else us for us in micros], dtype=object).astype("datetime64[us]")


def _ts(us):
    return None if us is None else pd.Timestamp(us, unit="us")


def _first_close(opened: int | None, closes: set[int]) -> int | None:
    return min((c for c in closes if opened is not None and c >= opened), default=None)


def _lifecycle_step(allowance_ms: int):
    def step(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Of each problem: opened, host, closes, the number of its last version, and when it can be released.
        problems = {(feed, event_id): (opened, host, set(closes), seq, due)
                    for feed, event_id, opened, host, closes, seq, due in (json.loads(state.get[0]) if state.exists else ())}
        seen = {}
        for pdf in pdfs:
            columns = [pdf[c].tolist() for c in ("feed", "event_id", "zabbix_action", "entity")]
            for feed, event_id, action, entity, t in zip(*columns, _micros(pdf["event_time"])):
                problem = (feed, event_id)
                if problem not in seen:
                    opened, host, closes, _, _ = problems.get(problem, (None, None, set(), 0, None))
                    seen[problem] = [opened, host, set(closes)]
                now = seen[problem]
                if action == "create":
                    if isinstance(entity, str):
                        now[1] = entity if now[1] is None else min(now[1], entity)
                    if t is not None:
                        now[0] = t if now[0] is None else min(now[0], t)
                elif action == "close" and t is not None:
                    now[2].add(t)
        watermark_ms = state.getCurrentWatermarkMs()
        rows = []
        for problem, (opened, host, closes) in seen.items():
            old_opened, old_host, old_closes, seq, _ = problems.pop(problem, (None, None, set(), 0, None))
            closed = _first_close(opened, closes)
            if closed is not None:
                closes = {c for c in closes if c <= closed}
            if (opened, closed, host) != (old_opened, _first_close(old_opened, old_closes), old_host):
                seq += 1
                rows.append((*problem, host, opened, closed, None if closed is None else (closed - opened) // 1_000_000, seq))
            if opened is not None or closes:
                due = None
                if opened is None or closed is not None:
                    # Once the watermark has passed the last close, no on-time row can change the lifecycle.
                    due = max(watermark_ms, max(closes) // 1000) + allowance_ms + 1
                problems[problem] = (opened, host, closes, seq, due)
        kept = [(*problem, opened, host, sorted(closes), seq, due) for problem, (opened, host, closes, seq, due) in problems.items()
                if due is None or due > watermark_ms]
        if kept:
            state.update((json.dumps(kept),))
            # Each call releases what is due; a group without new messages is called once all its closed problems are.
            last_due = max((k[-1] for k in kept if k[-1] is not None), default=None)
            if last_due is not None:
                state.setTimeoutTimestamp(last_due)
        elif state.exists:
            state.remove()
        if rows:
            feeds, event_ids, hosts, opened, closed, durations, seqs = zip(*rows)
            yield pd.DataFrame({"feed": feeds, "event_id": event_ids, "host_name": hosts, "opened": _times(opened), "closed": _times(closed),
                                "duration_s": pd.array(durations, dtype="Int64"), "seq": seqs})
    return step


def alarm_lifecycles(messages: DataFrame, sink: str, checkpoint: str, allowance: str = "6 hours",
                     trigger: dict | None = None) -> StreamingQuery:
    """Changelog of alarm lifecycles: a new version whenever a problem's open, close or host changes.

    A problem stays in state until it is closed, however long that takes.
    """
    allowance_ms = int(pd.Timedelta(allowance).total_seconds() * 1000)
    columns = ("feed", "event_id", "entity", "zabbix_action", "event_time")
    events = M.events_from_messages(messages, keep=(), columns=columns)
    group = F.pmod(F.xxhash64("feed", "event_id"), F.lit(PROBLEM_GROUPS)).alias("problem_group")
    alarms = events.where(F.col("feed").isin(*S.ALARM_FEEDS) & F.col("event_id").isNotNull()).select(group, *columns)
    changes = (alarms.withWatermark("event_time", allowance).groupBy("problem_group")
               .applyInPandasWithState(_lifecycle_step(allowance_ms), LIFECYCLE_OUT, LIFECYCLE_STATE,
                                       "append", GroupStateTimeout.EventTimeTimeout))
    return (changes.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def _runs(anchor_down: bool, anchor_start, anchor_count: int, points: list[tuple[int, bool]]):
    """Outages over time-ordered points, continuing an outage open at the anchor."""
    out = []
    in_outage, start, count = anchor_down, anchor_start, anchor_count
    for t, down in points:
        if down:
            if in_outage:
                count += 1
            else:
                in_outage, start, count = True, t, 1
        elif in_outage:
            out.append((start, t, count))
            in_outage, start, count = False, None, 0
    if in_outage:
        out.append((start, None, count))
    return out, (in_outage, start, count)


def _outage_step(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    settled, a_down, a_start, a_count, pending_s, emitted_s, seq = (
        state.get if state.exists else (None, False, None, 0, "", "", 0))
    pending = {}
    for item in pending_s.split(","):
        if item:
            t, d = item.split(":")
            pending[int(t)] = d == "1"
    for pdf in pdfs:
        for t, value in zip(_micros(pdf["event_time"]), pdf["value"]):
            if t is None or (settled is not None and t <= settled):
                continue
            pending[t] = pending.get(t, False) or value == 0
    points = sorted(pending.items())
    region, _ = _runs(a_down, a_start, a_count, points)
    emitted = {}
    for item in emitted_s.split(";"):
        if item:
            s, sig = item.split("=")
            emitted[int(s)] = sig
    rows = []
    current = {}
    for start, end, count in region:
        sig = f"{end}|{count}"
        current[start] = sig
        if emitted.get(start) != sig:
            seq += 1
            rows.append((start, end, count, False, seq))
    for start in emitted:
        if start not in current:
            seq += 1
            rows.append((start, None, 0, True, seq))
    watermark = state.getCurrentWatermarkMs() * 1000
    settle = [(t, d) for t, d in points if t <= watermark]
    if settle:
        _, (a_down, a_start, a_count) = _runs(a_down, a_start, a_count, settle)
        settled = settle[-1][0]
        points = [(t, d) for t, d in points if t > watermark]
    keep = {s: sig for s, sig in current.items()
            if not (sig.split("|")[0] != "None" and int(sig.split("|")[0]) <= (settled or -1))}
    state.update((settled, a_down, a_start, a_count, ",".join(f"{t}:{int(d)}" for t, d in points),
                  ";".join(f"{s}={sig}" for s, sig in keep.items()), seq))
    if rows:
        path = dict(zip(_PATH_FIELDS, key))
        yield pd.DataFrame({
            **{c: [path[c]] * len(rows) for c in _PATH_FIELDS},
            "outage_start": [_ts(r[0]) for r in rows], "outage_end": [_ts(r[1]) for r in rows],
            "down_samples": [r[2] for r in rows], "deleted": [r[3] for r in rows], "seq": [r[4] for r in rows]})


def probe_outages(messages: DataFrame, sink: str, checkpoint: str, allowance: str = "1 hour",
                  trigger: dict | None = None) -> StreamingQuery:
    """Changelog of probe outages per path; a closed outage is written when the path comes back up."""
    events = M.probe_events_from_messages(messages, keep=())
    counted = F.col("value").isNotNull() & (F.col("value") >= 0) & F.col("event_time").isNotNull()
    for c in S.PROBE_PATH:
        counted = counted & F.col(c).isNotNull()
    samples = events.where(counted).select(*S.PROBE_PATH, "event_time", "value")
    changes = (samples.withWatermark("event_time", allowance).groupBy(*S.PROBE_PATH)
               .applyInPandasWithState(_outage_step, OUTAGE_OUT, OUTAGE_STATE, "append",
                                       GroupStateTimeout.NoTimeout))
    return (changes.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def current_lifecycles(changelog: DataFrame) -> DataFrame:
    """One row per problem from the changelog of :func:`alarm_lifecycles`.

    A problem whose state was released after its close may be created again and
    then starts a new run of versions. Its earliest opening counts, with that
    opening's newest version, and the least host name of all its creates.
    """
    first_and_newest = F.struct(-F.unix_micros("opened"), "seq")
    return (changelog.groupBy("feed", "event_id")
            .agg(F.min("host_name").alias("host_name"), F.min("opened").alias("opened"),
                 F.max_by(F.struct("closed", "duration_s"), first_and_newest).alias("_end"))
            .where(F.col("opened").isNotNull())
            .select("feed", "event_id", "host_name", "opened", "_end.closed", "_end.duration_s"))


def latest_versions(changelog: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The newest version of each keyed row of a changelog, without retracted rows."""
    cols = [c for c in columns if c not in keys]
    fields = cols + (["deleted"] if "deleted" in changelog.columns else [])
    latest = changelog.groupBy(*keys).agg(F.max_by(F.struct(*fields), "seq").alias("_v"))
    if "deleted" in changelog.columns:
        latest = latest.where(~F.col("_v.deleted"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols]).select(*columns)
