"""Ordered-sequence building blocks that stay parallel under hot keys.

Runs, outages and incidents need, for each point, its nearest marked
neighbours in time within the same key (site, probe path). A window over the
whole key would put every row of a hot key into one task. Instead time is cut
into buckets: a window over (key, bucket) finds neighbours inside the bucket,
and a small per-bucket summary, carried forward and backward across the key's
buckets, supplies neighbours from other buckets. Every task then holds at most
one bucket of one key, and the summary holds one row per (key, bucket).
Buckets are an hour wide by default, so even a site or path holding a large
share of all rows is spread over as many tasks as its data has hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.times import MICROS_PER_HOUR
from faultline.session import shared_dir

# One hour of one key per task; the summary carried across buckets has one row per key and hour.
DEFAULT_BUCKET_MICROS = MICROS_PER_HOUR


def _bucket(us: Column, bucket_micros: int) -> Column:
    return F.floor(us / F.lit(bucket_micros))


def nearest_marked(points: DataFrame, keys: list[str], time_col: str, marks: dict[str, Column],
                   bucket_micros: int = DEFAULT_BUCKET_MICROS, inclusive: bool = False) -> DataFrame:
    """For each point and each mark, the latest marked time before it and the earliest after it.

    ``marks`` maps a name to a boolean column over ``points``. Adds
    ``<name>_before`` and ``<name>_after`` (timestamps, null when none): the
    latest marked time strictly before the point's time (at or before, when
    ``inclusive``) and the earliest strictly after it, searched over the whole
    key, not only the bucket.
    """
    us = "__nm_us"
    b = "__nm_bucket"
    if not points.isStreaming:
        # The points feed both the in-bucket window and the bucket summary; store
        # them once in the shared folder instead of computing them twice.
        shared_dir(points.sparkSession)
        points = points.checkpoint()
    df = points.withColumn(us, F.unix_micros(F.col(time_col))).withColumn(b, _bucket(F.col(us), bucket_micros))
    for name, mark in marks.items():
        df = df.withColumn(f"__nm_mark_{name}", F.when(mark, F.col(us)))
    w = Window.partitionBy(*keys, b).orderBy(us)
    before = w.rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    # Backwards in time, so that the window grows row by row; one that ends at the last row is summed anew for each.
    after = Window.partitionBy(*keys, b).orderBy(F.desc(us)).rangeBetween(Window.unboundedPreceding, -1)
    for name in marks:
        df = (df.withColumn(f"__nm_in_before_{name}", F.max(f"__nm_mark_{name}").over(before))
                .withColumn(f"__nm_in_after_{name}", F.min(f"__nm_mark_{name}").over(after)))

    summary_aggs = []
    for name in marks:
        summary_aggs += [F.max(f"__nm_mark_{name}").alias(f"__nm_bmax_{name}"), F.min(f"__nm_mark_{name}").alias(f"__nm_bmin_{name}")]
    summary = df.groupBy(*keys, b).agg(*summary_aggs)
    wb = Window.partitionBy(*keys).orderBy(b)
    back = Window.partitionBy(*keys).orderBy(F.desc(b))
    carried = summary
    for name in marks:
        carried = (carried
                   .withColumn(f"__nm_carry_before_{name}",
                               F.max(f"__nm_bmax_{name}").over(wb.rowsBetween(Window.unboundedPreceding, -1)))
                   .withColumn(f"__nm_carry_after_{name}",
                               F.min(f"__nm_bmin_{name}").over(back.rowsBetween(Window.unboundedPreceding, -1))))
    carried = carried.select(*keys, b, *[c for name in marks
                                         for c in (f"__nm_carry_before_{name}", f"__nm_carry_after_{name}")])
    joined = df.join(carried, on=[*keys, b], how="left")
    out = joined
    for name in marks:
        out = (out.withColumn(f"{name}_before", F.timestamp_micros(
                   F.coalesce(F.col(f"__nm_in_before_{name}"), F.col(f"__nm_carry_before_{name}"))))
                  .withColumn(f"{name}_after", F.timestamp_micros(
                      F.coalesce(F.col(f"__nm_in_after_{name}"), F.col(f"__nm_carry_after_{name}")))))
    internal = [c for c in out.columns if c.startswith("__nm_")]
    return out.drop(*internal)


def sessionize(points: DataFrame, keys: list[str], time_col: str, gap_seconds: float,
               bucket_micros: int = DEFAULT_BUCKET_MICROS, out_col: str = "session_start") -> DataFrame:
    """Label each point with the start of its session.

    Within a key, points in time order start a new session when they come more
    than ``gap_seconds`` after the previous distinct time; points at equal
    times share a session. The label is the session's first time.
    """
    prev = nearest_marked(points, keys, time_col, {"_prev": F.lit(True)}, bucket_micros)
    prev = prev.drop("_prev_after")
    gap_us = int(gap_seconds * 1_000_000)
    starts = prev.withColumn(
        "_starts", F.col("_prev_before").isNull()
        | ((F.unix_micros(F.col(time_col)) - F.unix_micros(F.col("_prev_before"))) > F.lit(gap_us)))
    labelled = nearest_marked(starts, keys, time_col, {"_start": F.col("_starts")}, bucket_micros,
                              inclusive=True)
    return labelled.withColumnRenamed("_start_before", out_col).drop("_start_after", "_starts", "_prev_before")


def running_totals(events: DataFrame, queries: DataFrame, keys: list[str], time_col: str,
                   asks: dict[str, tuple[str, str, str, bool]],
                   bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Answer several questions about the key's events around each query's time, in one pass.

    ``events`` has ``keys``, ``time_col`` and numeric weight columns. ``asks``
    maps an output column to (kind, weight column, query time column, strict):

    - kind "total": the summed weight of events at or before the query time
      (strictly before when ``strict``);
    - kind "first": the time of the first event with positive weight at or
      after the query time (strictly after when ``strict``).

    Events and all questions are put in one time order per key and scanned
    inside (key, bucket) windows; what lies in the key's other buckets is
    carried in from a one-row-per-bucket summary. ``queries`` keeps its
    columns and gains one column per ask.
    """
    us, b, order, qid, ask = "__rt_us", "__rt_bucket", "__rt_order", "__rt_qid", "__rt_ask"
    weights = sorted({w for _, w, _, _ in asks.values()})
    shared_dir(queries.sparkSession)
    q = queries.withColumn(qid, F.monotonically_increasing_id()).checkpoint()
    # The events feed both the running window and the bucket summary; store them once.
    events = events.checkpoint()
    ev = events.select(*keys, F.unix_micros(F.col(time_col)).alias(us), F.lit(0).alias(order),
                       F.lit(None).cast("bigint").alias(qid), F.lit(None).cast("string").alias(ask),
                       *[F.col(w).cast("bigint").alias(w) for w in weights])

    def position(kind: str, strict: bool) -> int:
        # Where a question sits among events at its own time.
        if kind == "total":
            return -1 if strict else 1
        return 1 if strict else -1

    questions = [q.select(*keys, F.unix_micros(F.col(tcol)).alias(us), F.lit(position(kind, strict)).alias(order),
                          F.col(qid), F.lit(name).alias(ask), *[F.lit(0).cast("bigint").alias(w) for w in weights])
                 for name, (kind, _, tcol, strict) in asks.items()]
    rows = ev
    for part in questions:
        rows = rows.unionByName(part)
    rows = rows.withColumn(b, _bucket(F.col(us), bucket_micros))
    w_in = Window.partitionBy(*keys, b).orderBy(us, order)
    upto = w_in.rowsBetween(Window.unboundedPreceding, 0)
    onward = Window.partitionBy(*keys, b).orderBy(F.desc(us), F.desc(order)).rowsBetween(Window.unboundedPreceding, 0)
    running = rows.select(*keys, b, qid, ask,
                          *[F.sum(w).over(upto).alias(f"__rt_in_{w}") for w in weights],
                          *[F.min(F.when(F.col(w) > 0, F.col(us))).over(onward).alias(f"__rt_next_{w}") for w in weights])
    totals = rows.groupBy(*keys, b).agg(*[F.sum(w).alias(f"__rt_tot_{w}") for w in weights],
                                        *[F.min(F.when(F.col(w) > 0, F.col(us))).alias(f"__rt_min_{w}") for w in weights])
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.desc(b)).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*keys, b,
                            *[F.coalesce(F.sum(f"__rt_tot_{w}").over(before), F.lit(0)).alias(f"__rt_c_{w}")
                              for w in weights],
                            *[F.min(f"__rt_min_{w}").over(after).alias(f"__rt_later_{w}") for w in weights])
    answers = running.where(F.col(qid).isNotNull()).join(carried, [*keys, b], "left")
    value = None
    for name, (kind, w, _, _) in asks.items():
        if kind == "total":
            v = F.col(f"__rt_in_{w}") + F.coalesce(F.col(f"__rt_c_{w}"), F.lit(0))
        else:
            v = F.coalesce(F.col(f"__rt_next_{w}"), F.col(f"__rt_later_{w}"))
        value = F.when(F.col(ask) == name, v) if value is None else value.when(F.col(ask) == name, v)
    per_query = (answers.select(qid, ask, value.alias("__rt_v"))
                 .groupBy(qid).agg(*[F.max(F.when(F.col(ask) == name, F.col("__rt_v"))).alias(name) for name in asks]))
    out = q.join(per_query, qid).drop(qid)
    for name, (kind, _, _, _) in asks.items():
        if kind == "first":
            out = out.withColumn(name, F.timestamp_micros(F.col(name)))
    return out
