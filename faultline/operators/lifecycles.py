"""Alarm problems over time: lifecycles, orphans, open problems and current state.

An alarm problem is identified by (feed, event_id): its create, updates and
close share the event id. Only the exact action texts create, update and
close count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline import schemas as S
from faultline.functions.rows import row_hash
from faultline.functions.times import seconds_between, utc_hour
from faultline.operators.events import event_time_of
from faultline.operators.rules import default_rules, matched_rules
from faultline.operators.sequences import sessionize

CREATE, UPDATE, CLOSE = "create", "update", "close"


def alarm_actions(zabbix: DataFrame, tci: DataFrame) -> DataFrame:
    """Both alarm feeds as (feed, event_id, host_name, zabbix_action, event_time); repeats kept."""
    def one(df: DataFrame, feed: str) -> DataFrame:
        return df.select(F.lit(feed).alias("feed"), "event_id", "host_name", "zabbix_action",
                         event_time_of(feed, F.col).alias("event_time"))
    return one(zabbix, S.ZABBIX).unionByName(one(tci, S.TCI))


def _is(action: str) -> Column:
    return F.coalesce(F.col("zabbix_action") == F.lit(action), F.lit(False))


def lifecycles(actions: DataFrame) -> DataFrame:
    """Each problem's first create paired with the first close at or after it.

    One aggregation gives each problem's opening; its distinct close times are
    joined to it and a second aggregation on the same key picks the first one
    at or after the opening. Both aggregations and the join share the
    partitioning by (feed, event_id); a problem's different close times are few. Repeated rows change nothing since only
    minima are taken.
    """
    keyed = actions.where(F.col("event_id").isNotNull())
    opened = (keyed.where(_is(CREATE))
              .groupBy("feed", "event_id")
              .agg(F.min("event_time").alias("opened"), F.min("host_name").alias("host_name"))
              .where(F.col("opened").isNotNull()))
    closes = (keyed.where(_is(CLOSE) & F.col("event_time").isNotNull())
              .select("feed", "event_id", F.col("event_time").alias("close_time")).distinct())
    paired = opened.join(closes, ["feed", "event_id"], "left")
    out = paired.groupBy("feed", "event_id").agg(
        F.first("host_name").alias("host_name"), F.first("opened").alias("opened"),
        F.min(F.when(F.col("close_time") >= F.col("opened"), F.col("close_time"))).alias("closed"))
    return out.select("feed", "event_id", "host_name", "opened", "closed",
                      seconds_between(F.col("closed"), F.col("opened")).alias("duration_s"))


def orphan_closes(actions: DataFrame) -> DataFrame:
    """Problems closed but never seen created."""
    keyed = actions.where(F.col("event_id").isNotNull())
    grouped = keyed.groupBy("feed", "event_id").agg(
        F.count_if(_is(CLOSE)).alias("close_rows"),
        F.count_if(_is(CREATE)).alias("create_rows"),
        F.min(F.when(_is(CLOSE), F.col("host_name"))).alias("host_name"),
        F.min(F.when(_is(CLOSE), F.col("event_time"))).alias("first_close"))
    return (grouped.where((F.col("close_rows") > 0) & (F.col("create_rows") == 0))
            .select("feed", "event_id", "host_name", "first_close", "close_rows"))


def open_at(cycles: DataFrame, as_of: Column) -> DataFrame:
    """Problems open at ``as_of``: opened at or before it and not closed by then."""
    return (cycles.where((F.col("opened") <= as_of) & (F.col("closed").isNull() | (F.col("closed") > as_of)))
            .select("feed", "event_id", "host_name", "opened",
                    seconds_between(as_of, F.col("opened")).alias("age_s")))


def duration_stats(cycles: DataFrame) -> DataFrame:
    """Per host: problems closed, mean and longest time to recover, problems still open."""
    return (cycles.where(F.col("host_name").isNotNull())
            .groupBy("feed", "host_name")
            .agg(F.count("closed").alias("closed_count"),
                 F.avg(F.when(F.col("closed").isNotNull(), F.col("duration_s"))).alias("mean_duration_s"),
                 F.max(F.when(F.col("closed").isNotNull(), F.col("duration_s"))).alias("max_duration_s"),
                 F.count_if(F.col("closed").isNull()).alias("open_count")))


def flapping(cycles: DataFrame, min_opens: int = 3, short_seconds: int = 600) -> DataFrame:
    """Hosts with at least ``min_opens`` problems opened within one UTC hour."""
    return (cycles.where(F.col("host_name").isNotNull())
            .groupBy("feed", "host_name", utc_hour(F.col("opened")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("opens"),
                 F.count_if(F.col("duration_s") <= short_seconds).alias("short_closes"))
            .where(F.col("opens") >= min_opens))


# Among actions at the same time, the later stage wins.
ACTION_RANK = {CREATE: 1, UPDATE: 2, CLOSE: 3}


def _rank(action: Column) -> Column:
    r = None
    for name, rank in ACTION_RANK.items():
        r = F.when(action == F.lit(name), F.lit(rank)) if r is None else r.when(action == F.lit(name), F.lit(rank))
    return r


def state_facts(rows: DataFrame, feed: str) -> DataFrame:
    """Counted alarm rows of one feed reduced to the facts the state table needs.

    A row counts when its event id and event time are set and its action is
    exactly create, update or close. ``row_hash`` identifies the whole row, so
    an exact repeat, in the same delivery or a later one, counts once.
    """
    t = event_time_of(feed, F.col)
    return (rows.select(F.lit(feed).alias("feed"), "event_id", t.alias("event_time"),
                        F.col("zabbix_action").alias("action"), row_hash(rows).alias("row_hash"))
            .where(F.col("event_id").isNotNull() & F.col("event_time").isNotNull()
                   & F.col("action").isin(*ACTION_RANK)))


def _state_aggs(rows_col: Column) -> list[Column]:
    latest = F.max(F.struct(F.col("state_time"), F.col("state_rank"), F.col("state")))
    return [latest.alias("_latest"), F.min("first_seen").alias("first_seen"), rows_col.alias("distinct_rows")]


def state_from_facts(facts: DataFrame) -> DataFrame:
    """The state table of a set of facts, computed in one aggregation."""
    distinct = facts.dropDuplicates(["feed", "event_id", "row_hash"])
    staged = distinct.select("feed", "event_id", F.col("event_time").alias("state_time"),
                             _rank(F.col("action")).alias("state_rank"), F.col("action").alias("state"),
                             F.col("event_time").alias("first_seen"))
    agg = staged.groupBy("feed", "event_id").agg(*_state_aggs(F.count(F.lit(1))))
    return _finish_state(agg)


def _finish_state(agg: DataFrame) -> DataFrame:
    return agg.select("feed", "event_id", F.col("_latest.state").alias("state"),
                      F.col("_latest.state_time").alias("state_time"),
                      F.col("_latest.state_rank").alias("state_rank"), "first_seen", "distinct_rows")


STATE_COLUMNS = ("feed", "event_id", "state", "state_time", "first_seen", "distinct_rows")


def merge_state(state: DataFrame, seen: DataFrame, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a delivery of facts into the state table; returns (new state, newly seen rows).

    ``seen`` holds (feed, event_id, row_hash) of every row counted so far; only
    rows not in it add to ``distinct_rows``. The latest action and the first
    time are a maximum and a minimum, so replaying a delivery, or applying
    deliveries in any order, gives the same table.
    """
    batch = facts.dropDuplicates(["feed", "event_id", "row_hash"])
    new_rows = batch.join(seen, ["feed", "event_id", "row_hash"], "left_anti")
    staged_batch = batch.select("feed", "event_id", F.col("event_time").alias("state_time"),
                                _rank(F.col("action")).alias("state_rank"), F.col("action").alias("state"),
                                F.col("event_time").alias("first_seen"), F.lit(0).cast("bigint").alias("n"))
    counted_new = new_rows.select("feed", "event_id", F.lit(None).cast("timestamp").alias("state_time"),
                                  F.lit(None).cast("int").alias("state_rank"), F.lit(None).cast("string").alias("state"),
                                  F.lit(None).cast("timestamp").alias("first_seen"), F.lit(1).cast("bigint").alias("n"))
    old = state.select("feed", "event_id", "state_time", "state_rank", "state", "first_seen",
                       F.col("distinct_rows").alias("n"))
    combined = old.unionByName(staged_batch).unionByName(counted_new)
    latest = F.max(F.when(F.col("state_time").isNotNull(),
                          F.struct(F.col("state_time"), F.col("state_rank"), F.col("state"))))
    agg = combined.groupBy("feed", "event_id").agg(latest.alias("_latest"), F.min("first_seen").alias("first_seen"),
                                                   F.sum("n").alias("distinct_rows"))
    return _finish_state(agg), new_rows.select("feed", "event_id", "row_hash")


def suppress_flaps(events: DataFrame, hold_down_seconds: int = 3600) -> DataFrame:
    """One fault signal per rule for each burst of an alarm's creates and closes.

    ``events`` are unified events. An alarm is a trigger on a host; its rows form a burst as long as each comes at
    most ``hold_down_seconds`` after the one before. A row without host, trigger or time is a burst of its own.
    ``signals`` counts the creates that the signal stands for.
    """
    rows = (events.where(F.col("feed").isin(*S.ALARM_FEEDS) & F.col("zabbix_action").isin("create", "close"))
            .select("feed", F.col("entity").alias("host_name"), "trigger_id", "site", "event_time",
                    matched_rules(default_rules()).alias("rules")))
    alarm = ["feed", "host_name", "trigger_id"]
    known = F.col("host_name").isNotNull() & F.col("trigger_id").isNotNull() & F.col("event_time").isNotNull()
    alone = (rows.where(~known).select(F.explode("rules").alias("rule"), *alarm, "site", F.col("event_time").alias("signal_time"),
                                       F.col("event_time").alias("burst_end"), F.lit(1).cast("bigint").alias("signals")))
    bursts = sessionize(rows.where(known), alarm, "event_time", hold_down_seconds, out_col="burst")
    # A null among the rules stands for the row itself, which may end the burst without matching any rule.
    each = bursts.withColumn("rule", F.explode(F.array_append("rules", F.lit(None).cast("string"))))
    first = F.min(F.struct("event_time", F.col("site").isNull().alias("unknown"), "site"))
    per_rule = (each.groupBy(*alarm, "burst", "rule")
                .agg(first.alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("signals"))
                .withColumn("burst_end", F.max("last").over(Window.partitionBy(*alarm, "burst")))
                .where(F.col("rule").isNotNull()))
    columns = ["feed", "rule", "host_name", "trigger_id", "site", "signal_time", "burst_end", "signals"]
    return (per_rule.select(*alarm, "rule", F.col("first.site").alias("site"), F.col("first.event_time").alias("signal_time"),
                            "burst_end", "signals").select(*columns).unionByName(alone.select(*columns)))
