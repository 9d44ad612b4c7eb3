"""Generated values stay inside their ranges and spread as evenly as the stated bounds require."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from faultline.operators import generate as G
from faultline.plans import generation as GP

NOW_US = int(dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def _ranges(spark, sf):
    specs = G.load_specs(spark, GP._specs(spark, sf))
    return {s.feed: G.time_range_micros(s, NOW_US) for s in specs}


def _check_tenths(values_us, lo, hi):
    n = len(values_us)
    width = (hi - lo) / 10
    counts = [0] * 10
    for v in values_us:
        assert lo <= v < hi
        counts[min(int((v - lo) // width), 9)] += 1
    bound = 5 * math.sqrt(n / 10)
    assert all(abs(c - n / 10) <= bound for c in counts), counts


def test_epoch_times_spread_evenly(spark, sf001):
    ranges = _ranges(spark, sf001)
    rows = GP.random_epoch_field(spark, sf001, now_us=NOW_US).collect()
    by_feed = {}
    for r in rows:
        by_feed.setdefault((r.feed, r.field), []).append(r.value * 1000)
    assert by_feed
    for (feed, _), values in by_feed.items():
        lo, hi = ranges[feed]
        _check_tenths(values, lo, hi)


def test_iso_times_spread_evenly(spark, sf001):
    ranges = _ranges(spark, sf001)
    df = GP.random_iso_time_field(spark, sf001, now_us=NOW_US)
    rows = df.select("feed", "field", "value", F.unix_micros(F.to_timestamp("value", "yyyy-MM-dd'T'HH:mm:ssX"))
                     .alias("us")).collect()
    by_feed = {}
    for r in rows:
        assert r.value.endswith("Z") and len(r.value) == 20
        by_feed.setdefault((r.feed, r.field), []).append(r.us)
    for (feed, _), values in by_feed.items():
        lo, hi = ranges[feed]
        _check_tenths(values, lo, hi)


def test_pool_draws_are_even_and_independent(spark, sf001):
    rows = GP.sample_field_values(spark, sf001).groupBy("feed", "field", "value").count().collect()
    specs = {s.feed: s for s in G.load_specs(spark, GP._specs(spark, sf001))}
    for r in rows:
        spec = specs[r.feed]
        pool = spec.pools[r.field]
        assert r.value in pool
        expected = spec.amount / len(pool)
        assert abs(r["count"] - expected) <= 5 * math.sqrt(expected)
    same = (GP.sample_field_values(spark, sf001).where("field = 'zabbix_action'")
            .groupBy("row_id").agg(F.count_distinct("feed").alias("feeds"), F.count_distinct("value").alias("values"))
            .where("feeds > 1").agg(F.avg((F.col("values") > 1).cast("double"))).first()[0])
    assert same is None or same > 0.3


def test_generated_stream_continues_ids_and_matches_batch(spark, scratch):
    from faultline.sources.topics import Transport
    from faultline.streaming import generated as GS
    specs_df = spark.createDataFrame(
        [("f", '{"k": "x", "t": 0}', '{"k": ["a", "b"], "t": "RAND_TIME_MILLI"}', 40, None, None),
         ("g", '{"k": "x"}', '{"k": ["c", {"o": 1}]}', 10, dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 3))],
        "feed string, template string, field_spec string, amount long, period_start timestamp, period_end timestamp")
    specs = G.load_specs(spark, specs_df)
    transport = Transport("parquet", f"{scratch}/topics")
    for _ in range(3):  # three starts of the same stream, one micro-batch each
        records = GS.generated_stream(spark, specs, 7, 15, NOW_US)
        GS.publish_generated(records, transport, f"{scratch}/cp", "generated").awaitTermination()
    got = {(r.key.decode(), r.value.decode()) for r in spark.read.parquet(transport.path).collect()}
    assert len(got) == 2 * 45
    batch = {}
    for s in specs:
        s45 = G.FeedSpec(s.feed, s.fields, s.pools, s.tokens, 45, s.period, s.epoch_unit)
        for r in G.generate_feed(spark, s45, 7, NOW_US).collect():
            batch[f"{r.feed}:{r.record_id}"] = r.record
    assert {k: v for k, v in got} == batch
