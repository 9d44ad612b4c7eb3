"""Derived column types, and shares of weighted draws."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from faultline.operators import generate as G
from faultline.operators.typedfeeds import fitting_type
from faultline.plans import generation


@pytest.mark.parametrize("values, expected", [
    (["a", None], "string"), ([True, False], "boolean"), ([1, 2.0, None], "bigint"), ([1, 2.5], "double"), ([2 ** 63], "double"),
    ([], "string"), ([None], "string"), ([1, "a"], "string"), ([True, 1], "string"), ([[1], [2.5, None]], "array<double>"), ([[]], "array<string>"),
    ([{"b": 1, "A c": "x"}, {"A c": None, "b": 2}], "struct<b:bigint,A c:string>"), ([{"a": 1}, {"b": 2}], "map<string,bigint>"),
    ([{}], "map<string,string>"), ([{"a": [1]}, {"a": [{"x": 1}]}], "struct<a:array<string>>")])
def test_types_fit_all_values(values, expected):
    assert fitting_type(values).simpleString() == expected


def test_typed_tables_hold_the_generated_records(spark, scratch):
    template = '{"n": 1.0, "t": "x", "at": 5, "tags": {"k": "v"}, "mixed": null, "list": [{"a": 1}], "N": true, "odd name, `x`": 2}'
    spec = '{"n": [1, 2.0, null], "tags": [{"a": "1"}, {"b": "2"}], "mixed": ["a", 5, [1, "b"], null], "at": "RAND_TIME_MILLI"}'
    rows = [("own", template, spec, 500, None, None), ("bad", "{", "{}", 5, None, None), ("none", '{"a": 1}', "{}", 0, None, None)]
    spark.createDataFrame(rows, "feed string, template string, field_spec string, amount long, period_start timestamp, period_end timestamp").write.parquet(
        f"{scratch}/feed_specs.parquet")
    found = [tuple(r) for r in generation.build_typed_feed_tables(spark, scratch, out_dir=f"{scratch}/out").collect()]
    types = ["bigint", "string", "bigint", "map<string,string>", "string", "array<struct<a:bigint>>", "boolean", "bigint"]
    assert found == [("none", "a", 0, "bigint", 0)] + [("own", n, i, t, 500) for i, (n, t) in enumerate(zip(json.loads(template), types))]
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        stored = [r.asDict(recursive=True) for r in spark.read.parquet(f"{scratch}/out/own.parquet").collect()]
    finally:
        spark.conf.unset("spark.sql.caseSensitive")
    made = [json.loads(r["record"]) for r in generation.generate_feed_files(spark, scratch).where("feed = 'own'").collect()]
    text = lambda v: None if v is None else json.dumps(v, separators=(",", ":"))
    canonical = lambda r: json.dumps(r, sort_keys=True)
    assert Counter(canonical(r) for r in stored) == Counter(canonical(r | {"mixed": text(r["mixed"]), "n": None if r["n"] is None else int(r["n"])}) for r in made)


def test_weighted_pools_keep_their_shares():
    for weights in ([1], [1, 1], [5, 1, 1, 93], [1, 10 ** 18, 3 * 10 ** 18], list(range(1, 300))):
        pool = G.WeightedPool.of([str(i) for i in range(len(weights))], weights)
        share = [0] * len(weights)
        for i, (own, other) in enumerate(zip(pool.own, pool.other)):
            share[i] += own
            share[other] += pool.total - own
        n, total = len(weights), sum(weights)
        assert all(abs(s / (n * pool.total) - w / total) < 1e-12 for s, w in zip(share, weights))


def test_weighted_feeds_follow_their_pools(spark, scratch):
    rows = [("f", '{"a": 1, "b": "x", "c": 0, "d": 0}', '{"b": ["p", "q"], "c": [1, 2, 3]}', 6000, None, None)]
    spark.createDataFrame(rows, "feed string, template string, field_spec string, amount long, period_start timestamp, period_end timestamp").write.parquet(
        f"{scratch}/feed_specs.parquet")
    pools = [("f", "a", None, ["1", "2", "{bad", "3", "2", "NaN"], [10, 1, 50, 0, 4, 9]), ("f", "b", 7, ['"x"', '{"k": [1]}'], [1, 99, 5]),
             ("f", "c", None, ["9"], [0]), ("f", "zz", None, ["1"], [1]), ("other", "a", None, ["1"], [1]), ("f", "d", None, None, [1])]
    spark.createDataFrame(pools, "feed string, field string, seed long, pool array<string>, weights array<long>").write.parquet(f"{scratch}/field_pools.parquet")
    found = {r["record_id"]: json.loads(r["record"]) for r in generation.generate_weighted_feeds(spark, scratch).collect()}
    plain = {r["record_id"]: json.loads(r["record"]) for r in generation.generate_feed_files(spark, scratch).collect()}
    assert len(found) == 6000 and all((r["c"], r["d"]) == (plain[i]["c"], plain[i]["d"]) for i, r in found.items())
    for name, shares in (("a", {"1": 2 / 3, "2": 1 / 3}), ("b", {'"x"': 0.01, '{"k": [1]}': 0.99})):
        counts = Counter(json.dumps(r[name]) for r in found.values())
        assert set(counts) == set(shares) and all(abs(counts[v] - 6000 * p) <= 5 * (6000 * p) ** 0.5 + 10 for v, p in shares.items())
    again = {r["record_id"]: json.loads(r["record"]) for r in generation.generate_weighted_feeds(spark, scratch).collect()}
    assert again == found
