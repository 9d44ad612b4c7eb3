"""Repeatable synthetic feed records from JSON templates and field specs.

A feed spec is a template (one example record giving the field set, order
and defaults) and a field spec mapping fields to a pool of candidate values
or to a time token. Every generated row is a copy of the template whose
pool fields take a value drawn from the pool and whose token fields take a
random time.

Draws are a hash of (seed, feed, field, row id), not ``rand()``: the same seed
gives the same rows under any partitioning, in batch and in a stream. Rows
come from ``spark.range`` and records are assembled as JSON text by column
expressions, so generation is spread over the whole cluster.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.jsonvalues import whole_object
from faultline.functions.times import MICROS_PER_SECOND
from faultline.session import temporary_setting

# Time tokens a field spec may use instead of a pool.
RAND_TIME_MILLI = "RAND_TIME_MILLI"
RAND_TIME_ISO8601 = "RAND_TIME_ISO8601"
TOKENS = (RAND_TIME_MILLI, RAND_TIME_ISO8601)

# Reason codes of spec validation.
TEMPLATE_NOT_OBJECT = "template_not_object"
SPEC_MISSING = "spec_missing"
SPEC_NOT_OBJECT = "spec_not_object"
EMPTY_POOL = "empty_pool"
UNKNOWN_TOKEN = "unknown_token"
BAD_PERIOD = "bad_period"
BAD_AMOUNT = "bad_amount"

_ISO_OUT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _object_keys(name: str) -> Column:
    """Member names of a text that holds exactly one JSON object; null for any other text."""
    return F.when(whole_object(F.col(name)).isNotNull(), F.json_object_keys(name))


def validate_specs(specs: DataFrame) -> DataFrame:
    """One row per spec: valid, the sorted reasons it is rejected, and the spec keys the template lacks."""
    template_keys, spec_keys = _object_keys("template"), _object_keys("field_spec")
    spec_values = F.map_values(F.try_variant_get(F.try_parse_json(F.col("field_spec")), "$", "map<string,variant>"))

    def is_pool(v: Column) -> Column:
        return F.schema_of_variant(v).startswith("ARRAY<")

    empty_pool = F.exists(spec_values, lambda v: is_pool(v) & (F.size(F.try_variant_get(v, "$", "array<variant>")) == 0))
    unknown_token = F.exists(spec_values, lambda v: ~is_pool(v) & ~F.coalesce(
        (F.schema_of_variant(v) == "STRING") & F.try_variant_get(v, "$", "string").isin(*TOKENS), F.lit(False)))
    start, end = F.col("period_start"), F.col("period_end")
    bad_period = (start.isNull() != end.isNull()) | F.coalesce(start >= end, F.lit(False))
    reasons = F.array_compact(F.array(
        F.when(template_keys.isNull(), F.lit(TEMPLATE_NOT_OBJECT)),
        F.when(F.col("field_spec").isNull(), F.lit(SPEC_MISSING)),
        F.when(F.col("field_spec").isNotNull() & spec_keys.isNull(), F.lit(SPEC_NOT_OBJECT)),
        F.when(F.coalesce(empty_pool, F.lit(False)), F.lit(EMPTY_POOL)),
        F.when(F.coalesce(unknown_token, F.lit(False)), F.lit(UNKNOWN_TOKEN)),
        F.when(bad_period, F.lit(BAD_PERIOD)),
        F.when(F.coalesce(F.col("amount") < 0, F.lit(False)), F.lit(BAD_AMOUNT)),
    ))
    ignored = F.array_sort(F.array_except(F.coalesce(spec_keys, F.array().cast("array<string>")),
                                          F.coalesce(template_keys, F.array().cast("array<string>"))))
    with temporary_setting(specs.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        out = specs.select("feed", F.array_sort(F.array_distinct(reasons)).alias("reasons"), ignored.alias("ignored_fields"))
    return out.select("feed", (F.size("reasons") == 0).alias("valid"), "reasons", "ignored_fields")


@dataclass
class WeightedPool:
    """Candidates that are drawn as often as their weights say, in the time of one look-up however many there are.

    Each place of the table stands for an equal share of all draws. Its own candidate takes ``own`` of ``total`` parts
    of that share, and ``other`` names the candidate that takes the rest.
    """

    candidates: list[str]                  # compact JSON
    own: list[int]
    other: list[int]
    total: int
    seed: int | None = None                # replaces the run's seed

    @classmethod
    def of(cls, candidates: list[str], weights: list[int], seed: int | None = None) -> WeightedPool:
        shift = max(0, sum(weights).bit_length() - 56)  # draws have 60 bits
        weights = [w >> shift for w in weights]
        total, n = sum(weights), len(weights)
        left, own, other = [w * n for w in weights], [total] * n, list(range(n))
        small = [i for i in range(n) if left[i] < total]
        large = [i for i in range(n) if left[i] >= total]
        while small and large:
            i, j = small.pop(), large[-1]
            own[i], other[i] = left[i], j
            left[j] -= total - left[i]
            if left[j] < total:
                small.append(large.pop())
        return cls(candidates, own, other, total, seed)


@dataclass
class FeedSpec:
    """A validated spec, read from the spec table (a small configuration table)."""

    feed: str
    fields: list[tuple[str, str]]          # (name, compact JSON of the template value), template order
    pools: dict[str, list[str]]            # field -> compact JSON of each candidate
    tokens: dict[str, str]                 # field -> time token
    amount: int
    period: tuple[int, int] | None = None  # [start, end) in epoch microseconds
    epoch_unit: str = "ms"                 # unit of RAND_TIME_MILLI values: "ms" or "s"
    weighted: dict[str, WeightedPool] = field(default_factory=dict)  # field -> pool that replaces the spec's rule


def _compact(value) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _fill_wildcards(value, fill: str):
    # Replace the pattern wildcard % in every text of a pool element.
    if isinstance(value, str):
        return value.replace("%", fill)
    if isinstance(value, list):
        return [_fill_wildcards(v, fill) for v in value]
    if isinstance(value, dict):
        return {k: _fill_wildcards(v, fill) for k, v in value.items()}
    return value


def load_specs(spark: SparkSession, specs: DataFrame, wildcard_fill: str | None = None,
               epoch_unit: str = "ms") -> list[FeedSpec]:
    """The valid specs, checked before any generation starts.

    Invalid specs are reported by :func:`validate_specs` and produce nothing.
    Pool texts keep a literal ``%`` unless ``wildcard_fill`` is given, which
    replaces it (pools often hold match patterns rather than values).
    ``epoch_unit`` "s" makes RAND_TIME_MILLI fields whole epoch seconds.
    """
    checked = validate_specs(specs).where("valid").select("feed")
    rows = (specs.join(checked, "feed", "left_semi")
            .select("feed", "template", "field_spec", "amount",
                    F.unix_micros(F.col("period_start").cast("timestamp")).alias("start_us"),
                    F.unix_micros(F.col("period_end").cast("timestamp")).alias("end_us"))
            .orderBy("feed").collect())
    out = []
    for r in rows:
        template = json.loads(r["template"], object_pairs_hook=lambda pairs: dict(pairs))
        spec = json.loads(r["field_spec"])
        pools, tokens = {}, {}
        for name, rule in spec.items():
            if name not in template:
                continue
            if isinstance(rule, list):
                pools[name] = [_compact(v if wildcard_fill is None else _fill_wildcards(v, wildcard_fill))
                               for v in rule]
            else:
                tokens[name] = rule
        period = (r["start_us"], r["end_us"]) if r["start_us"] is not None else None
        out.append(FeedSpec(r["feed"], [(k, _compact(v)) for k, v in template.items()], pools, tokens,
                            int(r["amount"]), period, epoch_unit))
    return out


def load_templates(spark: SparkSession, specs: DataFrame) -> list[FeedSpec]:
    """Every spec whose template is a JSON object, with only its template (the field spec is ignored)."""
    with temporary_setting(spark, "spark.sql.variant.allowDuplicateKeys", "true"):
        readable = specs.where(_object_keys("template").isNotNull())
    rows = readable.select("feed", "template", "amount").orderBy("feed").collect()
    out = []
    for r in rows:
        template = json.loads(r["template"])
        out.append(FeedSpec(r["feed"], [(k, _compact(v)) for k, v in template.items()], {}, {},
                            max(int(r["amount"]), 0)))
    return out


def draw(seed: int, feed: str, field_name: str, row_id: Column) -> Column:
    """A non-negative 60-bit hash of (seed, feed, field, row id)."""
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(feed), F.lit(field_name), row_id.cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("bigint")


def pool_value(spec: FeedSpec, name: str, seed: int, row_id: Column) -> Column:
    """One element of the field's pool (as compact JSON), drawn with replacement."""
    pool = F.array(*[F.lit(v) for v in spec.pools[name]])
    index = (F.pmod(draw(seed, spec.feed, name, row_id), F.lit(len(spec.pools[name]))) + 1).cast("int")
    return F.element_at(pool, index)


def weighted_value(spec: FeedSpec, name: str, seed: int, row_id: Column) -> Column:
    """One candidate of the field's weighted pool (as compact JSON), drawn with replacement."""
    pool = spec.weighted[name]
    seed = seed if pool.seed is None else pool.seed
    table = F.from_json(F.lit(json.dumps([list(x) for x in (pool.own, pool.other)])), "array<array<bigint>>")
    place = F.pmod(draw(seed, spec.feed, name, row_id), F.lit(len(pool.candidates))).cast("int")
    share = F.pmod(draw(seed, spec.feed, f"{name}:share", row_id), F.lit(pool.total))
    chosen = F.when(share < F.get(F.get(table, F.lit(0)), place), place).otherwise(F.get(F.get(table, F.lit(1)), place).cast("int"))
    return F.get(F.from_json(F.lit(json.dumps(pool.candidates)), "array<string>"), chosen)


def _usable(text: str | None) -> str | None:
    """A candidate as compact JSON; null if it isn't JSON."""
    def reject(name: str):
        raise ValueError(name)

    try:
        return _compact(json.loads(text, parse_constant=reject)) if text is not None else None
    except ValueError:
        return None


def with_weighted_pools(specs: list[FeedSpec], pools: DataFrame) -> list[FeedSpec]:
    """The specs with the pools of a table (``feed``, ``field``, ``seed``, ``pool``, ``weights``), one small row for each field.

    Only candidates that are JSON and have a weight above 0 count. A pool without any, for a field that the template
    lacks, or for an unknown feed is ignored.
    """
    by_feed = {s.feed: {} for s in specs}
    for r in pools.select("feed", "field", "seed", "pool", "weights").collect():
        pairs = [(_usable(c), w) for c, w in zip(r["pool"] or [], r["weights"] or []) if w is not None and w > 0]
        pairs = [(c, w) for c, w in pairs if c is not None]
        if pairs and r["feed"] in by_feed:
            by_feed[r["feed"]][r["field"]] = WeightedPool.of(*map(list, zip(*pairs)), r["seed"])
    return [replace(s, weighted={n: by_feed[s.feed][n] for n, _ in s.fields if n in by_feed[s.feed]}) for s in specs]


def time_range_micros(spec: FeedSpec, now_us: int) -> tuple[int, int]:
    """[start, end) of made-up times: the feed's period, else the epoch up to the run's start."""
    return spec.period if spec.period is not None else (0, now_us)


def random_epoch_millis(spec: FeedSpec, name: str, seed: int, row_id: Column, now_us: int) -> Column:
    """A random epoch time in the range, in milliseconds (or whole seconds when the spec says so)."""
    if spec.epoch_unit == "s":
        return random_iso_seconds(spec, name, seed, row_id, now_us)
    lo, hi = time_range_micros(spec, now_us)
    lo_ms, hi_ms = -(-lo // 1000), -(-hi // 1000)
    span = max(hi_ms - lo_ms, 1)
    return (F.lit(lo_ms) + F.pmod(draw(seed, spec.feed, name, row_id), F.lit(span))).cast("bigint")


def random_iso_seconds(spec: FeedSpec, name: str, seed: int, row_id: Column, now_us: int) -> Column:
    """Epoch seconds of a random instant in the range, whole seconds."""
    lo, hi = time_range_micros(spec, now_us)
    lo_s, hi_s = -(-lo // MICROS_PER_SECOND), -(-hi // MICROS_PER_SECOND)
    span = max(hi_s - lo_s, 1)
    return (F.lit(lo_s) + F.pmod(draw(seed, spec.feed, name, row_id), F.lit(span))).cast("bigint")


def iso_text(epoch_seconds: Column) -> Column:
    """UTC ISO text yyyy-MM-ddTHH:mm:ssZ (session time zone must be UTC)."""
    return F.date_format(F.timestamp_seconds(epoch_seconds), _ISO_OUT)


def field_json(spec: FeedSpec, name: str, default_json: str, seed: int, row_id: Column, now_us: int) -> Column:
    """The JSON text of one field of a generated record."""
    if name in spec.weighted:
        return weighted_value(spec, name, seed, row_id)
    if name in spec.pools:
        return pool_value(spec, name, seed, row_id)
    token = spec.tokens.get(name)
    if token == RAND_TIME_MILLI:
        return random_epoch_millis(spec, name, seed, row_id, now_us).cast("string")
    if token == RAND_TIME_ISO8601:
        return F.concat(F.lit('"'), iso_text(random_iso_seconds(spec, name, seed, row_id, now_us)), F.lit('"'))
    return F.lit(default_json)


def record_json(spec: FeedSpec, seed: int, row_id: Column, now_us: int) -> Column:
    """The whole generated record as compact JSON text, fields in template order."""
    parts: list[Column] = [F.lit("{")]
    for i, (name, default) in enumerate(spec.fields):
        parts.append(F.lit(("," if i else "") + _compact(name) + ":"))
        parts.append(field_json(spec, name, default, seed, row_id, now_us))
    parts.append(F.lit("}"))
    return F.concat(*parts)


def now_micros() -> int:
    """The run's start, rounded down to the UTC day, fixed once on the driver.

    Every task uses the same bound, and jobs started on the same day (the file
    generator and the generated stream, say) make identical records.
    """
    day = 86_400 * 1_000_000
    now = int(time.time() * 1_000_000)
    return now - now % day


def expand(spark: SparkSession, spec: FeedSpec, amount: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Row ids 0..amount-1 of one feed, spread over the cluster."""
    n = spec.amount if amount is None else amount
    return spark.range(0, n, 1, num_partitions).select(F.lit(spec.feed).alias("feed"), F.col("id").alias("record_id"))


def generate_feed(spark: SparkSession, spec: FeedSpec, seed: int, now_us: int) -> DataFrame:
    """(feed, record_id, record) for every record of one feed."""
    rows = expand(spark, spec)
    return rows.select("feed", "record_id", record_json(spec, seed, F.col("record_id"), now_us).alias("record"))


def template_rows(spark: SparkSession, spec: FeedSpec) -> DataFrame:
    """Copies of the template: (feed, row_id, record) with every default value."""
    body = "{" + ",".join(_compact(n) + ":" + v for n, v in spec.fields) + "}"
    return expand(spark, spec).select("feed", F.col("record_id").alias("row_id"), F.lit(body).alias("record"))


def pool_draws(spark: SparkSession, spec: FeedSpec, seed: int) -> DataFrame:
    """(feed, field, row_id, value) for every pool field present in the template."""
    names = [n for n, _ in spec.fields if n in spec.pools]
    if not names:
        return None
    rows = expand(spark, spec)
    per_field = F.array(*[F.struct(F.lit(n).alias("field"), pool_value(spec, n, seed, F.col("record_id")).alias("value"))
                          for n in names])
    return rows.select("feed", F.col("record_id").alias("row_id"), F.inline(per_field)).select(
        "feed", "field", "row_id", "value")


def token_draws(spark: SparkSession, spec: FeedSpec, token: str, seed: int, now_us: int) -> DataFrame | None:
    """(feed, field, row_id, value) for every template field carrying ``token``."""
    names = [n for n, _ in spec.fields if spec.tokens.get(n) == token]
    if not names:
        return None
    rows = expand(spark, spec)

    def value(n: str) -> Column:
        if token == RAND_TIME_MILLI:
            return random_epoch_millis(spec, n, seed, F.col("record_id"), now_us)
        return iso_text(random_iso_seconds(spec, n, seed, F.col("record_id"), now_us))

    per_field = F.array(*[F.struct(F.lit(n).alias("field"), value(n).alias("value")) for n in names])
    return rows.select("feed", F.col("record_id").alias("row_id"), F.inline(per_field)).select(
        "feed", "field", "row_id", "value")


def union_all(frames: list[DataFrame | None], empty: DataFrame) -> DataFrame:
    out = empty
    for f in frames:
        if f is not None:
            out = out.unionByName(f)
    return out
