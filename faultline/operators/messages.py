"""Keyed JSON messages: decode, route to a feed, validate, parse and quarantine.

Each message value is parsed once into a VARIANT. Routing, the per-field type
checks, typed parsing and the unified event columns all read that one value,
so a whole topic is handled in a single projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline import schemas as S
from faultline.functions import jsonvalues as J
from faultline.operators.events import unified_columns
from faultline.session import temporary_setting

UNKNOWN = "unknown"
COORDINATES = ("topic", "partition", "offset")

# Routing order: the first feed whose marker field is present wins.
ROUTE_MARKERS = ((S.NQA, "metrictype"), (S.ZABBIX, "action_datetime"), (S.TCI, "zabbix_action"))

# Reasons a message cannot be routed, in the order they are tested.
NULL_VALUE = "null_value"
INVALID_UTF8 = "invalid_utf8"
NOT_JSON_OBJECT = "not_json_object"
REPEATED_KEY = "repeated_key"
NO_FEED_FIELDS = "no_feed_fields"


def utf8_text(data: Column) -> Column:
    """Bytes as UTF-8 text; null for null or for bytes that are not valid UTF-8."""
    return F.try_validate_utf8(data.cast("string"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Messages with key and value as text (null when missing or not UTF-8)."""
    cols = [c for c in messages.columns if c not in ("key", "value")]
    return messages.select(*cols, utf8_text(F.col("key")).alias("key"),
                           utf8_text(F.col("value")).alias("value"))


def _routed(messages: DataFrame) -> DataFrame:
    """Adds ``feed`` and ``reason``, the parsed value (``_record``) and its top-level member names (``_keys``)."""
    text = utf8_text(F.col("value"))
    df = messages.withColumn("_text", text)
    df = df.withColumn("_keys", F.json_object_keys("_text"))
    # Repeated top-level keys are caught from the key list; a key repeated inside a nested object
    # does not make the message unreadable, and its last value counts.
    with temporary_setting(messages.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        df = df.withColumn("_record", J.whole_object(F.col("_text")))
    keys = F.col("_keys")
    repeated = keys.isNotNull() & (F.size(keys) > F.size(F.array_distinct(keys)))
    is_object = F.col("_record").isNotNull() & keys.isNotNull()
    readable = is_object & ~repeated
    feed = F.when(~readable, F.lit(UNKNOWN))
    for name, marker in ROUTE_MARKERS:
        feed = feed.when(F.array_contains(keys, marker), F.lit(name))
    feed = feed.otherwise(F.lit(UNKNOWN))
    reason = (F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
              .when(F.col("_text").isNull(), F.lit(INVALID_UTF8))
              .when(~is_object, F.lit(NOT_JSON_OBJECT))
              .when(repeated, F.lit(REPEATED_KEY))
              .when(feed == F.lit(UNKNOWN), F.lit(NO_FEED_FIELDS)))
    return df.withColumn("feed", feed).withColumn("reason", reason).drop("_text")


def with_route(messages: DataFrame) -> DataFrame:
    """Adds each message's routing, ``feed`` and ``reason``, and its looked-up fields.

    The value is parsed once. Internal columns keep what later steps need so
    they never parse again: ``_keys`` (the top-level member names), and for
    every wire field of the message's feed ``_m_<field>`` (its value) and
    ``_t_<field>`` (its JSON type).
    """
    return _with_members(_routed(messages))


def field_inventory(messages: DataFrame) -> DataFrame:
    """Which top-level fields and JSON types each feed's readable messages carry, how often, and since when.

    ``share`` is relative to all readable messages of the feed, also those that lack the field.
    """
    readable = _routed(messages).where(F.col("reason").isNull() | (F.col("reason") == NO_FEED_FIELDS))
    members = F.map_entries(F.try_variant_get("_record", "$", "map<string,variant>"))
    found = F.transform(members, lambda m: F.struct(m["key"].alias("field"), J.plain_type(m["value"]).alias("json_type")))
    # An entry without a name stands for the message itself, to count the feed's messages in the same pass.
    message = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("json_type")))
    counts = (readable.select("feed", "timestamp", F.explode(F.concat(found, message)).alias("f"))
              .groupBy("feed", "f.field", "f.json_type")
              .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))
    of_feed = F.max(F.when(F.col("field").isNull(), F.col("messages"))).over(Window.partitionBy("feed"))
    return (counts.withColumn("share", F.col("messages") / of_feed).where(F.col("field").isNotNull())
            .select("feed", "field", "json_type", "messages", "share", "first_seen", "last_seen"))


def _fields_by_name() -> dict[str, list[str]]:
    names: dict[str, list[str]] = {}
    for feed in S.FEEDS:
        for n, _ in S.FEED_FIELDS[feed]:
            names.setdefault(n, []).append(feed)
    return names


def _m(name: str) -> str:
    return f"_m_{name}"


def _t(name: str) -> str:
    return f"_t_{name}"


def _with_members(routed: DataFrame) -> DataFrame:
    """Each wire field's member value and JSON type, looked up once per message.

    Only fields of the message's own feed are looked up.
    """
    members = []
    for name, feeds in _fields_by_name().items():
        members.append(F.when(F.col("feed").isin(*feeds), J.member(F.col("_record"), name)).alias(_m(name)))
    df = routed.select("*", *members)
    types = [F.when(F.col(_m(n)).isNotNull(), J.json_type(F.col(_m(n)))).alias(_t(n)) for n in _fields_by_name()]
    return df.select("*", *types).drop("_record")


def _feed_violations(feed: str) -> Column:
    fields = S.FEED_FIELDS[feed]
    allowed = F.array(*[F.lit(n) for n, _ in fields])
    outside = F.array_except(F.col("_keys"), allowed)
    # Extra fields are rare; label them only when there are some.
    extras = F.when(F.size(outside) == 0, F.array().cast("array<string>")).otherwise(
        F.transform(outside, lambda k: F.concat(F.lit("extra:"), k)))
    types = F.array_compact(F.array(*[
        F.when(~J.fits(F.col(_m(n)), kind, F.col(_t(n))), F.lit(f"type:{n}")) for n, kind in fields]))
    return F.concat(extras, types)


def violations_column() -> Column:
    """Sorted distinct violation codes; an unknown message has its routing reason."""
    v = F.when(F.col("feed") == F.lit(UNKNOWN), F.array(F.col("reason")))
    for feed in S.FEEDS:
        v = v.when(F.col("feed") == F.lit(feed), _feed_violations(feed))
    return F.array_sort(F.array_distinct(v))


def with_validation(routed: DataFrame) -> DataFrame:
    """Adds ``violations`` and ``valid`` to routed messages."""
    return (routed.withColumn("violations", violations_column())
            .withColumn("valid", F.size("violations") == F.lit(0)))


def route_messages(messages: DataFrame) -> DataFrame:
    """Each message's feed and, for unknown ones, why."""
    return with_route(messages).select(*COORDINATES, "feed", "reason")


def validate_records(messages: DataFrame) -> DataFrame:
    """Each message's feed, whether it is valid and its violations."""
    return with_validation(with_route(messages)).select(*COORDINATES, "feed", "valid", "violations")


def parse_feed_messages(messages: DataFrame, feed: str, keep: tuple[str, ...] = COORDINATES) -> DataFrame:
    """Messages routed to ``feed`` with its typed wire fields and a ``corrupt`` flag.

    A value that does not fit its field's type is null and marks the record
    corrupt; absent fields, JSON nulls and extra fields do not.
    """
    routed = with_route(messages)
    fields = S.FEED_FIELDS[feed]
    fit = {n: J.fits(F.col(_m(n)), kind, F.col(_t(n))) for n, kind in fields}
    corrupt = F.lit(False)
    for n, _ in fields:
        corrupt = corrupt | ~fit[n]
    typed = [F.when(fit[n], J.cast_to(F.col(_m(n)), kind)).alias(n) for n, kind in fields]
    return keep_where(routed, F.col("feed") == F.lit(feed), [*keep, corrupt.alias("corrupt"), *typed])


EVENT_NAMES = tuple(n for n, _ in S.EVENT_COLUMNS)


def _unified_from_record(columns: tuple[str, ...] = EVENT_NAMES) -> list[Column]:
    # Only valid messages keep these columns, and their values fit by then.
    kinds = {feed: dict(S.FEED_FIELDS[feed]) for feed in S.FEEDS}
    per_feed = {feed: unified_columns(feed, lambda n, f=feed: J.cast_to(F.col(_m(n)), kinds[f][n]))
                for feed in S.FEEDS}
    out = []
    for name, dtype in S.EVENT_COLUMNS:
        if name not in columns:
            continue
        if name == "feed":
            out.append(F.col("feed"))
            continue
        expr = None
        for feed in S.FEEDS:
            cond = F.col("feed") == F.lit(feed)
            expr = F.when(cond, per_feed[feed][name]) if expr is None else expr.when(cond, per_feed[feed][name])
        out.append(expr.cast(dtype).alias(name))
    return out


def classify_messages(messages: DataFrame, extra_fields: tuple[str, ...] = (),
                      event_columns: tuple[str, ...] = EVENT_NAMES) -> DataFrame:
    """Every message with its routing, validation and, as the struct ``event``, its unified columns.

    ``event_columns`` limits the struct to the unified columns a job needs, so
    unused ones (time parsing, tag maps) are never computed. ``extra_fields``
    names wire fields to keep as text columns as well (null for messages of
    feeds without them).
    """
    checked = with_validation(with_route(messages))
    extras = [F.try_variant_get(F.col(_m(n)), "$", "string").alias(n) for n in extra_fields]
    event = F.struct(*_unified_from_record(tuple(event_columns)))
    return checked.select(*messages.columns, F.col("feed").alias("route_feed"), "reason", "violations",
                          "valid", F.when(F.col("valid"), event).alias("event"), *extras)


def probe_events_from_messages(messages: DataFrame, keep: tuple[str, ...] = COORDINATES) -> DataFrame:
    """Valid probe messages as unified events plus the four probe-path fields."""
    classified = classify_messages(messages, extra_fields=S.PROBE_PATH)
    return keep_where(classified, F.col("valid") & (F.col("route_feed") == F.lit(S.NQA)),
                      [*keep, *S.PROBE_PATH, *[F.col(f"event.{n}").alias(n) for n, _ in S.EVENT_COLUMNS]])


def keep_where(df: DataFrame, condition, columns) -> DataFrame:
    """Rows meeting ``condition``, projected to ``columns``, as one generator step.

    A plain filter placed after the parsing projection would be pushed below it
    by the optimizer, which inlines the parse into the filter and so parses
    every message twice. Emitting the kept rows from a generator avoids that:
    the parse runs once per message.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return df.select(F.inline(F.when(condition, F.array(F.struct(*cols)))))


def events_from_messages(messages: DataFrame, keep: tuple[str, ...] = COORDINATES,
                         columns: tuple[str, ...] = EVENT_NAMES) -> DataFrame:
    """Valid messages as unified events (the unified ``columns``), with the message columns in ``keep``."""
    columns = tuple(n for n in EVENT_NAMES if n in columns)
    classified = classify_messages(messages, event_columns=columns)
    return keep_where(classified, F.col("valid"), [*keep, *[F.col(f"event.{n}").alias(n) for n in columns]])


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot be routed or fail validation, unchanged, with their reasons."""
    checked = with_validation(with_route(messages))
    return keep_where(checked, ~F.col("valid"), [*COORDINATES, "timestamp", "key", "value", "feed",
                                                  F.col("violations").alias("reasons")])


def _mended_fields() -> Column:
    """Violations that need no guess to repair: a whole number that came as text where the feed has a number."""
    mended = []
    for name, feeds in _fields_by_name().items():
        of_numbers = [f for f in feeds if dict(S.FEED_FIELDS[f])[name] == S.BIGINT]
        if of_numbers:
            text = F.when(F.col("feed").isin(*of_numbers) & (F.col(_t(name)) == "STRING"), J.cast_to(F.col(_m(name)), S.STRING))
            mended.append(F.when(text.rlike(r"\A-?[0-9]+\z") & text.try_cast("bigint").isNotNull(), F.lit(f"type:{name}")))
    return F.array_compact(F.array(*mended))


def split_recoverable(quarantined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Quarantined messages that can be mended, as unified events with their ``repairs``, and the others unchanged.

    Two repairs are made: fields that the feed doesn't have are dropped, and whole numbers given as text
    are read as numbers. A message with any other violation stays as it is.
    """
    checked = with_validation(with_route(quarantined))
    wrong = F.filter("violations", lambda v: ~v.startswith("extra:"))
    mended = (F.col("feed") != UNKNOWN) & ~F.col("valid") & (F.size(F.array_except(wrong, _mended_fields())) == 0)
    recovered = keep_where(checked, mended, [*COORDINATES, *_unified_from_record(), F.col("violations").alias("repairs")])
    return recovered, keep_where(checked, ~mended, quarantined.columns)


def encode_messages(df: DataFrame, key: Column | str | None) -> DataFrame:
    """Rows as keyed JSON messages: every field in table order, nulls written as null."""
    key_col = F.lit(key) if isinstance(key, str) else (key if key is not None else F.lit(None))
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(key_col.cast("string").alias("key"), value.alias("value"))


def multiplex_feeds(zabbix: DataFrame, tci: DataFrame, nqa: DataFrame) -> DataFrame:
    """The three feeds as one keyed message stream (a union; repeats kept).

    Alarms are keyed by host name and probes by their path, so one key's
    messages stay together on a topic partition. Encoding happens before the
    union because the two alarm tag shapes cannot be unioned as columns.
    """
    path = F.concat(*[x for c in S.PROBE_PATH for x in (F.col(c), F.lit("/"))][:-1])
    return (encode_messages(zabbix, F.col("host_name"))
            .unionByName(encode_messages(tci, F.col("host_name")))
            .unionByName(encode_messages(nqa, path)))


def check_contract(messages: DataFrame, contract: dict[str, str], allow_extra: bool = False) -> DataFrame:
    """Check message values against a flat record contract, listing every violation.

    ``contract`` maps each allowed top-level field to a JSON kind: integer,
    number, string, boolean, object or array. No field is required, JSON null
    fits any kind, and fields outside the contract are violations unless
    ``allow_extra``. A value that is not one JSON object gets ``not_json_object``.
    """
    text = utf8_text(F.col("value"))
    df = messages.withColumn("_keys", F.json_object_keys(text)).withColumn("_record", J.whole_object(text))
    record = F.col("_record")
    checks = []
    for name, kind in contract.items():
        value = J.member(record, name)
        checks.append(F.when(~J.CONTRACT_KINDS[kind](value, J.json_type(value)), F.lit(f"type:{name}")))
    found = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
    if not allow_extra:
        allowed = F.array(*[F.lit(n) for n in contract]) if contract else F.array().cast("array<string>")
        found = F.concat(F.transform(F.array_except(F.col("_keys"), allowed), lambda k: F.concat(F.lit("extra:"), k)),
                         found)
    readable = F.col("_keys").isNotNull() & record.isNotNull()
    violations = F.when(readable, F.array_sort(F.array_distinct(found))).otherwise(F.array(F.lit(NOT_JSON_OBJECT)))
    return (df.withColumn("violations", violations).withColumn("valid", F.size("violations") == 0)
            .drop("_keys", "_record"))
