"""Typed columns for generated records, derived from a user's own template and pools."""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import types as T

from faultline.operators.generate import RAND_TIME_MILLI, FeedSpec


def fitting_type(values: list) -> T.DataType:
    """The narrowest type that all JSON values fit; null fits every type.

    Objects with the same names are structs, others maps. Values of different kinds, or none at all, are text.
    """
    values = [v for v in values if v is not None]
    kinds = {bool if isinstance(v, bool) else float if isinstance(v, (int, float)) else type(v) for v in values}
    if kinds == {bool}:
        return T.BooleanType()
    if kinds == {float}:
        whole = all(v == v // 1 and -2 ** 63 <= v < 2 ** 63 for v in values)
        return T.LongType() if whole else T.DoubleType()
    if kinds == {list}:
        return T.ArrayType(fitting_type([x for v in values for x in v]))
    if kinds == {dict}:
        if values[0] and all(set(v) == set(values[0]) for v in values):
            return T.StructType([T.StructField(name, fitting_type([v[name] for v in values])) for name in values[0]])
        return T.MapType(T.StringType(), fitting_type([x for v in values for x in v.values()]))
    return T.StringType()


def _as_text(value, values: list):
    """A value of a text column: a text as it is if all are texts, else any value's JSON."""
    return value if all(isinstance(v, str) for v in values if v is not None) else json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def fitted(value, kind: T.DataType, values: list):
    """A JSON value in the form that a column of this type reads; ``values`` are all that the type was made for."""
    if value is None:
        return None
    present = [v for v in values if v is not None]
    if isinstance(kind, T.StringType):
        return _as_text(value, present)
    if isinstance(kind, T.LongType):
        return int(value)
    if isinstance(kind, T.ArrayType):
        return [fitted(x, kind.elementType, [y for v in present for y in v]) for x in value]
    if isinstance(kind, T.StructType):
        return {f.name: fitted(value[f.name], f.dataType, [v[f.name] for v in present]) for f in kind.fields}
    if isinstance(kind, T.MapType):
        return {k: fitted(x, kind.valueType, [y for v in present for y in v.values()]) for k, x in value.items()}
    return value


def typed_spec(spec: FeedSpec) -> tuple[FeedSpec, T.StructType]:
    """The spec with values in the form its derived columns read, and these columns in template order.

    Pools keep their length and order, so the same records are drawn.
    """
    fields, pools, columns = [], {}, []
    for name, default in spec.fields:
        if name in spec.tokens:
            columns.append(T.StructField(name, T.LongType() if spec.tokens[name] == RAND_TIME_MILLI else T.StringType()))
            fields.append((name, default))
            continue
        values = [json.loads(v) for v in spec.pools.get(name, [default])]
        kind = fitting_type(values)
        texts = {text: json.dumps(fitted(json.loads(text), kind, values), separators=(",", ":"), ensure_ascii=False) for text in {*spec.pools.get(name, [default])}}
        columns.append(T.StructField(name, kind))
        fields.append((name, texts.get(default, "null") if name in spec.pools else texts[default]))
        if name in spec.pools:
            pools[name] = [texts[v] for v in spec.pools[name]]
    return replace(spec, fields=fields, pools=pools), T.StructType(columns)
