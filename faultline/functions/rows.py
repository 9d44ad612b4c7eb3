"""Whole-row comparisons that also work for rows holding maps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def comparable(df: DataFrame, name: str) -> Column:
    """A column in a form that supports equality, grouping and hashing.

    Maps cannot be compared or grouped in Spark; two maps with the same entries
    compare equal as their sorted entry arrays.
    """
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(F.col(name)))
    return F.col(name)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows once, even when a column is a map."""
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]
    if not maps:
        return df.dropDuplicates()
    keyed = df
    for m in maps:
        keyed = keyed.withColumn(f"__cmp_{m}", comparable(df, m))
    subset = [c for c in df.columns if c not in maps] + [f"__cmp_{m}" for m in maps]
    return keyed.dropDuplicates(subset).drop(*[f"__cmp_{m}" for m in maps])


def row_hash(df: DataFrame) -> Column:
    """A SHA-256 of the whole row (maps by sorted entries), equal for exact repeats."""
    cols = [comparable(df, c).alias(c) for c in df.columns]
    return F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), 256)
