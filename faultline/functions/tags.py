"""Alarm tags: one map shape for both alarm feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_entries_to_map(entries: Column) -> Column:
    """An array of {tag, value} entries as a map.

    Entries without a tag name are dropped, and when a name repeats the last
    entry in array order wins. A null value stays null; an empty array gives an
    empty map and a null array gives null. Names and values keep their case and
    white space.
    """
    names = entries.getField("tag")
    plain = (F.size(names) == F.size(F.array_compact(names))) & (F.size(names) == F.size(F.array_distinct(names)))
    kept = F.filter(
        entries,
        lambda e, i: e["tag"].isNotNull()
        & ~F.exists(F.slice(entries, i + 2, F.greatest(F.size(entries) - i - 1, F.lit(0))),
                    lambda later: later["tag"].eqNullSafe(e["tag"])),
    )
    # Most tag arrays have distinct, named entries and convert directly; only
    # the others go through the entry-by-entry filter.
    return (F.when(entries.isNull(), F.lit(None))
            .when(plain, F.map_from_entries(entries))
            .otherwise(F.map_from_entries(kept)))


def tag_pairs(tags: Column) -> Column:
    """The map's entries as sorted KEY:VALUE texts (null values are skipped)."""
    return F.array_sort(F.filter(
        F.transform(F.map_entries(tags), lambda e: F.concat(e["key"], F.lit(":"), e["value"])),
        lambda s: s.isNotNull()))
