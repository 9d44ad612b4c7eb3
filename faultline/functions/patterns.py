"""Trigger-name patterns in which only ``%`` is a wildcard."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def like_pattern(pattern: str) -> str:
    """Turn a ``%``-only pattern into a SQL LIKE pattern: ``_`` and ``\\`` become literal."""
    return pattern.replace("\\", "\\\\").replace("_", "\\_")


def fits(text: Column, pattern: str) -> Column:
    """Case-sensitive match of the whole text; null never fits.

    Catalyst turns simple shapes into equality, prefix, suffix or substring tests.
    """
    return F.coalesce(text.like(like_pattern(pattern)), F.lit(False))


def fits_any(text: Column, patterns) -> Column:
    patterns = list(patterns)
    if not patterns:
        return F.lit(False)
    return reduce(or_, [fits(text, p) for p in patterns])


def equals_any(text: Column, values) -> Column:
    """Exact, case-sensitive membership; null is never a member."""
    return F.coalesce(text.isin(list(values)), F.lit(False))
