"""Event-time parsing and UTC bucketing.

Parsing and bucketing never depend on the session time zone. Rendering an
instant as text does, so the jobs run with the session zone set to UTC
(see :func:`faultline.session.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 text to the second, with an optional zone: Z, +HH:MM, +HHMM or +HH.
_ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(:?\d{2})?)?$"
_ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[XXX][X]"
_ISO_OUT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_iso_time(text: Column) -> Column:
    """ISO text to a UTC instant; text without a zone is UTC; anything else is null.

    A missing zone is made explicit before parsing, so the result never depends
    on the session time zone, and unreadable text yields null, not an error.
    """
    explicit = F.when(F.length(text) == 19, F.concat(text, F.lit("Z"))).otherwise(text)
    return F.when(text.rlike(_ISO_SHAPE), F.try_to_timestamp(explicit, F.lit(_ISO_PATTERN)))


def epoch_millis_time(millis: Column) -> Column:
    """Epoch milliseconds to an instant; null outside the years 1 to 9999 (seconds are read as milliseconds)."""
    return F.when(millis.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(millis))


def iso_utc(ts: Column) -> Column:
    """An instant as text yyyy-MM-ddTHH:mm:ssZ, fraction dropped (session zone must be UTC)."""
    return F.date_format(ts, _ISO_OUT)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_floor(ts: Column, micros: int) -> Column:
    """An instant rounded down to a multiple of ``micros`` since the epoch (UTC hours, quarters)."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def utc_hour(ts: Column) -> Column:
    return utc_floor(ts, MICROS_PER_HOUR)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_SECOND)).cast("bigint")
