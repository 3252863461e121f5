"""Lenient parsing of untrusted rating and date strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions.text import _col, sql_strip, strip_ws

# A decimal number: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

# An ISO calendar date, optionally followed by 'T' or a space, hh:mm:ss, an
# optional fraction and an optional 'Z' or +-hh:mm offset.
ISO_INSTANT_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)

MIN_STARS = 1
MAX_STARS = 5


def rating_value(c) -> Column:
    """Numeric value of a rating string, or NULL when it is not a decimal number."""
    t = strip_ws(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_stars(c, low: int = MIN_STARS, high: int = MAX_STARS) -> Column:
    """Whole stars from a rating string: its integer part when the number lies in [low, high].

    ``'4.7'`` gives 4, ``'5.0'`` and ``'1e0'`` give 5 and 1; ``'5.5'``, ``'0'``,
    ``'abc'``, ``'N/A'``, empty and NULL give NULL.
    """
    v = rating_value(c)
    return F.when(v.between(float(low), float(high)), v.cast("int"))


def _iso_parts(text: Column) -> tuple[Column, Column, Column]:
    """Day, time and offset of an ISO string; absent parts are empty."""
    return tuple(F.regexp_extract(text, ISO_INSTANT_PATTERN, k) for k in (1, 2, 3))


def utc_day(c) -> Column:
    """UTC calendar day of an ISO date or date-time string, NULL when invalid.

    Outer whitespace is ignored. Date-times without an offset are read as UTC.
    Impossible dates such as ``2024-02-30`` and all other forms give NULL.
    """
    t = strip_ws(_col(c))
    day_part, time_part, zone_part = _iso_parts(t)
    zone = F.when(zone_part == "", F.lit("Z")).otherwise(zone_part)
    instant = F.concat(day_part, F.lit("T"), time_part, zone).try_cast("timestamp")
    from_instant = F.date_from_unix_date(F.floor(F.unix_seconds(instant) / F.lit(86400)).cast("int"))
    return F.when(
        t.rlike(ISO_INSTANT_PATTERN),
        F.when(time_part == "", day_part.try_cast("date")).otherwise(from_instant),
    )


def utc_instant(c) -> Column:
    """Instant of an ISO date or date-time string or of 13 digits of epoch milliseconds, NULL when invalid.

    Outer whitespace is ignored; an absent time is midnight, an absent offset UTC.
    """
    t = strip_ws(_col(c))
    day_part, time_part, zone_part = _iso_parts(t)
    time = F.when(time_part == "", F.lit("00:00:00")).otherwise(time_part)
    zone = F.when(zone_part == "", F.lit("Z")).otherwise(zone_part)
    return F.when(
        t.rlike(ISO_INSTANT_PATTERN), F.concat(day_part, F.lit("T"), time, zone).try_cast("timestamp")
    ).when(t.rlike("^[0-9]{13}$"), F.timestamp_millis(t.try_cast("bigint")))


# -- reference SQL (DuckDB) ------------------------------------------------------

def sql_utc_instant(expr: str) -> str:
    """DuckDB expression for :func:`utc_instant`."""
    text = sql_strip(expr)
    iso = "[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{13}}')
                    THEN CAST(make_timestamp(TRY_CAST({text} AS BIGINT) * 1000) AS TIMESTAMPTZ)
                    WHEN regexp_full_match({text}, '{iso}') THEN TRY_CAST({text} AS TIMESTAMPTZ) END"""
