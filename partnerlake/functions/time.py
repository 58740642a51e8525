"""Timestamp rules: text parsing, boundary differences and calendar parts.

All times are wall-clock UTC values of type TIMESTAMP_NTZ. The helpers below do their
arithmetic on TIMESTAMP_NTZ directly, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Microseconds per unit for the boundary arithmetic of boundary_diff.
_UNIT_MICROS = {"SECOND": 1_000_000, "MINUTE": 60_000_000, "HOUR": 3_600_000_000}

_DIGITS = "^[0-9]+$"
# a zone follows a time of day; the end of a bare date is none
_ZONE_SUFFIX = "[T ][0-9:.]+ ?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def epoch() -> Column:
    return F.expr(_EPOCH)


def as_timestamp(value: datetime | date | str) -> Column:
    """A literal TIMESTAMP_NTZ from a datetime, a date or ISO text."""
    if isinstance(value, datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


# Epoch milliseconds of 0001-01-01 and of the last millisecond of 9999-12-31: the range a
# timestamp can hold. Values outside it are treated as unreadable.
MIN_EPOCH_MILLIS = -62135596800000
MAX_EPOCH_MILLIS = 253402300799999


def epoch_millis_to_timestamp(millis: Column) -> Column:
    """Epoch milliseconds to a UTC wall-clock TIMESTAMP_NTZ; NULL outside the range a
    timestamp can hold."""
    ms = millis.try_cast("bigint")
    return F.when(ms.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS),
                  F.timestamp_add("MILLISECOND", ms, epoch()))


def _instant_to_ntz(text: Column) -> Column:
    micros = F.unix_micros(text.try_cast("timestamp"))
    return F.timestamp_add("MICROSECOND", micros, epoch())


def _quoted_path(path: str) -> str:
    return ".".join(f"`{part}`" for part in path.split("."))


def _text_to_timestamp_sql(path: str) -> str:
    c = _quoted_path(path)
    ms = f"try_cast({c} AS BIGINT)"
    return (
        f"CASE WHEN {c} RLIKE '{_DIGITS}' THEN "
        f"CASE WHEN {ms} BETWEEN {MIN_EPOCH_MILLIS} AND {MAX_EPOCH_MILLIS} "
        f"THEN timestampadd(MILLISECOND, {ms}, {_EPOCH}) END "
        f"WHEN {c} RLIKE '{_ZONE_SUFFIX}' "
        f"THEN timestampadd(MICROSECOND, unix_micros(try_cast({c} AS TIMESTAMP)), {_EPOCH}) "
        f"ELSE try_cast({c} AS TIMESTAMP_NTZ) END"
    )


def text_to_timestamp(text: Column | str) -> Column:
    """Event-time text to TIMESTAMP_NTZ in UTC.

    ISO-8601 text with a zone is shifted to UTC (``Z`` and ``+00:00`` keep their wall
    clock), ISO text without a zone is read as UTC, digit-only text is epoch
    milliseconds, and anything else is NULL. A column path given as text is compiled
    as one SQL expression.
    """
    if isinstance(text, str):
        return F.expr(_text_to_timestamp_sql(text))
    c = text
    return (
        F.when(c.rlike(_DIGITS), epoch_millis_to_timestamp(c))
        .when(c.rlike(_ZONE_SUFFIX), _instant_to_ntz(c))
        .otherwise(c.try_cast("timestamp_ntz"))
    )


def boundary_diff(unit: str, start: Column | str, end: Column | str) -> Column:
    """Number of unit boundaries crossed from start to end (negative when end is earlier).

    This is the warehouse DATEDIFF: from 10:59:59 to 11:00:01 is one hour. Units are
    SECOND, MINUTE, HOUR or DAY. NULL when either side is NULL.
    """
    a = F.col(start) if isinstance(start, str) else start
    b = F.col(end) if isinstance(end, str) else end
    unit = unit.upper()
    if unit == "DAY":
        return F.datediff(F.to_date(b), F.to_date(a)).cast("bigint")
    size = _UNIT_MICROS[unit]
    micros_a = F.timestamp_diff("MICROSECOND", epoch(), a)
    micros_b = F.timestamp_diff("MICROSECOND", epoch(), b)
    return (F.floor(micros_b / F.lit(size)) - F.floor(micros_a / F.lit(size))).cast("bigint")


def shift_days(as_of: Column, days: int) -> Column:
    """``as_of`` moved by a whole number of days."""
    return F.timestamp_add("DAY", F.lit(days), as_of)


def is_recent(ts: Column, as_of: Column, days: int) -> Column:
    """True when ts is at or after as_of minus days; NULL ts is never recent."""
    return F.coalesce(ts >= shift_days(as_of, -days), F.lit(False))


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", day).cast("date")


def calendar_parts(day: Column) -> dict[str, Column]:
    """Calendar attributes of a date: Sunday is day 0, names are three letters."""
    return {
        "day_of_week": (F.dayofweek(day) - 1).cast("int"),
        "day_name": F.date_format(day, "EEE"),
        "day_of_month": F.dayofmonth(day),
        "week_of_year": F.weekofyear(day),
        "month": F.month(day),
        "month_name": F.date_format(day, "MMM"),
        "quarter": F.quarter(day),
        "year": F.year(day),
        "is_weekend": F.dayofweek(day).isin(1, 7),
    }
