"""Calendar buckets for TIMESTAMP_NTZ columns.

``date_trunc`` returns a zoned TIMESTAMP and shifts wall-clock values on days
when clocks change in the session time zone.  These forms only use field
extraction and date arithmetic on the wall-clock value, so the result is the same
in every session time zone and stays TIMESTAMP_NTZ.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported bucket units, finest first.
UNITS = ("hour", "day", "date", "week", "month", "year")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(ts: Column | str) -> Column:
    """Start of the wall-clock hour."""
    ts = _col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def day_start(ts: Column | str) -> Column:
    """Midnight of the wall-clock date."""
    return _col(ts).cast("date").cast("timestamp_ntz")


def week_start(ts: Column | str) -> Column:
    """Monday 00:00 of the wall-clock week."""
    return F.trunc(_col(ts).cast("date"), "week").cast("timestamp_ntz")


def month_start(ts: Column | str) -> Column:
    """The 1st of the month at 00:00."""
    return F.trunc(_col(ts).cast("date"), "month").cast("timestamp_ntz")


def year_start(ts: Column | str) -> Column:
    """January 1st at 00:00."""
    return F.trunc(_col(ts).cast("date"), "year").cast("timestamp_ntz")


def cast_date(ts: Column | str) -> Column:
    """Calendar date of the wall-clock value."""
    return _col(ts).cast("date")


_BUCKETS = {
    "hour": hour_start,
    "day": day_start,
    "date": cast_date,
    "week": week_start,
    "month": month_start,
    "year": year_start,
}


def bucket(unit: str, ts: Column | str) -> Column:
    """Bucket ``ts`` by a named unit; unknown units are an error, never NULL."""
    try:
        fn = _BUCKETS[unit]
    except KeyError:
        raise ValueError(f"unknown bucket unit {unit!r}; expected one of {UNITS}") from None
    return fn(ts)


# The same buckets as SQL text, for views that other sessions read.
_BUCKETS_SQL = {
    "hour": "make_timestamp_ntz(year({0}), month({0}), day({0}), hour({0}), 0, 0)",
    "day": "CAST(CAST({0} AS DATE) AS TIMESTAMP_NTZ)",
    "date": "CAST({0} AS DATE)",
    "week": "CAST(trunc(CAST({0} AS DATE), 'week') AS TIMESTAMP_NTZ)",
    "month": "CAST(trunc(CAST({0} AS DATE), 'month') AS TIMESTAMP_NTZ)",
    "year": "CAST(trunc(CAST({0} AS DATE), 'year') AS TIMESTAMP_NTZ)",
}


def bucket_sql(unit: str, column: str) -> str:
    """SQL text for :func:`bucket` of a column given by name."""
    return _BUCKETS_SQL[unit].format(column)


def ntz_literal(text: str) -> Column:
    """A TIMESTAMP_NTZ literal from ``YYYY-MM-DD[ HH:MM:SS]`` text, never zone-shifted."""
    return F.lit(text).cast("timestamp_ntz")
