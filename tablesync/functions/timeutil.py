"""Time arithmetic on TIMESTAMP_NTZ columns, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (negative if end is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(1_000_000)).cast("long")


def sub_millisecond_part(ts: Column) -> Column:
    """Microseconds below the millisecond (0 to 999)."""
    return (F.extract(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long") % F.lit(1000)


def seconds_fraction(ts: Column) -> Column:
    """Seconds within the minute, with the fraction, as DECIMAL(8,6)."""
    return F.extract(F.lit("SECOND"), ts)


def literal(value) -> Column:
    """A literal for comparing with columns; datetimes become TIMESTAMP_NTZ.

    ``F.lit`` turns a naive ``datetime`` into a zone-aware TIMESTAMP, which
    Spark shifts by the session time zone when it meets a TIMESTAMP_NTZ
    column.  Parsing the wall-clock text as TIMESTAMP_NTZ involves no zone.
    """
    if isinstance(value, dt.datetime):
        return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value)


def sql_literal(value) -> str:
    """SQL text of a number, string, date or datetime (as TIMESTAMP_NTZ), whatever the session zone."""
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def wall_time_as_instant(ts: Column) -> Column:
    """A TIMESTAMP_NTZ read as a UTC instant (TIMESTAMP), whatever the session zone.

    Needed where Spark insists on TIMESTAMP (event-time watermarks); a plain
    cast would apply the session zone and shift or merge hours around
    daylight-saving changes.  The fields of the wall time are rebuilt with an
    explicit UTC zone.
    """
    return F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                            F.minute(ts), F.extract(F.lit("SECOND"), ts), F.lit("UTC"))


def hour_start(ts: Column) -> Column:
    """The TIMESTAMP_NTZ hour containing ``ts``, computed from its fields (no zone)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def plus_hours(ts: Column, hours: int) -> Column:
    """``ts`` plus a whole number of hours as a day-time interval (no zone)."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(hours))
