"""Epoch-second conversions that never depend on the session or machine time zone.

A rating's time is whole seconds since 1970-01-01 00:00:00 UTC. The value 0 means
"unknown" and converts to null. The UTC wall clock is built by adding an interval
to the epoch as TIMESTAMP_NTZ, and ``convert_timezone`` moves that wall clock into
the requested IANA zone, daylight saving included. Both steps are plain Catalyst
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstats.functions.columns import as_column

SECONDS_PER_DAY = 86400


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_wall_clock(ts) -> Column:
    """UTC wall-clock time of epoch seconds ``ts`` as TIMESTAMP_NTZ; null when ts is 0.

    Times too far from 1970 to express as a day count (beyond about five
    million years) give null rather than failing the job.
    """
    ts = as_column(ts)
    days = F.floor(ts / SECONDS_PER_DAY).try_cast("int")
    secs = F.pmod(ts, F.lit(SECONDS_PER_DAY))
    shifted = _epoch() + F.make_dt_interval(days, F.lit(0), F.lit(0), secs)
    return F.when(ts != 0, shifted)


def epoch_to_local_time(ts, tz: str = "UTC") -> Column:
    """Wall-clock time of ``ts`` in zone ``tz``, with no zone attached; null for 0."""
    utc = utc_wall_clock(ts)
    if tz == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def epoch_to_local_date(ts, tz: str = "UTC") -> Column:
    """Calendar date of ``ts`` in zone ``tz``; null for 0."""
    return F.to_date(epoch_to_local_time(ts, tz))


def epoch_to_month(ts, tz: str = "UTC") -> Column:
    """Calendar month 1-12 of ``ts`` in zone ``tz``, any year; null for 0."""
    return F.month(epoch_to_local_time(ts, tz)).cast("int")


def epoch_to_year(ts, tz: str = "UTC") -> Column:
    """Calendar year of ``ts`` in zone ``tz``; null for 0."""
    return F.year(epoch_to_local_time(ts, tz)).cast("int")


def epoch_to_instant(ts) -> Column:
    """``ts`` as a TIMESTAMP instant for event-time windows; null for 0."""
    ts = as_column(ts)
    return F.when(ts != 0, F.timestamp_seconds(ts))
