"""Event-time column expressions.

All helpers work on instants with epoch arithmetic, so hours, days and window bounds are UTC
whatever the session time zone is.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# Largest epoch second of an event. A timestamp in microseconds ends a year later, which leaves room to add
# window lengths, periods and time limits to any event's time.
MAX_EPOCH_SECONDS = (2**63 - 1) // MICROS_PER_SECOND - 366 * 86_400

# Epoch seconds of the first and last second of the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": MICROS_PER_SECOND,
    "minute": 60 * MICROS_PER_SECOND,
    "hour": 3_600 * MICROS_PER_SECOND,
    "day": 86_400 * MICROS_PER_SECOND,
}


def duration_micros(value: str | int | float) -> int:
    """A duration as whole microseconds: a number of seconds, or text like ``'5 minutes'``."""
    if isinstance(value, (int, float)):
        return int(round(value * MICROS_PER_SECOND))
    total = 0
    for amount, unit in re.findall(r"(\d+(?:\.\d+)?)\s*([a-z]+?)s?\b", value.strip().lower()):
        if unit not in _UNITS:
            raise ValueError(f"unknown time unit in {value!r}")
        total += int(round(float(amount) * _UNITS[unit]))
    if total <= 0:
        raise ValueError(f"not a positive duration: {value!r}")
    return total


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_event_time(seconds: str | Column) -> Column:
    """Epoch seconds (``long``) to an event-time ``timestamp``."""
    return F.timestamp_seconds(col_of(seconds))


def micros(ts: str | Column) -> Column:
    """Epoch microseconds of a ``timestamp``."""
    return F.unix_micros(col_of(ts))


def floor_micros(us: Column, step_us: int) -> Column:
    """Round epoch microseconds down to a multiple of ``step_us`` (also for negative times)."""
    return us - F.pmod(us, F.lit(step_us))


def truncate_time(ts: str | Column, step: str | int) -> Column:
    """Start of the epoch-aligned UTC period of length ``step`` holding ``ts``."""
    return F.timestamp_micros(floor_micros(micros(ts), duration_micros(step)))


def hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return truncate_time(ts, 3_600)


def utc_hour_of_day(ts: str | Column) -> Column:
    """Hour of the UTC day (0-23) of ``ts``."""
    return F.pmod(F.floor(micros(ts) / F.lit(_UNITS["hour"])), F.lit(24)).cast("int")


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of ``ts`` as a ``date``."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(_UNITS["day"])).cast("int"))


def utc_wall_clock(ts: str | Column) -> Column:
    """``ts`` as a UTC wall-clock ``timestamp_ntz``, for formatting independent of the session zone."""
    us = micros(ts)
    day = F.floor(us / F.lit(_UNITS["day"])).cast("int")
    seconds = (F.pmod(us, F.lit(_UNITS["day"])) / F.lit(MICROS_PER_SECOND)).cast("decimal(18,6)")
    midnight = F.date_from_unix_date(day).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def utc_text(ts: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format ``ts`` as UTC text."""
    return F.date_format(utc_wall_clock(ts), pattern)


def ntz_as_utc(ts: str | Column) -> Column:
    """Read a ``timestamp_ntz`` as UTC wall-clock time and return the instant."""
    wall = col_of(ts).cast("timestamp_ntz")
    seconds = F.hour(wall) * 3_600 + F.minute(wall) * 60 + F.date_part(F.lit("SECOND"), wall)
    day_us = F.unix_date(wall.cast("date")).cast("long") * F.lit(_UNITS["day"])
    return F.timestamp_micros(day_us + (seconds * MICROS_PER_SECOND).cast("long"))
