"""Timestamp arithmetic for record ages and retention cutoffs.

Timestamps are ``timestamp_ntz`` values interpreted as UTC. These expressions are independent of
the session time zone and do not overflow, even on extreme stored values.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    date_add,
    expr,
    lit,
    make_dt_interval,
    pmod,
    unix_micros,
    when,
)

UTC = "UTC"
UNIX_EPOCH = datetime(1970, 1, 1)
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# The timestamp range is about 106 million days either side of the Unix epoch.
_MAX_RANGE_DAYS = 100_000_000
_ONE_MICROSECOND = "INTERVAL '0.000001' SECOND"


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    if moment.tzinfo is None:
        return moment
    return moment.astimezone(timezone.utc).replace(tzinfo=None)


def instant(moment: datetime) -> Column:
    """Build a UTC ``timestamp_ntz`` literal. ``F.lit`` would use the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{as_utc(moment).isoformat(' ')}'")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, with no floating-point error."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return call_function("div", end - start, expr(_ONE_MICROSECOND))


def epoch_micros(time: Column) -> Column:
    """Convert ``time`` to microseconds since the Unix epoch."""
    return micros_between(instant(UNIX_EPOCH), time)


def epoch_seconds(time: Column) -> Column:
    """Convert ``time`` to seconds since the Unix epoch, rounding down."""
    return floor_div(epoch_micros(time), MICROS_PER_SECOND)


def from_epoch(seconds: Column) -> Column:
    """Convert Unix seconds to a timestamp, clamping out-of-range values."""
    max_seconds = _MAX_RANGE_DAYS * SECONDS_PER_DAY
    clamped = (
        when(seconds > max_seconds, max_seconds)
        .when(seconds < -max_seconds, -max_seconds)
        .otherwise(seconds)
    )
    return instant(UNIX_EPOCH) + expr("INTERVAL '1' SECOND") * clamped


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert ``timestamp`` to UTC ``timestamp_ntz``. A cast would use the session time zone."""
    return instant(UNIX_EPOCH) + expr(_ONE_MICROSECOND) * unix_micros(timestamp)


def days_before(time: Column, days: Column) -> Column:
    """Subtract ``days`` 24-hour periods. Return null if out of range, so that no row expires."""
    return when(
        F.abs(days) <= _MAX_RANGE_DAYS, time - make_dt_interval(days.try_cast("int"))
    )


def calendar_days_before(time: Column, days: Column, zone: str) -> Column:
    """Return the same wall-clock time ``days`` calendar days earlier in ``zone``, as UTC."""
    if zone == UTC:
        return days_before(time, days)
    local_time = convert_timezone(lit(UTC), lit(zone), time)
    return convert_timezone(lit(zone), lit(UTC), days_before(local_time, days))


def age_days(time: Column, now: Column) -> Column:
    """Count whole 24-hour periods from ``time`` to ``now``; negative iff ``time`` is later."""
    return floor_div(micros_between(time, now), MICROS_PER_DAY)


def epoch_age_days(seconds: Column, now: Column) -> Column:
    """Compute ``age_days`` from Unix seconds. Exact over the full ``bigint`` range."""
    whole_days = call_function("div", seconds, lit(SECONDS_PER_DAY))
    return (
        floor_div(epoch_seconds(now) - seconds % SECONDS_PER_DAY, SECONDS_PER_DAY)
        - whole_days
    )


def calendar_age_days(time: Column, now: Column, zone: str) -> Column:
    """Return the longest retention, in calendar days in ``zone``, that would expire ``time``."""
    age = age_days(time, now)
    if zone == UTC:
        return age
    return (
        when(time <= calendar_days_before(now, age + 1, zone), age + 1)
        .when(time > calendar_days_before(now, age, zone), age - 1)
        .otherwise(age)
    )


def due_date(time: Column, days: Column) -> Column:
    """Return the date of the first midnight at which ``time`` is at least ``days`` days old."""
    day = time.cast("date")
    past_midnight = (time > day.cast("timestamp_ntz")).cast("int")
    return when(days <= _MAX_RANGE_DAYS, date_add(day, days + past_midnight))
