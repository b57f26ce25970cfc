"""UTC calendar fields from epoch milliseconds.

Computed with integer arithmetic on the epoch value, so results do not depend
on the session time zone or the JVM locale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

# English day names, Monday first (ISO-8601 order).
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sent_at(ms: Column | str) -> Column:
    """Epoch milliseconds as a TIMESTAMP instant."""
    return F.timestamp_millis(_col(ms))


def epoch_day(ms: Column | str) -> Column:
    """Whole UTC days since 1970-01-01 (floor, also for instants before 1970)."""
    m = _col(ms)
    return ((m - F.pmod(m, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("long")


def utc_date(ms: Column | str) -> Column:
    """The UTC calendar date of an instant given in epoch milliseconds."""
    return F.date_from_unix_date(epoch_day(ms).cast("int"))


def utc_hour(ms: Column | str) -> Column:
    """The UTC hour of day, 0 to 23."""
    return (F.pmod(_col(ms), F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")


def weekday_index(ms: Column | str) -> Column:
    """0 for Monday to 6 for Sunday, in UTC (1970-01-01 was a Thursday)."""
    return F.pmod(epoch_day(ms) + F.lit(3), F.lit(7)).cast("int")


def weekday_name(ms: Column | str) -> Column:
    """English UTC day name, 'Monday' to 'Sunday'."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, weekday_index(ms) + F.lit(1))


def date_weekday_name(day: Column | str) -> Column:
    """English day name of a DATE."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, F.weekday(_col(day)) + F.lit(1))


def iso_week(day: Column | str) -> Column:
    """ISO-8601 week number of a DATE."""
    return F.weekofyear(_col(day)).cast("int")


def iso_year(day: Column | str) -> Column:
    """ISO-8601 week-numbering year of a DATE: the year of that week's Thursday."""
    d = _col(day)
    return F.year(F.date_add(d, F.lit(3) - F.weekday(d))).cast("int")
