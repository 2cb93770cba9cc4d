"""Calendar arithmetic as JVM-side Column expressions.

Spark has no ``age`` function, and the obvious substitutes are wrong at the edges:
``months_between`` treats 29 February and the time of day loosely, and
``timestampdiff(YEAR, ...)`` counts whole 365-day spans. Completed years are therefore
computed from the year difference, corrected by comparing the month, day and time of day.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def resolve_as_of(spark: SparkSession, as_of: dt.date | str | None) -> dt.date:
    """The date on which ages are measured: ``as_of`` itself, or today in the session time zone.

    Resolving it once on the driver keeps every report of one run on the same day.
    """
    if as_of is None:
        zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
        return dt.datetime.now(ZoneInfo(zone)).date()
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))


def micros_of_day(ts: Column) -> Column:
    """Microseconds since midnight of a wall-clock timestamp, read from its fields."""
    seconds = F.extract(F.lit("SECOND"), ts)
    return (F.hour(ts).cast("long") * 3_600_000_000 + F.minute(ts).cast("long") * 60_000_000
            + (seconds * 1_000_000).cast("long"))


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp, independent of any time zone.

    ``timestampdiff`` on ``timestamp_ntz`` values follows the session time zone across
    daylight-saving changes; counting calendar days and the time of day does not.
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * F.lit(MICROS_PER_DAY) + micros_of_day(ts)


def _day_key(ts: Column) -> Column:
    """Position within the calendar year as one comparable number: MMDD then microseconds of day."""
    return (F.month(ts) * 100 + F.dayofmonth(ts)).cast("long") * F.lit(MICROS_PER_DAY) + micros_of_day(ts)


def age_years(birthday: Column | str, as_of: dt.date) -> Column:
    """Completed calendar years from ``birthday`` to midnight of ``as_of`` (a bigint).

    A birthday whose month, day and time of day fall later in the year than midnight of
    ``as_of`` has not yet been reached. Birthdays after ``as_of`` mirror the rule, giving
    negative ages truncated toward zero. NULL stays NULL.
    """
    bd = F.col(birthday) if isinstance(birthday, str) else birthday
    ref = F.lit(f"{as_of.isoformat()} 00:00:00").cast("timestamp_ntz")
    year_gap = (F.year(ref) - F.year(bd)).cast("long")
    bd_key, ref_key = _day_key(bd), _day_key(ref)
    past = year_gap - F.when(bd_key > ref_key, 1).otherwise(0)
    future = year_gap + F.when(ref_key > bd_key, 1).otherwise(0)
    return F.when(bd.isNull(), F.lit(None).cast("long")).when(bd <= ref, past).otherwise(future)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Exact microseconds from ``start`` to ``end`` (negative if ``end`` is earlier); NULL if either is NULL."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return wall_clock_micros(e) - wall_clock_micros(s)


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end``, exact to the microsecond, never truncated."""
    return elapsed_micros(start, end).cast("double") / F.lit(float(MICROS_PER_HOUR))


def micros_to_hours(total_micros: Column) -> Column:
    """Turn an exact (decimal or integer) microsecond total into fractional hours."""
    return total_micros.cast("double") / F.lit(float(MICROS_PER_HOUR))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of ``ts``, as a date."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month")
