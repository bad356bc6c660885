"""Arithmetic and formatting for ``timestamp_ntz``, independent of the session time zone.

``date_format``, ``date_trunc`` and ``timestamp_diff`` first convert values to the session time
zone, which shifts times that fall in a daylight saving gap. Casts and intervals do not.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from varve.functions.names import column


def instant_sql(moment: datetime) -> str:
    """Format a datetime as a SQL ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'"


def instant(moment: datetime | Column | None) -> Column:
    """Return ``moment`` as a column. ``lit`` would interpret it in the system time zone."""
    if moment is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.expr(instant_sql(moment)) if isinstance(moment, datetime) else moment


def subtract_one_second(moment: Column | str) -> Column:
    """Subtract one second, giving a version's end time from the next version's start time."""
    return column(moment) - F.expr("INTERVAL 1 SECOND")


def whole_seconds(moment: Column | str) -> Column:
    """Return the number of seconds since 0001-01-01, rounded down."""
    return (column(moment) - instant(datetime.min)).cast("bigint")


def truncate_to_second(moment: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return instant(datetime.min) + whole_seconds(moment).cast("interval second")


def diff_in_seconds(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, truncating both to whole seconds first."""
    return whole_seconds(end) - whole_seconds(start)


def format_timestamp_seconds(moment: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring(column(moment).cast("string"), 1, 19)


def format_timestamp_millis(moment: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS``, truncating rather than rounding."""
    text = column(moment).cast("string")
    return F.concat(
        F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 3), 3, "0")
    )


def format_time_of_day(time_of_day: Column | str) -> Column:
    """Format a time as ``HH:mm:ss:SSS``, truncating rather than rounding."""
    text = column(time_of_day).cast("string")
    return F.concat(
        F.substring(text, 1, 8), F.lit(":"), F.rpad(F.substring(text, 10, 3), 3, "0")
    )


def month_start(moment: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(column(moment).cast("date"), "month")


def date_key(moment: Column | str) -> Column:
    """Return the timestamp's date as a ``yyyyMMdd`` integer key."""
    day = column(moment).cast("date")
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def to_local_time(moment: Column | str, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``time_zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), moment)


def recent_midnights(moment: datetime, days: int) -> list[datetime]:
    """Return every midnight from ``days`` days before ``moment`` through ``moment``, inclusive."""
    latest = start_of_day(moment.date())
    count = days + 1 if latest == moment else days
    return [latest - timedelta(days=days_ago) for days_ago in reversed(range(count))]


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of ``day``."""
    return datetime.combine(day, time.min)
