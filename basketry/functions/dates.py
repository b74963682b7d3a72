"""Calendar arithmetic on wall-clock timestamps, independent of the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    datediff,
    floor,
    last_day,
    lit,
    make_dt_interval,
    trunc,
)

SECONDS_PER_DAY = 86_400


def calendar_days(start: Column, end: Column) -> Column:
    """Count calendar days between two timestamps; negative if ``end`` is on an earlier date."""
    return datediff(end.cast("date"), start.cast("date"))


def elapsed_days(start: Column, end: Column) -> Column:
    """Count elapsed 24-hour periods, rounding down: one hour before ``start`` gives -1."""
    return floor((end - start).cast("decimal(18,6)") / SECONDS_PER_DAY).cast("int")


def subtract_days(timestamp: Column, days: int) -> Column:
    """Subtract ``days`` from the timestamp, preserving the time of day."""
    return timestamp - make_dt_interval(lit(days))


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return trunc(timestamp.cast("date"), "week")


def quarter_end(timestamp: Column) -> Column:
    """Return the last day of the timestamp's calendar quarter."""
    return last_day(add_months(trunc(timestamp.cast("date"), "quarter"), 2))
