"""Date helpers. Planning weeks run from Monday to Sunday and are identified by their end date."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7


def date_constant(day: datetime.date | None) -> Column:
    """Return a nullable date literal. Plain `lit` fails on very early years from a reset clock."""
    return F.lit(day and day.isoformat()).cast("date")


def week_ending(day: Column | str) -> Column:
    """Return the first Sunday on or after `day`."""
    return F.next_day(F.date_sub(day, 1), "Sunday")


def shift_weeks(day: Column | str, weeks: Column | int) -> Column:
    """Shift `day` by whole weeks, backwards if `weeks` is negative."""
    return F.date_add(day, weeks * DAYS_PER_WEEK)


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole weeks from `start` to `end`."""
    return F.floor(F.datediff(end, start) / DAYS_PER_WEEK).cast("int")


def week_range(start: Column | str, end: Column | str) -> Column:
    """Return an array of dates at weekly intervals from `start` to `end`, inclusive."""
    return F.sequence(start, end, F.expr(f"INTERVAL {DAYS_PER_WEEK} DAYS"))


def month_start(day: Column | str) -> Column:
    """Truncate `day` to the first day of its month."""
    return F.trunc(day, "month")
