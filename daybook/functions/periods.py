"""Reporting periods and calendar arithmetic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.dates import shift_days, shift_months

WEEK_DAYS = 7


def through_yesterday(day: Column, as_of: date) -> Column:
    return day < as_of


def since_last_week(day: Column, as_of: date) -> Column:
    """Match dates from seven days before ``as_of`` onward, including ``as_of`` and future dates."""
    return day >= shift_days(as_of, -WEEK_DAYS)


def since_last_month(day: Column, as_of: date) -> Column:
    """Match dates from one calendar month before ``as_of`` onward, with no upper bound."""
    return day >= shift_months(as_of, -1)


def in_last_week(day: Column, as_of: date) -> Column:
    return since_last_week(day, as_of) & through_yesterday(day, as_of)


def in_last_month(day: Column, as_of: date) -> Column:
    return since_last_month(day, as_of) & through_yesterday(day, as_of)


def last_weekly_report(day: Column) -> Column:
    """Return the last report day whose "last week" window contains ``day``."""
    return F.date_add(day, WEEK_DAYS - 1)


def last_monthly_report(day: Column) -> Column:
    """Return the last report day whose "last month" window contains ``day``.

    A month's last day stays in the window longest, because the 29th to 31st of the next month can
    clamp to it.
    """
    month_later = F.add_months(day, 1)
    last_run = F.when(day == F.last_day(day), F.last_day(month_later)).otherwise(
        month_later
    )
    return F.date_sub(last_run, 1)


def day_of(column: str) -> Column:
    return F.col(column).cast("date")


def midnight(day: date) -> Column:
    """Return the start of a day, for timestamp filters that allow predicate pushdown."""
    return F.lit(day).cast("timestamp_ntz")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def months_apart(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def explode_months(start: Column, end: Column) -> Column:
    """Explode into month starts from ``start`` through ``end``; no rows for a reversed range."""
    month_diff = months_apart(end, start)
    offsets = F.when(month_diff >= 0, F.sequence(F.lit(0), month_diff))
    return F.explode(
        F.transform(offsets, lambda offset: F.add_months(month_start(start), offset))
    )
