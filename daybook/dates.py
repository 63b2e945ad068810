"""Date parameters for a run. Results never depend on the wall clock."""

from __future__ import annotations

import calendar
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def shift_days(day: date, days: int) -> date:
    return day + timedelta(days=days)


def shift_months(day: date, months: int) -> date:
    """Shift a date by calendar months, clamping to the end of a shorter month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    month = month_index + 1
    return date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    def __iter__(self) -> Iterator[date]:
        return (shift_days(self.first, offset) for offset in range(len(self)))

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def contains(self, column: str) -> Column:
        return F.col(column).between(self.first, self.last)

    def each_day(self) -> Column:
        """Explode each row into one row per day in the range."""
        return F.explode(F.sequence(F.lit(self.first), F.lit(self.last)))

    def extended_back(self, days: int) -> DayRange:
        return DayRange(shift_days(self.first, -days), self.last)


@dataclass(frozen=True)
class ReportDates:
    """The run date and its lookback windows.

    Attributes:
        as_of: the run date; the report covers the previous day.
        usage_start: the first day included in view and click counts.
        history_start: the first day of backfills and time series.
    """

    as_of: date = date(2024, 3, 31)
    usage_start: date = date(2024, 2, 12)
    history_start: date = date(2023, 7, 1)

    @property
    def report_day(self) -> date:
        return shift_days(self.as_of, -1)

    @property
    def usage_days(self) -> DayRange:
        """The usage window. It includes ``as_of`` because usage is counted up to the run time."""
        return DayRange(self.usage_start, self.as_of)

    @property
    def history_days(self) -> DayRange:
        return DayRange(self.history_start, self.report_day)


# Fixed defaults keep jobs called without dates reproducible. The CLI passes today's date.
DEFAULT_DATES = ReportDates()
