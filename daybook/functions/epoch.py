"""Conversions for the usage service's date format: UTC epoch milliseconds as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECONDS_PER_DAY = 86_400_000


def parse_day(text: Column) -> Column:
    """Parse a year-month-day string with optional zero padding; return null if invalid."""
    is_well_formed = text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z")
    return F.when(is_well_formed, text.try_cast("date"))


def midnight_epoch_ms(day: Column) -> Column:
    """Return a date's UTC midnight as an epoch-millisecond string."""
    return (F.unix_date(day).cast("long") * MILLISECONDS_PER_DAY).cast("string")


def epoch_ms_to_date(text: Column) -> Column:
    """Convert 1 to 13 digits of epoch milliseconds to a UTC date; return null for other input."""
    epoch_ms = F.when(text.rlike(r"\A[0-9]{1,13}\z"), text.try_cast("long"))
    return F.date_from_unix_date(F.floor(epoch_ms / MILLISECONDS_PER_DAY).cast("int"))
