"""Subscription statuses and their effective dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status values as stored in the warehouse. "None" is a literal string meaning the trial expired.
NEW_SIGNUP = "New Signup"
CONVERSION = "Conversion"
PAST_DUE = "Past Due"
CANCELED = "Canceled"
LAPSED = "None"

# Maps each churn measure in the report to the status it counts.
STATUS_BY_MEASURE = {
    "conversion": CONVERSION,
    "canceled": CANCELED,
    "none": LAPSED,
    "new_signup": NEW_SIGNUP,
}

# Catch-all category for statuses that a job does not report separately.
OTHER = "other"

# Sentinel that upstream systems write for an unknown date.
PLACEHOLDER_DATE = date(1970, 1, 1)

# A trial converts if it starts paying within this many days.
CONVERSION_WINDOW_DAYS = 30


def has_status(status: str) -> Column:
    return F.col("status") == status


def is_effective(as_of: date) -> Column:
    """Check that the status date is after the placeholder date and before ``as_of``."""
    return (F.col("status_date") > PLACEHOLDER_DATE) & (F.col("status_date") < as_of)


def collect_status_dates(status: str) -> Column:
    """Collect the distinct dates of a status. The set is bounded at one entry per calendar day."""
    return F.collect_set(F.when(has_status(status), F.col("status_date")))


def first_on_or_after(dates: Column | str, start: Column) -> Column:
    """Return the earliest date in an array on or after ``start``, or null if there is none."""
    return F.array_min(F.filter(dates, lambda day: day >= start))
