"""Build each subscriber's status timeline from raw status records.

Records are deduplicated by email and date before any window function is applied. The aggregation
also runs map-side, so even a skewed email with a third of all rows is reduced to at most one row
per calendar day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.expressions import all_not_null
from daybook.functions.statuses import (
    CONVERSION,
    PLACEHOLDER_DATE,
    has_status,
    is_effective,
)

KNOWN_STATUS_SCHEMA = (
    "email string, waits_for date, status string, status_date date, loaded_at timestamp_ntz, "
    "first_date date"
)


def filter_valid_records(records: DataFrame, as_of: date) -> DataFrame:
    """Keep records with an email, a status and a valid date before ``as_of``."""
    return records.filter(all_not_null("email", "status")).filter(is_effective(as_of))


def get_daily_statuses(records: DataFrame, as_of: date) -> DataFrame:
    """Return the latest loaded status per email and date, breaking ties by greatest status."""
    return (
        filter_valid_records(records, as_of)
        .groupBy("email", "status_date")
        .agg(F.max(F.struct("loaded_at", "status"))["status"].alias("status"))
    )


def build_status_intervals(records: DataFrame, as_of: date) -> DataFrame:
    """Collapse each email's consecutive records with the same status into validity intervals.

    Returns:
        ``email, status, valid_from, valid_to, records, next_status``. ``valid_to`` is exclusive;
        it and ``next_status`` are null for an email's last interval.
    """
    date_window = Window.partitionBy("email").orderBy("status_date")
    numbered = get_daily_statuses(records, as_of).withColumns(
        {
            "starts_run": ~F.col("status").eqNullSafe(
                F.lag("status").over(date_window)
            ),
            "position": F.row_number().over(date_window),
            "past_end": F.count("*").over(Window.partitionBy("email")) + 1,
        }
    )
    next_position = F.coalesce(F.lead("position").over(date_window), "past_end")
    return numbered.filter("starts_run").select(
        "email",
        "status",
        F.col("status_date").alias("valid_from"),
        F.lead("status_date").over(date_window).alias("valid_to"),
        (next_position - F.col("position")).alias("records"),
        F.lead("status").over(date_window).alias("next_status"),
    )


def get_current_statuses(records: DataFrame, as_of: date) -> DataFrame:
    """Return each email's latest record before ``as_of``, with its earliest status date."""
    return combine_statuses(
        filter_valid_records(records, as_of).withColumn(
            "first_date", F.col("status_date")
        )
    )


def get_current_and_pending_statuses(records: DataFrame, as_of: date) -> DataFrame:
    """Return the output of ``get_current_statuses`` plus records that are not yet effective.

    ``waits_for`` is a pending record's effective date, or the placeholder for a current status.
    """
    day = F.col("status_date")
    pending_until = F.when(day >= as_of, day).otherwise(F.lit(PLACEHOLDER_DATE))
    valid_records = filter_valid_records(records, date.max)
    return combine_known(
        valid_records.withColumns({"first_date": day, "waits_for": pending_until})
    )


def combine_known(known: DataFrame) -> DataFrame:
    """Merge ``get_current_and_pending_statuses`` results from separate loads."""
    return combine_statuses(known, "waits_for")


def combine_statuses(statuses: DataFrame, *keys: str) -> DataFrame:
    """Merge rows with the ``get_current_statuses`` schema into one per email and ``keys``.

    The merge is idempotent and order-independent, so results of separate loads can be re-merged.
    """
    return (
        statuses.groupBy("email", *keys)
        .agg(
            F.max(F.struct("status_date", "loaded_at", "status")).alias("last"),
            F.min("first_date").alias("first_date"),
        )
        .select(
            "email",
            *keys,
            "last.status",
            "last.status_date",
            "last.loaded_at",
            "first_date",
        )
    )


def collect_conversion_days(records: DataFrame) -> DataFrame:
    """Collect each email's distinct conversion and renewal dates as ``(email, conversions)``."""
    return (
        records.filter(all_not_null("email"))
        .filter(has_status(CONVERSION))
        .groupBy("email")
        .agg(F.collect_set("status_date").alias("conversions"))
    )
