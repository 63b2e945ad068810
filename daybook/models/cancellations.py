"""Point-in-time features and churn labels for paying subscribers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.dates import DayRange, shift_days
from daybook.functions.event_kinds import is_activity
from daybook.functions.expressions import total
from daybook.functions.statuses import (
    CANCELED,
    CONVERSION,
    PAST_DUE,
    collect_status_dates,
    has_status,
)
from daybook.operators.journeys.visitors import aggregate_daily_email_usage
from daybook.operators.subscriptions.timeline import get_daily_statuses

HORIZON_DAYS = 30
LOOKBACK_DAYS = 56

# Default number of historical cutoff dates used for training, spaced one horizon apart.
TRAINING_CUTOFFS = 4

FEATURES = (
    "log_tenure",
    "log_payments",
    "log_days_since_payment",
    "log_setbacks",
    "recency",
    "log_days_last_two_weeks",
    "log_days_before",
    "log_recent_views",
    "log_recent_clicks",
)


def scoring_cutoff(as_of: date) -> date:
    """Return the latest cutoff whose full horizon has elapsed, so that scores can be evaluated."""
    return shift_days(as_of, -HORIZON_DAYS)


def training_moments(as_of: date, num_cutoffs: int) -> list[date]:
    """Return the latest ``num_cutoffs`` cutoffs whose labels are fully observed at ``as_of``."""
    return [shift_days(as_of, -lag * HORIZON_DAYS) for lag in range(1, num_cutoffs + 1)]


def build_churn_examples(
    signups: DataFrame, records: DataFrame, events: DataFrame, cutoffs: list[date]
) -> DataFrame:
    """Return ``email, moment, canceled`` and ``FEATURES`` for subscribers paying at each cutoff.

    Features use only rows dated before the cutoff day. ``canceled`` covers the horizon from it on.
    """
    exploded_cutoffs = F.explode(F.lit(cutoffs))
    cutoff = F.col("moment")
    paid_on = F.when(has_status(CONVERSION), F.col("status_date"))
    paying_subscribers = (
        get_daily_statuses(records, max(cutoffs))
        .withColumn("moment", exploded_cutoffs)
        .filter(F.col("status_date") < cutoff)
        .groupBy("email", "moment")
        .agg(
            (F.max(paid_on) == F.max("status_date")).alias("paying"),
            F.log1p(F.datediff(cutoff, F.min(paid_on))).alias("log_tenure"),
            F.log1p(F.count(paid_on)).alias("log_payments"),
            F.log1p(F.datediff(cutoff, F.max(paid_on))).alias("log_days_since_payment"),
            F.log1p(F.count_if(F.col("status").isin(PAST_DUE, CANCELED))).alias(
                "log_setbacks"
            ),
        )
        .filter("paying")
    )

    lookback = DayRange(
        shift_days(min(cutoffs), -LOOKBACK_DAYS), shift_days(max(cutoffs), -1)
    )
    activity = events.filter(is_activity() & lookback.contains("event_day"))
    days_ago = F.datediff(cutoff, "event_day")
    is_recent = days_ago <= 14
    usage = (
        aggregate_daily_email_usage(
            activity, signups, F.col("event_day") >= F.col("owned_since")
        )
        .withColumn("moment", exploded_cutoffs)
        .filter(days_ago.between(1, LOOKBACK_DAYS))
        .groupBy("email", "moment")
        .agg(
            (1 - F.min(days_ago) / LOOKBACK_DAYS).alias("recency"),
            F.log1p(F.count_if(is_recent)).alias("log_days_last_two_weeks"),
            F.log1p(F.count_if(~is_recent)).alias("log_days_before"),
            F.log1p(total("views", is_recent)).alias("log_recent_views"),
            F.log1p(total("clicks", is_recent)).alias("log_recent_clicks"),
        )
    )

    cancellations = (
        records.filter(has_status(CANCELED))
        .groupBy("email")
        .agg(collect_status_dates(CANCELED).alias("days"))
    )
    canceled = F.exists(
        "days", lambda day: F.datediff(day, cutoff).between(0, HORIZON_DAYS - 1)
    )
    return (
        paying_subscribers.join(usage, ["email", "moment"], "left")
        .join(cancellations, "email", "left")
        .select(
            "email",
            "moment",
            F.coalesce(canceled, F.lit(False)).alias("canceled"),
            *FEATURES,
        )
        .fillna(0, subset=FEATURES)
    )
