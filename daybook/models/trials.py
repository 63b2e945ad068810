"""First trials with their first-week usage features and conversion labels."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.dates import shift_days
from daybook.functions.coupon_codes import code_or_label, has_coupon
from daybook.functions.event_kinds import is_activity
from daybook.functions.expressions import all_not_null
from daybook.functions.periods import WEEK_DAYS, day_of
from daybook.functions.statuses import CONVERSION_WINDOW_DAYS, first_on_or_after
from daybook.operators.journeys.visitors import aggregate_daily_email_usage
from daybook.operators.subscriptions.signups import filter_signups_before
from daybook.operators.subscriptions.timeline import collect_conversion_days

# Length of the test period, which holds out the most recent signups with a known outcome.
TEST_DAYS = 60

FEATURES = (
    "with_coupon",
    "with_device",
    "active_days",
    "click_days",
    "days_to_last_use",
    "log_views",
    "log_clicks",
)


def last_mature_signup_day(as_of: date) -> date:
    """Return the latest signup day whose conversion window ends before ``as_of``."""
    return shift_days(as_of, -1 - CONVERSION_WINDOW_DAYS)


def first_trials(
    signups: DataFrame, status_records: DataFrame, as_of: date, per_code: bool = False
) -> DataFrame:
    """Return the first signup before ``as_of`` per email, or per email and code if ``per_code``.

    Returns:
        Columns ``email, signup_day, coupon_code, visitor_id, converted``. ``converted`` is null
        while the conversion window is still open.
    """
    first_signup = F.min(
        F.struct("signup_date", code_or_label().alias("coupon_code"), "visitor_id")
    )
    signup_day = F.col("signup_day")
    days_to_convert = F.datediff(
        first_on_or_after("conversions", signup_day), signup_day
    )
    converted = F.coalesce(days_to_convert <= CONVERSION_WINDOW_DAYS, F.lit(False))
    return (
        filter_signups_before(signups, as_of)
        .filter(all_not_null("email"))
        .groupBy("email", *([code_or_label()] if per_code else []))
        .agg(first_signup.alias("first"))
        .withColumn("signup_day", day_of("first.signup_date"))
        .join(collect_conversion_days(status_records), "email", "left")
        .select(
            "email",
            "signup_day",
            "first.coupon_code",
            "first.visitor_id",
            F.when(signup_day <= last_mature_signup_day(as_of), converted).alias(
                "converted"
            ),
        )
    )


def first_week_examples(
    signups: DataFrame, status_records: DataFrame, events: DataFrame, as_of: date
) -> DataFrame:
    """Build ``email, signup_day, split, converted`` and ``FEATURES`` for trials a week or older.

    The split is chronological to match production use: train on the past and score later trials.
    To prevent leakage, no feature uses status records or data after the trial's first seven days.
    """
    activity = events.filter(is_activity() & (F.col("event_day") < as_of))
    trials = first_trials(signups, status_records, as_of).filter(
        F.col("signup_day") <= shift_days(as_of, -WEEK_DAYS)
    )
    days_since_signup = F.datediff("event_day", "signup_day")
    first_week_usage = (
        aggregate_daily_email_usage(
            activity,
            signups,
            F.datediff("event_day", "owned_since").between(0, WEEK_DAYS),
        )
        .join(trials, "email")
        .filter(days_since_signup < WEEK_DAYS)
        .groupBy("email")
        .agg(
            F.count("*").alias("active_days"),
            F.count_if("clicked").alias("click_days"),
            F.max(days_since_signup + 1).alias("days_to_last_use"),
            F.log1p(F.sum("views")).alias("log_views"),
            F.log1p(F.sum("clicks")).alias("log_clicks"),
        )
    )
    split = (
        F.when(F.isnull("converted"), "open")
        .when(
            F.col("signup_day") > shift_days(last_mature_signup_day(as_of), -TEST_DAYS),
            "test",
        )
        .otherwise("train")
    )
    return (
        trials.join(first_week_usage, "email", "left")
        .withColumn("with_coupon", has_coupon().cast("int"))
        .withColumn("with_device", F.isnotnull("visitor_id").cast("int"))
        .select("email", "signup_day", split.alias("split"), "converted", *FEATURES)
        .fillna(0, subset=FEATURES)
    )
