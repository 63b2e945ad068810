"""Product usage across the subscriber lifecycle, from signup to cancellation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.dates import shift_months
from daybook.functions.coupon_codes import has_coupon
from daybook.functions.event_kinds import is_activity
from daybook.functions.expressions import zero_if_null, all_not_null, total
from daybook.functions.periods import WEEK_DAYS, month_start, week_start
from daybook.functions.statuses import (
    CANCELED,
    CONVERSION,
    collect_status_dates,
    first_on_or_after,
    has_status,
)
from daybook.operators.joins import join_lookup, bloom_prefilter, union_by_name
from daybook.operators.journeys.visitors import (
    aggregate_usage_by_email,
    aggregate_daily_visitor_usage,
    map_visitors_to_emails,
)
from daybook.operators.subscriptions.signups import get_first_signup_days
from daybook.operators.subscriptions.timeline import (
    collect_conversion_days,
    get_current_statuses,
    build_status_intervals,
)
from daybook.scratch import materialize_with_stats


def _date_if_status(status: str) -> Column:
    return F.when(has_status(status), F.col("status_date"))


def compute_activation_funnel(
    signups: DataFrame, records: DataFrame, events: DataFrame, as_of: date
) -> DataFrame:
    """Count new emails per signup week, and how many then viewed, clicked and converted in order."""
    usage = aggregate_usage_by_email(
        events.filter(is_activity() & (F.col("event_day") < as_of)), signups
    )
    return (
        get_first_signup_days(signups, as_of)
        .join(usage, "email", "left")
        .join(
            collect_conversion_days(records.filter(F.col("status_date") < as_of)),
            "email",
            "left",
        )
        .withColumn("viewed", first_on_or_after("view_days", F.col("signup_day")))
        .withColumn("clicked", first_on_or_after("click_days", F.col("viewed")))
        .withColumn("converted", first_on_or_after("conversions", F.col("clicked")))
        .groupBy(week_start("signup_day").alias("week_start"))
        .agg(
            F.count("*").alias("signed_up"),
            *(
                F.count(stage).alias(stage)
                for stage in ("viewed", "clicked", "converted")
            ),
        )
    )


def aggregate_usage_by_status(
    signups: DataFrame, records: DataFrame, events: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate monthly views, clicks and visitors by subscription status on the event day.

    The status defaults to ``unknown``. To avoid a range join, each visitor is joined to its
    email's status changes as sorted arrays, which have at most one entry per calendar day.
    """
    status_histories = (
        build_status_intervals(records, as_of)
        .groupBy("email")
        .agg(
            F.sort_array(F.collect_list(F.struct("valid_from", "status"))).alias("runs")
        )
        .select("email", "runs.valid_from", "runs.status")
        .toDF("email", "starts", "statuses")
    )
    visitor_histories = join_lookup(
        map_visitors_to_emails(signups), status_histories, "email"
    )
    num_started = F.size(F.filter("starts", lambda start: start <= F.col("event_day")))
    status = F.coalesce(F.get("statuses", num_started - 1), F.lit("unknown"))
    return (
        aggregate_daily_visitor_usage(events.filter(F.col("event_day") < as_of))
        .join(visitor_histories, "visitor_id", "left")
        .groupBy(month_start("event_day").alias("month_start"), status.alias("status"))
        .agg(
            F.sum("views").alias("views"),
            F.sum("clicks").alias("clicks"),
            F.count_distinct("visitor_id").alias("visitors"),
        )
    )


def aggregate_usage_before_cancel(
    signups: DataFrame,
    records: DataFrame,
    events: DataFrame,
    as_of: date,
    weeks: int = 8,
) -> DataFrame:
    """Aggregate usage for each of the weeks before a paying subscriber's first cancellation.

    Events are prefiltered by date range and by canceled subscribers' visitor IDs before the shuffle.
    """
    day_after_conversion = F.date_add(F.min(_date_if_status(CONVERSION)), 1)
    cancellations = materialize_with_stats(
        records.filter(all_not_null("email"))
        .filter(
            F.col("status").isin(CONVERSION, CANCELED) & (F.col("status_date") < as_of)
        )
        .groupBy("email")
        .agg(
            day_after_conversion.alias("paying_since"),
            collect_status_dates(CANCELED).alias("cancellations"),
        )
        .select(
            "email",
            first_on_or_after("cancellations", F.col("paying_since")).alias("left_on"),
        )
        .dropna()
    )
    num_canceled, first_cancel_day, last_cancel_day = cancellations.agg(
        F.count("*"), F.min("left_on"), F.max("left_on")
    ).first()
    in_date_range = F.col("event_day").between(
        F.date_sub(F.lit(first_cancel_day or as_of), weeks * WEEK_DAYS),
        last_cancel_day or as_of,
    )
    canceled_visitors = materialize_with_stats(
        join_lookup(map_visitors_to_emails(signups), cancellations, "email")
    )
    candidate_events = bloom_prefilter(
        events.filter(in_date_range), canceled_visitors.select("visitor_id")
    )

    weeks_before = F.ceil(F.datediff("left_on", "event_day") / WEEK_DAYS).cast("int")
    weekly_email_usage = (
        aggregate_daily_visitor_usage(candidate_events)
        .join(canceled_visitors, "visitor_id")
        .filter(weeks_before.between(1, weeks))
        .groupBy("email", weeks_before.alias("weeks_before"))
        .agg(
            F.bool_or(F.col("viewed") | F.col("clicked")).alias("active"),
            F.sum("views").alias("views"),
            F.sum("clicks").alias("clicks"),
        )
    )
    week_spine = records.sparkSession.range(1, weeks + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("weeks_before"),
        F.lit(num_canceled).alias("cancellers"),
    )
    return (
        union_by_name(weekly_email_usage, week_spine)
        .groupBy("weeks_before")
        .agg(
            total("cancellers").alias("cancellers"),
            F.count_if("active").alias("active_emails"),
            total("views").alias("views"),
            total("clicks").alias("clicks"),
        )
    )


def find_dormant_subscribers(
    signups: DataFrame, records: DataFrame, events: DataFrame, as_of: date
) -> DataFrame:
    """Return paying subscribers with no visitor activity in the month leading up to ``as_of``."""
    last_seen = (
        events.filter(is_activity() & (F.col("event_day") < as_of))
        .groupBy("visitor_id")
        .agg(F.max("event_day").alias("last_active"))
    )
    usage = (
        map_visitors_to_emails(signups)
        .join(last_seen, "visitor_id", "left")
        .groupBy("email")
        .agg(F.max("last_active").alias("last_active"), F.count("*").alias("visitors"))
    )
    return (
        get_current_statuses(records, as_of)
        .filter(has_status(CONVERSION))
        .join(usage, "email", "left")
        .filter(
            F.isnull("last_active") | (F.col("last_active") < shift_months(as_of, -1))
        )
        .select(
            "email",
            "status_date",
            "last_active",
            zero_if_null("visitors").alias("visitors"),
        )
    )


def build_subscriber_profiles(
    signups: DataFrame,
    records: DataFrame,
    coupon_activity: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Summarize lifetime signups, status dates, coupons and usage for each email in any input."""
    coupon_codes = coupon_activity.select(
        "email", F.when(has_coupon(), F.col("coupon_code")).alias("code")
    )
    active_days = F.size(F.array_union("view_days", "click_days")).alias("active_days")
    return (
        union_by_name(
            signups.select("email", "signup_date", F.lit(True).alias("is_signup")),
            records.select("email", "status", "status_date"),
            coupon_codes.distinct(),
            aggregate_usage_by_email(events, signups).select(
                "email", "views", "clicks", active_days
            ),
        )
        .filter(all_not_null("email"))
        .groupBy("email")
        .agg(
            F.count_if("is_signup").alias("signups"),
            F.min("signup_date").alias("first_signup"),
            F.min(_date_if_status(CONVERSION)).alias("first_conversion"),
            F.max(_date_if_status(CANCELED)).alias("last_cancel"),
            F.count("code").alias("coupons"),
            total("views").alias("views"),
            total("clicks").alias("clicks"),
            total("active_days").alias("active_days"),
        )
    )
