"""Usage attribution: mapping visitor IDs to emails through signups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.event_kinds import (
    FEATURE,
    PAGE,
    is_activity,
    is_kind,
    views_and_clicks,
)
from daybook.functions.expressions import zero_if_null, all_not_null, total
from daybook.functions.periods import day_of


def map_visitors_to_emails(signups: DataFrame) -> DataFrame:
    """Map each visitor to the email of its first signup, as ``(visitor_id, email, owned_since)``.

    Ties on signup time are broken by taking the smallest email.
    """
    return (
        signups.filter(all_not_null("visitor_id", "email", "signup_date"))
        .groupBy("visitor_id")
        .agg(F.min(F.struct("signup_date", "email")).alias("first"))
        .select(
            "visitor_id",
            "first.email",
            day_of("first.signup_date").alias("owned_since"),
        )
    )


def aggregate_daily_visitor_usage(events: DataFrame) -> DataFrame:
    """Aggregate events by ``visitor_id`` and ``event_day``, capping each visitor at one row a day.

    ``views`` and ``clicks`` are net of corrections; ``viewed`` and ``clicked`` indicate whether
    any row of that kind had a positive count.
    """
    is_positive = F.col("num_events") > 0
    return events.groupBy("visitor_id", "event_day").agg(
        *views_and_clicks(),
        (F.count_if(is_positive & is_kind(PAGE)) > 0).alias("viewed"),
        (F.count_if(is_positive & is_kind(FEATURE)) > 0).alias("clicked"),
    )


def aggregate_daily_email_usage(
    events: DataFrame, signups: DataFrame, condition: Column | bool = True
) -> DataFrame:
    """Roll up daily visitor usage by email, flagging days with a view or click as ``active``.

    Args:
        condition: filter on the daily visitor rows, in terms of ``event_day`` and ``owned_since``.
    """
    return (
        aggregate_daily_visitor_usage(events)
        .join(map_visitors_to_emails(signups), "visitor_id")
        .filter(F.lit(condition))
        .groupBy("email", "event_day")
        .agg(
            F.sum("views").alias("views"),
            F.sum("clicks").alias("clicks"),
            F.bool_or("viewed").alias("viewed"),
            F.bool_or("clicked").alias("clicked"),
        )
        .withColumn("active", F.col("viewed") | F.col("clicked"))
    )


def aggregate_usage_by_email(events: DataFrame, signups: DataFrame) -> DataFrame:
    """Return totals and sets of active days as ``(email, views, clicks, view_days, click_days)``.

    Prefer this when daily counts are not needed: it shuffles one row per visitor instead of one
    per visitor and day.
    """

    def collect_active_days(kind: str) -> Column:
        return F.collect_set(F.when(is_kind(kind) & is_activity(), F.col("event_day")))

    # Explode the sets before merging, so an email with many visitors never has all its sets in one row.
    exploded_days = F.posexplode_outer(F.arrays_zip("view_days", "click_days"))
    is_first = zero_if_null("position") == 0
    return (
        events.groupBy("visitor_id")
        .agg(
            *views_and_clicks(),
            collect_active_days(PAGE).alias("view_days"),
            collect_active_days(FEATURE).alias("click_days"),
        )
        .join(map_visitors_to_emails(signups), "visitor_id")
        .select("*", exploded_days.alias("position", "days"))
        .groupBy("email")
        .agg(
            total("views", is_first).alias("views"),
            total("clicks", is_first).alias("clicks"),
            F.collect_set("days.view_days").alias("view_days"),
            F.collect_set("days.click_days").alias("click_days"),
        )
    )
