"""User, trial and conversion metrics per coupon."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.dates import DayRange
from daybook.functions.coupon_codes import (
    code_or_label,
    has_coupon,
    matches_no_coupon_label,
)
from daybook.functions.expressions import (
    zero_if_null,
    all_not_null,
    make_struct,
    explode_structs,
)
from daybook.functions.periods import day_of, midnight, week_start
from daybook.functions.statuses import (
    CONVERSION,
    first_on_or_after,
    has_status,
    is_effective,
)
from daybook.operators import pairs
from daybook.operators.joins import join_lookup
from daybook.operators.ranking import top_n_per_group
from daybook.operators.spans import build_span, sum_spans_by_day
from daybook.operators.subscriptions.signups import filter_signups_before
from daybook.operators.subscriptions.timeline import collect_conversion_days


def active_users(activity: DataFrame) -> DataFrame:
    """Count distinct emails per coupon code, regardless of status or date."""
    return (
        activity.filter(all_not_null("email"))
        .groupBy("coupon_code")
        .agg(F.count_distinct("email").alias("coupon_active_subscriptions"))
    )


def users_and_rates(activity: DataFrame, rates: DataFrame) -> DataFrame:
    """Inner join user counts to the upstream rates on coupon code, dropping unmatched codes."""
    return active_users(activity).join(rates, "coupon_code")


def _new_users(activity: DataFrame) -> DataFrame:
    """Count each code's emails by their earliest load date, as ``(coupon_code, day, users)``."""
    return (
        activity.filter(all_not_null("coupon_code", "email"))
        .groupBy("coupon_code", "email")
        .agg(F.min(day_of("loaded_at")).alias("day"))
        .groupBy("coupon_code", "day")
        .agg(F.count("*").alias("users"))
    )


def users_and_rates_history(
    activity: DataFrame, rates: DataFrame, days: DayRange
) -> DataFrame:
    """Reconstruct ``users_and_rates`` as of each ``report_day``, using rows loaded by that day."""
    users_col = "coupon_active_subscriptions"
    open_ended_span = build_span(users_col, F.col("day"), amount=F.col("users"))
    spans = _new_users(activity).select("coupon_code", explode_structs(open_ended_span))
    daily_users = sum_spans_by_day(spans, [users_col], days).withColumnRenamed(
        "day", "report_day"
    )
    return daily_users.join(rates, "coupon_code")


def headline_history(
    activity: DataFrame, rates: DataFrame, days: DayRange
) -> DataFrame:
    """Reconstruct the report message's totals as of each day, using rows loaded by that day."""
    trials = rates.groupBy("coupon_code").agg(
        zero_if_null(F.max("total_trials")).alias("trials")
    )
    new_users = _new_users(activity).join(trials, "coupon_code")

    # All "no coupon" variants share one window partition, because only the lexicographically
    # smallest seen so far contributes trials. Every real code has its own partition.
    is_no_coupon = matches_no_coupon_label(F.col("coupon_code"))
    running_window = Window.partitionBy(
        F.when(~is_no_coupon, F.col("coupon_code"))
    ).orderBy("day", "coupon_code")
    counted_trials = F.min_by("trials", "coupon_code")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    deltas = new_users.withColumn(
        "is_new",
        F.row_number().over(Window.partitionBy("coupon_code").orderBy("day")) == 1,
    ).withColumn(
        "gain",
        counted_trials.over(running_window)
        - zero_if_null(counted_trials.over(preceding_window)),
    )

    day = F.col("day")
    trials_measure = F.when(is_no_coupon, "trials_without_coupon").otherwise(
        "trials_with_coupon"
    )
    spans = deltas.select(
        explode_structs(
            build_span("coupons", day, amount=F.col("is_new")),
            build_span("total_active_users", day, amount=F.col("users")),
            build_span(trials_measure, day, amount=F.col("gain")),
        )
    )
    measures = [
        "coupons",
        "total_active_users",
        "trials_without_coupon",
        "trials_with_coupon",
    ]
    return sum_spans_by_day(spans, measures, days).withColumnRenamed(
        "day", "report_day"
    )


def conversion_rates(
    signups: DataFrame, status_records: DataFrame, as_of: date
) -> DataFrame:
    """Compute lifetime trials, conversions, conversion rate and median days to convert per code.

    A trial is an email's first signup with a code. The median is exact: Spark stores one counter
    per distinct number of days rather than every value.
    """
    trials = (
        filter_signups_before(signups, as_of)
        .filter(all_not_null("email"))
        .groupBy(code_or_label().alias("coupon_code"), "email")
        .agg(F.min(day_of("signup_date")).alias("start"))
    )
    conversions = collect_conversion_days(
        status_records.filter(F.col("status_date") < as_of)
    )
    days_to_convert = F.datediff(
        first_on_or_after("conversions", F.col("start")), "start"
    )
    # Integer arithmetic guarantees half-up rounding, which floating point does not.
    basis_points = F.expr(
        "(20000 * total_conversions + total_trials) div (2 * total_trials)"
    )
    return (
        join_lookup(trials, conversions, "email", "left")
        .select("coupon_code", days_to_convert.alias("days"))
        .groupBy("coupon_code", "days")
        .count()
        .groupBy("coupon_code")
        .agg(
            F.sum("count").alias("total_trials"),
            zero_if_null(F.sum(F.when(F.isnotnull("days"), F.col("count")))).alias(
                "total_conversions"
            ),
            F.percentile("days", 0.5, F.col("count")).alias("median_days"),
        )
        .select(
            "coupon_code",
            "total_trials",
            "total_conversions",
            (basis_points.cast("decimal(5,0)") / 100)
            .cast("decimal(5,2)")
            .alias("percent_converted"),
            "median_days",
        )
    )


def last_touch_attribution(
    status_records: DataFrame, activity: DataFrame, as_of: date
) -> DataFrame:
    """Attribute each email's first conversion to the last coupon used on or before that day."""
    conversions = (
        status_records.filter(all_not_null("email"))
        .filter(has_status(CONVERSION) & is_effective(as_of))
        .groupBy("email")
        .agg(F.min("status_date").alias("converted_on"))
    )
    coupon_uses = activity.filter(has_coupon() & (F.col("used_at") < midnight(as_of)))
    last_touch = F.min(
        make_struct(
            age=midnight(as_of) - F.col("used_at"),
            coupon_code=F.col("coupon_code"),
            used_at=F.col("used_at"),
        )
    )
    touches = (
        join_lookup(coupon_uses, conversions, "email")
        .filter(day_of("used_at") <= F.col("converted_on"))
        .groupBy("email", "coupon_code")
        .agg(F.max("used_at").alias("used_at"))
        .groupBy("email")
        .agg(last_touch.alias("last"), F.count("*").alias("codes_tried"))
    )
    return conversions.join(touches, "email", "left").select(
        "email",
        "converted_on",
        "last.coupon_code",
        "last.used_at",
        zero_if_null("codes_tried").alias("codes_tried"),
    )


def weekly_top(signups: DataFrame, as_of: date, top_n: int = 5) -> DataFrame:
    """Return each week's top codes by signups, with their share of that week's coupon signups."""
    weekly_counts = (
        filter_signups_before(signups, as_of)
        .filter(has_coupon())
        .groupBy(week_start(day_of("signup_date")).alias("week_start"), "coupon_code")
        .agg(F.count("*").alias("signups"))
    )
    weekly_totals = weekly_counts.groupBy("week_start").agg(
        F.sum("signups").alias("in_week")
    )
    return (
        top_n_per_group(
            weekly_counts, ["week_start"], [F.desc("signups"), "coupon_code"], top_n
        )
        .join(weekly_totals, "week_start")
        .select(
            "week_start",
            "place",
            "coupon_code",
            "signups",
            (F.col("signups") / F.col("in_week")).alias("week_share"),
        )
    )


def shared_users(activity: DataFrame) -> DataFrame:
    """Return each pair of coupons with users in common and the Jaccard index of their user sets."""
    baskets = (
        activity.filter(all_not_null("email"))
        .filter(has_coupon())
        .groupBy("email")
        .agg(F.collect_set("coupon_code").alias("items"))
        .select("items", F.lit(1).alias("weight"))
    )
    return pairs.compute_cooccurrence(baskets).select(
        F.col("item_a").alias("code_a"),
        F.col("item_b").alias("code_b"),
        F.col("weight_a").alias("users_a"),
        F.col("weight_b").alias("users_b"),
        F.col("weight").alias("shared_users"),
        pairs.jaccard().alias("jaccard"),
    )
