"""Paid subscriber retention: month-end reconciliation, signup cohorts and survival analysis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.dates import DayRange, shift_days
from daybook.functions.coupon_codes import has_coupon
from daybook.functions.expressions import (
    all_not_null,
    make_struct,
    explode_structs,
    total,
)
from daybook.functions.periods import explode_months, month_start, months_apart
from daybook.functions.statuses import (
    CANCELED,
    CONVERSION,
    collect_status_dates,
    first_on_or_after,
    has_status,
    is_effective,
)
from daybook.operators.joins import union_by_name


def compute_paying_changes(intervals: DataFrame) -> DataFrame:
    """Compute changes in each email's paying status between consecutive month ends.

    Returns:
        ``email, month, change, first_month``. ``change`` is 1 for starting and -1 for stopping;
        doing both within a month cancels out. ``first_month`` is when the email first converted.
    """
    return (
        intervals.filter(has_status(CONVERSION))
        .select(
            "email",
            explode_structs(
                make_struct(month=month_start("valid_from"), change=1),
                make_struct(month=month_start("valid_to"), change=-1),
            ),
        )
        .filter(all_not_null("month"))
        .groupBy("email", "month")
        .agg(F.sum("change").alias("change"))
        .withColumn("first_month", F.min("month").over(Window.partitionBy("email")))
        .filter(F.col("change") != 0)
    )


def compute_monthly_churn(intervals: DataFrame, days: DayRange) -> DataFrame:
    """Compute monthly opening, new, returned, lost and closing payer counts and the churn rate."""
    first_day = F.lit(days.first)
    last_day = F.lit(days.last)
    flow = (
        F.when(F.col("change") < 0, "lost")
        .when(F.col("month") == F.col("first_month"), "new_payers")
        .otherwise("returned")
    )
    # Carry each month's totals forward into later months' balances; there are only a few per month.
    carried_forward = (
        compute_paying_changes(intervals)
        .groupBy("month", flow.alias("flow"))
        .agg(F.count("*").alias("emails"), F.sum("change").alias("change"))
        .withColumn(
            "month_start", explode_months(F.greatest("month", first_day), last_day)
        )
    )
    months = intervals.sparkSession.range(1).select(
        explode_months(first_day, last_day).alias("month_start")
    )
    is_same_month = F.col("month") == F.col("month_start")

    def sum_flow(name: str) -> Column:
        return total("emails", is_same_month & (F.col("flow") == name)).alias(name)

    return (
        union_by_name(carried_forward, months)
        .groupBy("month_start")
        .agg(
            total("change", ~is_same_month).alias("opening"),
            *map(sum_flow, ("new_payers", "returned", "lost")),
            total("change").alias("closing"),
        )
        .withColumn("churn_rate", F.try_divide("lost", "opening"))
    )


def compute_cohort_retention(
    first_signups: DataFrame, intervals: DataFrame, as_of: date
) -> DataFrame:
    """Compute the paying share of each monthly signup cohort at every subsequent month end."""
    cohorts = first_signups.select(
        "email", month_start("signup_day").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    paying_changes = (
        cohorts.join(compute_paying_changes(intervals), "email")
        .groupBy("cohort_month", "month")
        .agg(F.sum("change").alias("paying"))
    )
    report_months = explode_months(
        F.greatest("month", "cohort_month"), F.lit(shift_days(as_of, -1))
    )
    return (
        union_by_name(cohort_sizes, paying_changes)
        .withColumn("month", report_months)
        .groupBy(
            "cohort_month", months_apart("month", "cohort_month").alias("months_since")
        )
        .agg(total("cohort_size").alias("cohort_size"), total("paying").alias("paying"))
        .withColumn("paying_share", F.col("paying") / F.col("cohort_size"))
    )


def compute_survival_curves(
    records: DataFrame, signups: DataFrame, as_of: date
) -> DataFrame:
    """Compute Kaplan-Meier curves for paid subscriptions, with and without a signup coupon.

    A subscription lasts from the first conversion to the first cancellation on or after it.
    Active subscriptions are right-censored on the day before ``as_of``.
    """
    subscriptions = (
        records.filter(all_not_null("email"))
        .filter(is_effective(as_of) & F.col("status").isin(CONVERSION, CANCELED))
        .groupBy("email")
        .agg(
            F.min(F.when(has_status(CONVERSION), F.col("status_date"))).alias("start"),
            collect_status_dates(CANCELED).alias("cancellations"),
        )
        .filter(all_not_null("start"))
        .withColumn("end", first_on_or_after("cancellations", F.col("start")))
    )
    coupon_users = signups.filter(has_coupon()).select("email").distinct()
    tenure = F.datediff(F.coalesce("end", F.lit(shift_days(as_of, -1))), "start")
    outcome_counts = (
        subscriptions.join(
            coupon_users.withColumn("coupon", F.lit(True)), "email", "left"
        )
        .groupBy(
            F.col("coupon").isNotNull().alias("with_coupon"),
            tenure.alias("tenure_days"),
        )
        .agg(
            F.count("end").alias("canceled"),
            F.count_if(F.isnull("end")).alias("censored"),
        )
    )
    tenure_asc_window = Window.partitionBy("with_coupon").orderBy("tenure_days")
    tenure_desc_window = Window.partitionBy("with_coupon").orderBy(
        F.desc("tenure_days")
    )
    at_risk = F.sum(F.col("canceled") + F.col("censored")).over(tenure_desc_window)
    survival = F.product(1 - F.col("canceled") / F.col("at_risk")).over(
        tenure_asc_window
    )
    return outcome_counts.withColumn("at_risk", at_risk).select(
        "with_coupon",
        "tenure_days",
        "at_risk",
        "canceled",
        "censored",
        survival.alias("survival"),
    )
