"""Estimate the incremental conversions from each coupon by stratified comparison of signups.

Signups are stratified by pre-treatment covariates: signup month, weekday or weekend, and prior
device usage. Usage during the trial is deliberately excluded because the coupon may affect it.
Coupons are not randomly assigned, so the estimate is causal only to the extent that the strata
control for confounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.coupon_codes import has_coupon
from daybook.functions.event_kinds import is_activity
from daybook.functions.expressions import all_not_null, total
from daybook.operators.joins import join_lookup
from daybook.scratch import materialize

PRIOR_USE_DAYS = 28

# Prior weight, in signups, for shrinking a stratum's control (no coupon) rate towards its month's.
SHRINKAGE = 5

Z_95 = 1.96

_STRATUM = ["month", "weekend", "prior_use"]


def stratify(trials: DataFrame, events: DataFrame) -> DataFrame:
    """Count mature trials from ``trials.first_trials`` and conversions per code and stratum."""
    active_days = (
        events.filter(is_activity())
        .groupBy("visitor_id")
        .agg(F.collect_set("event_day").alias("days"))
    )
    prior_days = F.filter(
        "days", lambda day: F.datediff("signup_day", day).between(1, PRIOR_USE_DAYS)
    )
    prior_use = (
        F.when(F.isnull("visitor_id"), "no device")
        .when(F.size(prior_days) > 3, "regular")
        .when(F.size(prior_days) > 0, "some")
        .otherwise("none")
    )
    return (
        join_lookup(
            trials.filter(all_not_null("converted")), active_days, "visitor_id", "left"
        )
        .groupBy(
            "coupon_code",
            F.trunc("signup_day", "month").alias("month"),
            (F.weekday("signup_day") >= 5).alias("weekend"),
            prior_use.alias("prior_use"),
        )
        .agg(F.count("*").alias("trials"), F.count_if("converted").alias("conversions"))
    )


def estimate_uplift(strata: DataFrame, signups: DataFrame) -> DataFrame:
    """Compare each coupon's conversions with those expected for the same signups without it.

    Returns:
        Columns ``coupon_code, trials, conversions, expected_conversions, extra_conversions, uplift,
        uplift_low, uplift_high``. ``uplift`` is incremental conversions per trial, with a 95%
        confidence interval. Every coupon in ``signups`` has a row. Its estimates are null if it
        has no mature trials, or has one in a month with no control trials.
    """
    strata = materialize(strata)
    month_window = Window.partitionBy("month")
    month_rate = F.try_divide(
        F.sum("converts").over(month_window), F.sum("controls").over(month_window)
    )
    smoothed_controls = F.col("controls") + SHRINKAGE
    control_rates = (
        strata.groupBy(*_STRATUM)
        .agg(
            total("trials", ~has_coupon()).alias("controls"),
            total("conversions", ~has_coupon()).alias("converts"),
        )
        .withColumn(
            "rate", (F.col("converts") + SHRINKAGE * month_rate) / smoothed_controls
        )
    )

    trials, rate = F.col("trials"), F.col("rate")
    expected = F.col("expected_conversions")
    uplift = F.col("uplift")
    # Combine both rates' Wilson margins into an interval for their difference (Newcombe, 1998).
    observed_below, observed_above = _wilson_margins(
        F.col("conversions") / trials, trials
    )
    expected_below, expected_above = _wilson_margins(
        expected / trials, F.col("effective_controls")
    )
    estimates = (
        join_lookup(strata.filter(has_coupon()), control_rates, _STRATUM)
        .groupBy("coupon_code")
        .agg(
            F.sum(trials).alias("trials"),
            F.sum("conversions").alias("conversions"),
            F.when(F.every(rate.isNotNull()), F.sum(trials * rate)).alias(
                "expected_conversions"
            ),
            (F.sum(trials) ** 2 / F.sum(trials**2 / smoothed_controls)).alias(
                "effective_controls"
            ),
        )
        .withColumn("extra_conversions", F.col("conversions") - expected)
        .withColumn("uplift", F.col("extra_conversions") / trials)
        .withColumn("uplift_low", uplift - F.hypot(observed_below, expected_above))
        .withColumn("uplift_high", uplift + F.hypot(observed_above, expected_below))
        .drop("effective_controls")
    )
    codes = signups.filter(has_coupon()).select("coupon_code").distinct()
    return codes.join(estimates, "coupon_code", "left").fillna(
        0, ["trials", "conversions"]
    )


def _wilson_margins(rate: Column, sample_size: Column) -> tuple[Column, Column]:
    """Return the lower and upper margins of a rate's Wilson interval, which stays in [0, 1]."""
    z2_over_n = Z_95**2 / sample_size
    centre = (rate + z2_over_n / 2) / (1 + z2_over_n)
    half_width = F.sqrt(z2_over_n * rate * (1 - rate) + z2_over_n**2 / 4) / (
        1 + z2_over_n
    )
    return rate - centre + half_width, centre + half_width - rate
