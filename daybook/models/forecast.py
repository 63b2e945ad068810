"""Forecast daily signups as a linear trend with multiplicative weekday seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daybook.functions.expressions import zero_if_null

FORECAST_DAYS = 28
BASELINE_DAYS = 28

# Training uses the full history, with weights that decay exponentially at this half-life.
HALF_LIFE_DAYS = 120

# A day is treated as a campaign outlier and excluded from training if it exceeds this multiple of
# the centered rolling median for its weekday by more than three Poisson standard deviations.
CAMPAIGN_MULTIPLE = 1.5


def forecast(series: DataFrame, start_date: date) -> DataFrame:
    """Return the rows from ``start_date`` onward with ``forecast`` and ``baseline`` columns.

    Args:
        series: Output of ``signups.build_daily_series``. Only days before ``start_date`` are
            used for training.
    """
    day = F.col("day")
    past_signups = F.col("past")
    training_signups = F.col("ordinary")
    series_window = Window.partitionBy("with_coupon")
    weekday_window = Window.partitionBy("with_coupon", F.weekday("signup_day"))

    has_launched = day >= F.min(F.when(past_signups > 0, day)).over(series_window)
    median = F.percentile(past_signups, 0.5).over(
        weekday_window.orderBy(day).rowsBetween(-3, 3)
    )
    is_inlier = past_signups <= CAMPAIGN_MULTIPLE * median + 3 * F.sqrt(median + 1)

    def weighted_sum(value: Column, window: WindowSpec) -> Column:
        weight = F.when(training_signups.isNotNull(), F.pow(2, day / HALF_LIFE_DAYS))
        return zero_if_null(F.sum(weight * value).over(window))

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(
            weighted_sum(value, series_window), weighted_sum(F.lit(1), series_window)
        )

    offset, level = F.col("offset"), F.col("level")
    has_slope = F.count(training_signups).over(series_window) > 1
    slope = F.when(
        has_slope,
        F.try_divide(
            weighted_mean(offset * (training_signups - level)), weighted_mean(offset**2)
        ),
    )
    trend = F.greatest(level + zero_if_null(slope) * offset, F.lit(0.0))

    # Add-one smoothing shrinks the factor towards 1 for weekdays with little history.
    expected_signups = weighted_sum(F.col("trend"), weekday_window)
    weekday_factor = (weighted_sum(training_signups, weekday_window) + 1) / (
        expected_signups + 1
    )
    return (
        series.withColumn("day", F.datediff("signup_day", F.lit(start_date)))
        .withColumn("past", F.when(day < 0, F.col("signups")))
        .withColumn(
            "baseline",
            F.avg(F.when(day >= -BASELINE_DAYS, past_signups)).over(series_window),
        )
        .withColumn("ordinary", F.when(has_launched & is_inlier, past_signups))
        .withColumns(
            {
                "offset": day - weighted_mean(day),
                "level": weighted_mean(training_signups),
            }
        )
        .withColumn("trend", trend)
        .withColumn("forecast", F.col("trend") * weekday_factor)
        .filter(day >= 0)
        .select(*series.columns, "forecast", "baseline")
    )


def evaluate_forecast(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and of the baseline (recent daily mean)."""
    return forecasts.agg(
        F.avg(F.abs(F.col("signups") - F.col("forecast"))).alias("mean_error"),
        F.avg(F.abs(F.col("signups") - F.col("baseline"))).alias("baseline_mean_error"),
    )
