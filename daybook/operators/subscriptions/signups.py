"""Trial signups by period, month and day. Signup counts are not deduplicated by person."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.dates import DayRange, shift_days
from daybook.functions import periods
from daybook.functions.coupon_codes import NO_COUPON, code_or_label, has_coupon
from daybook.functions.expressions import (
    all_not_null,
    make_struct,
    explode_structs,
    total,
)
from daybook.operators.joins import union_by_name
from daybook.operators.spans import build_span, sum_spans_by_day

PERIODS = ("all", "last_week", "last_month")
SIGNUP_COUNTS = (
    "new_signups_without_coupon",
    "new_signups_with_coupon",
    "total_new_signups",
)

BASELINE_DAYS = 28
ANOMALY_Z_THRESHOLD = 3.0


def filter_signups_before(signups: DataFrame, as_of: date) -> DataFrame:
    return signups.filter(F.col("signup_date") < periods.midnight(as_of))


def get_first_signup_days(signups: DataFrame, as_of: date) -> DataFrame:
    """Return ``(email, signup_day)`` for each email's earliest signup before ``as_of``."""
    return (
        filter_signups_before(signups, as_of)
        .filter(all_not_null("email"))
        .groupBy("email")
        .agg(F.min(periods.day_of("signup_date")).alias("signup_day"))
    )


def _unpivot_periods() -> Column:
    """Unpivot the ``{period}_total`` and ``{period}_coupon`` columns into one row per period.

    An empty period has null counts with and without a coupon, and a total of 0.
    """

    def build_period_struct(period: str) -> Column:
        signups = F.col(f"{period}_total")
        with_coupon = F.col(f"{period}_coupon")
        return make_struct(
            period=period,
            new_signups_without_coupon=F.when(signups > 0, signups - with_coupon),
            new_signups_with_coupon=F.when(signups > 0, with_coupon),
            total_new_signups=signups,
        )

    return explode_structs(*map(build_period_struct, PERIODS))


def compute_signup_counts(
    signups: DataFrame, as_of: date, no_coupon_label: str = NO_COUPON
) -> DataFrame:
    """Count non-coupon, coupon and total signups for the three periods in a single scan."""
    day = periods.day_of("signup_date")
    with_coupon = has_coupon(label=no_coupon_label)
    predicates = (
        periods.through_yesterday,
        periods.in_last_week,
        periods.in_last_month,
    )
    counts = []
    for period, predicate in zip(PERIODS, predicates):
        counts.append(F.count_if(predicate(day, as_of)).alias(f"{period}_total"))
        counts.append(
            F.count_if(predicate(day, as_of) & with_coupon).alias(f"{period}_coupon")
        )
    return filter_signups_before(signups, as_of).agg(*counts).select(_unpivot_periods())


def build_signup_history(
    signups: DataFrame, days: DayRange, no_coupon_label: str = NO_COUPON
) -> DataFrame:
    """Backfill ``compute_signup_counts`` for each report day from the rows loaded by that day."""
    day = periods.day_of("signup_date")
    daily_counts = (
        filter_signups_before(signups, shift_days(days.last, 1))
        .groupBy(
            day.alias("day"),
            F.greatest(day, periods.day_of("loaded_at")).alias("visible"),
        )
        .agg(
            F.count("*").alias("total"),
            F.count_if(has_coupon(label=no_coupon_label)).alias("coupon"),
        )
    )
    span_ends = (
        None,
        periods.last_weekly_report(F.col("day")),
        periods.last_monthly_report(F.col("day")),
    )
    spans = {
        f"{period}_{measure}": build_span(
            f"{period}_{measure}", F.col("visible"), span_end, F.col(measure)
        )
        for period, span_end in zip(PERIODS, span_ends)
        for measure in ("total", "coupon")
    }
    totals = sum_spans_by_day(
        daily_counts.select(explode_structs(*spans.values())), list(spans), days
    )
    return totals.select(F.col("day").alias("report_day"), _unpivot_periods())


def aggregate_weekly_windows(signups: DataFrame) -> DataFrame:
    """Count last-week signups per report day, omitting empty windows. Supports streaming input."""
    day = periods.day_of("signup_date")
    return (
        signups.select(
            F.explode(F.sequence(day, periods.last_weekly_report(day))).alias(
                "report_day"
            ),
            has_coupon().alias("with_coupon"),
        )
        .groupBy("report_day")
        .agg(
            F.count_if(~F.col("with_coupon")).alias("new_signups_without_coupon"),
            F.count_if("with_coupon").alias("new_signups_with_coupon"),
            F.count("*").alias("total_new_signups"),
        )
        .select(
            F.date_sub("report_day", periods.WEEK_DAYS - 1).alias("window_start"), "*"
        )
    )


def rollup_by_month_and_coupon(signups: DataFrame, as_of: date) -> DataFrame:
    """Count signups and distinct emails by month and coupon, with subtotals and a grand total."""
    grouping_level = F.get(
        F.array(*map(F.lit, ("month_coupon", "month", "coupon", "total"))),
        F.grouping_id().cast("int"),
    )
    cube_counts = (
        filter_signups_before(signups, as_of)
        .select(
            periods.month_start(periods.day_of("signup_date")).alias("month_start"),
            code_or_label().alias("coupon_code"),
            "email",
        )
        .cube("month_start", "coupon_code")
        .agg(
            grouping_level.alias("level"),
            F.count("*").alias("signups"),
            F.count_distinct("email").alias("emails"),
        )
    )
    # A cube over empty input has no grand total row, but the report always needs one.
    grand_total = signups.sparkSession.range(1).select(F.lit("total").alias("level"))
    return (
        union_by_name(cube_counts, grand_total)
        .groupBy("level", "month_start", "coupon_code")
        .agg(total("signups").alias("signups"), total("emails").alias("emails"))
    )


def build_daily_series(signups: DataFrame, days: DayRange) -> DataFrame:
    """Return ``(signup_day, with_coupon, signups)`` for each day in a range, zero-filling gaps."""
    signups_in_range = filter_signups_before(signups, shift_days(days.last, 1)).filter(
        F.col("signup_date") >= periods.midnight(days.first)
    )
    signup_rows = signups_in_range.select(
        periods.day_of("signup_date").alias("signup_day"),
        has_coupon().alias("with_coupon"),
        F.lit(1).alias("signups"),
    )
    date_spine = (
        signups.sparkSession.range(1)
        .select(days.each_day().alias("signup_day"))
        .withColumn("with_coupon", F.explode(F.lit([False, True])))
    )
    return (
        union_by_name(signup_rows, date_spine)
        .groupBy("signup_day", "with_coupon")
        .agg(total("signups").alias("signups"))
    )


def detect_daily_anomalies(signups: DataFrame, days: DayRange) -> DataFrame:
    """Flag anomalous daily signup counts by z-score against the preceding four weeks.

    The first four weeks of ``days`` only provide the baseline and are excluded from the output.
    """
    baseline_window = (
        Window.partitionBy("with_coupon")
        .orderBy("signup_day")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    z_score = F.try_divide(F.col("signups") - F.col("usual"), F.col("spread"))
    return (
        build_daily_series(signups, days)
        .withColumns(
            {
                "usual": F.avg("signups").over(baseline_window),
                "spread": F.stddev_samp("signups").over(baseline_window),
            }
        )
        .filter(F.col("signup_day") >= shift_days(days.first, BASELINE_DAYS))
        .withColumn("z_score", z_score)
        .withColumn(
            "unusual", F.coalesce(F.abs("z_score") > ANOMALY_Z_THRESHOLD, F.lit(False))
        )
    )
