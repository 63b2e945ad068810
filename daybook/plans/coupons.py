"""Coupon performance and audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.dates import DEFAULT_DATES, ReportDates
from daybook.operators.coupons import audit, performance
from daybook.operators.report import metrics
from daybook.sinks.output import Output
from daybook.sources import extract
from daybook.sources.tables import Source, Tables


def coupon_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct users per coupon code, including the codes that the report drops."""
    return performance.active_users(extract.read_coupon_uses(Tables(spark, source)))


def coupon_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Join each coupon's distinct user count with its lifetime trials, conversions and rate.

    The lifetime metrics are copied from upstream. A code missing from either side of the join is
    dropped, and a code with several ``coupon_rates`` rows appears once per row.
    """
    tables = Tables(spark, source)
    return performance.users_and_rates(
        extract.read_coupon_uses(tables), tables["coupon_rates"]
    )


def coupon_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return each coupon's four statistics as named metrics."""
    return metrics.build_coupon_metrics(coupon_stats(spark, source))


def headline_backfill(
    spark: SparkSession,
    source: Source,
    dates: ReportDates = DEFAULT_DATES,
    output: str | None = None,
) -> DataFrame:
    """Backfill the chat message's three coupon totals for every past report day.

    Each day includes only the coupon uses loaded by the end of that day. Trials have no history
    upstream, so the current values are used for all days.
    """
    tables = Tables(spark, source)
    days = dates.history_days
    history = performance.headline_history(
        tables["coupon_activity"], tables["coupon_rates"], days
    )
    return Output(spark, output).replace_range(
        "headline_history", history, "report_day", days
    )


def coupon_conversion_rates(
    spark: SparkSession,
    source: Source,
    dates: ReportDates = DEFAULT_DATES,
    output: str | None = None,
) -> DataFrame:
    """Write each coupon's trials, conversions, rate and time to convert, computed from raw records.

    Unlike the upstream rates, these can be traced to source rows, so they serve as a cross-check.
    """
    tables = Tables(spark, source)
    rates = performance.conversion_rates(
        tables["trial_signups"], tables["signup_churn"], dates.as_of
    )
    return Output(spark, output).replace("coupon_conversion_rates", rates)


def conversion_attribution(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Attribute each subscriber's first conversion to the last coupon entered before it.

    A coupon entered on the day of the conversion counts. A subscriber who entered none is
    included with a null code.
    """
    tables = Tables(spark, source)
    return performance.last_touch_attribution(
        tables["signup_churn"], tables["coupon_activity"], dates.as_of
    )


def top_coupons_weekly(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return the top five coupons by signups for each week.

    Weeks start on Monday. The share is relative to all of the week's signups with a coupon.
    """
    return performance.weekly_top(Tables(spark, source)["trial_signups"], dates.as_of)


def coupon_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Find coupons with overlapping users, to detect stacking and competing campaigns.

    Only codes with at least one user in common are included.
    """
    return performance.shared_users(Tables(spark, source)["coupon_activity"])


def coupon_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Identify the codes that the report silently drops, duplicates or misstates.

    Each code gets the first finding that applies: no_rate, no_users, several_rates, bad_rate or
    ok.
    """
    tables = Tables(spark, source)
    return audit.reconcile_sources(
        tables["coupon_activity"], tables["coupon_rates"], tables["trial_signups"]
    )


def coupon_code_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Map coupon code variants to their canonical spelling.

    The report counts every spelling as a separate coupon. Spellings are variants of the same code
    if they differ only in case or in surrounding whitespace.
    """
    tables = Tables(spark, source)
    return audit.code_variants(tables["coupon_activity"], tables["trial_signups"])


def active_user_overcount(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the chat message's active user total with the deduplicated user count.

    The reported total counts a user once per coupon and once per spelling of their email, and
    omits users whose codes have no rates.
    """
    tables = Tables(spark, source)
    return audit.active_user_overcount(
        tables["coupon_activity"], tables["coupon_rates"]
    )
