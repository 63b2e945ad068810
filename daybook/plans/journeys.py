"""Jobs that join subscribers with their usage events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.dates import DEFAULT_DATES, ReportDates
from daybook.operators.journeys import repeat_trials, subscribers
from daybook.sinks.output import Output
from daybook.sources.tables import Source, Tables


def load_journey_inputs(tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load signups, status records and events."""
    return tables["trial_signups"], tables["signup_churn"], tables.events()


def activation_funnel(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Compute the funnel of first view, first click and conversion for each weekly signup cohort.

    A stage counts only on or after the day of the previous stage, so the counts never increase.
    """
    return subscribers.compute_activation_funnel(
        *load_journey_inputs(Tables(spark, source)), dates.as_of
    )


def usage_by_status(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Aggregate monthly views and clicks by subscription status as of the event day.

    Every event counts once. Usage not matched to a subscriber with a status is reported as unknown.
    """
    return subscribers.aggregate_usage_by_status(
        *load_journey_inputs(Tables(spark, source)), dates.as_of
    )


def usage_before_cancel(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Aggregate weekly usage over the eight weeks before paying subscribers cancel.

    Week 1 is the seven days before a subscriber's first cancellation after converting.
    """
    return subscribers.aggregate_usage_before_cancel(
        *load_journey_inputs(Tables(spark, source)), dates.as_of
    )


def dormant_subscribers(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Find paying subscribers who have not used the product in the last month.

    They are candidates for re-engagement before they cancel. Subscribers with no known visitor id
    are included, with 0 visitors.
    """
    return subscribers.find_dormant_subscribers(
        *load_journey_inputs(Tables(spark, source)), dates.as_of
    )


def subscriber_profile(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write one row per subscriber with signups, status dates, coupons and usage.

    No date filter is applied. The denormalized table lets common queries avoid a five-table join.
    """
    tables = Tables(spark, source)
    signups, status_records, events = load_journey_inputs(tables)
    profiles = subscribers.build_subscriber_profiles(
        signups, status_records, tables["coupon_activity"], events
    )
    return Output(spark, output).replace("subscriber_profiles", profiles)


def repeat_trial_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster emails by shared devices to find people who sign up for repeated trials.

    Clusters are connected components with no limit on path length. No device is excluded, so a
    widely shared device merges all of its users into one cluster.
    """
    return repeat_trials.cluster_emails_by_device(
        Tables(spark, source)["trial_signups"]
    )
