"""Signup, subscription status and churn jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from daybook import session
from daybook.dates import DEFAULT_DATES, ReportDates
from daybook.functions import sketches
from daybook.operators.report import metrics
from daybook.operators.subscriptions import (
    churn,
    lifecycle,
    retention,
    signups,
    timeline,
)
from daybook.scratch import materialize
from daybook.settings import DEFAULT_SETTINGS, ExtractSettings
from daybook.sinks.output import Output
from daybook.sinks.upsert import UpsertTable
from daybook.sources import extract
from daybook.sources.schemas import conform_to_schema
from daybook.sources.tables import Folder, Source, Tables


def _load_status_intervals(
    spark: SparkSession, source: Source, dates: ReportDates
) -> DataFrame:
    return timeline.build_status_intervals(
        Tables(spark, source)["signup_churn"], dates.as_of
    )


def churn_stats(
    spark: SparkSession,
    source: Source,
    dates: ReportDates = DEFAULT_DATES,
    settings: ExtractSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count distinct subscribers per status over all time, the last week and the last month.

    An email is counted under every status it has a record for. The past_due counts do not filter
    on status: they include every subscriber with a recent record.
    """
    status_records = extract.status_records(Tables(spark, source))
    return churn.compute_churn_counts(
        status_records, dates.as_of, settings.status_of_measure
    )


def churn_members(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """List the subscribers included in each of the 15 churn counts, for follow-up.

    Each email is returned with its latest qualifying date.
    """
    return churn.get_churn_members(Tables(spark, source)["signup_churn"], dates.as_of)


def period_flags(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Flag the report periods each status date falls in, to explain why a record is counted."""
    return churn.flag_periods(Tables(spark, source)["signup_churn"], dates.as_of)


def churn_stats_backfill(
    spark: SparkSession,
    source: Source,
    dates: ReportDates = DEFAULT_DATES,
    output: str | None = None,
) -> DataFrame:
    """Backfill the 15 churn counts for every past report day.

    Counts are point-in-time: each day uses only records loaded by the end of that day, so the
    history matches the original reports and ignores data that arrived later.
    """
    days = dates.history_days
    history = churn.churn_history(Tables(spark, source)["signup_churn"], days)
    return Output(spark, output).replace_range(
        "churn_history", history, "report_day", days
    )


def churn_stats_approx(
    spark: SparkSession,
    source: Source,
    dates: ReportDates = DEFAULT_DATES,
    output: str | None = None,
) -> DataFrame:
    """Write a sketch per status and day, and estimate the churn counts from the sketches alone.

    File sources are processed incrementally: later runs read only new or modified files, whatever
    dates they contain. Catalog and database sources have no files to track and require a full
    scan. Neither mode misses records, and reprocessing a record is idempotent.
    """
    sink = Output(spark, output)
    tables = Tables(spark, source)
    merge_keys = ["status", "status_date"]
    summaries = UpsertTable(sink, "churn_summaries", churn.SUMMARIES_SCHEMA, merge_keys)

    def update_summaries(status_records: DataFrame) -> None:
        with session.defaults(spark, sketches.BUILD_SETTINGS):
            daily_summaries = churn.daily_summaries(status_records)
            summaries.merge(uuid.uuid4().hex, daily_summaries, churn.combine_summaries)

    if isinstance(folder := tables.source, Folder):
        processed_files = UpsertTable(
            sink, "churn_summary_files", "path string, version long", ["path"]
        )
        pending_files = materialize(
            folder.list_files(spark, "signup_churn").subtract(processed_files.read())
        )
        if paths := [file["path"] for file in pending_files.collect()]:
            update_summaries(
                conform_to_schema(
                    folder.read_files(spark, "signup_churn", paths), "signup_churn"
                )
            )
            processed_files.upsert(uuid.uuid4().hex, pending_files)
    else:
        update_summaries(extract.status_records(tables))
    estimates = churn.estimate_counts(summaries.read(), dates.as_of)
    return sink.replace_day("churn_estimates", estimates, dates.report_day)


def signup_stats(
    spark: SparkSession,
    source: Source,
    dates: ReportDates = DEFAULT_DATES,
    settings: ExtractSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count trial signups without a coupon, with a coupon and in total for three periods.

    Counts rows rather than distinct subscribers, and excludes signups on or after the run date. A
    period without signups returns null, null and 0 respectively.
    """
    signups_df = extract.read_signups(Tables(spark, source))
    return signups.compute_signup_counts(signups_df, dates.as_of, settings.no_coupon)


def signup_metrics(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return the nine signup counts as named metrics."""
    return metrics.build_signup_metrics(signup_stats(spark, source, dates))


def signup_stats_backfill(
    spark: SparkSession,
    source: Source,
    dates: ReportDates = DEFAULT_DATES,
    output: str | None = None,
) -> DataFrame:
    """Backfill the signup counts for every past report day.

    Counts are point-in-time: each day uses only signups loaded by the end of that day.
    """
    days = dates.history_days
    history = signups.build_signup_history(Tables(spark, source)["trial_signups"], days)
    return Output(spark, output).replace_range(
        "signup_history", history, "report_day", days
    )


def signup_rollup(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Roll up signups by month and coupon, with subtotals and distinct subscribers per level.

    A subscriber can sign up more than once, so distinct counts are not additive and are computed
    separately at each level.
    """
    return signups.rollup_by_month_and_coupon(
        Tables(spark, source)["trial_signups"], dates.as_of
    )


def signup_anomaly_days(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Flag days whose signup counts are outliers relative to the preceding four weeks.

    Signups with and without a coupon are evaluated separately. A count more than three standard
    deviations above or below the mean suggests a campaign or broken tracking.
    """
    return signups.detect_daily_anomalies(
        Tables(spark, source)["trial_signups"], dates.history_days
    )


def status_intervals(
    spark: SparkSession,
    source: Source,
    dates: ReportDates = DEFAULT_DATES,
    output: str | None = None,
) -> DataFrame:
    """Write each subscriber's history as contiguous, non-overlapping status intervals.

    Renewals are merged into one interval. The end date is exclusive, and null for the current
    interval, so a range predicate gives the status on any day.
    """
    intervals = _load_status_intervals(spark, source, dates).drop("next_status")
    return Output(spark, output).replace("status_intervals", intervals)


def status_transitions(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Compute monthly status transitions and the time spent in the previous status.

    Initial statuses and renewals are not counted as transitions.
    """
    return lifecycle.compute_status_transitions(
        _load_status_intervals(spark, source, dates)
    )


def status_headcount_daily(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Count subscribers per status and day.

    The snapshot has only current counts. Here each status is carried forward until the
    subscriber's next status change.
    """
    return lifecycle.compute_daily_headcount(
        _load_status_intervals(spark, source, dates), dates.history_days
    )


def past_due_recovery(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Summarize the duration and outcome of actual past-due episodes.

    An episode ends as recovered, canceled or other, or is still open. The report's past_due counts
    cannot show this because they do not filter on status.
    """
    return lifecycle.summarize_past_due_outcomes(
        _load_status_intervals(spark, source, dates), dates.as_of
    )


def status_mix_projection(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Project the status distribution twelve months ahead from observed monthly transitions.

    Assumes no new signups, so the projection covers only the current subscriber base.
    """
    return lifecycle.project_status_distribution(
        _load_status_intervals(spark, source, dates), dates.history_days
    )


def monthly_churn_rate(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Reconcile paying subscriber counts by month and compute the churn rate.

    Only month-end statuses are compared. Closing = opening + new + reactivated - churned, and the
    churn rate is churned / opening.
    """
    return retention.compute_monthly_churn(
        _load_status_intervals(spark, source, dates), dates.history_days
    )


def signup_cohort_retention(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Compute the share of each monthly signup cohort that is paying at each later month end.

    An email's cohort is the month of its first signup. The current month ends on the report day.
    """
    first_signups = signups.get_first_signup_days(
        Tables(spark, source)["trial_signups"], dates.as_of
    )
    return retention.compute_cohort_retention(
        first_signups, _load_status_intervals(spark, source, dates), dates.as_of
    )


def subscription_survival(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Compute survival curves for paid subscriptions with and without a coupon.

    Ongoing subscriptions are right-censored at their observed duration. Averaging only the ended
    subscriptions would exclude the longest-lived ones.
    """
    tables = Tables(spark, source)
    return retention.compute_survival_curves(
        tables["signup_churn"], tables["trial_signups"], dates.as_of
    )
