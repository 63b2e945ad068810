"""Daily report jobs: extract metrics, aggregate usage, and publish both with the chat message."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.dates import DEFAULT_DATES, DayRange, ReportDates, shift_days
from daybook.operators.coupons import performance
from daybook.operators.messages import chat, payloads
from daybook.operators.report import metrics, snapshot
from daybook.operators.subscriptions import churn, signups
from daybook.operators.usage import totals
from daybook.plans.usage import CLICKS, VIEWS, load_usage_inputs
from daybook.scratch import materialize
from daybook.session import run_concurrently
from daybook.settings import DEFAULT_SETTINGS, ExtractSettings
from daybook.sinks.alerts import alert_on_failure, record_failure
from daybook.sinks.inbox import deliver
from daybook.sinks.output import Output
from daybook.sources import extract
from daybook.sources.schemas import USAGE_TABLES
from daybook.sources.tables import Source, Tables

METRICS = "metrics"
PAYLOAD = "payload"
OUTBOX = "daily_outbox"
INBOX = "inbox"


class MissingSnapshot(RuntimeError):
    """There are no headline counters to report, so nothing is published."""

    def __init__(self, as_of: date) -> None:
        super().__init__(f"stats_daily has no snapshot before {as_of}")


def kpi_snapshot(
    spark: SparkSession,
    source: Source,
    dates: ReportDates = DEFAULT_DATES,
    settings: ExtractSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the latest snapshot of the 13 KPI counters, labeled with the report date.

    The counters are maintained upstream and passed through unchanged. A stale snapshot is still
    used. The result is empty if no snapshot exists.
    """
    snapshots = extract.read_snapshots(Tables(spark, source), settings.counters)
    return snapshot.get_latest_snapshot(snapshots, dates.as_of)


def daily_metrics(
    spark: SparkSession,
    source: Source,
    dates: ReportDates = DEFAULT_DATES,
    output: str | None = None,
    settings: ExtractSettings = DEFAULT_SETTINGS,
    inbox: str | None = None,
) -> DataFrame:
    """Extract the day's named metrics, publish them, and deliver their JSON payload.

    This covers the report's warehouse metrics: 38 fixed metrics plus four per coupon. If there is
    no snapshot, the job fails and writes only an alert. The payload is delivered last, to the
    inbox that ``report_outbox`` reads, which defaults to ``inbox`` under the output directory.
    """
    sink = Output(spark, output)
    with alert_on_failure(sink, "daily_metrics", f"report of {dates.report_day}"):
        metrics_df = _extract_metrics(
            spark, Tables(spark, source), dates.as_of, settings
        )
        published = sink.publish_day(
            _build_extract_tables(metrics_df), dates.report_day
        )
        deliver(
            Output(spark, inbox or sink.location(INBOX)),
            settings.sender_id,
            published[PAYLOAD],
        )
    return published[METRICS]


def payload_json(
    spark: SparkSession,
    source: Source,
    dates: ReportDates = DEFAULT_DATES,
    output: str | None = None,
    settings: ExtractSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the day's metrics as a flat JSON object for the notification job.

    Counts are serialized as integers and null metrics as JSON nulls, so the consumer can
    distinguish zero from unknown.
    """
    sink = Output(spark, output)
    with alert_on_failure(sink, "payload_json", f"report of {dates.report_day}"):
        payload = payloads.encode(
            _extract_metrics(spark, Tables(spark, source), dates.as_of, settings)
        )
        return sink.replace_day(PAYLOAD, payload, dates.report_day)


def report_text(
    spark: SparkSession,
    source: Source,
    dates: ReportDates = DEFAULT_DATES,
    settings: ExtractSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Preview the day's six-line message without publishing anything."""
    return chat.render_metrics(
        _extract_metrics(spark, Tables(spark, source), dates.as_of, settings)
    )


def daily_report(
    spark: SparkSession,
    source: Source,
    dates: ReportDates = DEFAULT_DATES,
    output: str | None = None,
    settings: ExtractSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the full report: metrics, views, clicks, payload and message.

    The five tables are published atomically, so a failed run queues no message. A rerun
    overwrites only its report day. Returns the published data as one long-format table.
    """
    sink = Output(spark, output)
    report_day = dates.report_day
    with alert_on_failure(sink, "daily_report", f"report of {report_day}"):
        tables = Tables(spark, source).check(*USAGE_TABLES)
        metrics_df, usage_totals = run_concurrently(
            spark,
            lambda: _extract_metrics(spark, tables, dates.as_of, settings),
            lambda: materialize(
                totals.compute_target_totals(
                    *load_usage_inputs(tables), dates.usage_days
                )
            ),
        )
        report_tables = {
            **_build_extract_tables(metrics_df),
            VIEWS: totals.build_views_table(usage_totals),
            CLICKS: totals.build_clicks_table(usage_totals),
            OUTBOX: chat.render_metrics(metrics_df).withColumn(
                "body", chat.build_webhook_body()
            ),
        }
        published = sink.publish_day(report_tables, report_day)
    return metrics.union_report_tables(
        report_day,
        published[METRICS],
        published[VIEWS],
        published[CLICKS],
        published[OUTBOX],
    )


def catch_up(
    spark: SparkSession,
    source: Source,
    runs: DayRange,
    output: str | None = None,
    settings: ExtractSettings = DEFAULT_SETTINGS,
    inbox: str | None = None,
) -> DataFrame:
    """Backfill the extract for scheduled days left unpublished by an outage.

    Each day uses only rows loaded before its scheduled run, so the results match what on-time runs
    would have written. Missing days are computed together to share table scans, then published
    individually. A day without a snapshot is skipped with an alert. Finally, any undelivered
    payloads for the scheduled days are delivered.
    """
    sink = Output(spark, output)
    scheduled_days = [shift_days(as_of, -1) for as_of in runs]
    with alert_on_failure(sink, "catch_up", f"reports from {scheduled_days[0]} on"):
        if missing_days := sorted(set(scheduled_days) - set(sink.published_days())):
            _publish_past_days(Tables(spark, source), missing_days, sink, settings)
        published_payloads = sink.published(PAYLOAD, "report_day date, payload string")
        scheduled_payloads = published_payloads.filter(
            F.col("report_day").isin(scheduled_days)
        )
        deliver(
            Output(spark, inbox or sink.location(INBOX)),
            settings.sender_id,
            scheduled_payloads,
        )
    return read_metrics_history(sink)


def read_metrics_history(output: Output) -> DataFrame:
    """Read the metrics for all published days, excluding incomplete runs."""
    return output.published(METRICS, metrics.METRICS_SCHEMA)


def _extract_metrics(
    spark: SparkSession, tables: Tables, as_of: date, settings: ExtractSettings
) -> DataFrame:
    """Compute the metric set for a single run."""

    def load_latest_snapshot() -> DataFrame:
        latest_snapshot = snapshot.get_latest_snapshot(
            extract.read_snapshots(tables, settings.counters), as_of
        )
        if latest_snapshot.isEmpty():
            raise MissingSnapshot(as_of)
        return latest_snapshot

    status_by_measure = settings.status_of_measure
    metric_inputs = run_concurrently(
        spark,
        load_latest_snapshot,
        lambda: churn.compute_churn_counts(
            extract.status_records(tables), as_of, status_by_measure
        ),
        lambda: performance.users_and_rates(
            extract.read_coupon_uses(tables), tables["coupon_rates"]
        ),
        lambda: signups.compute_signup_counts(
            extract.read_signups(tables), as_of, settings.no_coupon
        ),
    )
    metrics_df = metrics.build_metric_set(*metric_inputs)
    return materialize(
        metrics_df.select(F.lit(shift_days(as_of, -1)).alias("report_day"), "*")
    )


def _publish_past_days(
    tables: Tables, report_days: list[date], output: Output, settings: ExtractSettings
) -> None:
    days = DayRange(min(report_days), max(report_days))
    snapshot_days = tables.select("stats_daily", "snapshot_day")
    activity = tables["coupon_activity"]
    rates = tables["coupon_rates"]
    history = materialize(
        metrics.build_metric_set(
            snapshot.build_snapshot_history(
                extract.read_snapshots(tables, settings.counters), days
            ),
            churn.churn_history(
                tables["signup_churn"], days, settings.status_of_measure
            ),
            performance.users_and_rates_history(activity, rates, days),
            signups.build_signup_history(
                tables["trial_signups"], days, settings.no_coupon
            ),
        )
    )
    first_snapshot_day = snapshot_days.agg(F.min("snapshot_day")).first()[0] or date.max
    for day in report_days:
        if day >= first_snapshot_day:
            output.publish_day(
                _build_extract_tables(history.filter(F.col("report_day") == day)), day
            )
        else:
            error = MissingSnapshot(shift_days(day, 1))
            record_failure(output, "catch_up", f"report of {day}", error)


def _build_extract_tables(metrics_df: DataFrame) -> dict[str, DataFrame]:
    return {METRICS: metrics_df.hint("rebalance"), PAYLOAD: payloads.encode(metrics_df)}
