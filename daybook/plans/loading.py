"""Ingestion jobs: staging, loading exports and events, and merging incremental batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.dates import DEFAULT_DATES, ReportDates
from daybook.functions.statuses import is_effective
from daybook.operators.joins import union_by_name
from daybook.operators.quality import events, profile
from daybook.operators.subscriptions import timeline
from daybook.operators.usage import totals
from daybook.scratch import materialize
from daybook.session import run_concurrently
from daybook.sinks.output import Output
from daybook.sinks.upsert import UpsertTable, get_user_bucket_count
from daybook.sources import delimited
from daybook.sources.schemas import WAREHOUSE_TABLES
from daybook.sources.tables import Source, Tables


def _get_staging_path(table: str) -> str:
    return f"staged/{table}.parquet"


def warehouse_scan(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stage the five warehouse tables and profile every column of the staged copies.

    All schemas are validated before anything is copied. The output's ``staged`` directory can be
    used as a source, so downstream jobs do not need to query the warehouse again.
    """
    sink = Output(spark, output)
    tables = Tables(spark, source).check(*WAREHOUSE_TABLES)
    staged = sink.replace_all(
        {_get_staging_path(table): tables[table] for table in WAREHOUSE_TABLES}
    )
    return union_by_name(*map(profile.column_profile, WAREHOUSE_TABLES, staged))


def load_export(
    spark: SparkSession, source: str, table: str, output: str | None = None
) -> DataFrame:
    """Stage one table from a directory of text exports, and quarantine corrupt records.

    A header that differs from the declared columns fails the job, because fields could otherwise
    be mapped to the wrong columns.
    """
    sink = Output(spark, output)
    # Parse the text once and in full: Spark would not detect malformed values in pruned columns.
    records = materialize(delimited.read_export(spark, source, table))
    corrupt_record = F.col(delimited.CORRUPT_RECORD_COLUMN)
    sink.replace(f"{table}_quarantine", records.select(corrupt_record).dropna())
    return sink.replace(
        _get_staging_path(table),
        records.filter(corrupt_record.isNull()).drop(corrupt_record),
    )


def usage_events_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write valid events partitioned by day, quarantine the rest, and return a load summary.

    A row is invalid if its day, id, visitor or count is missing. Partitioning by day lets
    downstream jobs prune the days that they do not need.
    """
    sink = Output(spark, output)
    raw_events = Tables(spark, source).events()
    # Rebalancing keeps the file count per day low and still splits a skewed day across many tasks.
    valid_events = raw_events.filter(events.is_valid()).hint("rebalance", "event_day")
    invalid_events = events.with_validation_result(
        raw_events.filter(~events.is_valid())
    ).hint("rebalance")
    loaded, quarantined = run_concurrently(
        spark,
        lambda: sink.replace("usage_events", valid_events, folders_by=["event_day"]),
        lambda: sink.replace("usage_events_quarantine", invalid_events),
    )
    stored = union_by_name(
        loaded.withColumn("verdict", F.lit(events.LOADED)), quarantined
    )
    return events.summarize_load(stored)


def late_row_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows per day that arrived too late for that day's report.

    A report includes only rows loaded by midnight, so days with many late-arriving rows are
    candidates for a backfill.
    """
    tables = Tables(spark, source)
    return profile.compute_load_delays(
        {table: tables[table] for table in profile.BUSINESS_DAY_COLUMNS}
    )


def get_usage_daily_table(output: Output) -> UpsertTable:
    keys = ["kind", "target_id", "event_day"]
    return UpsertTable(output, "usage_daily", totals.DAILY_TOTALS_SCHEMA, keys)


def merge_usage_load(output: Output, batch: str, batch_df: DataFrame) -> None:
    """Idempotently merge an event batch into the daily totals, counting late rows by event day."""
    get_usage_daily_table(output).merge(
        batch, totals.compute_daily_totals(batch_df), totals.combine_daily_totals
    )


def _get_status_table(output: Output) -> UpsertTable:
    schema = timeline.KNOWN_STATUS_SCHEMA
    keys = ["email", "waits_for"]
    return UpsertTable(
        output, "subscriber_status", schema, keys, buckets=get_user_bucket_count(output)
    )


def merge_status_load(
    output: Output, batch: str, batch_df: DataFrame, as_of: date
) -> None:
    """Upsert a batch of status records; a late-arriving older record never overwrites a newer one.

    Records dated ``as_of`` or later are stored as pending, and take effect without being resent.
    """
    statuses = timeline.get_current_and_pending_statuses(batch_df, as_of)
    _get_status_table(output).merge(batch, statuses, timeline.combine_known)


def read_merged_statuses(output: Output, as_of: date) -> DataFrame:
    """Read each subscriber's status as of the day of the last merge or a later day."""
    return timeline.combine_statuses(
        _get_status_table(output).read().filter(is_effective(as_of))
    )


def merge_usage(
    spark: SparkSession, source: Source, batch: str, output: str | None = None
) -> DataFrame:
    """Merge a source containing one new batch of events into the table of daily usage totals.

    ``batch`` is the idempotency key, so pass the same value when retrying.
    """
    sink = Output(spark, output)
    merge_usage_load(sink, batch, Tables(spark, source).events())
    return get_usage_daily_table(sink).read()


def merge_statuses(
    spark: SparkSession,
    source: Source,
    batch: str,
    dates: ReportDates = DEFAULT_DATES,
    output: str | None = None,
) -> DataFrame:
    """Merge a source containing one new batch of status records into the current statuses.

    A future-dated record, such as a scheduled cancellation, takes effect on its date.
    """
    sink = Output(spark, output)
    merge_status_load(sink, batch, Tables(spark, source)["signup_churn"], dates.as_of)
    return read_merged_statuses(sink, dates.as_of)
