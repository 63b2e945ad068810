"""Streaming jobs for views, clicks and visitor sessions.

These streams keep their state in the output table. Each micro-batch is then a regular batch that
can be pre-aggregated per visitor before any join or window, as needed to handle visitor skew.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.dates import DEFAULT_DATES, DayRange, ReportDates
from daybook.operators.joins import bloom_prefilter
from daybook.operators.usage import spells, totals
from daybook.scratch import materialize
from daybook.session import estimate_size_bytes
from daybook.sinks.output import Output
from daybook.sinks.upsert import UpsertTable, get_user_bucket_count
from daybook.sources.tables import Source, Tables
from daybook.streaming.runner import run_stream_to_table


def stream_segment_usage(
    spark: SparkSession,
    source: Source,
    dates: ReportDates = DEFAULT_DATES,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain view and click totals for each segment.

    Totals are stored by event day, so the table and checkpoint are reusable for a later ``as_of``.
    Events are attributed using the memberships and configuration in effect at processing time.
    """
    keys = ["segment", "kind", "label", "event_day"]
    schema = "segment string, kind string, label string, event_day date, total bigint"
    table_name = f"segment_usage_since_{dates.usage_start}"
    table = UpsertTable(Output(spark, output), table_name, schema, keys)
    date_range = DayRange(dates.usage_start, date.max)

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*keys).agg(F.sum("total").alias("total"))

    def merge_batch(batch_name: str, batch_df: DataFrame) -> None:
        current_tables = Tables(spark, source)
        members_df = current_tables["segment_members"]
        visitors_df = batch_df.select("visitor_id")
        # The Bloom filter costs a scan of the batch, so use it only if the memberships are larger.
        if estimate_size_bytes(batch_df) < estimate_size_bytes(members_df):
            members_df = bloom_prefilter(members_df, visitors_df)
        lookup_dfs = (
            members_df,
            current_tables["dim_segment"],
            current_tables["dim_target"],
        )
        table.merge(
            batch_name,
            totals.compute_daily_target_totals(batch_df, *lookup_dfs, date_range),
            sum_counts,
        )

    events_df = Tables(spark, source, streaming=True).events().drop("loaded_at")
    totals_df = run_stream_to_table(
        table, events_df.filter(date_range.contains("event_day")), merge_batch, interval
    )
    tables = Tables(spark, source)
    period_df = totals_df.filter(dates.usage_days.contains("event_day"))
    report_df = totals.aggregate_to_report_grid(
        period_df, tables["dim_segment"], tables["dim_target"]
    )
    return report_df.drop("segment_pos", "label_pos")


def stream_visitor_spells(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally sessionize visitor activity. A late event may extend a session or merge two.

    A session ends when the gap to the next active day exceeds seven days.
    """
    sink = Output(spark, output)
    keys = ["visitor_id", "first_day"]
    table = UpsertTable(
        sink,
        "visitor_spells",
        spells.SESSIONS_SCHEMA,
        keys,
        buckets=get_user_bucket_count(sink),
    )

    def merge_sessions(batch_name: str, batch_df: DataFrame) -> None:
        incoming_df = materialize(spells.build_single_day_sessions(batch_df))
        existing_df = table.read(matching=incoming_df.select("visitor_id"))
        # Spark has already sized the batch's partitions to its data. A task that both merges and
        # writes sessions sorts twice, so double the partition count.
        repartition_fn = partial(
            table.deal_out, tasks=2 * incoming_df.rdd.getNumPartitions()
        )
        table.upsert(
            batch_name,
            spells.compute_session_changes(existing_df, incoming_df, repartition_fn),
            dealt_out=True,
        )

    events_df = Tables(spark, source, streaming=True).events()
    activity_df = events_df.select("visitor_id", "event_day", "num_events")
    return spells.summarize_sessions(
        run_stream_to_table(table, activity_df, merge_sessions, interval)
    )
