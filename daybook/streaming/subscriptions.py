"""Streaming jobs for subscription statuses, signups and conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.expressions import all_not_null
from daybook.functions.periods import day_of
from daybook.functions.statuses import (
    CONVERSION,
    CONVERSION_WINDOW_DAYS,
    first_on_or_after,
    has_status,
)
from daybook.operators.joins import union_by_name
from daybook.operators.subscriptions import signups
from daybook.sinks.output import Output
from daybook.sinks.upsert import UpsertTable
from daybook.sources.tables import Source, Tables
from daybook.streaming.runner import deduplicate_stream, run_stream_to_table


def stream_status_counts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain an exact count of distinct subscribers per day and status.

    Duplicate records are counted once, no matter how late they arrive.
    """
    keys = ["status_date", "status"]
    schema = "status_date date, status string, emails bigint"
    table = UpsertTable(Output(spark, output), "status_counts", schema, keys)
    status_df = Tables(spark, source, streaming=True)["signup_churn"]

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*keys).agg(F.sum("emails").alias("emails"))

    def merge_batch(batch_name: str, batch_df: DataFrame) -> None:
        table.merge(
            batch_name, sum_counts(batch_df.withColumn("emails", F.lit(1))), sum_counts
        )

    deduped_df = deduplicate_stream(
        status_df.select(*keys, "email").filter(all_not_null(*keys, "email"))
    )
    return run_stream_to_table(table, deduped_df, merge_batch, interval)


def stream_signup_windows(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain trailing-week signup counts for each report day, with one state row per day.

    A late-arriving signup updates all seven sliding windows that contain its date.
    """
    windows_df = signups.aggregate_weekly_windows(
        Tables(spark, source, streaming=True)["trial_signups"]
    )
    keys = ["window_start"]
    table = UpsertTable(
        Output(spark, output), "signup_windows", windows_df.schema.toDDL(), keys
    )
    return run_stream_to_table(table, windows_df, table.upsert, interval)


def stream_trial_conversions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of trials that convert within 30 days, regardless of arrival order.

    Signups with the same email and day form one trial. A conversion may match several trials.
    """
    streams = Tables(spark, source, streaming=True)
    conversions_df = match_conversions(
        streams["trial_signups"], streams["signup_churn"]
    )
    keys = ["email", "signup_day"]
    table = UpsertTable(
        Output(spark, output), "trial_conversions", conversions_df.schema.toDDL(), keys
    )
    return run_stream_to_table(table, conversions_df, table.upsert, interval)


def match_conversions(trials: DataFrame, status_df: DataFrame) -> DataFrame:
    """Match each trial to its earliest conversion within the window, in batch or streaming mode.

    A stream-stream join would retain every row in state and cross-join all rows of a hot email.
    Instead, each email's state is two sets of dates, and its matches are re-emitted whenever it
    receives a row. A match can only appear or move earlier, so upserting by key stays correct.
    """
    dates_df = union_by_name(
        trials.select("email", day_of("signup_date").alias("signup_day")),
        status_df.filter(has_status(CONVERSION)).select("email", "status_date"),
    )
    return (
        dates_df.filter(all_not_null("email"))
        .groupBy("email")
        .agg(
            F.collect_set("signup_day").alias("trials"),
            F.collect_set("status_date").alias("paid"),
        )
        .withColumn("signup_day", F.explode("trials"))
        .withColumn("converted_on", first_on_or_after("paid", F.col("signup_day")))
        .withColumn("days_to_convert", F.datediff("converted_on", "signup_day"))
        .filter(F.col("days_to_convert") <= CONVERSION_WINDOW_DAYS)
        .drop("trials", "paid")
    )
