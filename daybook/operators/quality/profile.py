"""Column profiles and load delays for the input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.expressions import (
    all_not_null,
    make_struct,
    explode_structs,
    total,
)
from daybook.functions.periods import WEEK_DAYS, day_of
from daybook.operators.joins import union_by_name

# The column in each table that determines which day's report a row belongs to.
BUSINESS_DAY_COLUMNS = {
    "signup_churn": "status_date",
    "trial_signups": "signup_date",
    "coupon_activity": "used_at",
    "page_events": "event_day",
    "feature_events": "event_day",
}


def column_profile(table: str, rows: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts for every column in a single scan."""
    column_stats = (
        make_struct(
            table_name=table,
            column_name=column,
            row_count=F.count("*"),
            null_count=F.count_if(F.isnull(column)),
            distinct_count=F.count_distinct(column),
        ).alias(column)
        for column in rows.columns
    )
    return rows.agg(*column_stats).select(explode_structs(*map(F.col, rows.columns)))


def compute_load_delays(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute load delay statistics, in days, for each table and business day.

    The 95th percentile is exact. It is derived from a histogram of delays, which avoids
    collecting or sorting each day's rows.
    """
    load_times = (
        df.select(
            F.lit(table).alias("table_name"),
            day_of(BUSINESS_DAY_COLUMNS[table]).alias("business_day"),
            "loaded_at",
        )
        for table, df in tables.items()
    )
    lag = F.col("lag")
    day_window = Window.partitionBy("table_name", "business_day")
    reaches_p95 = (
        F.sum("count").over(day_window.orderBy("lag")) * 100
        >= F.sum("count").over(day_window) * 95
    )
    return (
        union_by_name(*load_times)
        .filter(all_not_null("business_day"))
        .withColumn("lag", F.datediff(day_of("loaded_at"), "business_day"))
        .groupBy("table_name", "business_day", "lag")
        .count()
        .withColumn("covers_95", reaches_p95)
        .groupBy("table_name", "business_day")
        .agg(
            total("count").alias("row_count"),
            total("count", lag >= 1).alias("late_rows"),
            total("count", lag >= WEEK_DAYS).alias("week_late_rows"),
            F.max(lag).alias("max_lag"),
            F.min(F.when(F.col("covers_95"), lag)).alias("p95_lag"),
        )
    )
