"""Usage trends: active visitors, week-over-week changes and cohort retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.dates import DayRange, shift_days
from daybook.functions.event_kinds import is_activity
from daybook.functions.expressions import (
    all_not_null,
    make_struct,
    explode_structs,
    total,
)
from daybook.functions.periods import WEEK_DAYS, week_start
from daybook.functions.statuses import PLACEHOLDER_DATE
from daybook.operators.ranking import top_n_per_group
from daybook.operators.spans import build_span, sum_spans_by_day
from daybook.operators.usage.config import collect_visitor_segments

ACTIVE_WINDOW_DAYS = {"daily": 1, "weekly": 7, "monthly": 30}


def count_rolling_active_visitors(
    events: DataFrame, members: DataFrame, segments: DataFrame, days: DayRange
) -> DataFrame:
    """Compute exact daily, weekly and monthly active member counts per segment and day.

    Each active day starts a span that lasts for the window length or until the visitor's next
    active day. A visitor's spans never overlap, so the distinct counts reduce to sums.
    """
    max_window_days = max(ACTIVE_WINDOW_DAYS.values())
    day = F.col("day")
    gap = F.least(
        F.datediff(F.get("days", F.col("position") + 1), day), F.lit(max_window_days)
    )
    gap_counts = (
        events.filter(
            is_activity()
            & days.extended_back(max_window_days - 1).contains("event_day")
        )
        .groupBy("visitor_id")
        .agg(F.sort_array(F.collect_set("event_day")).alias("days"))
        .join(collect_visitor_segments(members, segments), "visitor_id")
        .select("segments", "days", F.posexplode("days").alias("position", "day"))
        .select(F.explode("segments").alias("segment"), "day", gap.alias("gap"))
        .groupBy("segment", "day", "gap")
        .count()
    )
    spans = (
        build_span(
            name,
            day,
            F.date_add(day, F.least("gap", F.lit(window_days)) - 1),
            F.col("count"),
        )
        for name, window_days in ACTIVE_WINDOW_DAYS.items()
    )
    return (
        sum_spans_by_day(
            gap_counts.select("segment", explode_structs(*spans)),
            [*ACTIVE_WINDOW_DAYS],
            days,
            segments,
        )
        .withColumnRenamed("day", "event_day")
        .withColumn("stickiness", F.try_divide("daily", "monthly"))
    )


def find_top_weekly_changes(
    events: DataFrame, days: DayRange, top_n: int = 5
) -> DataFrame:
    """Find the target ids with the largest absolute week-over-week change in event count.

    A week is reported only if both it and the previous week fall entirely within ``days``.
    """
    week = F.col("week")
    is_reported_week = F.col("week_start").between(
        shift_days(days.first, WEEK_DAYS), shift_days(days.last, 1 - WEEK_DAYS)
    )
    weekly_changes = (
        events.filter(all_not_null("target_id"))
        .filter(days.contains("event_day"))
        .groupBy("kind", "target_id", week_start("event_day").alias("week"))
        .agg(total("num_events").alias("events"))
        .select(
            "kind",
            "target_id",
            explode_structs(
                make_struct(week_start=week, current=F.col("events"), previous=0),
                make_struct(
                    week_start=F.date_add(week, WEEK_DAYS),
                    current=0,
                    previous=F.col("events"),
                ),
            ),
        )
        .filter(is_reported_week)
        .groupBy("kind", "week_start", "target_id")
        .agg(
            F.sum("current").alias("week_total"),
            F.sum("previous").alias("previous_total"),
        )
        .withColumn("delta", F.col("week_total") - F.col("previous_total"))
        .filter(F.col("delta") != 0)
    )
    order_by = [F.abs("delta").desc(), "target_id"]
    return top_n_per_group(
        weekly_changes, ["kind", "week_start"], order_by, top_n
    ).select(
        "kind",
        "week_start",
        "place",
        "target_id",
        "week_total",
        "previous_total",
        "delta",
    )


def compute_weekly_retention(events: DataFrame, last_day: date) -> DataFrame:
    """Compute weekly retention for cohorts of visitors grouped by their first active week."""
    in_date_range = (F.col("event_day") > PLACEHOLDER_DATE) & (
        F.col("event_day") <= last_day
    )
    weeks_since = (F.datediff("week", "cohort_week") / WEEK_DAYS).cast("int")
    # Every visitor is active in their first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_visitors").over(Window.partitionBy("cohort_week"))
    return (
        events.filter(is_activity() & in_date_range)
        .groupBy("visitor_id")
        .agg(F.collect_set(week_start("event_day")).alias("weeks"))
        .withColumn("cohort_week", F.array_min("weeks"))
        .withColumn("week", F.explode("weeks"))
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_visitors"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_size"),
            "active_visitors",
        )
        .withColumn("retention", F.col("active_visitors") / F.col("cohort_size"))
    )
