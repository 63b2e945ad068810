"""View and click totals for the configured segments.

Events are pre-aggregated per visitor before the join with memberships. This avoids skew: a shared
visitor id with a third of all rows enters the join with as few rows as any other key, so the
memberships, which grow with the data, do not need to be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.dates import DayRange
from daybook.functions.epoch import midnight_epoch_ms
from daybook.functions.event_kinds import FEATURE, PAGE, is_kind
from daybook.functions.expressions import zero_if_null, all_not_null, total
from daybook.operators.joins import cross_join_config, join_lookup, union_by_name
from daybook.operators.usage.config import (
    filter_configured_events,
    explode_target_ids,
    memberships,
    build_report_grid,
    collect_visitor_segments,
    with_labels,
)

DAILY_TOTALS_SCHEMA = (
    "kind string, target_id string, event_day date, event_total bigint, row_count bigint, "
    "last_loaded_at timestamp_ntz"
)


def _aggregate_by_target_id(
    events: DataFrame, members: DataFrame, segments: DataFrame, *by: str
) -> DataFrame:
    """Return ``(segment, kind, target_id, *by, total)`` for the combinations that have events."""
    keys = ("kind", "target_id", *by)
    return (
        events.groupBy("visitor_id", *keys)
        .agg(F.sum("num_events").alias("total"))
        .join(memberships(members, segments), "visitor_id")
        .groupBy("segment", *keys)
        .agg(F.sum("total").alias("total"))
    )


def compute_target_totals(
    events: DataFrame,
    members: DataFrame,
    segments: DataFrame,
    targets: DataFrame,
    days: DayRange,
) -> DataFrame:
    """Count events per segment for every page and feature group, with 0 where there are none.

    A visitor counts in each of its segments, and an id once for each time it is listed.

    Returns:
        ``segment, kind, label, segment_pos, label_pos, total``.
    """
    event_counts = _aggregate_by_target_id(
        filter_configured_events(events, targets, days), members, segments
    )
    return aggregate_to_report_grid(
        with_labels(event_counts, targets), segments, targets
    )


def compute_daily_target_totals(
    events: DataFrame,
    members: DataFrame,
    segments: DataFrame,
    targets: DataFrame,
    days: DayRange,
) -> DataFrame:
    """Return ``(segment, kind, label, event_day, total)`` per target list entry that has events."""
    event_counts = _aggregate_by_target_id(
        filter_configured_events(events, targets, days), members, segments, "event_day"
    )
    return with_labels(event_counts, targets).drop("target_id")


def aggregate_to_report_grid(
    labeled_totals: DataFrame, segments: DataFrame, targets: DataFrame
) -> DataFrame:
    """Aggregate labeled totals into the output schema of ``compute_target_totals``."""
    return (
        union_by_name(labeled_totals, build_report_grid(segments, targets))
        .groupBy("segment", "kind", "label")
        .agg(
            F.max("segment_pos").alias("segment_pos"),
            F.max("label_pos").alias("label_pos"),
            total("total").alias("total"),
        )
    )


def build_views_table(totals: DataFrame) -> DataFrame:
    """Select the pages from ``compute_target_totals``, with published column names."""
    return _published(totals, PAGE).toDF(
        "segment", "page", "segment_pos", "page_pos", "views"
    )


def build_clicks_table(totals: DataFrame) -> DataFrame:
    """Select the feature groups from ``compute_target_totals``, with published column names."""
    return _published(totals, FEATURE).toDF(
        "segment", "feature_group", "segment_pos", "group_pos", "clicks"
    )


def _published(totals: DataFrame, kind: str) -> DataFrame:
    return totals.filter(is_kind(kind)).select(
        "segment", "label", "segment_pos", "label_pos", "total"
    )


def compute_target_id_totals(
    events: DataFrame,
    members: DataFrame,
    segments: DataFrame,
    targets: DataFrame,
    days: DayRange,
) -> DataFrame:
    """Return ``(segment, kind, target_id, total)`` for every segment and distinct configured id."""
    event_counts = _aggregate_by_target_id(
        filter_configured_events(events, targets, days), members, segments
    )
    grid = cross_join_config(
        explode_target_ids(targets).dropna(), segments.select("segment")
    )
    return (
        union_by_name(event_counts, grid)
        .groupBy("segment", "kind", "target_id")
        .agg(total("total").alias("total"))
    )


def build_target_history(
    events: DataFrame,
    members: DataFrame,
    segments: DataFrame,
    targets: DataFrame,
    days: DayRange,
) -> DataFrame:
    """Compute target totals for each day, with a running total since the first day."""
    daily_totals = compute_daily_target_totals(events, members, segments, targets, days)
    grid = build_report_grid(segments, targets).withColumn("event_day", days.each_day())
    cumulative_window = Window.partitionBy("segment", "kind", "label").orderBy(
        "event_day"
    )
    return (
        union_by_name(daily_totals, grid)
        .groupBy("segment", "kind", "label", "event_day")
        .agg(total("total").alias("day_total"))
        .withColumn("running_total", F.sum("day_total").over(cumulative_window))
    )


def explode_events_by_segment(
    events: DataFrame,
    members: DataFrame,
    segments: DataFrame,
    targets: DataFrame,
    days: DayRange,
) -> DataFrame:
    """Return each event row counted by ``compute_target_totals``, once per visitor segment."""
    configured_events = filter_configured_events(events, targets, days)
    return join_lookup(
        configured_events, collect_visitor_segments(members, segments), "visitor_id"
    ).select(
        F.explode("segments").alias("segment"),
        "kind",
        "target_id",
        "visitor_id",
        "event_day",
        "num_events",
    )


def compute_daily_totals(events: DataFrame) -> DataFrame:
    """Compute the daily event count, row count and latest load time of every page and feature."""
    return combine_daily_totals(
        events.filter(all_not_null("target_id", "event_day")).withColumns(
            {
                "event_total": zero_if_null("num_events"),
                "row_count": F.lit(1),
                "last_loaded_at": F.col("loaded_at"),
            }
        )
    )


def combine_daily_totals(totals: DataFrame) -> DataFrame:
    """Merge the ``compute_daily_totals`` results of separate batches."""
    return totals.groupBy("kind", "target_id", "event_day").agg(
        F.sum("event_total").alias("event_total"),
        F.sum("row_count").alias("row_count"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def build_epoch_series(events: DataFrame) -> DataFrame:
    """Count events per kind and day, adding the day in epoch milliseconds for the usage service."""
    return (
        events.filter(all_not_null("event_day"))
        .groupBy("kind", "event_day")
        .agg(total("num_events").alias("event_total"))
        .withColumn("epoch_ms", midnight_epoch_ms(F.col("event_day")))
    )


def compute_tracking_coverage(
    events: DataFrame,
    members: DataFrame,
    segments: DataFrame,
    targets: DataFrame,
    days: DayRange,
) -> DataFrame:
    """Compute total usage and usage by segment members for every observed or configured id."""
    per_visitor = (
        events.filter(days.contains("event_day"))
        .groupBy("kind", "target_id", "visitor_id")
        .agg(F.count("*").alias("event_rows"), F.sum("num_events").alias("event_total"))
        .join(collect_visitor_segments(members, segments), "visitor_id", "left")
    )
    return (
        union_by_name(per_visitor, explode_target_ids(targets))
        .filter(all_not_null("target_id"))
        .groupBy("kind", "target_id")
        .agg(
            F.count("label").alias("listings"),
            total("event_rows").alias("event_rows"),
            total("event_total").alias("event_total"),
            total("event_total", F.col("segments").isNotNull()).alias("segment_total"),
        )
    )
