"""Usage report configuration: segments, segment members, pages and feature groups.

``segments`` is the ``dim_segment`` table and ``targets`` is the ``dim_target`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.dates import DayRange
from daybook.functions.expressions import all_not_null
from daybook.operators.joins import cross_join_config, join_config, semi_join


def explode_target_ids(targets: DataFrame) -> DataFrame:
    """Explode ``target_ids`` into ``(kind, label, target_id)`` rows, preserving duplicates."""
    return targets.select("kind", "label", F.explode("target_ids").alias("target_id"))


def with_labels(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``label`` by joining on ``kind`` and ``target_id``, with one row per matching entry."""
    return join_config(df, explode_target_ids(targets), ["kind", "target_id"])


def build_report_grid(segments: DataFrame, targets: DataFrame) -> DataFrame:
    """Cross join segments and targets so that reports include combinations with zero counts."""
    return cross_join_config(targets, segments)


def collect_visitor_segments(members: DataFrame, segments: DataFrame) -> DataFrame:
    """Return one ``(visitor_id, segments)`` row per member, with its configured segment names."""
    return (
        join_config(members.filter(all_not_null("visitor_id")), segments, "segment_id")
        .groupBy("visitor_id")
        .agg(F.collect_set("segment").alias("segments"))
    )


def memberships(members: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the distinct ``(visitor_id, segment)`` pairs for the configured segments."""
    return collect_visitor_segments(members, segments).select(
        "visitor_id", F.explode("segments").alias("segment")
    )


def filter_configured_events(
    events: DataFrame, targets: DataFrame, days: DayRange
) -> DataFrame:
    """Keep events in the date range whose ``kind`` and ``target_id`` match a configured target."""
    events_in_range = events.filter(days.contains("event_day"))
    return semi_join(
        events_in_range, explode_target_ids(targets).select("kind", "target_id")
    )
