"""Audience metrics: segment membership and page and feature usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.dates import DayRange
from daybook.functions.event_kinds import is_activity, views_and_clicks
from daybook.functions.expressions import zero_if_null, all_not_null, total
from daybook.operators import pairs
from daybook.operators.joins import union_by_name
from daybook.operators.ranking import top_n_per_group
from daybook.operators.usage.config import (
    filter_configured_events,
    memberships,
    build_report_grid,
    with_labels,
)


def _get_labeled_activity(
    events: DataFrame, targets: DataFrame, days: DayRange
) -> DataFrame:
    """Return activity events for configured IDs, with the ``label`` of each matching target."""
    return with_labels(
        filter_configured_events(events.filter(is_activity()), targets, days), targets
    )


def compute_feature_adoption(
    events: DataFrame,
    members: DataFrame,
    segments: DataFrame,
    targets: DataFrame,
    days: DayRange,
) -> DataFrame:
    """Count adopters and repeat (multi-day) users for each segment and feature group."""
    segment_members = memberships(members, segments)
    adopters = (
        _get_labeled_activity(events, targets, days)
        .groupBy("visitor_id", "label")
        .agg((F.min("event_day") < F.max("event_day")).alias("came_back"))
        .join(segment_members, "visitor_id")
    )
    segment_sizes = segment_members.groupBy("segment").agg(
        F.count("*").alias("members")
    )
    return (
        union_by_name(adopters, build_report_grid(segments, targets))
        .groupBy("segment", "label")
        .agg(
            F.count("came_back").alias("adopters"),
            F.count_if("came_back").alias("repeaters"),
        )
        .join(segment_sizes, "segment", "left")
        .select(
            "segment",
            F.col("label").alias("feature_group"),
            zero_if_null("members").alias("members"),
            "adopters",
            "repeaters",
            (F.col("adopters") / F.col("members")).alias("adoption"),
        )
    )


def compute_platform_mix(
    events: DataFrame,
    members: DataFrame,
    segments: DataFrame,
    targets: DataFrame,
    days: DayRange,
) -> DataFrame:
    """Count each segment's members by the set of pages they use, e.g. ``Browser+Phone``."""
    page_sets = (
        _get_labeled_activity(events, targets, days)
        .groupBy("visitor_id")
        .agg(F.sort_array(F.collect_set("label")).alias("labels"))
    )
    counts = (
        memberships(members, segments)
        .join(page_sets, "visitor_id", "left")
        .groupBy("segment", F.concat_ws("+", "labels").alias("page_set"))
        .agg(F.count("*").alias("visitors"))
    )
    segment_sizes = counts.groupBy("segment").agg(F.sum("visitors").alias("members"))
    return counts.join(segment_sizes, "segment").select(
        *counts.columns, (F.col("visitors") / F.col("members")).alias("segment_share")
    )


def get_top_visitors(
    events: DataFrame,
    members: DataFrame,
    segments: DataFrame,
    days: DayRange,
    top_n: int = 10,
) -> DataFrame:
    """Return each segment's top members by views plus clicks, with their share of its usage."""
    visitor_usage = (
        events.filter(days.contains("event_day"))
        .groupBy("visitor_id")
        .agg(*views_and_clicks())
        .withColumn("usage", F.col("views") + F.col("clicks"))
        .filter(F.col("usage") > 0)
        .join(memberships(members, segments), "visitor_id")
    )
    segment_usage = visitor_usage.groupBy("segment").agg(
        F.sum("usage").alias("segment_usage")
    )
    share = (F.col("usage") / F.col("segment_usage")).alias("segment_share")
    return (
        top_n_per_group(
            visitor_usage, ["segment"], [F.desc("usage"), "visitor_id"], top_n
        )
        .join(segment_usage, "segment")
        .select("segment", "place", "visitor_id", "views", "clicks", share)
    )


def compute_segment_overlap(
    page_events: DataFrame, members: DataFrame, days: DayRange
) -> DataFrame:
    """Count shared members and their views for every pair of segment IDs, configured or not."""
    members = members.filter(all_not_null("segment_id", "visitor_id"))
    views = (
        page_events.filter(days.contains("event_day"))
        .groupBy("visitor_id")
        .agg(total("num_events").alias("views"))
    )
    baskets = (
        members.groupBy("visitor_id")
        .agg(F.collect_set("segment_id").alias("items"))
        .join(views, "visitor_id", "left")
        .select("items", F.lit(1).alias("weight"), "views")
    )
    return pairs.compute_cooccurrence(baskets, with_unshared=True).select(
        F.col("item_a").alias("segment_a"),
        F.col("item_b").alias("segment_b"),
        F.col("weight_a").alias("members_a"),
        F.col("weight_b").alias("members_b"),
        F.col("weight").alias("shared_members"),
        pairs.jaccard().alias("jaccard"),
        F.col("views").alias("shared_views"),
    )


def compute_feature_affinity(feature_events: DataFrame) -> DataFrame:
    """Compute co-occurrence and lift for feature pairs used in the same visit (visitor and day)."""
    visits = (
        feature_events.filter(all_not_null("target_id", "event_day"))
        .filter(is_activity())
        .groupBy("visitor_id", "event_day")
        .agg(F.collect_set("target_id").alias("items"))
        .select("items", F.lit(1).alias("weight"))
    )
    lift = (
        F.col("weight") / F.col("weight_a") * (F.col("weight_all") / F.col("weight_b"))
    )
    return pairs.compute_cooccurrence(visits).select(
        F.col("item_a").alias("feature_a"),
        F.col("item_b").alias("feature_b"),
        F.col("weight_a").alias("visits_a"),
        F.col("weight_b").alias("visits_b"),
        F.col("weight").alias("shared_visits"),
        lift.alias("lift"),
    )
