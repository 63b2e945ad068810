"""Usage metrics from bounded-size sketches, where exact aggregation would shuffle far more data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.dates import DayRange
from daybook.functions import sketches
from daybook.functions.event_kinds import is_activity
from daybook.functions.expressions import all_not_null
from daybook.functions.periods import month_start
from daybook.operators.usage.config import memberships

PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

HEAVY_HITTER_SHARE = 0.002
HEAVY_HITTER_BUCKETS = 16_384


def build_monthly_reach_sketches(
    events: DataFrame, members: DataFrame, segments: DataFrame
) -> DataFrame:
    """Build a sketch of the active members per ``segment, kind, target_id, month``."""
    return (
        events.filter(all_not_null("target_id", "event_day") & is_activity())
        .select(
            "visitor_id", "kind", "target_id", month_start("event_day").alias("month")
        )
        .distinct()
        .join(memberships(members, segments), "visitor_id")
        .groupBy("segment", "kind", "target_id", "month")
        .agg(sketches.build_sketch("visitor_id").alias("visitors"))
    )


def estimate_reach(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct visitors per month, and for period ``all`` by merging monthly sketches."""
    periods = F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("segment", "kind", "target_id", "period")
        .agg(sketches.estimate_union(F.col("visitors")).alias("estimate"))
    )


def estimate_usage_quantiles(
    events: DataFrame, members: DataFrame, segments: DataFrame, days: DayRange
) -> DataFrame:
    """Estimate quantiles of per-member event counts by segment and kind, without a sort."""
    fractions = [percent / 100 for percent in PERCENTILES]
    quantiles = F.percentile_approx("total", fractions, QUANTILE_ACCURACY)
    return (
        events.filter(is_activity() & days.contains("event_day"))
        .groupBy("visitor_id", "kind")
        .agg(F.sum("num_events").alias("total"))
        .join(memberships(members, segments), "visitor_id")
        .groupBy("segment", "kind")
        .agg(
            F.count("*").alias("visitors"),
            F.map_from_arrays(F.lit(list(PERCENTILES)), quantiles).alias("quantiles"),
        )
        .select("*", F.explode("quantiles").alias("percent", "estimate"))
        .select("segment", "kind", "percent", "visitors", "estimate")
    )


def find_heavy_hitters(
    events: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find visitors that account for at least ``min_share`` of an event kind's rows.

    The first pass counts rows in a fixed number of hash buckets, like a count-min sketch. Only a
    bucket that reaches the threshold can contain a heavy hitter, and at most ``1 / min_share``
    buckets per kind do, which bounds the broadcast size. The second pass counts only visitors in
    those buckets, so there are no false negatives, the counts are exact and the long tail is
    never shuffled.
    """
    bucketed_events = events.filter(all_not_null("visitor_id")).select(
        "kind",
        "visitor_id",
        F.pmod(F.xxhash64("visitor_id"), HEAVY_HITTER_BUCKETS).alias("bucket"),
    )
    meets_threshold = F.col("estimate") / F.col("table_rows") >= min_share
    candidate_buckets = (
        bucketed_events.groupBy("kind", "bucket")
        .agg(F.count("*").alias("estimate"))
        .withColumn("table_rows", F.sum("estimate").over(Window.partitionBy("kind")))
        .filter(meets_threshold)
        .drop("estimate")
    )
    return (
        bucketed_events.join(F.broadcast(candidate_buckets), ["kind", "bucket"])
        .groupBy("kind", "visitor_id")
        .agg(F.count("*").alias("estimate"), F.max("table_rows").alias("table_rows"))
        .filter(meets_threshold)
    )
