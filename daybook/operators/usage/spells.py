"""Sessionization: group a visitor's active days into sessions with no gap longer than a week."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.event_kinds import is_activity
from daybook.functions.expressions import all_not_null
from daybook.operators.joins import union_by_name

MAX_GAP_DAYS = 7

# ``days`` lists a session's active days, so a late-arriving row does not count a day twice.
SESSIONS_SCHEMA = (
    "visitor_id bigint, first_day date, days array<date>, event_total bigint"
)


def build_single_day_sessions(events: DataFrame) -> DataFrame:
    """Build one session per visitor and active day.

    ``days`` is omitted: a single-element array would only duplicate ``first_day`` in the shuffle.
    """
    return (
        events.filter(all_not_null("event_day"))
        .filter(is_activity())
        .groupBy("visitor_id", F.col("event_day").alias("first_day"))
        .agg(F.sum("num_events").alias("event_total"))
    )


def compute_session_changes(
    stored: DataFrame,
    incoming: DataFrame,
    repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compute the upserts and deletes that merge incoming sessions into the stored ones.

    A visitor's sessions are merged if they overlap or are at most ``MAX_GAP_DAYS`` apart. The
    result contains each new or updated session, and a ``removed`` tombstone for each stored
    session that was merged into one with an earlier start.

    Args:
        repartition_fn: repartitions rows by a ``shard`` column that it derives from the visitor.
            Sessions are then merged within those partitions, without another shuffle.
    """
    sessions = union_by_name(
        stored.withColumn("stored_start", F.col("first_day")), incoming
    )
    partition_keys = ["visitor_id"]
    if repartition_fn:
        sessions = repartition_fn(sessions)
        partition_keys = ["visitor_id", "shard"]
    window = Window.partitionBy(*partition_keys).orderBy("first_day")
    days = F.coalesce("days", F.array("first_day"))
    max_previous_day = F.max(F.array_max(days)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_gap", F.datediff("first_day", max_previous_day) > MAX_GAP_DAYS
        )
        .withColumn("spell", F.count_if("after_gap").over(window))
        .groupBy(*partition_keys, "spell")
        .agg(
            F.min("first_day").alias("start"),
            F.array_distinct(F.flatten(F.collect_list(days))).alias("days"),
            F.sum("event_total").alias("event_total"),
            F.collect_list("stored_start").alias("stored_starts"),
            F.bool_or(F.isnull("stored_start")).alias("gained"),
        )
        .filter("gained")
        .withColumn(
            "first_day", F.explode(F.array_union(F.array("start"), "stored_starts"))
        )
        .withColumn("removed", F.col("first_day") != F.col("start"))
        .select(*stored.columns, "removed")
    )


def summarize_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "visitor_id",
        "first_day",
        F.array_max("days").alias("last_day"),
        F.size("days").cast("long").alias("active_days"),
        "event_total",
    )
