"""Event validation: separating valid rows from rows to quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.expressions import all_not_null, total
from daybook.functions.periods import day_of

LOADED = "loaded"

# Reject reason for a null in each required column. The first match takes precedence.
_REJECT_REASON_BY_COLUMN = {
    "event_day": "no_day",
    "target_id": "no_target",
    "visitor_id": "no_visitor",
    "num_events": "no_count",
}


def is_valid() -> Column:
    """Return whether all required columns are non-null. Duplicates, outlier dates and corrections pass."""
    return all_not_null(*_REJECT_REASON_BY_COLUMN)


def with_validation_result(events: DataFrame) -> DataFrame:
    """Add ``verdict``: ``loaded`` for a valid row, otherwise the reject reason."""
    reject_reasons = (
        F.when(F.isnull(column), reason)
        for column, reason in _REJECT_REASON_BY_COLUMN.items()
    )
    return events.withColumn("verdict", F.coalesce(*reject_reasons, F.lit(LOADED)))


def summarize_load(validated_events: DataFrame) -> DataFrame:
    """Count rows, events and distinct event days by kind, verdict and load day."""
    return validated_events.groupBy(
        "kind", "verdict", day_of("loaded_at").alias("load_day")
    ).agg(
        F.count("*").alias("row_count"),
        total("num_events").alias("event_total"),
        F.count_distinct("event_day").alias("event_days"),
    )
