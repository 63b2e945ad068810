"""The two kinds of usage event: page views and feature clicks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.expressions import total

PAGE = "page"
FEATURE = "feature"
KINDS = (PAGE, FEATURE)


def is_kind(kind: str) -> Column:
    return F.col("kind") == kind


def is_activity() -> Column:
    """Check for a known visitor and a positive event count, excluding corrections and zeros."""
    return F.col("visitor_id").isNotNull() & (F.col("num_events") > 0)


def views_and_clicks() -> list[Column]:
    """Return aggregates that sum page events as ``views`` and feature events as ``clicks``."""
    return [
        total("num_events", is_kind(PAGE)).alias("views"),
        total("num_events", is_kind(FEATURE)).alias("clicks"),
    ]
