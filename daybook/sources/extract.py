"""Warehouse table readers that select only the columns needed by the daily extract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from daybook.sources.schemas import conform_to_schema
from daybook.sources.tables import Tables


def read_snapshots(tables: Tables, counters: Sequence[str]) -> DataFrame:
    """Read the given counters, plus ``snapshot_day`` if the warehouse keeps history."""
    raw_df = tables.stored("stats_daily")
    date_schema = (
        {"snapshot_day": "date"}
        if "snapshot_day" in map(str.lower, raw_df.columns)
        else {}
    )
    return conform_to_schema(
        raw_df, "stats_daily", date_schema | dict.fromkeys(counters, "bigint")
    )


def status_records(tables: Tables) -> DataFrame:
    return tables.select("signup_churn", "email", "status", "status_date")


def read_coupon_uses(tables: Tables) -> DataFrame:
    return tables.select("coupon_activity", "coupon_code", "email")


def read_signups(tables: Tables) -> DataFrame:
    return tables.select("trial_signups", "coupon_code", "signup_date")
