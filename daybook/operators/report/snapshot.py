"""Selection of the latest snapshot of the upstream headline counters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.dates import DayRange, shift_days
from daybook.operators.ranking import top_n_per_group

REPORT_DATE = "report_date"


def _get_counter_columns(snapshots: DataFrame) -> list[str]:
    return [name for name in snapshots.columns if name != "snapshot_day"]


def _latest_first_order(snapshots: DataFrame) -> list[Column]:
    """Return a descending sort order by day, with the counters as a deterministic tiebreaker."""
    return [snapshots[name].desc() for name in snapshots.columns]


def _format_report_date(report_day: Column) -> Column:
    return F.date_format(report_day, "MM/dd/yyyy").alias(REPORT_DATE)


def get_latest_snapshot(snapshots: DataFrame, as_of: date) -> DataFrame:
    """Return the latest snapshot before ``as_of``, if any, dated the day before ``as_of``.

    Args:
        snapshots: ``snapshot_day`` followed by the counter columns. If ``snapshot_day`` is
            absent, all rows are treated as current.
    """
    if "snapshot_day" in snapshots.columns:
        snapshots = snapshots.filter(F.col("snapshot_day") < as_of)
    latest = snapshots.orderBy(*_latest_first_order(snapshots)).limit(1)
    return latest.select(
        _format_report_date(F.lit(shift_days(as_of, -1))),
        *_get_counter_columns(snapshots),
    )


def build_snapshot_history(snapshots: DataFrame, days: DayRange) -> DataFrame:
    """Return the latest snapshot, if any, on or before each ``report_day`` in the range."""
    report_day = F.col("report_day")
    snapshots_by_day = snapshots.withColumn("report_day", days.each_day())
    candidates = snapshots_by_day.filter(F.col("snapshot_day") <= report_day)
    latest = top_n_per_group(
        candidates, ["report_day"], _latest_first_order(snapshots), 1
    )
    return latest.select(
        report_day, _format_report_date(report_day), *_get_counter_columns(snapshots)
    )
