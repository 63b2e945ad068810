"""Daily aggregation of facts that are valid over a date range.

Backfills and rolling counts compute the same aggregate for every day. Exploding each fact by day
would multiply the data by the length of the history. Instead, each fact emits a positive delta on
the first day of its span and a negative delta after the last, so the work is two rows per fact
and a running sum over the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.dates import DayRange
from daybook.functions.expressions import make_struct, explode_structs, total

_SPAN_FIELDS = ("measure", "first_day", "last_day", "amount")


def build_span(
    measure: Column | str,
    first_day: Column,
    last_day: Column | None = None,
    amount: Column | int = 1,
) -> Column:
    """Build a span struct that adds ``amount`` to a measure; open-ended without ``last_day``."""
    return make_struct(
        measure=measure,
        first_day=first_day,
        last_day=F.lit(last_day).cast("date"),
        amount=F.lit(amount).cast("long"),
    )


def sum_spans_by_day(
    spans: DataFrame,
    measures: Sequence[str],
    days: DayRange,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Sum the amounts of the active spans for each day in a date range.

    Args:
        spans: the fields of ``build_span`` as columns; any other columns are grouping keys.
        groups: keys that get a row for every day. Other keys start with their first span.

    Returns:
        The grouping keys, ``day`` and one column per measure, 0 where no span is active.
    """
    keys = [name for name in spans.columns if name not in _SPAN_FIELDS]
    start = F.greatest("first_day", F.lit(days.first))
    end = F.least("last_day", F.lit(days.last))
    deltas = spans.filter(F.col("first_day").isNotNull() & (start <= end)).select(
        *keys,
        "measure",
        explode_structs(
            make_struct(day=start, change=F.col("amount")),
            make_struct(day=F.date_add(end, 1), change=-F.col("amount")),
        ),
    )
    if not keys:
        groups = spans.sparkSession.range(1)
    if groups is not None:
        zero_delta = make_struct(measure=measures[0], day=days.first, change=0)
        deltas = deltas.unionByName(groups.select(*keys, explode_structs(zero_delta)))

    day_window = Window.partitionBy(*keys, "measure").orderBy("day")
    running_totals = (
        deltas.filter(F.col("day") <= days.last)
        .groupBy(*keys, "measure", "day")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "level": F.sum("change").over(day_window),
                "until": F.least(
                    F.date_sub(F.lead("day").over(day_window), 1), F.lit(days.last)
                ),
            }
        )
        .withColumn("day", F.explode(F.sequence("day", "until")))
    )
    return running_totals.groupBy(*keys, "day").agg(
        *(total("level", F.col("measure") == name).alias(name) for name in measures)
    )
