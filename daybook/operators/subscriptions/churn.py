"""The report's 15 churn counts: five measures over three periods.

Two counterintuitive definitions are preserved because published figures depend on them.
``past_due`` has no status filter: it counts every email with a recent record. Period ``all`` has
no date filter for the four statuses, but for ``past_due`` it means "seven days ago or later".
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.dates import DayRange
from daybook.functions import periods, sketches
from daybook.functions.expressions import all_not_null, make_struct, explode_structs
from daybook.functions.statuses import (
    OTHER,
    PLACEHOLDER_DATE,
    STATUS_BY_MEASURE,
    has_status,
)
from daybook.operators.joins import union_by_name
from daybook.operators.spans import build_span, sum_spans_by_day
from daybook.session import get_shuffle_partitions

ANY_STATUS_MEASURE = "past_due"
PERIODS = ("all", "week", "month")
MEASURE_PERIODS = [
    (measure, period)
    for period in PERIODS
    for measure in (*STATUS_BY_MEASURE, ANY_STATUS_MEASURE)
]
COUNT_COLUMNS = [f"churn_{measure}_{period}" for measure, period in MEASURE_PERIODS]

SUMMARIES_SCHEMA = "status string, status_date date, emails binary"


def _build_count_conditions(
    as_of: date, statuses: Mapping[str, str] = STATUS_BY_MEASURE
) -> list[Column]:
    """Build one filter condition for each entry in ``MEASURE_PERIODS``."""
    day = F.col("status_date")
    in_period = {
        "all": F.lit(True),
        "week": periods.in_last_week(day, as_of),
        "month": periods.in_last_month(day, as_of),
    }
    is_recent = {**in_period, "all": periods.since_last_week(day, as_of)}
    in_status = {measure: has_status(status) for measure, status in statuses.items()}
    return [
        (
            is_recent[period]
            if measure == ANY_STATUS_MEASURE
            else in_status[measure] & in_period[period]
        )
        for measure, period in MEASURE_PERIODS
    ]


def _aggregate_membership_bitmask(conditions: list[Column]) -> Column:
    """Aggregate rows into a bitmask with one bit per condition, set if any row matches."""
    bits = (
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(conditions)
    )
    return F.bit_or(reduce(operator.add, bits)).alias("memberships")


def _is_member(bit: int) -> Column:
    return F.bit_get("memberships", F.lit(bit)) == 1


def compute_churn_counts(
    records: DataFrame, as_of: date, statuses: Mapping[str, str] = STATUS_BY_MEASURE
) -> DataFrame:
    """Return one row with the 15 exact counts of distinct emails.

    Fifteen ``count_distinct`` calls would copy every record 15 times. Aggregating each email's
    records into a bitmask takes one scan and shuffles one integer per email.
    """
    return (
        records.filter(all_not_null("email"))
        .groupBy("email")
        .agg(_aggregate_membership_bitmask(_build_count_conditions(as_of, statuses)))
        .agg(
            *(
                F.count_if(_is_member(bit)).alias(name)
                for bit, name in enumerate(COUNT_COLUMNS)
            )
        )
    )


def get_churn_members(records: DataFrame, as_of: date) -> DataFrame:
    """Return the emails included in each count, with their latest qualifying status date."""
    conditions = _build_count_conditions(as_of)
    last_dates = (
        F.max(F.when(condition, F.col("status_date"))).alias(name)
        for condition, name in zip(conditions, COUNT_COLUMNS)
    )
    membership_structs = (
        make_struct(
            measure=measure,
            period=period,
            last_date=F.col(name),
            member=_is_member(bit),
        )
        for bit, ((measure, period), name) in enumerate(
            zip(MEASURE_PERIODS, COUNT_COLUMNS)
        )
    )
    return (
        records.filter(all_not_null("email"))
        .groupBy("email")
        .agg(_aggregate_membership_bitmask(conditions), *last_dates)
        .select("email", explode_structs(*membership_structs))
        .filter("member")
        .select("measure", "period", "email", "last_date")
    )


def flag_periods(records: DataFrame, as_of: date) -> DataFrame:
    """Count records per status date and flag the report periods that contain each date."""
    predicates = (
        periods.in_last_week,
        periods.in_last_month,
        periods.through_yesterday,
        periods.since_last_week,
        periods.since_last_month,
    )
    flags = {
        fn.__name__: F.coalesce(fn(F.col("status_date"), as_of), F.lit(False))
        for fn in predicates
    }
    return (
        records.groupBy("status_date")
        .agg(F.count("*").alias("records"))
        .withColumns(flags)
    )


def _get_first_load_days(
    records: DataFrame, days: DayRange, statuses: Mapping[str, str]
) -> DataFrame:
    """Return the earliest ``load_day`` per email, measure and date, partitioned by email.

    Dates before the range's first month are treated like nulls and count only in period ``all``.
    These records make up most of a long history and are shuffled once, as one row per email.
    Recent records are first deduplicated by date, which bounds the row count of skewed emails.
    """
    measure_by_status = F.map_from_arrays(
        F.lit(list(statuses.values())), F.lit(list(statuses))
    )
    measure = F.try_element_at(measure_by_status, "status")
    load_day = periods.day_of("loaded_at")
    is_recent = periods.since_last_month(F.col("status_date"), days.first)
    recent_loads = (
        records.filter(all_not_null("email") & is_recent)
        .groupBy("email", "status_date", measure.alias("status"))
        .agg(F.min(load_day).alias("load_day"))
        # Each row explodes into up to six spans, so AQE must not coalesce these partitions by size.
        .repartition(get_shuffle_partitions(records.sparkSession), "email")
    )
    first_report_day = F.greatest(load_day, F.lit(days.first))
    older_loads = (
        records.filter(all_not_null("email") & (F.isnull("status_date") | ~is_recent))
        .filter(measure.isNotNull() & (load_day <= days.last))
        .groupBy("email")
        .agg(
            *(
                F.min(F.when(measure == name, first_report_day)).alias(name)
                for name in statuses
            )
        )
        .select(
            "email",
            explode_structs(
                *(make_struct(status=name, load_day=F.col(name)) for name in statuses)
            ),
        )
        .filter(all_not_null("load_day"))
    )
    # Both inputs have the same partitioning, which Spark preserves in the union.
    return union_by_name(recent_loads, older_loads)


def churn_history(
    records: DataFrame, days: DayRange, statuses: Mapping[str, str] = STATUS_BY_MEASURE
) -> DataFrame:
    """Compute the 15 point-in-time counts for each report day from the rows loaded by that day.

    A record includes its email in a count for one contiguous span of report days. Trimming the
    overlap with the email's earlier spans lets distinct counts be computed as sums.
    """
    day = F.col("status_date")
    load_day = F.col("load_day")
    load_day_if_dated = F.when(day.isNotNull(), load_day)
    effective_from = F.when(day.isNotNull(), F.greatest(day, load_day))
    week_end = periods.last_weekly_report(day)
    month_end = periods.last_monthly_report(day)

    def build_count_name(measure: Column | str, period: str) -> Column:
        return F.concat(F.lit("churn_"), F.lit(measure), F.lit(f"_{period}"))

    spans = (
        _get_first_load_days(records, days, statuses)
        .select(
            "email",
            explode_structs(
                build_span(
                    build_count_name(F.col("status"), "all"), load_day, F.lit(days.last)
                ),
                build_span(
                    build_count_name(F.col("status"), "week"), effective_from, week_end
                ),
                build_span(
                    build_count_name(F.col("status"), "month"),
                    effective_from,
                    month_end,
                ),
                build_span(
                    build_count_name(ANY_STATUS_MEASURE, "all"),
                    load_day_if_dated,
                    week_end,
                ),
                build_span(
                    build_count_name(ANY_STATUS_MEASURE, "week"),
                    effective_from,
                    week_end,
                ),
                build_span(
                    build_count_name(ANY_STATUS_MEASURE, "month"),
                    effective_from,
                    month_end,
                ),
            ),
        )
        .filter(
            F.col("measure").isNotNull() & (F.col("first_day") <= F.col("last_day"))
        )
    )

    preceding_window = (
        Window.partitionBy("email", "measure")
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed_start = F.greatest(
        "first_day", F.date_add(F.max("last_day").over(preceding_window), 1)
    )
    in_range = (F.col("first_day") <= days.last) & (F.col("last_day") >= days.first)
    disjoint = (
        spans.filter(in_range).withColumn("first_day", trimmed_start).drop("email")
    )
    return sum_spans_by_day(disjoint, COUNT_COLUMNS, days).withColumnRenamed(
        "day", "report_day"
    )


def daily_summaries(records: DataFrame) -> DataFrame:
    """Build an HLL sketch of the emails for each status and date.

    Statuses without their own measure are grouped as ``OTHER``. Null dates are replaced with the
    placeholder date, which also falls outside every weekly and monthly period.
    """
    has_measure = F.col("status").isin(*STATUS_BY_MEASURE.values())
    return (
        records.filter(all_not_null("email"))
        .groupBy(
            F.when(has_measure, F.col("status")).otherwise(OTHER).alias("status"),
            F.coalesce("status_date", F.lit(PLACEHOLDER_DATE)).alias("status_date"),
        )
        .agg(sketches.build_sketch("email").alias("emails"))
    )


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Merge ``daily_summaries`` from separate loads, counting duplicate emails once."""
    return summaries.groupBy("status", "status_date").agg(
        F.hll_union_agg("emails").alias("emails")
    )


def estimate_counts(summaries: DataFrame, as_of: date) -> DataFrame:
    """Estimate the 15 counts as ``(measure, period, estimate)`` using only daily summaries."""
    estimates = (
        sketches.estimate_union(F.when(condition, F.col("emails"))).alias(name)
        for condition, name in zip(_build_count_conditions(as_of), COUNT_COLUMNS)
    )
    estimate_structs = (
        make_struct(measure=measure, period=period, estimate=F.col(name))
        for (measure, period), name in zip(MEASURE_PERIODS, COUNT_COLUMNS)
    )
    return summaries.agg(*estimates).select(explode_structs(*estimate_structs))
