"""Subscriber status transitions. ``intervals`` comes from ``timeline.build_status_intervals``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.dates import DayRange, shift_months
from daybook.functions.expressions import (
    zero_if_null,
    all_not_null,
    make_struct,
    explode_structs,
    total,
)
from daybook.functions.periods import month_start, months_apart
from daybook.functions.statuses import (
    CANCELED,
    CONVERSION,
    LAPSED,
    NEW_SIGNUP,
    OTHER,
    PAST_DUE,
    has_status,
)
from daybook.operators.spans import build_span, sum_spans_by_day

STATES = (NEW_SIGNUP, CONVERSION, PAST_DUE, CANCELED, LAPSED, OTHER)


def compute_status_transitions(intervals: DataFrame) -> DataFrame:
    """Count status transitions per month, with the mean days spent in the previous status."""
    return (
        intervals.filter(all_not_null("valid_to"))
        .groupBy(
            month_start("valid_to").alias("month_start"),
            F.col("status").alias("from_status"),
            F.col("next_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("changes"),
            F.count_distinct("email").alias("emails"),
            F.avg(F.datediff("valid_to", "valid_from")).alias("mean_days"),
        )
    )


def compute_daily_headcount(intervals: DataFrame, days: DayRange) -> DataFrame:
    """Count the emails in each status per day, and those that entered the status that day."""
    start = F.col("valid_from")
    spans = intervals.select(
        "status",
        explode_structs(
            build_span("subscribers", start, F.date_sub("valid_to", 1)),
            build_span("entered", start, start),
        ),
    )
    return (
        sum_spans_by_day(spans, ["subscribers", "entered"], days)
        .filter(F.col("subscribers") > 0)
        .select(F.col("day").alias("report_day"), "status", "subscribers", "entered")
    )


def summarize_past_due_outcomes(intervals: DataFrame, as_of: date) -> DataFrame:
    """Summarize past-due episodes by start month and outcome, measuring open ones to ``as_of``."""
    next_status = F.col("next_status")
    outcome = (
        F.when(next_status.isNull(), "open")
        .when(next_status == CONVERSION, "recovered")
        .when(next_status == CANCELED, "canceled")
        .otherwise(OTHER)
    )
    duration_days = F.datediff(F.coalesce("valid_to", F.lit(as_of)), "valid_from")
    monthly_total = F.sum("episodes").over(Window.partitionBy("month_start"))
    return (
        intervals.filter(has_status(PAST_DUE))
        .groupBy(
            month_start("valid_from").alias("month_start"), outcome.alias("outcome")
        )
        .agg(F.count("*").alias("episodes"), F.avg(duration_days).alias("mean_days"))
        .withColumn("month_share", F.col("episodes") / monthly_total)
    )


def project_status_distribution(
    intervals: DataFrame, days: DayRange, months_ahead: int = 12
) -> DataFrame:
    """Project the current state distribution forward using a monthly Markov chain.

    Transition probabilities are estimated between the month ends in ``days``, excluding the
    incomplete final month. A state with no observed transitions is treated as absorbing.
    """
    transitions = _count_month_end_transitions(intervals, days)

    def estimate_probability(source: str, target: str) -> Column:
        is_source = F.col("state") == source
        observed = F.try_divide(
            total("moves", is_source & (F.col("to") == target)),
            total("moves", is_source),
        )
        return F.coalesce(observed, F.lit(float(target == source)))

    def build_transition_row(source: str) -> Column:
        return F.array(*(estimate_probability(source, target) for target in STATES))

    def append_next_month(distributions: Column, _: Column) -> Column:
        outflows = F.zip_with(
            F.element_at(distributions, -1),
            "shares",
            lambda count, probabilities: F.transform(
                probabilities, lambda p: count * p
            ),
        )
        zeros = F.array_repeat(F.lit(0.0), len(STATES))
        inflows = F.aggregate(
            outflows, zeros, lambda acc, row: F.zip_with(acc, row, lambda x, y: x + y)
        )
        return F.concat(distributions, F.array(inflows))

    current_counts = F.array(
        *(total("holders", F.col("state") == state) for state in STATES)
    )
    markov_chain = transitions.agg(
        F.array(current_counts).cast("array<array<double>>").alias("mixes"),
        F.array(*map(build_transition_row, STATES)).alias("shares"),
    )
    distributions = F.aggregate(
        F.array_repeat(F.lit(0), months_ahead), "mixes", append_next_month
    )
    return markov_chain.select(
        F.posexplode(distributions).alias("months_ahead", "mix")
    ).select(
        "months_ahead",
        F.explode(F.map_from_arrays(F.lit(list(STATES)), "mix")).alias(
            "state", "subscribers"
        ),
    )


def _count_month_end_transitions(intervals: DataFrame, days: DayRange) -> DataFrame:
    """Count month-end transitions and current subscribers as ``(state, to, moves, holders)``.

    An interval covering n month ends contributes n - 1 self-transitions and one exit, so intervals
    are never exploded by month. Month indexes are relative to the first month of ``days``.
    """
    first_month = F.lit(days.first)
    last_month_end = months_apart(F.lit(shift_months(days.last, -1)), first_month)
    start, end = F.col("start"), F.col("end")
    month_end_intervals = intervals.select(
        "email",
        F.when(F.col("status").isin(*STATES), F.col("status"))
        .otherwise(OTHER)
        .alias("state"),
        months_apart("valid_from", first_month).alias("start"),
        months_apart("valid_to", first_month).alias("end"),
    ).filter(~start.eqNullSafe(end))
    next_state = F.lead("state").over(Window.partitionBy("email").orderBy("start"))
    self_transitions = F.greatest(
        F.least(end - 1, last_month_end) - F.greatest(start, F.lit(0)), F.lit(0)
    )
    exits = zero_if_null(end.between(1, last_month_end).cast("int"))
    return (
        month_end_intervals.withColumn("following", next_state)
        .select(
            "state",
            explode_structs(
                make_struct(
                    to=F.col("state"),
                    moves=self_transitions,
                    holders=end.isNull().cast("int"),
                ),
                make_struct(to=F.col("following"), moves=exits, holders=0),
            ),
        )
        .groupBy("state", "to")
        .agg(F.sum("moves").alias("moves"), F.sum("holders").alias("holders"))
    )
