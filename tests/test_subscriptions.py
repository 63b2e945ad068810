"""Subscription tests with hand-computed expected results.

For a run on 2024-03-31, the weekly window starts on 03-24 and the monthly window on 02-29.
"""

from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from daybook.dates import DayRange, ReportDates, shift_days, shift_months
from daybook.functions import periods
from daybook.operators.subscriptions import churn
from daybook.plans import subscriptions
from daybook.sources.tables import Tables
from tests.warehouse import day

CHURN_RECORDS = [
    ("a", "Conversion", "2024-03-30"),
    ("a", "Conversion", "2024-03-25"),
    ("a", "Canceled", "2024-03-23"),
    ("b", "None", "2024-02-29"),
    ("c", "New Signup", "2024-02-28"),
    ("d", "New Signup", "2024-03-31"),
    ("e", "Canceled", "2024-04-05"),
    ("f", None, "2024-03-24"),
    ("g", "Conversion", None),
    (None, "Conversion", "2024-03-30"),
    ("h", "conversion", "2024-03-29"),
]
EXPECTED_CHURN_COUNTS = (2, 2, 1, 2, 5) + (1, 0, 0, 0, 3) + (1, 1, 1, 0, 4)

SIGNUPS = [
    (None, "2024-03-30 23:59:59"),
    ("No Coupon Code", "2024-03-24"),
    ("no coupon code", "2024-03-23 23:59:59"),
    ("", "2024-02-29"),
    ("SAVE", "2024-02-28 12:00:00"),
    ("SAVE", "2024-03-31"),
    ("SAVE", None),
]


@pytest.mark.parametrize("copies", [1, 3])
def test_churn_stats_count_distinct_emails(spark, warehouse, copies):
    warehouse.add("signup_churn", *CHURN_RECORDS * copies)
    assert subscriptions.churn_stats(spark, warehouse.path).collect() == [
        EXPECTED_CHURN_COUNTS
    ]


def test_churn_members_match_churn_counts(spark, warehouse):
    warehouse.add("signup_churn", *CHURN_RECORDS)
    group_keys = [
        row[:2] for row in subscriptions.churn_members(spark, warehouse.path).collect()
    ]
    assert tuple(map(group_keys.count, churn.MEASURE_PERIODS)) == EXPECTED_CHURN_COUNTS


@pytest.mark.parametrize("copies", [1, 2])
def test_signup_stats_count_duplicate_rows(spark, warehouse, copies):
    warehouse.add("trial_signups", *SIGNUPS * copies)
    assert subscriptions.signup_stats(spark, warehouse.path).collect() == [
        ("all", 2 * copies, 3 * copies, 5 * copies),
        ("last_week", 2 * copies, 0, 2 * copies),
        ("last_month", 2 * copies, 2 * copies, 4 * copies),
    ]


def test_empty_signup_period_has_null_subtotals_and_zero_total(spark, warehouse):
    warehouse.add("trial_signups", *SIGNUPS)
    counts = subscriptions.signup_stats(
        spark, warehouse.path, ReportDates(date(2025, 1, 1))
    )
    assert counts.collect() == [
        ("all", 2, 4, 6),
        ("last_week", None, None, 0),
        ("last_month", None, None, 0),
    ]


def test_shift_months_matches_spark_and_last_monthly_report_inverts_it(spark):
    days = spark.range(1).select(
        DayRange(date(2023, 1, 1), date(2024, 12, 31)).each_day()
    )
    shifted = days.select(
        "col", F.add_months("col", -1), periods.last_monthly_report(days["col"])
    )
    for input_day, month_before, last_report in shifted.collect():
        assert shift_months(input_day, -1) == month_before
        assert shift_months(shift_days(last_report, 1), -1) <= input_day
        assert shift_months(shift_days(last_report, 2), -1) > input_day


@pytest.mark.parametrize(
    "as_of", [date(2023, 7, 2), date(2024, 3, 1), date(2024, 3, 31)]
)
def test_backfill_matches_daily_run(spark, odd_source, as_of):
    records = Tables(spark, odd_source)["signup_churn"]
    history = churn.churn_history(records, ReportDates().history_days)
    backfilled = history.filter(F.col("report_day") == shift_days(as_of, -1)).drop(
        "report_day"
    )
    loaded = records.filter(F.col("loaded_at") < periods.midnight(as_of))
    assert backfilled.collect() == churn.compute_churn_counts(loaded, as_of).collect()


def test_short_history_deduplicates_emails_across_old_and_recent_records(
    spark, warehouse, as_if_large
):
    statuses = ("Conversion", "None", "Paused", None)
    dates = (None, "1970-01-01", "2024-02-27", "2024-02-29", "2024-03-23", "2099-12-31")
    load_times = ("2024-01-01", "2024-03-29", "2024-03-30 23:59:59", "2024-03-31")
    cases = list(product(statuses, dates, load_times))
    rows = [
        (str(i), *case) for i, pair in enumerate(product(cases, cases)) for case in pair
    ]
    rows += [(email, *case) for email in (None, "") for case in cases]
    records = Tables(spark, warehouse.add("signup_churn", *rows).path)["signup_churn"]
    days = DayRange(date(2024, 3, 28), date(2024, 3, 30))
    history = sorted(churn.churn_history(records, days).collect())
    for report_day, counts in zip(days, history, strict=True):
        as_of = shift_days(report_day, 1)
        loaded = records.filter(F.col("loaded_at") < periods.midnight(as_of))
        assert counts == (
            report_day,
            *churn.compute_churn_counts(loaded, as_of).first(),
        )


def test_status_intervals_merge_renewals_and_break_ties(spark, warehouse):
    warehouse.add(
        "signup_churn",
        ("a", "Paused", "1970-01-01"),
        ("a", "New Signup", "2024-01-01"),
        ("a", "Past Due", "2024-01-10", "2024-01-10"),
        ("a", "Canceled", "2024-01-10", "2024-01-11"),
        ("a", "Conversion", "2024-01-10", "2024-01-11"),
        ("a", "Conversion", "2024-02-10"),
        ("a", "Canceled", "2024-03-31"),
    )
    intervals = subscriptions.status_intervals(spark, warehouse.path).orderBy(
        "valid_from"
    )
    assert intervals.collect() == [
        ("a", "New Signup", day("2024-01-01"), day("2024-01-10"), 1),
        ("a", "Conversion", day("2024-01-10"), None, 2),
    ]


def test_monthly_churn_rate_uses_only_month_end_status(spark, warehouse):
    warehouse.add(
        "signup_churn",
        ("stumbles", "Conversion", "2023-12-05"),
        ("stumbles", "Past Due", "2024-01-05"),
        ("stumbles", "Conversion", "2024-01-08"),
        ("leaves", "Conversion", "2023-12-31"),
        ("leaves", "Canceled", "2024-02-01"),
        ("returns", "Conversion", "2024-01-02"),
        ("returns", "Canceled", "2024-01-31"),
        ("returns", "Conversion", "2024-03-30"),
    )
    dates = ReportDates(history_start=date(2024, 1, 1))
    assert sorted(
        subscriptions.monthly_churn_rate(spark, warehouse.path, dates).collect()
    ) == [
        (day("2024-01-01"), 2, 0, 0, 0, 2, 0.0),
        (day("2024-02-01"), 2, 0, 0, 1, 1, 0.5),
        (day("2024-03-01"), 1, 0, 1, 0, 2, 0.0),
    ]


def test_survival_censors_active_subscriptions(spark, warehouse):
    warehouse.add(
        "signup_churn",
        ("young", "Conversion", "2024-03-25"),
        ("gone", "Canceled", "2024-01-01"),
        ("gone", "Conversion", "2024-03-01"),
        ("gone", "Canceled", "2024-03-11"),
        ("loyal", "Conversion", "2024-03-10"),
    )
    assert sorted(
        subscriptions.subscription_survival(spark, warehouse.path).collect()
    ) == [
        (False, 5, 3, 0, 1, 1.0),
        (False, 10, 2, 1, 0, 0.5),
        (False, 20, 1, 0, 1, 0.5),
    ]


def test_projection_preserves_total_subscribers(spark, odd_source):
    projection = subscriptions.status_mix_projection(spark, odd_source)
    totals = dict(projection.groupBy("months_ahead").sum("subscribers").collect())
    assert totals[0] > 0
    assert list(totals.values()) == pytest.approx([totals[0]] * 13)
