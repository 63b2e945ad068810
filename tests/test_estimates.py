"""Compare approximate aggregates with exact results."""

import pytest

from daybook import plain_sql
from daybook.dates import DEFAULT_DATES
from daybook.operators.subscriptions import churn
from daybook.plans import subscriptions, usage
from tests.comparison import run_sql


@pytest.fixture(params=["sample_tables", "odd_source", "warehouse"])
def source(request):
    tables = request.getfixturevalue(request.param)
    return getattr(tables, "path", tables)


def close_to(exact):
    return pytest.approx(exact, rel=0.05, abs=2 if exact else 0)


def test_churn_estimates_are_within_tolerance(spark, source):
    [exact] = run_sql(source, plain_sql.load_statement("churn_stats"))
    estimates = {
        row[:2]: row[2]
        for row in subscriptions.churn_stats_approx(spark, source).collect()
    }
    assert estimates == dict(zip(churn.MEASURE_PERIODS, map(close_to, exact)))


def test_sketches_are_compact_and_mergeable_across_batches(spark):
    def make_batch(start, end):
        return spark.range(start, end).selectExpr(
            "string(id) AS email",
            "'Canceled' AS status",
            "DATE '2024-03-30' AS status_date",
        )

    sketches_df = churn.daily_summaries(make_batch(0, 300_000)).union(
        churn.daily_summaries(make_batch(200_000, 500_000))
    )
    assert all(len(row["emails"]) < 17_000 for row in sketches_df.collect())
    estimates_df = churn.estimate_counts(sketches_df, DEFAULT_DATES.as_of).filter(
        "measure = 'canceled'"
    )
    assert [row["estimate"] for row in estimates_df.collect()] == [
        close_to(500_000)
    ] * 3


def test_incremental_run_reads_exactly_the_new_files(
    spark, warehouse, output, monkeypatch
):
    input_counts = []
    daily_summaries = churn.daily_summaries

    def daily_summaries_spy(records):
        input_counts.append(records.count())
        return daily_summaries(records)

    monkeypatch.setattr(churn, "daily_summaries", daily_summaries_spy)

    def estimate_canceled():
        estimates_df = subscriptions.churn_stats_approx(
            spark, warehouse.path, output=output.path
        )
        return estimates_df.filter("measure = 'canceled' AND period = 'all'").first()[
            "estimate"
        ]

    warehouse.add("signup_churn", ("a", "Canceled", None, "2024-03-01"))
    warehouse.add("signup_churn", ("", "Canceled", None, "2024-03-05"))
    assert estimate_canceled() == 2
    warehouse.add("signup_churn", ("rest of that load", "Canceled", None, "2024-03-05"))
    warehouse.add(
        "signup_churn", ("stamped before the last run", "Canceled", None, "2024-03-02")
    )
    assert estimate_canceled() == estimate_canceled() == 4
    assert input_counts == [2, 2]


def test_reach_estimates_are_within_tolerance(spark, source):
    exact = run_sql(source, plain_sql.load_statement("exact_visitor_reach"))
    estimates = {
        row[:4]: row[4] for row in usage.visitor_reach_approx(spark, source).collect()
    }
    assert estimates == {row[:4]: close_to(row[4]) for row in exact}
    assert all(estimate >= 1 for estimate in estimates.values())


def test_quantile_estimates_are_observed_totals_within_rank_tolerance(spark, source):
    sorted_totals = run_sql(source, plain_sql.load_statement("sorted_member_totals"))
    totals = {(segment, kind): values for segment, kind, values in sorted_totals}
    rows = usage.usage_quantiles_approx(spark, source).collect()
    assert len(rows) == 5 * len(totals)
    for segment, kind, percentile, visitor_count, estimate in rows:
        values = totals[segment, kind]
        ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
        assert visitor_count == len(values)
        assert (
            min(abs(rank - visitor_count * percentile / 100) for rank in ranks)
            <= visitor_count / 100 + 1
        )
