"""Tests for the physical plan properties that determine the report's cost at scale."""

import re

import pytest

from daybook.dates import DEFAULT_DATES
from daybook.operators.subscriptions import churn
from daybook.operators.usage import spells, totals
from daybook.plans import coupons, messages, subscriptions, usage
from daybook.sinks.upsert import UpsertTable
from daybook.sources.tables import Tables


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "10000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_churn_stats_scan_and_shuffle_once_without_expand(
    spark, sample_tables, plan_of
):
    plan = plan_of(subscriptions.churn_stats(spark, sample_tables))
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == 1
    assert "Expand" not in plan
    assert "loaded_at" not in plan


def test_old_statuses_are_preaggregated_by_email_and_shuffled_once(
    spark, sample_tables, plan_of
):
    status_df = Tables(spark, sample_tables)["signup_churn"]
    plan = plan_of(churn.churn_history(status_df, DEFAULT_DATES.usage_days))
    plan = re.sub(r"#\d+L?", "", plan)
    recent_plan, older_plan, _ = plan.split("FileScan")
    above_union, _, recent_plan = recent_plan.rpartition("Window")[2].partition("Union")
    assert [
        part.count("Exchange") for part in (above_union, recent_plan, older_plan)
    ] == [0, 2, 1]
    assert "keys=[email], functions=[partial_min" in older_plan
    assert "REPARTITION_BY_NUM" in recent_plan


def test_signup_stats_scan_once_with_pushdown_and_column_pruning(
    spark, sample_tables, plan_of
):
    plan = plan_of(subscriptions.signup_stats(spark, sample_tables))
    assert plan.count("FileScan") == 1
    assert "hashpartitioning" not in plan
    assert "LessThan(signup_date" in plan
    assert "struct<coupon_code:string,signup_date:timestamp_ntz>" in plan


def test_date_and_id_filters_are_pushed_down_to_event_scans(
    spark, sample_tables, plan_of
):
    inputs = usage.load_usage_inputs(Tables(spark, sample_tables))
    plan = plan_of(totals.compute_target_totals(*inputs, DEFAULT_DATES.usage_days))
    filters = re.findall(
        r"PushedFilters: \[(.*GreaterThanOrEqual\(event_day.*)\], ReadSchema", plan
    )
    in_filter_columns = [
        re.search(r"In\((\w+)", predicates)[1] for predicates in filters
    ]
    assert in_filter_columns == ["page_id", "feature_id"]
    assert not re.search("NestedLoop|Cartesian|Python", plan)


def test_single_day_sessions_build_day_array_after_shuffle(
    spark, sample_tables, output, plan_of
):
    table = UpsertTable(
        output, "spells", spells.SESSIONS_SCHEMA, ["visitor_id", "first_day"]
    )
    incoming_df = spells.build_single_day_sessions(
        Tables(spark, sample_tables).events()
    )
    changes_df = spells.compute_session_changes(
        table.read(), incoming_df, lambda df: table.deal_out(df, tasks=2)
    )
    post_shuffle, _, pre_shuffle = plan_of(changes_df).partition("Exchange")
    assert "array(first_day" in post_shuffle
    assert "array(" not in pre_shuffle


@pytest.mark.parametrize(
    "job", [messages.coupon_summary, messages.metric_daily_changes]
)
def test_payload_is_parsed_in_single_plan_node(spark, sample_tables, plan_of, job):
    nodes = plan_of(job(spark, sample_tables)).splitlines()
    assert sum("from_json" in node for node in nodes) == 1


@pytest.mark.parametrize(
    "job",
    [usage.top_segment_visitors, usage.usage_weekly_movers, coupons.top_coupons_weekly],
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_tables, plan_of, job):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(job(spark, sample_tables)))
