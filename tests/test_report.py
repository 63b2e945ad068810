"""End-to-end tests for the daily report: metrics, output tables, reruns and failure handling."""

import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from daybook.dates import DayRange, ReportDates
from daybook.operators.messages import payloads
from daybook.plans import coupons, messages, report, usage
from daybook.settings import ExtractSettings
from daybook.sinks.alerts import read_alerts
from daybook.sinks.output import Output
from daybook.sources.schemas import SchemaError
from daybook.streaming.outbox import stream_report_outbox
from tests.comparison import assert_same_rows
from tests.warehouse import day

EXPECTED_MESSAGE = """\
Stats for 03/30/2024
•  Lifetime user total: 1200
•  Active snapshot stats :
   ○  Total Active Users: 5
   ○  Total Active Trial Users without a coupon: 20
   ○  Total Active Trial Users with a coupon: 18"""

REPORT_TABLES = ("metrics", "payload", "views", "clicks", "daily_outbox")
DUE_RUNS = DayRange(date(2024, 3, 29), date(2024, 3, 31))


@pytest.fixture
def product(warehouse):
    warehouse.add(
        "stats_daily", ("2024-03-20", 900), ("2024-03-29", 1200), ("2024-03-31", 1300)
    )
    warehouse.add(
        "coupon_activity",
        *[
            ("SAVE", "a"),
            ("SAVE", "a"),
            ("SAVE", "b"),
            ("VIP", "a"),
            ("No Coupon Code", "c"),
        ],
        *[("no coupon code", "d"), ("ORPHAN", "e"), ("GHOST", None), (None, "f")],
    )
    warehouse.add(
        "coupon_rates",
        ("SAVE", 10, 4, "40"),
        ("VIP", 8, 1, "12.5"),
        ("No Coupon Code", 20, 5, "25"),
        ("no coupon code", 3, 0, "0"),
        ("UNUSED", 5, 1, "20"),
        ("GHOST", 7, 7, "100"),
        (None, 9, 3, "33.33"),
    )
    warehouse.add("dim_segment", ("Teams", "b", 1), ("Solo", "a", 0))
    warehouse.add(
        "dim_target",
        ("Tablet", "page", ["silent"], 2),
        ("Web", "page", ["p0"], 0),
        ("Phone", "page", ["p1"], 1),
        ("Sharing", "feature", ["f0"], 0),
        ("Exports", "feature", ["f1", "f2", "f2"], 1),
    )
    warehouse.add("segment_members", ("a", 1), ("a", 1), ("a", 2), ("b", 2))
    warehouse.add(
        "page_events",
        *[
            (1, "p0", "2024-02-12", 3),
            (2, "p0", "2024-03-31", 4),
            (2, "p1", "2024-03-01", 5),
        ],
        *[
            (1, "p0", "2024-02-11", 99),
            (1, "p0", "2024-04-01", 99),
            (9, "p0", "2024-03-01", 99),
        ],
    )
    return warehouse.add(
        "feature_events",
        *[
            (1, "f0", "2024-03-01", 2),
            (1, "f1", "2024-03-01", 3),
            (2, "f2", "2024-03-02", 4),
        ],
        (2, "p0", "2024-03-02", 99),
    )


def get_published_files(output, report_day):
    paths = output.published("metrics").inputFiles()
    return {path for path in paths if report_day in path} or pytest.fail(
        "nothing is published"
    )


def inject_write_failure(patch, *path_parts):
    """Raise ``ConnectionError`` on writes to any path that contains all of ``path_parts``."""
    original_stage = Output._stage

    def stage_or_fail(self, folder, df):
        if set(path_parts) <= set(folder.split("/")):
            raise ConnectionError("outage")
        return original_stage(self, folder, df)

    patch.setattr(Output, "_stage", stage_or_fail)


def test_kpi_snapshot_selects_latest_and_breaks_ties_by_highest_counters(
    spark, warehouse
):
    warehouse.add(
        "stats_daily", ("2024-03-01", 9, 9, 9), ("2024-03-31", 9, 9, 9), (None, 9, 9, 9)
    )
    warehouse.add("stats_daily", ("2024-03-02", None, 9, 9), ("2024-03-02", 5, None, 9))
    warehouse.add("stats_daily", ("2024-03-02", 5, -1, None))
    [snapshot] = report.kpi_snapshot(spark, warehouse.path).collect()
    assert snapshot[:4] == ("03/30/2024", 5, -1, None)


def test_views_and_clicks_follow_configured_order(spark, product):
    views_df = usage.segment_page_views(spark, product.path).select(
        "segment", "page", "views"
    )
    assert views_df.collect() == [
        *[("Solo", "Web", 7), ("Solo", "Phone", 5), ("Solo", "Tablet", 0)],
        *[("Teams", "Web", 4), ("Teams", "Phone", 5), ("Teams", "Tablet", 0)],
    ]
    clicks_df = usage.feature_group_clicks(spark, product.path)
    assert [row["clicks"] for row in clicks_df.collect()] == [2, 11, 0, 8]


def test_report_publishes_all_tables(spark, product, output):
    report.daily_report(spark, product.path, output=output.path)
    assert output.published("metrics").count() == 38 + 4 * 4
    assert output.published("views").count() == 6
    assert output.published("clicks").count() == 4
    assert (
        json.loads(output.published("payload").first()["payload"])[
            "VIP_conversion_rate"
        ]
        == 12.5
    )
    assert json.loads(output.published("daily_outbox").first()["body"]) == {
        "text": EXPECTED_MESSAGE
    }
    assert read_alerts(output).isEmpty()


def test_rerun_overwrites_only_its_report_day(spark, product, output):
    report.daily_report(
        spark, product.path, ReportDates(date(2024, 3, 30)), output.path
    )
    previous_day_files = get_published_files(output, "2024-03-29")
    initial = report.daily_report(spark, product.path, output=output.path).collect()
    product.add("page_events", (2, "silent", "2024-03-01", 6))
    rerun = report.daily_report(spark, product.path, output=output.path).collect()

    assert len(rerun) == len(initial)
    assert {(row["key"], row["long_value"]) for row in set(rerun) - set(initial)} == {
        ("Tablet", 6)
    }
    assert get_published_files(output, "2024-03-29") == previous_day_files
    assert output.published("daily_outbox").count() == 2


@pytest.mark.parametrize("job", [report.daily_report, report.daily_metrics])
def test_nothing_is_published_without_snapshot(spark, product, output, job):
    with pytest.raises(report.MissingSnapshot):
        job(spark, product.path, ReportDates(date(2024, 3, 20)), output.path)
    assert {entry.name for entry in Path(output.path).iterdir()} == {
        "_tables",
        "alerts",
    }
    [alert] = read_alerts(output).collect()
    assert alert["job"] == job.__name__
    assert "no snapshot before 2024-03-20" in alert["cause"]


def test_nothing_is_published_on_schema_mismatch(spark, product, output):
    for file in product.folder("feature_events").iterdir():
        pq.write_table(pa.table({"visitor_id": ["text"]}), file)
    with pytest.raises(SchemaError, match="feature_events.visitor_id is string"):
        report.daily_report(spark, product.path, output=output.path)
    assert {entry.name for entry in Path(output.path).iterdir()} == {
        "_tables",
        "alerts",
    }


def test_coupon_metrics_use_max_row_for_duplicate_rates(spark, product):
    product.add("coupon_rates", ("SAVE", 12, 3, "25"), ("SAVE", None, 99, "99"))
    assert (
        coupons.coupon_stats(spark, product.path).filter("coupon_code = 'SAVE'").count()
        == 3
    )
    values = dict(
        coupons.coupon_metrics(spark, product.path)
        .select("key", "long_value")
        .collect()
    )
    assert (values["SAVE_total_trials"], values["SAVE_total_conversions"]) == (12, 3)


def test_metrics_round_trip_through_payload(spark, odd_source):
    metrics = report.daily_metrics(spark, odd_source).collect()
    expected = {
        row["key"]: next((v for v in row[2:] if v is not None), None) for row in metrics
    }
    payload_df = report.payload_json(spark, odd_source)
    [payload] = payload_df.collect()

    entries = json.loads(payload["payload"], object_pairs_hook=list)
    assert repr(entries) == repr(sorted(expected.items()))
    assert payload["key_count"] == len(expected)
    assert payload["null_count"] == list(expected.values()).count(None) > 0
    assert_same_rows(
        payloads.explode_metrics(payloads.parse(payload_df), "report_day").collect(),
        metrics,
    )


def test_resumed_backfill_matches_uninterrupted_run(
    spark, product, output, monkeypatch
):
    product.add("trial_signups", ("SAVE", "2024-03-01", "late", 1, "2024-03-30"))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_write_failure(patch, "2024-03-29", "payload")
        report.catch_up(spark, product.path, DUE_RUNS, output.path)
    assert {row[0] for row in report.read_metrics_history(output).collect()} == {
        day("2024-03-28")
    }
    completed_day_files = get_published_files(output, "2024-03-28")

    history_df = report.catch_up(spark, product.path, DUE_RUNS, output.path)
    assert_same_rows(
        history_df.collect(), report.catch_up(spark, product.path, DUE_RUNS).collect()
    )
    assert get_published_files(output, "2024-03-28") == completed_day_files
    signups_df = history_df.filter("key = 'all_total_new_signups'").orderBy(
        "report_day"
    )
    assert [row["long_value"] for row in signups_df.collect()] == [0, 0, 1]


def test_backfilled_day_matches_scheduled_run(spark, product):
    backfill_df = report.catch_up(spark, product.path, DUE_RUNS).filter(
        "report_day = '2024-03-29'"
    )
    scheduled_df = report.daily_metrics(
        spark, product.path, ReportDates(date(2024, 3, 30))
    )
    assert_same_rows(backfill_df.collect(), scheduled_df.collect())


def test_backfill_skips_day_without_snapshot(spark, product, output):
    run_dates = DayRange(date(2024, 3, 20), date(2024, 3, 21))
    history_df = report.catch_up(spark, product.path, run_dates, output.path)
    assert {row["report_day"] for row in history_df.collect()} == {day("2024-03-20")}
    assert [row["subject"] for row in read_alerts(output).collect()] == [
        "report of 2024-03-19"
    ]


def test_report_day_is_published_atomically(spark, product, output, monkeypatch):
    def list_visible_files():
        return [
            output.published(table, "report_day date").inputFiles()
            for table in REPORT_TABLES
        ]

    for total in (1400, 1500):
        product.add("stats_daily", ("2024-03-30", total))
        files_before = list_visible_files()
        for table in REPORT_TABLES:
            with monkeypatch.context() as patch, pytest.raises(ConnectionError):
                inject_write_failure(patch, table)
                report.daily_report(spark, product.path, output=output.path)
            assert list_visible_files() == files_before
        report.daily_report(spark, product.path, output=output.path)
        [message] = output.published("daily_outbox").collect()
        assert message["text"] == EXPECTED_MESSAGE.replace("1200", str(total))


def test_report_text_handles_very_long_coupon_code(spark, product):
    code = "x" * 50_001
    product.add("coupon_activity", (code, "z")).add("coupon_rates", (code, 1, 0, "0"))
    text = report.report_text(spark, product.path).first()["text"]
    assert text == EXPECTED_MESSAGE.replace(": 5", ": 6").replace(": 18", ": 19")


def test_outbox_job_consumes_extract_output(spark, product, output, tmp_path):
    def run_outbox():
        outbox_df = messages.report_outbox(
            spark, output.location("inbox"), str(tmp_path / "chat")
        )
        return sorted(row["text"] for row in outbox_df.collect())

    for _ in range(2):
        report.daily_metrics(spark, product.path, output=output.path)
    assert (
        run_outbox()
        == [report.report_text(spark, product.path).first()["text"]]
        == [EXPECTED_MESSAGE]
    )

    product.add("stats_daily", ("2024-03-30", 1201))
    report.daily_metrics(spark, product.path, output=output.path)
    assert run_outbox() == [EXPECTED_MESSAGE, EXPECTED_MESSAGE.replace("1200", "1201")]


def test_extract_requires_only_used_columns_and_applies_settings(
    spark, product, tmp_path
):
    minimal_tables = {
        "stats_daily": pa.table({"SEATS": [7]}),
        "signup_churn": pa.table(
            {"email": ["a"], "status": ["Gone"], "status_date": [date.max]}
        ),
        "trial_signups": pa.table(
            {"coupon_code": ["-"], "signup_date": [day("2024-03-30")]}
        ),
        "coupon_activity": pa.table({"coupon_code": ["VIP"], "email": ["a"]}),
        "coupon_rates": pq.read_table(product.folder("coupon_rates")),
    }
    for name, table in minimal_tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")

    settings = ExtractSettings({"canceled": "Gone"}, no_coupon="-", counters=["seats"])
    metrics_df = report.daily_metrics(spark, tmp_path, settings=settings)
    values = dict(metrics_df.select("key", "long_value").collect())
    assert (len(values), values["seats"], values["churn_canceled_all"]) == (
        26 + 4,
        7,
        1,
    )
    assert values["all_new_signups_without_coupon"] == 1
    with pytest.raises(SchemaError, match="stats_daily.total is missing"):
        report.daily_metrics(spark, tmp_path)


@pytest.mark.parametrize(
    "job", [report.payload_json, messages.report_outbox, stream_report_outbox]
)
def test_job_records_alert_and_fails_on_missing_input(spark, output, tmp_path, job):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        job(spark, tmp_path / "nowhere", output=output.path)
    [alert] = read_alerts(output).collect()
    assert alert["job"] == job.__name__ and "nowhere" in alert["cause"]
