"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from daybook import cli
from daybook.jobs import JOBS
from daybook.plans import loading
from tests.warehouse import day


def run_cli(job, warehouse, output, *options):
    cli.main([job, "--source", warehouse.path, "--output", output.path, *options])


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    ("page", "form"), [("README.md", "`{}`"), ("docs/jobs.md", "### {}\n")]
)
def test_every_job_is_documented(page, form):
    text = (Path(__file__).parents[1] / page).read_text(encoding="utf-8")
    assert [name for name in JOBS if form.format(name) not in text] == []


def test_query_result_is_written_under_job_name(spark, warehouse, output):
    warehouse.add("stats_daily", ("2024-01-01", 5), ("2024-01-02", 6))
    run_cli("kpi_snapshot", warehouse, output, "--as-of", "2024-01-02")
    assert spark.read.parquet(output.location("kpi_snapshot")).first()[:2] == (
        "01/01/2024",
        5,
    )


def test_reads_extract_settings_from_file(spark, warehouse, output, tmp_path):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps({"counters": ["trials"]}))
    warehouse.add("stats_daily", ("2024-01-01", 5, 3))
    run_cli(
        "kpi_snapshot",
        warehouse,
        output,
        "--as-of",
        "2024-01-02",
        "--settings",
        str(settings_path),
    )
    assert spark.read.parquet(output.location("kpi_snapshot")).collect() == [
        ("01/01/2024", 3)
    ]


def test_catch_up_backfills_date_range(warehouse, output):
    warehouse.add("stats_daily", ("2024-01-01", 5))
    run_cli(
        "catch_up",
        warehouse,
        output,
        "--first-as-of",
        "2024-01-02",
        "--as-of",
        "2024-01-03",
    )
    assert output.published_days() == [day("2024-01-01"), day("2024-01-02")]


def test_merge_is_idempotent_per_batch(warehouse, output):
    warehouse.add("page_events", (1, "p", "2024-03-01", 5))
    for batch in ("monday", "tuesday", "monday"):
        run_cli("merge_usage", warehouse, output, "--batch", batch)
    assert loading.get_usage_daily_table(output).read().first()["event_total"] == 10


def test_export_is_staged_then_merged(output, tmp_path):
    export_path = tmp_path / "statuses.csv"
    export_path.write_text(
        "email,status,status_date,loaded_at\na,None,2024-03-01,2024-03-02 06:00:00\n"
    )
    output_args = ["--output", output.path]
    cli.main(
        [
            "load_export",
            "--source",
            str(export_path),
            "--table",
            "signup_churn",
            *output_args,
        ]
    )
    cli.main(
        [
            "merge_statuses",
            "--source",
            output.location("staged"),
            "--batch",
            "1",
            *output_args,
        ]
    )
    assert loading.read_merged_statuses(output, day("2024-03-31")).first()[:2] == (
        "a",
        "None",
    )


def test_reads_jdbc_connection_config_from_file(spark, output, tmp_path):
    url = "jdbc:derby:memory:cli;create=true"
    query = (
        "SELECT 'A' COUPON_CODE, 'a' EMAIL, DATE '2024' USED_AT, DATE '2024' LOADED_AT"
    )
    write_options = {
        "createTableColumnTypes": "COUPON_CODE VARCHAR(20), EMAIL VARCHAR(20)"
    }
    spark.sql(query).write.options(**write_options).jdbc(url, "uses")
    config_path = tmp_path / "connection.json"
    config_path.write_text(
        json.dumps({"url": url, "names": {"coupon_activity": "uses"}})
    )
    cli.main(
        ["coupon_active_users", "--database", str(config_path), "--output", output.path]
    )
    assert spark.read.parquet(output.location("coupon_active_users")).collect() == [
        ("A", 1)
    ]
