"""Streaming output must not depend on arrival order, batch size or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from daybook import files, plain_sql
from daybook.jobs import JOBS
from daybook.operators.messages import chat
from daybook.operators.usage import totals
from daybook.sinks.alerts import read_alerts
from daybook.sources.tables import Catalog, Folder, Tables
from daybook.streaming.outbox import stream_report_outbox
from daybook.streaming.subscriptions import stream_status_counts
from daybook.streaming.usage import stream_segment_usage, stream_visitor_spells
from tests.comparison import assert_matches_sql
from tests.odd_rows import generate_edge_case_tables
from tests.warehouse import day

STATIC_TABLES = ("segment_members", "dim_segment", "dim_target")


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, warehouse, output, monkeypatch, name
):
    tables = generate_edge_case_tables(seed=2)
    for table in STATIC_TABLES:
        warehouse.add(table, *tables.pop(table))
    create_marker = files.create_marker

    def append_and_run(batch_index):
        for table, rows in tables.items():
            warehouse.add(table, *rows[batch_index::4])
        return JOBS[name](spark, warehouse.path, output=output.path)

    def fail_before_commit(session, marker):
        if "/commits/" in marker:
            raise ConnectionError
        create_marker(session, marker)

    def fail_after_commit(session, marker):
        create_marker(session, marker)
        if "/commits/" in marker:
            raise ConnectionError

    append_and_run(0)
    for batch_index, inject_failure in (
        (1, fail_before_commit),
        (2, fail_after_commit),
    ):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(files, "create_marker", inject_failure)
            append_and_run(batch_index)
    assert_matches_sql(
        append_and_run(3), warehouse.path, plain_sql.load_statement(name)
    )


def test_late_event_merges_two_spells(spark, warehouse, output):
    single_file_source = Folder(warehouse.path, batch_bytes=1)
    warehouse.add("page_events", (1, "p", "2024-03-15", 1))
    warehouse.add("page_events", (1, "p", "2024-03-01", 1))
    assert stream_visitor_spells(spark, single_file_source, output.path).count() == 2

    warehouse.add(
        "feature_events", (1, "f", "2024-03-08", 2), (1, "f", "2024-03-15", 3)
    )
    spells = stream_visitor_spells(spark, single_file_source, output.path)
    assert spells.collect() == [(1, day("2024-03-01"), day("2024-03-15"), 3, 7)]


def test_merging_and_writing_spells_share_one_shuffle(
    spark, warehouse, monkeypatch, capsys
):
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        writer._df.explain()
        write_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    stream_visitor_spells(
        spark, warehouse.add("page_events", (1, "p", "2024-03-01", 1)).path
    )
    assert capsys.readouterr().out.count("Exchange") == 1


def test_spells_skip_rows_without_activity_and_count_duplicates(
    spark, warehouse, output
):
    active_row = (1, None, "2024-03-01", 2)
    ignored_rows = [(None, "p", "2024-03-01", 1), (1, "p", None, 1)]
    ignored_rows += [(1, "p", "2024-03-02", count) for count in (None, 0, -1)]
    warehouse.add("page_events", *ignored_rows)
    assert stream_visitor_spells(spark, warehouse.path, output.path).isEmpty()
    for event_total in (4, 8):
        warehouse.add("page_events", active_row, active_row, *ignored_rows)
        spells = stream_visitor_spells(spark, warehouse.path, output.path)
        assert spells.collect() == [
            (1, day("2024-03-01"), day("2024-03-01"), 1, event_total)
        ]


def test_small_batch_filters_memberships_to_its_visitors(spark, warehouse, monkeypatch):
    shuffled_row_counts = []
    original_memberships = totals.memberships

    def memberships_spy(members, segments):
        shuffled_row_counts.append(members.count())
        return original_memberships(members, segments)

    monkeypatch.setattr(totals, "memberships", memberships_spy)
    warehouse.add("dim_segment", ("All", "s", 0)).add(
        "dim_target", ("Web", "page", ["p"], 0)
    )
    warehouse.add("segment_members", *(("s", visitor) for visitor in range(20_000)))
    warehouse.add("page_events", (7, "p", "2024-03-01", 3))
    assert stream_segment_usage(spark, warehouse.path).first()["total"] == 3
    assert shuffled_row_counts == [1]


def test_invalid_payload_does_not_overwrite_message(spark, warehouse, output):
    valid = (1, 9, "2024-03-30", "2024-03-31 06:00", '{"total":7}')
    # Synthetic payload with intentionally truncated JSON.
    truncated = (2, 9, "2024-03-30", "2024-03-31 07:00", '{"total":')
    missing_key = (3, None, "2024-03-30", "2024-03-31 08:00", "{}")
    for payload in (valid, truncated, valid, missing_key, truncated):
        warehouse.add("payloads", payload)

    outbox = stream_report_outbox(
        spark, Folder(warehouse.path, batch_bytes=1), output.path
    )
    assert outbox.select("payload_id", "versions").collect() == [(1, 1)]
    alerts = sorted(row["subject"] for row in read_alerts(output).collect())
    assert alerts == ["payload_id 2", "payload_id 3"]


def test_unused_payload_keys_are_pruned_before_rendering(spark, warehouse, monkeypatch):
    def render_keys(parsed, *ids):
        return parsed.select(
            *ids, F.array_join("members.key", " ").alias("text"), "cause"
        )

    monkeypatch.setattr(chat, "render", render_keys)
    # Synthetic payloads. The second number is too long for the JVM parser, so that payload
    # falls back to the Python parser.
    for sender, number in enumerate(("9", "9" * 1_200)):
        text = f'{{"trials":{number},"total":7,"A_total_trials":2,"A_conversion_rate":0.5}}'
        warehouse.add("payloads", (sender, sender, "2024-03-30", "2024-03-31", text))
    outbox = stream_report_outbox(spark, warehouse.path)
    assert [row["text"] for row in outbox.collect()] == ["total A_total_trials"] * 2


def test_stream_with_trigger_interval_keeps_processing_new_rows(
    spark, warehouse, output
):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_visitor_spells, spark, warehouse.path, output.path, "1 second"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for event_day in ("2024-03-01", "2024-03-02"):
                warehouse.add("page_events", (1, "p", event_day, 1))
                # The first call may return after a file listing that started before the write.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
    assert future.result().collect() == [
        (1, day("2024-03-01"), day("2024-03-02"), 2, 2)
    ]


def test_streams_from_date_partitioned_catalog_table(spark, warehouse, output):
    warehouse.add(
        "signup_churn", ("a", "None", "2024-03-01"), ("b", "None", "2024-03-01")
    )
    records = Tables(spark, warehouse.path)["signup_churn"]
    records.write.saveAsTable("default.status_records", partitionBy="status_date")
    catalog = Catalog("default", {"signup_churn": "status_records"})
    counts = stream_status_counts(spark, catalog, output.path)
    assert counts.collect() == [(day("2024-03-01"), "None", 2)]
