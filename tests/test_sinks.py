"""Tests that output tables stay consistent across reruns, replayed batches and failures."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from daybook import files, scratch
from daybook.dates import DEFAULT_DATES, DayRange
from daybook.operators.subscriptions import timeline
from daybook.operators.usage import totals
from daybook.plans import loading, privacy, usage
from daybook.sinks.output import Output
from daybook.sinks.upsert import UpsertTable
from daybook.sources.tables import Tables
from tests.comparison import assert_same_rows
from tests.warehouse import day


def test_unmanaged_directory_is_never_overwritten(spark, output):
    spark.range(5).write.parquet(output.location("numbers"))
    with pytest.raises(FileExistsError):
        output.replace("numbers", spark.range(1))
    assert spark.read.parquet(output.location("numbers")).count() == 5


def test_empty_result_overwrites_day_partition(spark, output):
    for report_day in (day("2024-03-01"), day("2024-03-02")):
        output.replace_day("numbers", spark.range(3), report_day)
    assert output.replace_day("numbers", spark.range(0), day("2024-03-02")).isEmpty()
    assert spark.read.parquet(output.location("numbers")).count() == 3


def test_replace_range_preserves_days_outside_range(spark, output):
    def write_range(start, end, version):
        days = DayRange(day(start), day(end))
        df = spark.range(1).select(
            days.each_day().alias("day"), F.lit(version).alias("version")
        )
        assert output.replace_range("history", df, "day", days).count() == len(days)
        return dict.fromkeys(days, version)

    expected = write_range("2023-12-20", "2024-04-10", 1) | write_range(
        "2024-01-15", "2024-03-05", 2
    )
    stored_df = spark.read.parquet(output.location("history")).select("day", "version")
    assert sorted(stored_df.collect()) == sorted(expected.items())

    cleared = DayRange(day("2024-01-30"), day("2024-02-02"))
    assert output.replace_range("history", stored_df.limit(0), "day", cleared).isEmpty()
    remaining_df = spark.read.parquet(output.location("history")).select(
        "day", "version"
    )
    assert dict(remaining_df.collect()) == {
        key: expected[key] for key in expected.keys() - set(cleared)
    }


def create_changes_df(spark, values):
    return spark.sql(f"SELECT * FROM VALUES {values} AS rows(key, value, removed)")


@pytest.mark.parametrize("snapshot_every", [1, 2, 16])
def test_upserts_insert_update_delete_and_ignore_replays(spark, output, snapshot_every):
    table = UpsertTable(
        output, "table", "key int, value string", ["key"], snapshot_every
    )
    assert table.read().isEmpty()
    table.upsert(
        "one",
        create_changes_df(spark, "(1, 'a', false), (2, 'a', false), (3, 'a', false)"),
    )
    table.upsert(
        "two/2: x-y",
        create_changes_df(spark, "(1, 'b', false), (2, null, true), (3, '', true)"),
    )
    table.upsert("three", create_changes_df(spark, "(3, 'c', false), (4, null, false)"))
    table.upsert("two/2: x-y", create_changes_df(spark, "(1, 'replayed', false)"))
    assert sorted(table.read().collect()) == [(1, "b"), (3, "c"), (4, None)]


def test_batch_reads_and_rewrites_only_affected_buckets(spark, output):
    def open_table(num_buckets):
        return UpsertTable(
            output, "table", "key int, value string", ["key"], 2, num_buckets
        )

    open_table(8).upsert(
        "all", spark.range(100).selectExpr("id AS key", "'a' AS value")
    )
    table = open_table(3)
    original_files = set(table.read().inputFiles())
    assert len(original_files) == 8
    assert len(table.read(matching=spark.sql("SELECT 7 AS key")).inputFiles()) == 1

    for value in "bc":
        table.upsert(value, create_changes_df(spark, f"(7, '{value}', false)"))
    active_files = set(table.read().inputFiles())
    assert (len(active_files), len(active_files & original_files)) == (8, 7)
    assert dict(table.read().collect()) == dict.fromkeys(range(100), "a") | {7: "c"}
    assert len(table.superseded()) == 3
    assert not any(
        f"{folder}/" in file for folder in table.superseded() for file in active_files
    )


@pytest.mark.parametrize(("tasks", "files_per_bucket"), [(0, 1), (3, 1), (7, 3)])
def test_prepartitioned_upsert_writes_one_file_per_task(
    spark, output, tasks, files_per_bucket
):
    table = UpsertTable(output, "table", "key int, value string", ["key"], buckets=3)
    df = spark.range(200).selectExpr("id AS key", "'a' AS value")
    table.upsert("all", table.deal_out(df, tasks), dealt_out=True)
    assert len(table.read().inputFiles()) == 3 * files_per_bucket
    assert_same_rows(table.read().collect(), df.collect())
    assert table.read(matching=spark.sql("SELECT 7 AS key")).collect() == [(7, "a")]


def test_bucket_stays_empty_after_all_rows_are_deleted(spark, output):
    table = UpsertTable(
        output, "table", "key int, value string", ["key"], snapshot_every=1
    )
    table.upsert("in", create_changes_df(spark, "(1, 'a', false)"))
    table.upsert("out", create_changes_df(spark, "(1, null, true)"))
    assert table.read().isEmpty() and len(table.superseded()) == 2


def test_future_dated_cancellation_applies_from_effective_date(
    spark, warehouse, output
):
    warehouse.add("signup_churn", ("a", "Conversion", "2024-03-01"))
    warehouse.add("signup_churn", ("a", "Canceled", "2024-04-05"))
    [current] = loading.merge_statuses(
        spark, warehouse.path, "1", output=output.path
    ).collect()
    assert current["status"] == "Conversion"
    [future] = loading.read_merged_statuses(output, day("2024-04-06")).collect()
    assert (future["status"], future["first_date"]) == ("Canceled", day("2024-03-01"))


def split_into_three_batches(df):
    return [
        (str(index), df.filter(F.day("loaded_at") % 3 == index)) for index in range(3)
    ]


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
    spark, odd_source, output, monkeypatch
):
    events_df = Tables(spark, odd_source).events()
    first_batch, second_batch, third_batch = split_into_three_batches(events_df)
    table = loading.get_usage_daily_table(output)
    loading.merge_usage_load(output, *first_batch)
    rows_before = table.read().collect()

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "create_marker", raise_connection_error)
        loading.merge_usage_load(output, *second_batch)
    assert_same_rows(table.read().collect(), rows_before)

    for batch in (first_batch, second_batch, third_batch, second_batch):
        loading.merge_usage_load(output, *batch)
    assert_same_rows(
        table.read().collect(), totals.compute_daily_totals(events_df).collect()
    )


def test_status_merge_is_independent_of_batch_order(spark, odd_source):
    status_df = Tables(spark, odd_source)["signup_churn"]
    as_of = DEFAULT_DATES.as_of
    expected = timeline.get_current_statuses(status_df, as_of).collect()
    for batches in (
        split_into_three_batches(status_df),
        split_into_three_batches(status_df)[::-1],
    ):
        output = Output(spark)
        for batch_id, batch_df in batches:
            loading.merge_status_load(output, batch_id, batch_df, as_of)
        assert_same_rows(
            loading.read_merged_statuses(output, as_of).collect(), expected
        )


def test_event_load_is_idempotent(spark, warehouse, output):
    valid_rows = [
        (1, "p", "2024-03-01", 2),
        (1, "p", "2024-03-01", 2),
        (2, "", "1970-01-01", -1),
    ]
    warehouse.add(
        "page_events",
        *valid_rows,
        (None, None, None, None),
        (None, "p", "2024-03-01", None),
    )
    for _ in range(2):
        summary_df = loading.usage_events_load(spark, warehouse.path, output.path)
    counts_by_status = dict(summary_df.select("verdict", "row_count").collect())
    assert counts_by_status == {"loaded": 3, "no_day": 1, "no_visitor": 1}
    partitions = {
        path.name for path in Path(output.location("usage_events")).glob("event_day=*")
    }
    assert partitions == {"event_day=1970-01-01", "event_day=2024-03-01"}


def test_segment_export_overwrites_previous_export(
    spark, odd_source, warehouse, output
):
    assert not usage.segment_events(spark, odd_source, output=output.path).isEmpty()
    assert usage.segment_events(spark, warehouse.path, output=output.path).isEmpty()


def test_segment_export_preserves_arbitrary_names(spark, warehouse, output):
    names = ["", "__HIVE_DEFAULT_PARTITION__", "a/b", "a=b", "é" * 300, "é" * 301]
    warehouse.add("dim_segment", *((name, "s", 0) for name in names))
    warehouse.add("dim_target", ("Web", "page", ["p"], 0)).add(
        "segment_members", ("s", 1)
    )
    warehouse.add("page_events", (1, "p", "2024-03-01", 1))
    exported_df = usage.segment_events(spark, warehouse.path, output=output.path)
    assert sorted(row["segment"] for row in exported_df.collect()) == names
    assert len(files.list_names(spark, output.location("segment_events"))) == len(names)


def test_erasure_retains_shared_devices_and_is_idempotent(spark, warehouse, output):
    cancellations = [
        (email, "Canceled", "2023-10-01") for email in ("gone", "back", "unclear")
    ]
    warehouse.add("signup_churn", *cancellations, ("unclear", None, "2023-10-01"))
    warehouse.add(
        "trial_signups", *[(None, "2023-09-01", "gone", device) for device in (1, 2, 3)]
    )
    warehouse.add(
        "trial_signups", (None, "2024-01-01", "back", 2), (None, None, None, 3)
    )
    warehouse.add("page_events", *[(device, "p") for device in (1, 1, 2, 3, None)])
    counts_df = privacy.subscriber_erasure(spark, warehouse.path, output=output.path)
    expected = [
        ("signup_churn", 3, 1, 1),
        ("trial_signups", 2, 3, 1),
        ("page_events", 3, 2, 1),
    ]
    assert_same_rows(counts_df.filter("rows_kept > 0").collect(), expected)
    rerun_df = privacy.subscriber_erasure(spark, output.location("cleaned"))
    assert [row["rows_erased"] for row in rerun_df.collect()] == [0] * 6


def mock_cluster_session(spark_conf):
    """Return a mock cluster SparkSession with only the attributes ``get_scratch_dir`` uses."""
    dirs = [None]
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=spark_conf)


def test_cluster_scratch_dir_requires_shared_checkpoint_dir():
    spark_conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert scratch.get_scratch_dir(mock_cluster_session(spark_conf)) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(mock_cluster_session({}))
