"""Tests for file, catalog, JDBC and CSV export sources, including schema validation on read."""

from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from daybook.plans import loading
from daybook.sources import delimited
from daybook.sources.schemas import WAREHOUSE_TABLES, SchemaError, conform_to_schema
from daybook.sources.tables import Catalog, Database, Folder, Tables
from tests.comparison import assert_same_rows

CSV_HEADER = "coupon_code,signup_date,email,visitor_id,loaded_at"


def test_schema_error_lists_all_missing_and_incompatible_columns(spark):
    df = spark.sql(
        "SELECT 'SAVE' AS coupon_code, 1.5 AS total_trials, 1 AS total_conversions"
    )
    with pytest.raises(SchemaError) as exc_info:
        conform_to_schema(df, "coupon_rates")
    assert str(exc_info.value) == (
        "coupon_rates.total_trials is decimal(2,1), not bigint; "
        "coupon_rates.percent_converted is missing"
    )


def test_counters_accept_any_integral_type(spark):
    df = spark.sql(
        "SELECT 'extra' AS note, 50.0D AS percent_converted, 'A' AS COUPON_CODE, "
        "2Y AS total_trials, CAST(1 AS DECIMAL(38, 0)) AS total_conversions"
    )
    rates_df = conform_to_schema(df, "coupon_rates")
    assert [dtype for _, dtype in rates_df.dtypes] == [
        "string",
        "bigint",
        "bigint",
        "decimal(5,2)",
    ]
    assert rates_df.collect() == [("A", 2, 1, 50)]


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Los_Angeles"])
def test_timestamps_are_read_as_utc_in_any_session_time_zone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    df = spark.sql(
        "SELECT 'a' AS email, 'None' AS status, TIMESTAMP '2024-03-30 23:30:00Z' AS status_date, "
        "TIMESTAMP '2023-11-05 09:30:00Z' AS loaded_at"
    )
    assert conform_to_schema(df, "signup_churn").collect() == [
        ("a", "None", date(2024, 3, 30), datetime(2023, 11, 5, 9, 30))
    ]


def test_reads_orc_files_and_catalog_tables(spark, odd_source, tmp_path):
    rates_df = Tables(spark, odd_source)["coupon_rates"]
    rates_df.write.orc(str(tmp_path / "coupon_rates.orc"))
    rates_df.write.saveAsTable("default.rates_by_coupon")
    sources = [
        Folder(str(tmp_path), "orc"),
        Catalog("default", {"coupon_rates": "rates_by_coupon"}),
    ]
    for source in sources:
        assert_same_rows(
            Tables(spark, source)["coupon_rates"].collect(), rates_df.collect()
        )


@pytest.mark.parametrize(
    ("table", "slices"),
    [("trial_signups", 4), ("segment_members", 4), ("coupon_rates", 1)],
)
def test_partitioned_jdbc_read_returns_all_rows(spark, odd_source, table, slices):
    # Derby ships with Spark and runs embedded in its JVM, so no database server is needed.
    url = "jdbc:derby:memory:warehouse;create=true"
    source_df = Tables(spark, odd_source)[table]
    source_df.toDF(*map(str.upper, source_df.columns)).coalesce(1).write.jdbc(
        url, table
    )
    jdbc_df = Tables(spark, Database(url, connections=4))[table]
    assert jdbc_df.rdd.getNumPartitions() == slices
    assert_same_rows(jdbc_df.collect(), source_df.collect())


def test_outlier_id_does_not_skew_jdbc_partitions(spark, sample_tables):
    url = "jdbc:derby:memory:members;create=true"
    members_df = Tables(spark, sample_tables)["segment_members"]
    members_df.toDF("SEGMENT_ID", "VISITOR_ID").write.jdbc(url, "segment_members")
    jdbc_df = Tables(spark, Database(url, connections=32))["segment_members"]
    sizes = dict(jdbc_df.groupBy(F.spark_partition_id()).count().collect()).values()
    assert sum(sizes) == members_df.count() and max(sizes) <= 3 * sum(sizes) / 32


def test_staged_tables_match_source_tables(spark, odd_source, output):
    loading.warehouse_scan(spark, odd_source, output.path)
    staged = Tables(spark, output.location("staged"))
    original = Tables(spark, odd_source)
    for table in WAREHOUSE_TABLES:
        assert_same_rows(staged[table].collect(), original[table].collect())


@pytest.mark.parametrize("file_count", [1, 5])
def test_csv_export_round_trips(spark, warehouse, output, configure, file_count):
    texts = [
        None,
        "",
        " ",
        "NULL",
        "\\N",
        '"',
        '""',
        '"a"',
        'a""b',
        ",",
        "\\",
        '\\"',
        "#x",
        " x\t",
    ]
    texts += [
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
        "\0",
        "é",
        "é",
        "😀",
        CSV_HEADER,
        "x" * 70_000,
    ]
    timestamps = [
        None,
        "2024-03-10 02:30:00.000001",
        "0001-01-01",
        "9999-12-31 23:59:59.999999",
    ]
    rows = [
        (text, timestamp, text, None) for text in texts for timestamp in timestamps
    ] * 2
    signups_df = Tables(spark, warehouse.add("trial_signups", *rows).path)[
        "trial_signups"
    ]
    delimited.write_export(
        signups_df.repartition(file_count), output.location("export")
    )

    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    for _ in range(2):
        loaded_df = loading.load_export(
            spark, output.location("export"), "trial_signups", output.path
        )
        assert_same_rows(loaded_df.collect(), signups_df.collect())


def test_malformed_records_are_quarantined(spark, tmp_path, output):
    # Synthetic records; all but the first in the export are deliberately malformed.
    malformed = [
        "A,yesterday,a,1,2024-01-01 00:00:00",
        "B,,b,one,",
        "C,",
        "D,,,,,extra",
    ]
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        "\n".join([CSV_HEADER, "OK,,a,1,2024-01-01 00:00:00", *malformed, ""])
    )
    loaded_df = loading.load_export(
        spark, str(export_path), "trial_signups", output.path
    )
    assert loaded_df.collect() == [("OK", None, "a", 1, datetime(2024, 1, 1))]
    quarantined = spark.read.parquet(
        output.location("trial_signups_quarantine")
    ).collect()
    assert sorted(row[0].strip() for row in quarantined) == malformed


def test_export_with_mismatched_header_is_rejected(spark, tmp_path, output):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        "email,signup_date,coupon_code,visitor_id,loaded_at\na,,SAVE,1,\n"
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        loading.load_export(spark, str(export_path), "trial_signups", output.path)
    assert not output.holds("staged")
