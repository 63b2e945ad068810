"""An output location and the write modes that jobs use for its Parquet tables.

Each table has its own directory, named by the job. The output root is never overwritten, nor is
any directory in it that these jobs did not create. Each write returns the stored rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook import files, scratch
from daybook.dates import DayRange
from daybook.session import run_concurrently

# Directories of empty marker files: one per job-created table, one per completed report run.
_INTERNAL_TABLES_DIR = "_tables"
_PUBLISHED = "_published"

# Contains a directory per report day, with a subdirectory per run, including incomplete runs.
RUNS = "runs"


class Output:
    """A job's output directory. Defaults to a new directory under the shared scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = scratch.resolve_output_dir(spark, path)

    def location(self, *parts: str) -> str:
        return files.join(self.path, *parts)

    def holds(self, table: str) -> bool:
        return files.has_data(self.spark, self.location(table))

    def claim(self, table: str) -> str:
        """Mark a table as job-owned and return its path. Fail if the path contains other data."""
        marker = quote(table, safe="")
        if marker not in files.list_names(
            self.spark, self.location(_INTERNAL_TABLES_DIR)
        ):
            if self.holds(table):
                raise FileExistsError(
                    f"{self.location(table)} was not written by these jobs"
                )
            files.create_marker(self.spark, self.location(_INTERNAL_TABLES_DIR, marker))
        return self.location(table)

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        """Read a table in ``schema`` column order. The result is empty if it was never written."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        paths = [self.location(table)] if self.holds(table) else []
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def replace(
        self, table: str, df: DataFrame, folders_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite an entire table, optionally partitioning it by ``folders_by``."""
        _overwrite(df, self.claim(table), "static", folders_by)
        return self.read(table, df.schema)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Overwrite several tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.replace, *item) for item in tables.items())
        )

    def replace_day(self, table: str, df: DataFrame, report_day: date) -> DataFrame:
        """Overwrite one ``report_day`` partition, leaving the others unchanged."""
        partition_dir = f"{table}/report_day={report_day}"
        old_files = files.list_names(self.spark, self.location(partition_dir))
        data_df = df.drop("report_day")
        day = F.lit(report_day)
        _overwrite(
            df.withColumn("report_day", day),
            self.claim(table),
            "dynamic",
            ["report_day"],
        )
        if (
            old_files
            and files.list_names(self.spark, self.location(partition_dir)) == old_files
        ):
            # Dynamic overwrite skips partitions that received no rows, so clear it explicitly.
            _overwrite(data_df.limit(0), self.location(partition_dir), "static")
        return (
            self.read(partition_dir, data_df.schema)
            .withColumn("report_day", day)
            .select(*df.columns)
        )

    def replace_range(
        self, table: str, df: DataFrame, date_col: str, days: DayRange
    ) -> DataFrame:
        """Overwrite every daily partition in a date range, clearing those with no new rows.

        Partitions outside the range are left unchanged.
        """
        location, df = self.claim(table), scratch.materialize(
            df.filter(days.contains(date_col))
        )
        stale_dirs = {f"{date_col}={day}" for day in days} & set(
            files.list_names(self.spark, location)
        )
        if stale_dirs:
            stale_dirs -= {
                f"{date_col}={day}"
                for (day,) in df.select(date_col).distinct().collect()
            }
        num_partitions = min(len(days), self.spark.sparkContext.defaultParallelism)
        _overwrite(
            df.repartition(num_partitions, date_col), location, "dynamic", [date_col]
        )
        for partition_dir in stale_dirs:
            _overwrite(
                df.drop(date_col).limit(0),
                files.join(location, partition_dir),
                "static",
            )
        return df

    def append_new(self, table: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append only rows whose key is not already in the table, so reruns are idempotent."""
        existing_keys_df = self.read(table, df.schema).select(*keys)
        new_df = df.join(existing_keys_df, list(keys), "left_anti")
        new_df.write.parquet(self.claim(table), mode="append")
        return self.read(table, df.schema)

    def publish_day(
        self, tables: Mapping[str, DataFrame], day: date
    ) -> dict[str, DataFrame]:
        """Atomically replace a report day across several tables.

        Each run stages its output in its own directory, then commits with one marker naming that
        directory and the tables. Until then, ``published`` returns the day's previous version.
        """
        previous_runs = files.list_names(
            self.spark, self.location(_PUBLISHED), f"{day}.*"
        )
        run_id = f"{len(previous_runs):06d}-{uuid.uuid4().hex}"
        run_dir = files.join(RUNS, str(day), run_id)
        dfs_by_dir = {
            files.join(run_dir, table): df.select(
                F.lit(day).alias("report_day"), *df.drop("report_day").columns
            )
            for table, df in tables.items()
        }
        staged_dfs = run_concurrently(
            self.spark, *(partial(self._stage, *item) for item in dfs_by_dir.items())
        )
        marker = ".".join([str(day), run_id, *tables])
        files.create_marker(self.spark, self.location(_PUBLISHED, marker))
        return dict(zip(tables, staged_dfs))

    def _stage(self, staging_dir: str, df: DataFrame) -> DataFrame:
        df.write.parquet(self.location(staging_dir))
        return self.read(staging_dir, df.schema)

    def published(self, table: str, schema: str | None = None) -> DataFrame:
        """Read a table written by ``publish_day``, using the latest completed run for each day.

        If ``schema`` is given, an unpublished table returns an empty DataFrame instead of raising.
        """
        latest_runs = {
            day: run_id
            for day, run_id, *tables in self._finished_runs()
            if table in tables
        }
        paths = (
            self.location(RUNS, day, run_id, table)
            for day, run_id in latest_runs.items()
        )
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            *paths
        )

    def published_days(self) -> list[date]:
        return sorted({date.fromisoformat(day) for day, *_ in self._finished_runs()})

    def _finished_runs(self) -> list[list[str]]:
        return [
            name.split(".")
            for name in files.list_names(self.spark, self.location(_PUBLISHED))
        ]


def _overwrite(
    df: DataFrame, location: str, mode: str, folders_by: Sequence[str] = ()
) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
    writer.parquet(location, partitionBy=list(folders_by))
