"""File, catalog and JDBC sources for the input tables."""

from __future__ import annotations

import os
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import files
from daybook.functions.event_kinds import KINDS
from daybook.session import run_concurrently
from daybook.sources.schemas import (
    SCHEMAS,
    conform_to_schema,
    get_ddl,
    is_compatible_type,
)

# Candidate partition columns for parallel JDBC reads of growing tables, in order of preference.
_SPLIT_COLUMNS = ("loaded_at", "payload_id", "request_id", "visitor_id")
_SPLIT_COLUMNS += ("signup_date", "status_date")

# When estimating a column's quantiles, each query counts the rows below this many probe values.
_PROBES_PER_QUERY = 128
_MAX_PROBE_QUERIES = 12


@dataclass(frozen=True)
class Folder:
    """Tables stored as ``<path>/<table>.<format>``, each a single file or a directory.

    Attributes:
        format: a self-describing format such as ``parquet`` or ``orc``.
        batch_bytes: the maximum bytes per micro-batch. At least one file is always read.
    """

    path: str
    format: str = "parquet"
    batch_bytes: int = 256 * 2**30

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.format(self.format).load(self._location(table))

    def list_files(self, spark: SparkSession, table: str) -> DataFrame:
        """List a table's files as ``(path, version)``. Rewriting a file changes its version."""
        files_df = spark.read.load(
            self._location(table), "binaryFile", recursiveFileLookup=True
        )
        return files_df.select(
            "path", F.xxhash64("modificationTime", "length").alias("version")
        )

    def read_files(
        self, spark: SparkSession, table: str, paths: Sequence[str]
    ) -> DataFrame:
        """Read a subset of the files returned by ``list_files``."""
        location = self._location(table)
        base_path = location if files.is_folder(spark, location) else self.path
        escaped_paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]
        return spark.read.load(escaped_paths, self.format, basePath=base_path)

    def read_stream(self, spark: SparkSession, table: str) -> DataFrame:
        location = self._location(table)
        is_dir = files.is_folder(spark, location)
        is_empty_dir = is_dir and not files.has_data(spark, location)
        schema = get_ddl(table) if is_empty_dir else self.read(spark, table).schema
        if not is_dir:
            # File streams require a directory or a glob, so match a single file with a glob.
            location = files.join(self.path, f"{{{table}.{self.format}}}")
        reader = spark.readStream.format(self.format).option(
            "maxBytesPerTrigger", self.batch_bytes
        )
        return reader.schema(schema).load(location)

    def _location(self, table: str) -> str:
        return files.join(self.path, f"{table}.{self.format}")


@dataclass(frozen=True)
class Catalog:
    """Tables or views in one namespace of the session's catalog.

    Attributes:
        names: maps declared table names to physical names, where they differ.
    """

    namespace: str
    names: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.table(self._name(table))

    def read_stream(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.readStream.table(self._name(table))

    def _name(self, table: str) -> str:
        return f"{self.namespace}.{self.names.get(table, table)}"


@dataclass(frozen=True)
class Database:
    """Tables accessed over JDBC. Growing tables are range-partitioned and read in parallel.

    Attributes:
        properties: JDBC options such as ``user``, ``password`` and ``driver``.
        names: maps declared table names to physical names, where they differ.
        connections: the target number of partitions for a parallel read.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 32

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        dbtable = self.names.get(table, table)
        unpartitioned_df = self._query(spark, dbtable)
        schema = SCHEMAS[table]
        actual_types = {
            column.lower(): dtype for column, dtype in unpartitioned_df.dtypes
        }
        for column in _SPLIT_COLUMNS:
            if column in schema and is_compatible_type(
                actual_types.get(column, ""), schema[column]
            ):
                return self._query(spark, dbtable, self._slices(spark, dbtable, column))
        return unpartitioned_df

    def read_stream(self, spark: SparkSession, table: str) -> DataFrame:
        raise ValueError(
            f"{table} cannot be streamed over JDBC; use files or a catalog table"
        )

    def _slices(
        self, spark: SparkSession, dbtable: str, column: str
    ) -> list[str] | None:
        """Build JDBC predicates that split all rows into partitions of roughly equal size."""
        bounds = [
            _to_sql_literal(value) for value in self._quantiles(spark, dbtable, column)
        ]
        if not bounds:
            return None
        return [
            f"{column} < {bounds[0]} OR {column} IS NULL",
            *(
                f"{column} >= {start} AND {column} < {end}"
                for start, end in pairwise(bounds)
            ),
            f"{column} >= {bounds[-1]}",
        ]

    def _quantiles(self, spark: SparkSession, dbtable: str, column: str) -> list:
        """Estimate quantiles that split a column's rows evenly despite gaps and outliers.

        Uses portable SQL to count the rows below a set of probe values, then adds probes within
        any interval that still contains too many rows.
        """
        agg_sql = (
            f"MIN({column}) AS low, MAX({column}) AS high, COUNT({column}) AS filled"
        )
        low, high, non_null_count = self._query(
            spark, f"(SELECT {agg_sql} FROM {dbtable}) bounds"
        ).first()
        if low == high or self.connections < 2:
            return []
        rows_below = {low: 0, high: int(non_null_count)}
        target_size = int(non_null_count) / self.connections
        for _ in range(_MAX_PROBE_QUERIES):
            oversized_ranges = [
                (a, b)
                for a, b in pairwise(sorted(rows_below))
                if rows_below[b] - rows_below[a] > target_size
            ]
            steps = max(2, _PROBES_PER_QUERY // max(len(oversized_ranges), 1))
            candidates = {
                a + (b - a) * step // steps
                for a, b in oversized_ranges
                for step in range(1, steps)
            }
            if not (probes := sorted(candidates - rows_below.keys())):
                break
            agg_sql = ", ".join(
                f"COUNT(CASE WHEN {column} < {_to_sql_literal(probe)} THEN 1 END) AS below_{i}"
                for i, probe in enumerate(probes)
            )
            counts = self._query(
                spark, f"(SELECT {agg_sql} FROM {dbtable}) counts"
            ).first()
            rows_below.update(zip(probes, map(int, counts)))
        target_ranks = (target_size * i for i in range(1, self.connections))
        return sorted(
            {
                min(rows_below, key=lambda value: abs(rows_below[value] - rank))
                for rank in target_ranks
            }
        )

    def _query(
        self, spark: SparkSession, dbtable: str, predicates: list[str] | None = None
    ) -> DataFrame:
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        return spark.read.jdbc(
            self.url, dbtable, predicates=predicates, properties=properties
        )


def _to_sql_literal(value: object) -> str:
    return f"'{value}'" if isinstance(value, date) else str(value)


# A plain path is treated as a directory of Parquet tables.
Source = str | os.PathLike | Folder | Catalog | Database


class Tables:
    """A source's tables by name, each validated against its declared schema on first access."""

    def __init__(
        self, spark: SparkSession, source: Source, streaming: bool = False
    ) -> None:
        if isinstance(source, str | os.PathLike):
            source = Folder(os.fspath(source))
        self.source = source
        self._spark = spark
        self._read = source.read_stream if streaming else source.read
        self._stored: dict[str, DataFrame] = {}
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = conform_to_schema(self.stored(table), table)
        return self._opened[table]

    def select(self, table: str, *columns: str) -> DataFrame:
        """Select and validate a subset of a table's declared columns. Others may be missing."""
        return conform_to_schema(
            self.stored(table), table, {name: SCHEMAS[table][name] for name in columns}
        )

    def stored(self, table: str) -> DataFrame:
        """Return the raw table with all its columns, without schema validation."""
        if table not in self._stored:
            self._stored[table] = self._read(self._spark, table)
        return self._stored[table]

    def check(self, *tables: str) -> Tables:
        """Validate table schemas eagerly so that a job fails fast on a mismatch."""
        run_concurrently(
            self._spark, *(partial(self.__getitem__, table) for table in tables)
        )
        return self

    def events(self, *kinds: str) -> DataFrame:
        """Union events of the given kinds (both by default) under a common schema.

        The columns are ``kind, target_id, visitor_id, event_day, num_events, loaded_at``, where
        ``target_id`` is the page ID or feature ID.
        """
        return reduce(DataFrame.unionByName, map(self._events_of, kinds or KINDS))

    def _events_of(self, kind: str) -> DataFrame:
        return self[f"{kind}_events"].select(
            F.lit(kind).alias("kind"),
            F.col(f"{kind}_id").alias("target_id"),
            "visitor_id",
            "event_day",
            "num_events",
            "loaded_at",
        )
