"""A merge-on-read Parquet table with atomic, exactly-once batch upserts.

Each batch is written to a new directory and committed by a marker file, so a failure at any point
leaves the previous state readable. Rows are hash-bucketed on the first key column and sorted by
key, and readers select the latest version of each key. A batch reads and writes only the buckets
containing its keys. A bucket with too many versions is compacted into a snapshot independently.

Concurrent writers are not supported.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook import files
from daybook.operators.joins import is_broadcastable
from daybook.scratch import materialize
from daybook.session import get_shuffle_partitions
from daybook.sinks.output import Output

MAX_BUCKETS = 1_024

_CHANGES = "changes"
_SNAPSHOT = "snapshot"


class _Commit(NamedTuple):
    """The hyphen-separated fields of a commit marker's file name."""

    number: str
    kind: str
    folder: str
    buckets: str
    batch: str


def _escape_batch_name(batch_name: str) -> str:
    """Percent-encode hyphens and special path or glob characters in a batch name."""
    return quote(batch_name, safe="").replace("-", "%2D")


def get_user_bucket_count(output: Output) -> int:
    """Return the bucket count for per-user tables: shuffle partitions, up to ``MAX_BUCKETS``."""
    return min(get_shuffle_partitions(output.spark), MAX_BUCKETS)


class UpsertTable:
    """A table in an output location that supports inserts, updates and deletes by key.

    Args:
        schema: the table schema as a DDL string.
        keys: the primary key columns; must not be null.
        snapshot_every: how many batches a bucket may accumulate before it is compacted.
        buckets: the bucket count for a new table. An existing table keeps its original count.
    """

    def __init__(
        self,
        output: Output,
        name: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
        buckets: int = 1,
    ) -> None:
        self._spark = output.spark
        self._path = output.location(name)
        self._data = output.location(name, "data")
        self._markers = output.location(name, "commits")
        self._schema = StructType.fromDDL(schema)
        self._stored_schema = StructType.fromDDL(
            f"{schema}, removed boolean, commit int"
        )
        self._keys = list(keys)
        self._snapshot_every = snapshot_every
        self._buckets = next(
            (int(commit.buckets) for commit in self._commits()), buckets
        )

    @property
    def checkpoint_location(self) -> str:
        """The checkpoint directory for a stream that writes to this table."""
        return files.join(self._path, "checkpoint")

    def has_batch(self, batch_name: str) -> bool:
        return any(
            files.iter_names_descending(
                self._spark, self._markers, f"*-{_escape_batch_name(batch_name)}"
            )
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to the key columns in ``matching``.

        ``matching`` must include the first key column. Buckets are pruned and rows are filtered
        before deduplication, so looking up a small batch is cheap regardless of table size.
        """
        live_dirs = self._live_folders()
        if live_dirs and matching is not None and self._buckets > 1:
            matched_buckets = {
                bucket
                for (bucket,) in matching.select(self._bucket()).distinct().collect()
            }
            live_dirs = {
                bucket: live_dirs[bucket]
                for bucket in matched_buckets & live_dirs.keys()
            }
        return self._newest(list(live_dirs.values()), matching)

    def deal_out(self, df: DataFrame, tasks: int) -> DataFrame:
        """Repartition by the first key into at least ``tasks`` partitions, each within one bucket.

        The added ``shard`` column is the partition ID. Including it in downstream grouping keys
        preserves the partitioning, so ``upsert`` can write the result without another shuffle.
        """
        num_shards = self._buckets * max(1, math.ceil(tasks / self._buckets))
        shard = F.pmod(self._key_hash(), num_shards).cast("int")
        return df.withColumn("shard", shard).repartitionById(num_shards, "shard")

    def upsert(
        self, batch_name: str, changes_df: DataFrame, dealt_out: bool = False
    ) -> None:
        """Upsert a batch with at most one row per key, unless ``batch_name`` is already committed.

        A row whose optional ``removed`` column is true is a tombstone that deletes its key.

        Args:
            dealt_out: whether the input is still partitioned by ``deal_out``, avoiding a shuffle.
        """
        if self.has_batch(batch_name):
            return
        self._commit(_CHANGES, batch_name, changes_df, dealt_out=dealt_out)
        live_dirs = self._live_folders().items()
        to_compact = {
            bucket: dirs
            for bucket, dirs in live_dirs
            if len(dirs) > self._snapshot_every
        }
        if to_compact:
            self._commit(
                _SNAPSHOT,
                batch_name,
                self._newest(list(to_compact.values())),
                to_compact,
            )

    def merge(
        self, batch_name: str, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge a batch into the table, unless ``batch_name`` is already committed.

        ``merge_fn`` receives the union of the batch and the existing rows with the same keys, and
        must return one row per key.
        """
        if self.has_batch(batch_name):
            return
        if self._commits():
            df = materialize(df)
            df = df.unionByName(self.read(matching=df.select(*self._keys)))
        self.upsert(batch_name, merge_fn(df))

    def superseded(self) -> list[str]:
        """List the directories superseded by snapshots.

        They are not deleted here because in-flight readers may still need them. A retention job
        can delete them once the longest-running query has had time to finish.
        """
        live_dirs = {path for dirs in self._live_folders().values() for path in dirs}
        return [
            path for _, _, path in self._committed_folders() if path not in live_dirs
        ]

    def _key_hash(self) -> Column:
        key_field = self._schema[self._keys[0]]
        return F.xxhash64(F.col(key_field.name).cast(key_field.dataType))

    def _bucket(self) -> Column:
        return F.pmod(self._key_hash(), self._buckets).alias("bucket")

    def _newest(
        self, buckets: list[list[str]], matching: DataFrame | None = None
    ) -> DataFrame:
        paths = [path for dirs in buckets for path in dirs]
        versions_df = self._spark.read.schema(self._stored_schema).parquet(
            *paths, recursiveFileLookup=True
        )
        if paths and matching is not None:
            keys_df = matching.hint(
                "broadcast" if is_broadcastable(matching) else "merge"
            )
            versions_df = versions_df.join(keys_df, matching.columns, "left_semi")
        if len(paths) > len(buckets):
            newest_first = Window.partitionBy(*self._keys).orderBy(F.desc("commit"))
            is_newest = F.row_number().over(newest_first) == 1
            versions_df = versions_df.withColumn("is_newest", is_newest).filter(
                "is_newest"
            )
        return versions_df.filter(~F.col("removed").eqNullSafe(True)).select(
            *self._schema.names
        )

    def _commit(
        self,
        kind: str,
        batch_name: str,
        df: DataFrame,
        compacted_buckets: Iterable[int] = (),
        dealt_out: bool = False,
    ) -> None:
        version = len(self._commits()) + 1
        dir_name = uuid.uuid4().hex
        commit = _Commit(
            f"{version:010d}",
            kind,
            dir_name,
            str(self._buckets),
            _escape_batch_name(batch_name),
        )
        if "removed" not in df.columns:
            df = df.withColumn("removed", F.lit(False))
        cast_cols = (
            F.col(field.name).cast(field.dataType) for field in self._stored_schema
        )
        df = df.withColumn("commit", F.lit(version)).select(*cast_cols, self._bucket())
        if self._buckets > 1 and not dealt_out:
            df = df.hint("rebalance", "bucket")
        path = files.join(self._data, dir_name)
        df.sortWithinPartitions("bucket", *self._keys).write.parquet(
            path, partitionBy="bucket"
        )
        for bucket in compacted_buckets:
            # A bucket whose rows were all deleted still needs a directory in the snapshot.
            files.create_marker(
                self._spark, files.join(path, f"bucket={bucket}", "_folded")
            )
        files.create_marker(self._spark, files.join(self._markers, "-".join(commit)))

    def _commits(self) -> list[_Commit]:
        return [
            _Commit(*name.split("-"))
            for name in files.list_names(self._spark, self._markers)
        ]

    def _committed_folders(self) -> list[tuple[_Commit, int, str]]:
        """Return ``(commit, bucket, path)`` for each committed bucket directory, oldest first."""
        commits_by_dir = {commit.folder: commit for commit in self._commits()}
        bucket_dirs = files.list_names(self._spark, self._data, "*/bucket=*")
        return sorted(
            (
                commits_by_dir[name],
                int(bucket),
                files.join(self._data, name, f"bucket={bucket}"),
            )
            for name, bucket in (path.split("/bucket=") for path in bucket_dirs)
            if name in commits_by_dir
        )

    def _live_folders(self) -> dict[int, list[str]]:
        """Map each bucket to its directories from the latest snapshot onward."""
        live_dirs = defaultdict(list)
        for commit, bucket, path in self._committed_folders():
            if commit.kind == _SNAPSHOT:
                live_dirs[bucket].clear()
            live_dirs[bucket].append(path)
        return live_dirs
