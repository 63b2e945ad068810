"""Helpers for materializing intermediate results in the cluster's shared checkpoint directory.

No result relies on executor-local storage, so jobs tolerate executor loss.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from daybook import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder,
    which goes when the application ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        if not checkpoint_dir:
            checkpoint_dir = tempfile.mkdtemp(prefix="daybook-")
            files.remove_at_exit(spark, checkpoint_dir)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a unique scratch path for a trial run."""
    return output or files.join(get_scratch_dir(spark), f"output-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage, for reuse across actions."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_stats(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet so that downstream joins get accurate size statistics.

    A checkpoint inherits its plan's size estimate, and these estimates grow without bound in
    iterative joins. The Parquet files are deleted when the application exits.
    """
    spark = df.sparkSession
    path = files.join(get_scratch_dir(spark), f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    files.remove_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)
