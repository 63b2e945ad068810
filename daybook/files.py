"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop configuration, so they work on any storage that Spark can read and
write.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def iter_names_descending(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> Iterator[str]:
    """Lazily yield the entry names in a folder that match a glob pattern, in descending order.

    A missing folder yields nothing. Hidden entries that Spark would ignore are skipped.
    """
    fs, glob_path = _resolve_path(spark, join(folder, pattern))
    statuses = fs.globStatus(glob_path) or []
    names = (status.getPath().getName() for status in reversed(statuses))
    return (name for name in names if not name.startswith(("_", ".")))


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return sorted relative paths that match a glob, filtered as in ``iter_names_descending``."""
    fs, glob_path = _resolve_path(spark, join(folder, pattern))
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.globStatus(glob_path)
    )
    # Fetch the whole listing at once to avoid several Py4J calls per entry.
    listing = (
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n") if paths else ""
    )
    path_parts = (
        path.split("/")[-1 - pattern.count("/") :] for path in listing.splitlines()
    )
    return sorted(
        "/".join(names) for names in path_parts if not names[-1].startswith(("_", "."))
    )


def has_data(spark: SparkSession, folder: str) -> bool:
    return any(iter_names_descending(spark, folder))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file if it does not exist. It is empty, so it cannot be partially written."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def remove_at_exit(spark: SparkSession, folder: str) -> None:
    """Register a scratch folder created by this application for deletion on exit."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
