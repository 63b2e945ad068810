"""The alerts table, which records failures for job monitoring."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.expressions import all_not_null
from daybook.sinks.output import Output

ALERTS = "alerts"
ALERTS_SCHEMA = "job string, subject string, cause string, raised_at timestamp"

_log = logging.getLogger(__name__)


def record_alerts(output: Output, job: str, df: DataFrame, id_column: str) -> None:
    """Write an alert, with a subject like ``run_id 7``, for each row with a non-null ``cause``."""
    subject = F.format_string(f"{id_column} %s", id_column)
    _write_alerts(
        output,
        job,
        df.filter(all_not_null("cause")).select(subject.alias("subject"), "cause"),
    )


def record_failure(output: Output, job: str, subject: str, error: Exception) -> None:
    """Write a single alert with the exception as its cause."""
    cause = F.lit(f"{type(error).__name__}: {error}").alias("cause")
    _write_alerts(
        output,
        job,
        output.spark.range(1).select(F.lit(subject).alias("subject"), cause),
    )


def read_alerts(output: Output) -> DataFrame:
    return output.read(ALERTS, ALERTS_SCHEMA)


@contextmanager
def alert_on_failure(output: Output, job: str, subject: str) -> Iterator[None]:
    """Record any exception raised in the block as an alert, then re-raise it."""
    try:
        yield
    except Exception as error:
        try:
            record_failure(output, job, subject, error)
        except Exception:
            _log.exception("could not record the failure of %s", job)
        raise


def _write_alerts(output: Output, job: str, df: DataFrame) -> None:
    """Append alerts deduplicated by subject and cause, partitioned by job for concurrent writes."""
    alerts = df.withColumn("raised_at", F.current_timestamp())
    output.append_new(f"{ALERTS}/job={job}", alerts, ["subject", "cause"])
