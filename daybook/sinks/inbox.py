"""The payload inbox, the only interface between the extract and the notification job.

An inbox is a directory containing a ``payloads`` table, so any job can use it as a source.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.sinks.output import Output
from daybook.sources.schemas import get_ddl

PAYLOADS = "payloads.parquet"


def deliver(inbox: Output, sender_id: int, payloads: DataFrame) -> None:
    """Append each ``payload`` that differs from the sender's latest for its ``report_day``.

    Delivery is idempotent: a rerun appends a correction only if the metrics have changed.
    """
    prior_deliveries = (
        inbox.read(PAYLOADS, get_ddl("payloads"))
        .filter(F.col("sender_id") == sender_id)
        .groupBy("report_day")
        .agg(
            F.max_by("payload", "sent_at").alias("latest"),
            F.count("*").alias("earlier"),
        )
    )
    sender_col = F.lit(sender_id).cast("long")
    now = datetime.now(UTC).replace(tzinfo=None)
    payload_id = F.shiftrightunsigned(
        F.xxhash64(sender_col, "report_day", "earlier"), 1
    )
    new_deliveries = (
        payloads.join(prior_deliveries, "report_day", "left")
        .filter(~F.col("payload").eqNullSafe(F.col("latest")))
        .select(
            payload_id.alias("payload_id"),
            sender_col.alias("sender_id"),
            "report_day",
            F.lit(str(now)).cast("timestamp_ntz").alias("sent_at"),
            "payload",
        )
    )
    new_deliveries.write.parquet(inbox.location(PAYLOADS), mode="append")
