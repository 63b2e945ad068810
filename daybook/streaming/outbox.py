"""Streaming outbox that holds the latest chat message per sender and report day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.messages import chat, payloads
from daybook.scratch import materialize
from daybook.sinks.alerts import alert_on_failure, record_alerts
from daybook.sinks.output import Output
from daybook.sinks.upsert import UpsertTable, get_user_bucket_count
from daybook.sources.tables import Source, Tables
from daybook.streaming.runner import deduplicate_stream, run_stream_to_table

_KEYS = ["sender_id", "report_day"]
_SCHEMA = (
    "sender_id bigint, report_day date, sent_at timestamp_ntz, payload_id bigint, "
    "versions bigint, text string"
)


def stream_report_outbox(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest message per sender and day, and record alerts for invalid payloads.

    A malformed, older or duplicate payload never overwrites a message.
    """
    sink = Output(spark, output)
    with alert_on_failure(sink, "stream_report_outbox", "payloads"):
        return _enqueue_new_messages(
            Tables(spark, source, streaming=True)["payloads"], sink, interval
        )


def get_current_messages_table(output: Output) -> UpsertTable:
    num_buckets = get_user_bucket_count(output)
    return UpsertTable(output, "current_messages", _SCHEMA, _KEYS, buckets=num_buckets)


def _enqueue_new_messages(
    payloads_df: DataFrame, sink: Output, interval: str | None
) -> DataFrame:
    table = get_current_messages_table(sink)
    parsed_df = payloads.parse(payloads_df, keep=chat.is_message_key)
    has_null_key = F.isnull("sender_id") | F.isnull("report_day")
    cause = F.coalesce(
        "cause", F.when(has_null_key, "the sender or the report day is missing")
    )
    messages = chat.render(parsed_df, *_KEYS, "sent_at", "payload_id").withColumn(
        "cause", cause
    )

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        record_alerts(sink, "stream_report_outbox", batch_df, "payload_id")
        valid_df = batch_df.filter(F.isnull("cause")).withColumn("versions", F.lit(1))
        table.merge(batch_name, _get_latest_messages(valid_df), _get_latest_messages)

    return run_stream_to_table(
        table, deduplicate_stream(messages), process_batch, interval
    ).drop("sent_at")


def _get_latest_messages(messages: DataFrame) -> DataFrame:
    return (
        messages.groupBy(*_KEYS)
        .agg(
            F.max(F.struct("sent_at", "payload_id", "text")).alias("latest"),
            F.sum("versions").alias("versions"),
        )
        .select(*_KEYS, "latest.*", "versions")
    )
