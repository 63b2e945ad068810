"""Jobs that process stored payloads and the log of calls to the usage service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.messages import chat, payloads, service_calls
from daybook.scratch import materialize
from daybook.session import repartition_if_small
from daybook.sinks.alerts import alert_on_failure, record_alerts
from daybook.sinks.output import Output
from daybook.sources.tables import Source, Tables

OUTBOX = "outbox"
_PAYLOAD_IDS = ("payload_id", "report_day")


def _load_parsed_payloads(spark: SparkSession, source: Source) -> DataFrame:
    return payloads.parse(
        repartition_if_small(Tables(spark, source)["payloads"], "payload_id")
    )


def _load_responses(tables: Tables) -> DataFrame:
    return repartition_if_small(tables["responses"], "request_id")


def report_outbox(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Enqueue one chat message per delivered payload, and alert on malformed payloads.

    Each outbox row holds the JSON body for a chat webhook. The write is idempotent: redeliveries
    and reruns add no rows.
    """
    sink = Output(spark, output)
    with alert_on_failure(sink, "report_outbox", "payloads"):
        rendered = chat.render(_load_parsed_payloads(spark, source), *_PAYLOAD_IDS)
        messages = materialize(rendered.distinct())
        is_ready = F.isnotnull("text")
        bodies = messages.filter(is_ready).select(
            *_PAYLOAD_IDS, chat.build_webhook_body().alias("body")
        )
        record_alerts(sink, "report_outbox", messages, "payload_id")
        sink.append_new(OUTBOX, bodies, ["payload_id"])
    status = F.when(is_ready, "ready").otherwise("failed")
    return messages.select(*_PAYLOAD_IDS, status.alias("status"), "text")


def coupon_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the three headline totals of every parseable payload.

    These are the totals shown in the chat message. A value that is missing or not an integer
    counts as 0.
    """
    return chat.compute_headline_totals(
        _load_parsed_payloads(spark, source), *_PAYLOAD_IDS
    ).distinct()


def payload_coupons(spark: SparkSession, source: Source) -> DataFrame:
    """Extract one row per coupon from the flattened keys of every parseable payload.

    Payloads embed the coupon code in each metric's key. Extracting it into a column lets coupons
    be grouped and joined.
    """
    return payloads.explode_coupons(
        _load_parsed_payloads(spark, source), *_PAYLOAD_IDS
    ).distinct()


def payload_decode(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the payloads as typed metric rows, and quarantine the malformed ones.

    The rows follow the schema of the metrics table, so reports from other deployments can be
    queried like our own.
    """
    sink = Output(spark, output)
    deliveries = repartition_if_small(Tables(spark, source)["payloads"], "payload_id")
    rejected = (
        payloads.filter_unreadable(payloads.parse(deliveries))
        .drop("members")
        .distinct()
    )
    metric_rows = payloads.explode_metrics(
        payloads.parse(deliveries.distinct()), *_PAYLOAD_IDS
    )
    stored, _ = sink.replace_all(
        {"payload_metrics": metric_rows, "payload_quarantine": rejected}
    )
    return stored


def metric_daily_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the change in every reported count since the sender's previous report.

    If a day has several payloads, the latest parseable one is used. A key missing from the
    previous report is compared with the last report that contained it.
    """
    return payloads.compute_daily_changes(_load_parsed_payloads(spark, source))


def payload_delivery_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit senders for missing days, malformed or late payloads, and restated metrics.

    Senders get no feedback on their payloads, so these problems would otherwise go unnoticed.
    """
    return payloads.audit_deliveries(_load_parsed_payloads(spark, source))


def response_totals(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the total from each logged response, and alert on failed or malformed responses.

    A response without results means there were no events, and yields 0. A failure yields null, so
    an outage is never mistaken for zero usage.
    """
    sink = Output(spark, output)
    responses = _load_responses(Tables(spark, source))
    totals = sink.replace(
        "response_totals", service_calls.extract_response_totals(responses)
    )
    record_alerts(sink, "response_totals", totals, "request_id")
    return totals.drop("cause")


def response_usage_tables(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the views and clicks tables of every complete run, and alert on incomplete runs.

    A complete run has a successful response for each segment and configured id. Partial tables
    would understate usage, so they are not written.
    """
    sink = Output(spark, output)
    tables = Tables(spark, source)
    run_totals = materialize(
        service_calls.aggregate_run_totals(
            _load_responses(tables), tables["dim_segment"], tables["dim_target"]
        )
    )
    views, clicks = service_calls.split_complete_runs(run_totals)
    sink.replace_all({"run_views": views, "run_clicks": clicks})
    record_alerts(
        sink,
        "response_usage_tables",
        service_calls.find_incomplete_runs(run_totals),
        "run_id",
    )
    return run_totals


def request_epoch_ms(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each usage request's range and convert its start to epoch milliseconds.

    The service expects UTC milliseconds as a string. Parsing is strict: a malformed date or time
    yields null.
    """
    return service_calls.parse_request_ranges(Tables(spark, source)["responses"])


def usage_request_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the total for every logged usage request from the event tables.

    Each request has its own segment, id and date range. The total is null if any is missing.
    """
    tables = Tables(spark, source)
    return service_calls.compute_request_totals(
        tables["responses"], tables.events(), tables["segment_members"]
    )
