"""Encoding and parsing of payloads, each a metric set serialized as one flat JSON object.

Payloads are parsed within their row using array functions, so parsing needs no shuffle.
Unreadable payloads are reported instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import json_values as json
from daybook.functions.coupon_codes import (
    ACTIVE_SUFFIX,
    CONVERSIONS_SUFFIX,
    RATE_SUFFIX,
    TRIALS_SUFFIX,
)
from daybook.functions.expressions import all_not_null
from daybook.functions.periods import day_of
from daybook.operators.report.metrics import VALUE_COLUMNS
from daybook.operators.report.snapshot import REPORT_DATE


def encode(metrics: DataFrame) -> DataFrame:
    """Encode metrics as ``(report_day, key_count, null_count, payload)``, keys in code point order.

    Payload size scales with the number of coupons, not with the fact tables. Values are cast to
    the variant type so that counts, rates, text and nulls each keep their JSON type.
    """

    def to_entry(row: Column) -> Column:
        value = F.coalesce(*(row[name].cast("variant") for name in VALUE_COLUMNS))
        return F.struct(row["key"], value)

    sorted_rows = F.sort_array(F.collect_list(F.struct("key", *VALUE_COLUMNS)))
    non_null_count = sum(F.count(name) for name in VALUE_COLUMNS)
    return metrics.groupBy("report_day").agg(
        F.count("*").alias("key_count"),
        (F.count("*") - non_null_count).alias("null_count"),
        F.to_json(F.map_from_entries(F.transform(sorted_rows, to_entry))).alias(
            "payload"
        ),
    )


def parse(payloads: DataFrame, keep: json.KeyPredicate | None = None) -> DataFrame:
    """Add ``members``, the payload's key-value pairs, and ``cause``, the parse error if any.

    A payload is readable if it is a JSON object or a JSON string that contains one. Duplicate
    keys keep their last value. Pass ``keep`` to save work when only some keys are needed.
    """
    payload = F.col("payload")
    cause = (
        F.when(payload.isNull(), "the payload is missing")
        .when(
            json.is_string_wrapped(payload),
            "the payload is a string that holds no valid JSON object",
        )
        .when(
            payload.rlike(r"\A\s*\{"),
            "the payload is cut off or otherwise invalid JSON",
        )
        .otherwise("the payload is not a JSON object")
    )
    parsed = json.with_json_members(payloads, "payload", unwrap=True, keep=keep)
    return parsed.withColumn("cause", F.when(F.isnull("members"), cause))


def filter_readable(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.isnotnull("members"))


def filter_unreadable(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.isnotnull("cause"))


def explode_metrics(parsed: DataFrame, *ids: str) -> DataFrame:
    """Explode payloads into one row per key. The key determines the type; mismatches become null.

    An empty object produces one row with a null key, so that its report is not dropped.
    """
    key, value = F.col("key"), F.col("value")
    is_date = key == REPORT_DATE
    is_rate = key.endswith(RATE_SUFFIX)
    return (
        filter_readable(parsed)
        .select(*ids, F.inline_outer("members"))
        .select(
            *ids,
            "key",
            F.when(~is_date & ~is_rate, json.as_long(value)).alias("long_value"),
            F.when(is_rate, json.as_double(value)).alias("double_value"),
            F.when(is_date, json.as_text(value)).alias("text_value"),
        )
    )


def map_by_coupon_code(
    members: Column, suffix: str, convert: Callable[[Column], Column]
) -> Column:
    """Build a map from coupon code to converted value for the keys that end in ``suffix``."""

    def to_entry(member: Column) -> Column:
        code = F.left(member["key"], F.length(member["key"]) - len(suffix))
        return F.struct(code, convert(member["value"]))

    matching = F.filter(members, lambda member: member["key"].endswith(suffix))
    return F.map_from_entries(F.transform(matching, to_entry))


def explode_coupons(parsed: DataFrame, *ids: str) -> DataFrame:
    """Return one row per payload and coupon, for coupons that have an active-users key."""
    members = F.col("members")
    # map_zip_with acts as a hash join within the row. Codes without an active-users key stay null.
    coupons = map_by_coupon_code(members, ACTIVE_SUFFIX, F.array)
    for suffix in (TRIALS_SUFFIX, CONVERSIONS_SUFFIX, RATE_SUFFIX):
        values_by_code = map_by_coupon_code(members, suffix, lambda value: value)
        coupons = F.map_zip_with(
            coupons, values_by_code, lambda _, acc, x: F.array_append(acc, x)
        )
    active, trials, conversions, rate = (
        F.get("figures", position) for position in range(4)
    )
    return (
        filter_readable(parsed)
        .select(*ids, F.explode(coupons).alias("coupon_code", "figures"))
        .filter(all_not_null("figures"))
        .select(
            *ids,
            "coupon_code",
            json.as_long(active).alias("active"),
            json.as_long(trials).alias("total_trials"),
            json.as_long(conversions).alias("total_conversions"),
            json.as_double(rate).alias("conversion_rate"),
        )
    )


def compute_daily_changes(parsed: DataFrame) -> DataFrame:
    """Compute each count's delta from its previous value, using each sender's latest report per day."""
    latest_reports = (
        filter_readable(parsed)
        .filter(all_not_null("sender_id", "report_day"))
        .groupBy("sender_id", "report_day")
        .agg(F.max_by("members", F.struct("sent_at", "payload_id")).alias("members"))
    )
    metric_window = Window.partitionBy("sender_id", "key").orderBy("report_day")
    return (
        explode_metrics(latest_reports, "sender_id", "report_day")
        .filter(all_not_null("long_value"))
        .select(
            "sender_id",
            "report_day",
            "key",
            "long_value",
            F.lag("report_day").over(metric_window).alias("previous_day"),
            F.try_subtract("long_value", F.lag("long_value").over(metric_window)).alias(
                "delta"
            ),
        )
    )


def audit_deliveries(parsed: DataFrame) -> DataFrame:
    """Summarize each sender's delivery reliability between its first and last report day.

    A report is due the day after its report day. A day is missing if it has no payload,
    unreadable if it has payloads but none is readable, late if the first readable payload was
    sent after the due date, and restated if its readable payloads differ in content.
    """
    content_hash = F.when(F.isnotnull("members"), F.xxhash64(F.sort_array("members")))
    readable_sent_day = F.when(F.isnotnull("members"), day_of("sent_at"))
    span_days = F.datediff(F.max("report_day"), F.min("report_day")) + 1
    return (
        parsed.filter(all_not_null("sender_id", "report_day"))
        .groupBy("sender_id", "report_day")
        .agg(
            F.datediff(F.min(readable_sent_day), "report_day").alias("delay"),
            (F.min(content_hash) != F.max(content_hash)).alias("restated"),
        )
        .groupBy("sender_id")
        .agg(
            F.min("report_day").alias("first_day"),
            F.max("report_day").alias("last_day"),
            (span_days - F.count("*")).alias("missing_days"),
            F.count_if(F.isnull("delay")).alias("unreadable_days"),
            F.count_if(F.col("delay") > 1).alias("late_days"),
            F.count_if("restated").alias("restated_days"),
        )
    )
