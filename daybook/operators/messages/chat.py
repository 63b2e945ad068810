"""Rendering of the six-line chat message and its three coupon totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions import json_values as json
from daybook.functions.coupon_codes import (
    ACTIVE_SUFFIX,
    TRIALS_SUFFIX,
    matches_no_coupon_label,
)
from daybook.functions.expressions import (
    let,
    zero_if_null,
    make_struct,
    explode_structs,
)
from daybook.operators.messages.payloads import map_by_coupon_code, filter_readable
from daybook.operators.report.snapshot import REPORT_DATE

# Recipients expect this exact format, including whitespace.
MESSAGE_FORMAT = """\
Stats for %s
•  Lifetime user total: %s
•  Active snapshot stats :
   ○  Total Active Users: %s
   ○  Total Active Trial Users without a coupon: %s
   ○  Total Active Trial Users with a coupon: %s"""

HEADLINE_COLUMNS = ("total_active_users", "trials_without_coupon", "trials_with_coupon")

# Wide enough that even extreme payload values cannot overflow a sum and fail the job.
_SUM_TYPE = "decimal(38,0)"


def _build_headline_struct(members: Column) -> Column:
    """Build a struct of the three totals. Missing, null and wrongly typed values count as 0.

    If the payload has several spellings of "no coupon", the first supplies the trials without a
    coupon, and the others are excluded from both trial totals.
    """

    def parse_count(value: Column) -> Column:
        return zero_if_null(json.as_long(value))

    def build_coupon(code: Column, active: Column, trials: Column) -> Column:
        coupon = make_struct(
            is_real=~matches_no_coupon_label(code),
            active=active,
            trials=zero_if_null(trials),
        )
        return F.when(active.isNotNull(), coupon)

    def sum_counts(counts: Column) -> Column:
        return F.aggregate(counts, F.lit(0).cast(_SUM_TYPE), lambda acc, x: acc + x)

    def compute_totals(coupons: Column) -> Column:
        with_coupon = F.filter(coupons, lambda entry: entry["is_real"])
        without_coupon = F.filter(coupons, lambda entry: ~entry["is_real"])
        return make_struct(
            total_active_users=sum_counts(coupons["active"]),
            trials_without_coupon=zero_if_null(F.get(without_coupon, 0)["trials"]),
            trials_with_coupon=sum_counts(with_coupon["trials"]),
        )

    active, trials = (
        map_by_coupon_code(members, suffix, parse_count)
        for suffix in (ACTIVE_SUFFIX, TRIALS_SUFFIX)
    )
    return let(
        F.array_compact(F.map_values(F.map_zip_with(active, trials, build_coupon))),
        compute_totals,
    )


def compute_headline_totals(parsed: DataFrame, *ids: str) -> DataFrame:
    """Compute the three totals for each readable payload. A sum that overflows 64 bits is null."""
    return (
        filter_readable(parsed)
        .select(*ids, explode_structs(_build_headline_struct(F.col("members"))))
        .select(
            *ids,
            *(F.col(name).try_cast("long").alias(name) for name in HEADLINE_COLUMNS),
        )
    )


def is_message_key(key: Column) -> Column:
    """Return whether ``render`` uses the given payload key."""
    is_coupon_metric = key.endswith(ACTIVE_SUFFIX) | key.endswith(TRIALS_SUFFIX)
    return is_coupon_metric | (key == REPORT_DATE) | (key == "total")


def render(parsed: DataFrame, *ids: str) -> DataFrame:
    """Render each payload as ``(*ids, text, cause)``. Unreadable payloads get null text, not zeros."""
    members = F.col("members")
    text = _format_message(
        json.as_text(json.lookup(members, REPORT_DATE)),
        json.as_long(json.lookup(members, "total")),
    )
    return parsed.select("*", explode_structs(_build_headline_struct(members))).select(
        *ids, F.when(F.isnull("cause"), text).alias("text"), "cause"
    )


def render_metrics(metrics: DataFrame) -> DataFrame:
    """Render ``(report_day, text)`` from metric rows, matching ``render`` on each day's payload.

    The text is never null. Payload keys are sorted, so the smallest "no coupon" key here is the
    one that comes first in the payload.
    """
    key = F.col("key")
    count = F.col("long_value").cast(_SUM_TYPE)
    code = F.col("code")
    is_active = key.endswith(ACTIVE_SUFFIX)
    is_trials = key.endswith(TRIALS_SUFFIX)
    suffix_length = F.when(is_active, len(ACTIVE_SUFFIX)).when(
        is_trials, len(TRIALS_SUFFIX)
    )
    no_coupon_key = F.when(matches_no_coupon_label(code), F.col("active_key"))
    is_coupon = F.isnotnull("active_key") & ~matches_no_coupon_label(code)
    return (
        metrics.groupBy(
            "report_day", F.left(key, F.length(key) - suffix_length).alias("code")
        )
        .agg(
            F.max(F.when(key == REPORT_DATE, F.col("text_value"))).alias("date"),
            F.max(F.when(key == "total", count)).alias("users"),
            F.max(F.when(is_active, key)).alias("active_key"),
            F.max(F.when(is_active, count)).alias("active"),
            F.max(F.when(is_trials, count)).alias("trials"),
        )
        .groupBy("report_day")
        .agg(
            F.max("date").alias("date"),
            F.max("users").alias("users"),
            F.sum("active").alias("total_active_users"),
            F.min_by("trials", no_coupon_key).alias("trials_without_coupon"),
            F.sum(F.when(is_coupon, F.col("trials"))).alias("trials_with_coupon"),
        )
        .select(
            "report_day", _format_message(F.col("date"), F.col("users")).alias("text")
        )
    )


def _format_message(report_date: Column, total_users: Column) -> Column:
    """Format the message using the columns in ``HEADLINE_COLUMNS``. Null counts are shown as 0."""
    counts = (
        zero_if_null(count).cast("string") for count in (total_users, *HEADLINE_COLUMNS)
    )
    return F.format_string(MESSAGE_FORMAT, F.coalesce(report_date, F.lit("")), *counts)


def build_webhook_body() -> Column:
    """Serialize the ``text`` column as the JSON request body for a chat webhook."""
    return F.to_json(F.struct("text"))
