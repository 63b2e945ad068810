"""The metric set: all metrics of a report as key-value rows.

Coupon codes vary with the data, so the set uses long format, ``(key, long_value, double_value,
text_value)``, to keep its schema independent of the input. Rows with null values are retained.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.coupon_codes import (
    ACTIVE_SUFFIX,
    CONVERSIONS_SUFFIX,
    RATE_SUFFIX,
    TRIALS_SUFFIX,
)
from daybook.functions.expressions import make_struct, explode_structs
from daybook.operators.joins import union_by_name
from daybook.operators.report.snapshot import REPORT_DATE
from daybook.operators.subscriptions.churn import COUNT_COLUMNS
from daybook.operators.subscriptions.signups import SIGNUP_COUNTS

VALUE_COLUMNS = ("long_value", "double_value", "text_value")
METRICS_SCHEMA = "report_day date, key string, long_value bigint, double_value double, text_value string"


def build_metric(
    key: Column | str,
    long: Column | None = None,
    double: Column | None = None,
    text: Column | None = None,
) -> Column:
    """Build a struct holding one metric's key and typed value."""
    return make_struct(
        key=key,
        long_value=F.lit(long).cast("long"),
        double_value=F.lit(double).cast("double"),
        text_value=F.lit(text).cast("string"),
    )


def _get_report_day_columns(df: DataFrame) -> list[str]:
    """Return ``["report_day"]`` if present, so metrics built from multiple reports retain it."""
    return [name for name in df.columns if name == "report_day"]


def build_snapshot_metrics(snapshot: DataFrame) -> DataFrame:
    date_metric = build_metric(REPORT_DATE, text=F.col(REPORT_DATE))
    counter_columns = snapshot.drop("report_day", REPORT_DATE).columns
    counter_metrics = (build_metric(name, F.col(name)) for name in counter_columns)
    return snapshot.select(
        *_get_report_day_columns(snapshot),
        explode_structs(date_metric, *counter_metrics),
    )


def build_churn_metrics(counts: DataFrame) -> DataFrame:
    metrics = (build_metric(name, F.col(name)) for name in COUNT_COLUMNS)
    return counts.select(*_get_report_day_columns(counts), explode_structs(*metrics))


def build_signup_metrics(periods: DataFrame) -> DataFrame:
    """Build three ``{period}_{count}`` metrics for each period."""
    metrics = (
        build_metric(F.concat("period", F.lit(f"_{name}")), F.col(name))
        for name in SIGNUP_COUNTS
    )
    return periods.select(*_get_report_day_columns(periods), explode_structs(*metrics))


def build_coupon_metrics(coupons: DataFrame) -> DataFrame:
    """Build four ``{code}_...`` metrics per code, deduplicating to the row that sorts highest."""
    coupon_stats = F.struct(
        "total_trials",
        "total_conversions",
        "percent_converted",
        "coupon_active_subscriptions",
    )
    max_stats = F.col("best")

    def build_key(suffix: str) -> Column:
        return F.concat("coupon_code", F.lit(suffix))

    return (
        coupons.groupBy(*_get_report_day_columns(coupons), "coupon_code")
        .agg(F.max(coupon_stats).alias("best"))
        .select(
            *_get_report_day_columns(coupons),
            explode_structs(
                build_metric(
                    build_key(ACTIVE_SUFFIX), max_stats["coupon_active_subscriptions"]
                ),
                build_metric(build_key(TRIALS_SUFFIX), max_stats["total_trials"]),
                build_metric(
                    build_key(CONVERSIONS_SUFFIX), max_stats["total_conversions"]
                ),
                build_metric(
                    build_key(RATE_SUFFIX), double=max_stats["percent_converted"]
                ),
            ),
        )
    )


def build_metric_set(
    snapshot: DataFrame, churn: DataFrame, coupons: DataFrame, signups: DataFrame
) -> DataFrame:
    """Union the 38 fixed metrics and four per coupon. Keys from different inputs cannot collide."""
    return union_by_name(
        build_snapshot_metrics(snapshot),
        build_churn_metrics(churn),
        build_coupon_metrics(coupons),
        build_signup_metrics(signups),
    )


def union_report_tables(
    report_day: date,
    metrics: DataFrame,
    views: DataFrame,
    clicks: DataFrame,
    message: DataFrame,
) -> DataFrame:
    """Union a day's four report tables as key-value rows, tagged with ``section`` and ``segment``."""
    sections = {
        "metrics": metrics.drop("report_day"),
        "views": views.select(
            "segment", explode_structs(build_metric(F.col("page"), F.col("views")))
        ),
        "clicks": clicks.select(
            "segment",
            explode_structs(build_metric(F.col("feature_group"), F.col("clicks"))),
        ),
        "report": message.select(
            explode_structs(build_metric("text", text=F.col("text")))
        ),
    }
    tagged_sections = (
        df.withColumn("section", F.lit(name)) for name, df in sections.items()
    )
    return union_by_name(*tagged_sections).select(
        F.lit(report_day).alias("report_day"),
        "section",
        F.coalesce("segment", F.lit("")).alias("segment"),
        "key",
        *VALUE_COLUMNS,
    )
