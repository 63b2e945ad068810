"""Data quality audits for missing, double-counted or incorrect coupon metrics in the report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.coupon_codes import normalize_code
from daybook.functions.expressions import all_not_null, make_struct, total
from daybook.operators.joins import join_lookup, union_by_name


def reconcile_sources(
    activity: DataFrame, rates: DataFrame, signups: DataFrame
) -> DataFrame:
    """Return each code's counts in all three sources and the first check it fails.

    A reported rate is invalid if it differs by more than 0.01 percentage points from the rate
    implied by its trial and conversion counts.
    """
    trials = F.col("total_trials").cast("decimal(20,0)")
    conversions = F.col("total_conversions").cast("decimal(20,0)")
    error_times_trials = F.abs(F.col("percent_converted") * trials - conversions * 100)
    is_invalid_rate = (trials > 0) & (error_times_trials * 100 > trials)
    finding = (
        F.when(F.col("rate_rows") == 0, "no_rate")
        .when(F.col("users") == 0, "no_users")
        .when(F.col("rate_rows") > 1, "several_rates")
        .when(F.col("bad_rate_rows") > 0, "bad_rate")
        .otherwise("ok")
    )
    return (
        union_by_name(
            activity.select("coupon_code", "email").distinct(),
            signups.select("coupon_code", F.lit(True).alias("is_signup")),
            rates.select(
                "coupon_code",
                F.lit(True).alias("is_rate"),
                is_invalid_rate.alias("is_bad"),
            ),
        )
        .filter(all_not_null("coupon_code"))
        .groupBy("coupon_code")
        .agg(
            F.count("email").alias("users"),
            F.count_if("is_signup").alias("signups"),
            F.count_if("is_rate").alias("rate_rows"),
            F.count_if("is_bad").alias("bad_rate_rows"),
        )
        .withColumn("finding", finding)
    )


def code_variants(activity: DataFrame, signups: DataFrame) -> DataFrame:
    """Map codes that differ only in case or padding to their most frequent variant."""
    variants = (
        union_by_name(activity.select("coupon_code"), signups.select("coupon_code"))
        .filter(all_not_null("coupon_code"))
        .groupBy("coupon_code")
        .agg(F.count("*").alias("uses"))
        .withColumn("folded_code", normalize_code())
    )
    most_frequent_code = F.min(
        make_struct(rank=-F.col("uses"), code=F.col("coupon_code"))
    )["code"]
    variant_groups = (
        variants.groupBy("folded_code")
        .agg(most_frequent_code.alias("usual_code"), F.count("*").alias("spellings"))
        .filter(F.col("spellings") > 1)
    )
    return join_lookup(variants, variant_groups, "folded_code").select(
        "coupon_code", "folded_code", "usual_code", "uses", "spellings"
    )


def active_user_overcount(activity: DataFrame, rates: DataFrame) -> DataFrame:
    """Compare the report message's active user total with distinct raw and normalized emails.

    The reported total counts each user once per coupon.
    """
    reported_codes = (
        rates.select("coupon_code").distinct().withColumn("reported", F.lit(True))
    )
    coupon_uses = activity.filter(all_not_null("email")).select("email", "coupon_code")
    code_count = F.col("codes")
    is_reported = F.col("codes") > 0
    return (
        join_lookup(coupon_uses, reported_codes, "coupon_code", "left")
        .groupBy("email")
        .agg(
            F.count_distinct(F.when(F.col("reported"), F.col("coupon_code"))).alias(
                "codes"
            )
        )
        .agg(
            total("codes").alias("reported_total"),
            F.count_if(is_reported).alias("reported_emails"),
            F.count_if(code_count > 1).alias("multi_coupon_emails"),
            F.count_distinct(F.when(is_reported, F.lower(F.trim("email")))).alias(
                "reported_people"
            ),
            F.count_if(~is_reported).alias("missed_emails"),
        )
    )
