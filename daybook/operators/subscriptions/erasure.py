"""Identify former subscribers past the data retention cutoff and filter out their rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.expressions import all_not_null, total
from daybook.functions.periods import midnight
from daybook.functions.statuses import CANCELED, LAPSED, is_effective
from daybook.operators.joins import join_lookup, bloom_prefilter


def find_lapsed_emails(
    records: DataFrame, signups: DataFrame, cutoff: date
) -> DataFrame:
    """Find emails whose latest records all show churn before ``cutoff``, with no signup since."""
    is_retained = ~F.coalesce(F.col("status").isin(CANCELED, LAPSED), F.lit(False))
    recent_signups = (
        signups.filter(F.col("signup_date") >= midnight(cutoff))
        .select("email")
        .distinct()
    )
    return (
        records.filter(all_not_null("email", "status_date"))
        .groupBy("email")
        .agg(F.max(F.struct("status_date", is_retained.alias("stays"))).alias("last"))
        .select("email", "last.*")
        .filter(is_effective(cutoff) & ~F.col("stays"))
        .select("email")
        .join(recent_signups, "email", "left_anti")
    )


def find_lapsed_visitors(signups: DataFrame, lapsed_emails: DataFrame) -> DataFrame:
    """Find visitor IDs whose signups all use lapsed emails, excluding those shared with others."""
    visitor_emails = signups.filter(all_not_null("visitor_id")).select(
        "visitor_id", "email"
    )
    return (
        join_lookup(
            visitor_emails,
            lapsed_emails.withColumn("lapsed", F.lit(True)),
            "email",
            "left",
        )
        .groupBy("visitor_id")
        .agg(F.every(F.isnotnull("lapsed")).alias("lapsed"))
        .filter("lapsed")
        .select("visitor_id")
    )


def exclude_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join a DataFrame of any schema against ``ids``, which must be distinct."""
    [join_key] = ids.columns
    packed = df.select(join_key, F.struct("*").alias("row"))
    flagged = join_lookup(
        packed, ids.withColumn("erased", F.lit(True)), join_key, "left"
    )
    return flagged.filter(F.isnull("erased")).select("row.*")


def count_erased(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Count the rows and IDs ``exclude_ids`` removes, as one ``(rows_erased, ids_erased)`` row."""
    [join_key] = ids.columns
    return (
        bloom_prefilter(df, ids)
        .groupBy(join_key)
        .count()
        .join(ids, join_key)
        .agg(total("count").alias("rows_erased"), F.count("*").alias("ids_erased"))
    )
