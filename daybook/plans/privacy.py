"""Data privacy jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.joins import union_by_name
from daybook.operators.subscriptions import erasure
from daybook.scratch import materialize_with_stats
from daybook.sinks.output import Output
from daybook.sources.tables import Source, Tables

DEFAULT_CUTOFF = date(2024, 1, 1)

EMAIL_KEYED_TABLES = ("signup_churn", "trial_signups", "coupon_activity")
VISITOR_KEYED_TABLES = ("page_events", "feature_events", "segment_members")


def subscriber_erasure(
    spark: SparkSession,
    source: Source,
    cutoff: date = DEFAULT_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Write copies of the PII tables without lapsed subscribers and return the erasure counts.

    A subscriber has lapsed if they canceled or their trial expired before the cutoff and they have
    not returned. Usage from their devices is also erased, unless another subscriber signed up on
    the same device. The source is not modified; the ``cleaned`` output directory can replace it.
    """
    sink = Output(spark, output)
    tables = Tables(spark, source).check(*EMAIL_KEYED_TABLES, *VISITOR_KEYED_TABLES)
    signups = tables["trial_signups"]
    lapsed_emails = materialize_with_stats(
        erasure.find_lapsed_emails(tables["signup_churn"], signups, cutoff)
    )
    lapsed_visitors = materialize_with_stats(
        erasure.find_lapsed_visitors(signups, lapsed_emails)
    )
    ids_by_table = dict.fromkeys(EMAIL_KEYED_TABLES, lapsed_emails) | dict.fromkeys(
        VISITOR_KEYED_TABLES, lapsed_visitors
    )
    cleaned_tables = sink.replace_all(
        {
            f"cleaned/{name}.parquet": erasure.exclude_ids(
                tables.stored(name), ids_by_table[name]
            )
            for name in ids_by_table
        }
    )

    def build_erasure_counts(name: str, cleaned_df: DataFrame) -> DataFrame:
        rows_kept = cleaned_df.agg(F.count("*")).scalar().alias("rows_kept")
        erased_counts = erasure.count_erased(tables[name], ids_by_table[name])
        return erased_counts.select(F.lit(name).alias("table_name"), rows_kept, "*")

    return sink.replace(
        "erasure_counts",
        union_by_name(*map(build_erasure_counts, ids_by_table, cleaned_tables)),
    )
