"""Identity resolution: cluster emails linked by shared devices, which likely have one owner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.expressions import all_not_null, total
from daybook.operators.components import label_components
from daybook.operators.joins import join_lookup, union_by_name
from daybook.scratch import materialize_with_stats


def cluster_emails_by_device(signups: DataFrame) -> DataFrame:
    """Return each email with its cluster's minimum email and email, device and signup counts.

    Emails on a device are linked to its lexicographically smallest email rather than pairwise, so
    a device shared by n emails produces n edges.
    """
    signups = signups.filter(all_not_null("email")).select("email", "visitor_id")
    device_signups = signups.filter(all_not_null("visitor_id"))
    devices = device_signups.groupBy("visitor_id").agg(F.min("email").alias("hub"))
    edges = (
        join_lookup(device_signups, devices, "visitor_id")
        .select("email", "hub")
        .toDF("a", "b")
    )
    emails = materialize_with_stats(
        union_by_name(
            signups.select("email", F.lit(1).alias("signups")),
            devices.select(F.col("hub").alias("email"), F.lit(1).alias("visitors")),
        )
        .groupBy("email")
        .agg(total("signups").alias("signups"), total("visitors").alias("visitors"))
        .join(label_components(edges).toDF("email", "component"), "email", "left")
        .withColumn("component", F.coalesce("component", "email"))
    )
    clusters = emails.groupBy("component").agg(
        F.min("email").alias("cluster_email"),
        F.count("*").alias("cluster_emails"),
        F.sum("visitors").alias("cluster_visitors"),
        F.sum("signups").alias("cluster_signups"),
    )
    return join_lookup(emails.select("email", "component"), clusters, "component").drop(
        "component"
    )
