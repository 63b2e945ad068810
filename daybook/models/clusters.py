"""Usage segments from k-means clustering of each visitor's click distribution over features."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.functions.event_kinds import is_activity
from daybook.functions.expressions import all_not_null, make_struct
from daybook.operators.joins import join_lookup
from daybook.scratch import materialize, materialize_with_stats
from daybook.session import run_concurrently

NUM_CLUSTERS = 5

# K-means finds only a local optimum, so keep the best of this many initializations.
NUM_INITIALIZATIONS = 3

# Features are indexed within this many hash buckets to avoid a global sort in a single task.
NUMBERING_RANGES = 1_024


def feature_clicks(feature_events: DataFrame) -> DataFrame:
    """Return all-time click counts as ``(visitor_id, feature_id, clicks)``."""
    return (
        feature_events.filter(all_not_null("target_id"))
        .filter(is_activity())
        .groupBy("visitor_id", F.col("target_id").alias("feature_id"))
        .agg(F.sum("num_events").alias("clicks"))
    )


def assign_clusters(
    clicks: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    distance: str = "euclidean",
    starts: int = NUM_INITIALIZATIONS,
) -> DataFrame:
    """Return ``(visitor_id, clicks, cluster_id)`` for every visitor in ``feature_clicks``."""
    profiles = materialize(_build_profiles(clicks))
    # Spark's k-means fails unless there are at least two distinct points.
    fingerprint = F.xxhash64("features")
    if not profiles.agg(F.min(fingerprint) != F.max(fingerprint)).first()[0]:
        return profiles.drop("features").withColumn("cluster_id", F.lit(0))

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster_id"
        )
        return kmeans.setDistanceMeasure(distance).fit(profiles)

    models = run_concurrently(
        clicks.sparkSession, *(partial(fit, seed) for seed in range(starts))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles).drop("features")


def index_features(clicks: DataFrame) -> DataFrame:
    """Return ``(feature_id, coordinate)`` with a unique, contiguous, zero-based feature index."""
    features = clicks.select("feature_id").distinct()
    bucketed = features.withColumn(
        "range", F.pmod(F.hash("feature_id"), NUMBERING_RANGES)
    )
    bucket_end = F.sum(F.count("*")).over(Window.orderBy("range")).alias("end")
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("range").orderBy("feature_id")
    )
    return bucketed.join(bucketed.groupBy("range").agg(bucket_end), "range").select(
        "feature_id", (F.col("end") - rank_in_bucket).alias("coordinate")
    )


def _build_profiles(clicks: DataFrame) -> DataFrame:
    """Return ``(visitor_id, clicks, features)``, with per-feature click shares as a sparse vector.

    K-means initialization depends on row position, so rows are sorted into a deterministic order.
    """
    feature_index = materialize_with_stats(index_features(clicks))
    shares = F.transform("entries.clicks", lambda count: count / F.col("clicks"))
    vector = _sparse_vector(feature_index.count(), F.col("entries.coordinate"), shares)
    return (
        join_lookup(clicks, feature_index, "feature_id")
        .repartition("visitor_id")
        .groupBy("visitor_id")
        .agg(
            F.sum("clicks").alias("clicks"),
            F.sort_array(F.collect_list(F.struct("coordinate", "clicks"))).alias(
                "entries"
            ),
        )
        .sortWithinPartitions("visitor_id")
        .select("visitor_id", "clicks", vector.alias("features"))
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector via a JSON round trip, since Spark has no built-in function for it."""
    vector_struct = make_struct(
        vector=make_struct(type=0, size=size, indices=indices, values=values)
    )
    return F.from_json(
        F.to_json(vector_struct), StructType().add("vector", VectorUDT())
    )["vector"]


def as_segment_members(assignments: DataFrame) -> DataFrame:
    """Convert cluster assignments to the ``segment_members`` schema for use in any usage report."""
    segment_id = F.format_string("usage_cluster_%d", "cluster_id")
    return assignments.select(segment_id.alias("segment_id"), "visitor_id")


def mean_profiles(assignments: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return ``(cluster_id, visitors, feature_id, mean_share)`` for each feature a cluster uses."""
    cluster_sizes = assignments.groupBy("cluster_id").agg(
        F.count("*").alias("visitors")
    )
    return (
        clicks.join(assignments.withColumnRenamed("clicks", "all_clicks"), "visitor_id")
        .groupBy("cluster_id", "feature_id")
        .agg(F.sum(F.col("clicks") / F.col("all_clicks")).alias("shares"))
        .join(cluster_sizes, "cluster_id")
        .withColumn("mean_share", F.col("shares") / F.col("visitors"))
        .select("cluster_id", "visitors", "feature_id", "mean_share")
    )
