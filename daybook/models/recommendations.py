"""Recommend the most popular features in a visitor's preference group that they have not used.

K-means clusters visitors into a fixed number of preference groups (the ``taste`` column). The model
ranks the features within each group, with one row per group and feature regardless of usage. Each
visitor is assigned the group that maximizes the likelihood of their history. A visitor who has used
n features needs only the top n + 3 candidates, so a heavy user adds work only for their own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.event_kinds import is_activity
from daybook.functions.expressions import all_not_null, make_struct, explode_structs
from daybook.models import clusters
from daybook.operators.joins import join_lookup
from daybook.operators.ranking import top_n_per_group
from daybook.scratch import materialize_with_stats

NUM_RECOMMENDATIONS = 3
NUM_PREFERENCE_GROUPS = 8

# Total pseudocount added to each group's counts, distributed by overall feature popularity.
SMOOTHING = 50.0

# Round log-likelihoods so that ties do not depend on floating-point summation order.
SCORE_PLACES = 9

MODEL_SCHEMA = "taste int, rank int, feature_id string, score double"


def used_features(feature_events: DataFrame) -> DataFrame:
    """Return the distinct ``(visitor_id, feature_id)`` pairs with at least one click."""
    return (
        feature_events.filter(all_not_null("target_id"))
        .filter(is_activity())
        .select("visitor_id", F.col("target_id").alias("feature_id"))
        .distinct()
    )


def fit(history: DataFrame) -> DataFrame:
    """Fit on ``used_features`` output. ``score`` is the log of a feature's share in its group."""
    assignments = clusters.assign_clusters(
        history.withColumn("clicks", F.lit(1)),
        NUM_PREFERENCE_GROUPS,
        "cosine",
        starts=1,
    )
    group_counts = [
        make_struct(
            taste=group_id, own_users=F.count_if(F.col("cluster_id") == group_id)
        )
        for group_id in range(NUM_PREFERENCE_GROUPS)
    ]

    def normalize_within_group(count: Column) -> Column:
        return count / F.sum(count).over(Window.partitionBy("taste"))

    return _rank_features(
        join_lookup(history, materialize_with_stats(assignments), "visitor_id")
        .groupBy("feature_id")
        .agg(F.count("*").alias("users"), explode_structs(*group_counts))
        .withColumn(
            "smoothed",
            F.col("own_users") + SMOOTHING * normalize_within_group(F.col("users")),
        )
        .withColumn(
            "score",
            F.round(F.log(normalize_within_group(F.col("smoothed"))), SCORE_PLACES),
        )
    )


def _rank_features(scores: DataFrame) -> DataFrame:
    """Rank each group's features by descending score, breaking ties by ascending feature id."""
    rank = F.row_number().over(
        Window.partitionBy("taste").orderBy(F.desc("score"), "feature_id")
    )
    return scores.select("taste", rank.alias("rank"), "feature_id", "score")


def recommend(
    model: DataFrame, history: DataFrame, tastes: int = NUM_PREFERENCE_GROUPS
) -> DataFrame:
    """Return each visitor's top unused features as ``(visitor_id, place, feature_id, score)``."""
    unused_candidates = generate_candidates(model, history, tastes).join(
        history, history.columns, "left_anti"
    )
    top_candidates = top_n_per_group(
        unused_candidates, ["visitor_id"], ["rank"], NUM_RECOMMENDATIONS
    )
    return top_candidates.select("visitor_id", "place", "feature_id", "score")


def generate_candidates(
    model: DataFrame, history: DataFrame, tastes: int = NUM_PREFERENCE_GROUPS
) -> DataFrame:
    """Return the model rows that are recommendation candidates for each visitor."""

    def score_group(group_id: int) -> Column:
        log_likelihood = F.sum(F.when(F.col("taste") == group_id, F.col("score")))
        return make_struct(
            likelihood=F.round(log_likelihood, SCORE_PLACES), taste=group_id
        )

    visitors = materialize_with_stats(
        join_lookup(history, model, "feature_id", "left")
        .groupBy("visitor_id")
        .agg(
            F.array_max(F.array(*map(score_group, range(tastes))))["taste"].alias(
                "taste"
            ),
            F.count_if(F.col("taste") == 0).cast("int").alias("tried"),
        )
    )
    ranks = F.explode(F.sequence(F.lit(1), F.col("tried") + NUM_RECOMMENDATIONS)).alias(
        "rank"
    )
    return join_lookup(
        visitors.select("visitor_id", "taste", ranks), model, ["taste", "rank"]
    )


def count_hits(
    recommendations: DataFrame, history: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Count hits in the later ``holdout`` usage for recommendations and a popularity baseline."""
    popularity = history.groupBy("feature_id").agg(
        F.count("*").alias("score"), F.lit(0).alias("taste")
    )
    baseline = recommend(
        materialize_with_stats(_rank_features(popularity)), history, tastes=1
    )
    return (
        recommendations.withColumn("own", F.lit(True))
        .unionByName(baseline.withColumn("own", F.lit(False)))
        .join(holdout, holdout.columns)
        .agg(
            F.count_if("own").alias("hits"),
            F.count_if(~F.col("own")).alias("baseline_hits"),
        )
    )
