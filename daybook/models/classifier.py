"""Training, scoring and evaluation of a binary classifier on numeric features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.expressions import all_not_null
from daybook.operators.joins import union_by_name

REGULARIZATION = 0.01

# Scores that are equal when rounded to this many decimal places count as ties for ROC AUC.
RANKING_PLACES = 4


def fit(examples: DataFrame, features: Sequence[str], label_col: str) -> PipelineModel:
    """Fit a logistic regression of a boolean label on features that must not be null.

    One all-zero pseudo-example per class is added, as in Laplace smoothing, so that a product
    with little history or only one class still gets a model.
    """
    pseudo_examples = examples.sparkSession.range(0, 2, numPartitions=1).select(
        *(F.lit(0.0).alias(name) for name in features), F.col("id").alias("label")
    )
    labelled = examples.select(
        *features, F.col(label_col).cast("double").alias("label")
    )
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LogisticRegression(regParam=REGULARIZATION),
    ]
    return Pipeline(stages=stages).fit(union_by_name(labelled, pseudo_examples))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``score``, the predicted probability."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(df).select(*df.columns, probability.alias("score"))


def quality(scored: DataFrame, label_col: str, by: str) -> DataFrame:
    """Compute row count, positive rate, mean score, Brier score and ROC AUC per ``by`` group.

    AUC is the probability that a positive outranks a negative. It is computed from a score
    histogram to avoid sorting the rows, and is null unless both classes are present.
    """
    is_positive = F.col(label_col)
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(by).orderBy("level")
    )
    row_count = F.sum("positives") + F.sum("negatives")
    return (
        scored.filter(all_not_null(label_col))
        .groupBy(by, F.round("score", RANKING_PLACES).alias("level"))
        .agg(
            F.count_if(is_positive).cast("double").alias("positives"),
            F.count_if(~is_positive).cast("double").alias("negatives"),
            F.sum("score").alias("scores"),
            F.sum((F.col("score") - is_positive.cast("int")) ** 2).alias(
                "squared_errors"
            ),
        )
        .withColumn(
            "wins", F.col("positives") * (cumulative_negatives - F.col("negatives") / 2)
        )
        .groupBy(by)
        .agg(
            row_count.cast("long").alias("rows"),
            (F.sum("positives") / row_count).alias("outcome_share"),
            (F.sum("scores") / row_count).alias("mean_score"),
            (F.sum("squared_errors") / row_count).alias("brier_score"),
            F.try_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives")).alias(
                "roc_auc"
            ),
        )
    )
