"""Jobs that train, apply and evaluate models.

Models are saved under ``models`` in the output location, and with ``retrain=False`` a job scores
with the saved model. Evaluation metrics are stored by report day under ``quality`` to track drift.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.dates import DEFAULT_DATES, DayRange, ReportDates, shift_days
from daybook.functions.event_kinds import FEATURE
from daybook.functions.periods import day_of
from daybook.models import (
    cancellations,
    classifier,
    clusters,
    forecast,
    recommendations,
    trials,
    uplift,
)
from daybook.operators.subscriptions import signups
from daybook.plans.journeys import load_journey_inputs
from daybook.scratch import materialize, materialize_with_stats
from daybook.sinks.output import Output
from daybook.sources.tables import Source, Tables

# Holdout length: recommendations are trained on earlier usage and evaluated on these last days.
SUGGESTION_TEST_DAYS = 30


def _load_or_train_classifier(
    output: Output, name: str, retrain: bool, fit: Callable[[], PipelineModel]
) -> PipelineModel:
    if not retrain:
        return PipelineModel.load(output.location("models", name))
    model = fit()
    model.write().overwrite().save(output.claim(f"models/{name}"))
    return model


def trial_conversion_model(
    spark: SparkSession,
    source: Source,
    dates: ReportDates = DEFAULT_DATES,
    output: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Predict from a trial's first week whether it will convert within 30 days.

    A logistic regression is trained on older signups and tested on the latest 60 days with a known
    outcome. Newer signups have no label yet and are only scored.
    """
    sink = Output(spark, output)
    inputs = load_journey_inputs(Tables(spark, source))
    examples = materialize(trials.first_week_examples(*inputs, dates.as_of))

    def fit() -> PipelineModel:
        return classifier.fit(
            examples.filter("split = 'train'"), trials.FEATURES, "converted"
        )

    scored = classifier.score(
        _load_or_train_classifier(sink, "trial_conversion", retrain, fit), examples
    )
    stored = sink.replace("trial_conversion_scores", scored.drop(*trials.FEATURES))
    eval_metrics = classifier.quality(stored, "converted", by="split")
    sink.replace_day("quality/trial_conversion", eval_metrics, dates.report_day)
    return stored


def cancel_risk_model(
    spark: SparkSession,
    source: Source,
    dates: ReportDates = DEFAULT_DATES,
    output: str | None = None,
    retrain: bool = True,
    training_moments: int = cancellations.TRAINING_CUTOFFS,
) -> DataFrame:
    """Score the churn risk of subscribers who were paying 30 days ago, with their actual outcomes.

    Scores use no data from those 30 days, so a run with ``as_of`` 30 days ahead scores current
    paying subscribers. That run's ``canceled`` labels and evaluation metrics are not yet valid.

    ``training_moments`` bounds the training set: it contains every subscriber who was paying at
    each of that many earlier cutoff dates, 30 days apart.
    """
    sink = Output(spark, output)
    inputs = load_journey_inputs(Tables(spark, source))
    scoring_cutoff = cancellations.scoring_cutoff(dates.as_of)
    training_cutoffs = (
        cancellations.training_moments(scoring_cutoff, training_moments)
        if retrain
        else []
    )
    examples = materialize(
        cancellations.build_churn_examples(*inputs, [scoring_cutoff, *training_cutoffs])
    )
    is_scoring_example = F.col("moment") == scoring_cutoff

    def fit() -> PipelineModel:
        return classifier.fit(
            examples.filter(~is_scoring_example), cancellations.FEATURES, "canceled"
        )

    model = _load_or_train_classifier(sink, "cancel_risk", retrain, fit)
    scored = classifier.score(model, examples.filter(is_scoring_example))
    eval_metrics = classifier.quality(scored, "canceled", by="moment")
    sink.replace_day("quality/cancel_risk", eval_metrics, dates.report_day)
    return sink.replace(
        "cancel_risk_scores", scored.select("email", "canceled", "score")
    )


def visitor_clusters(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Cluster visitors into five usage segments, and write the memberships and mean profiles.

    Clicks are normalized to each feature's share of the visitor's total, so light and heavy users
    with the same usage pattern fall in the same cluster.
    """
    sink = Output(spark, output)
    clicks = materialize(clusters.feature_clicks(Tables(spark, source).events(FEATURE)))
    assignments = clusters.assign_clusters(clicks)
    sink.replace("cluster_members", clusters.as_segment_members(assignments))
    sink.replace("cluster_profiles", clusters.mean_profiles(assignments, clicks))
    return assignments


def feature_recommendations(
    spark: SparkSession,
    source: Source,
    dates: ReportDates = DEFAULT_DATES,
    output: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Recommend three unused features to each visitor as of 30 days ago, and count hits since then.

    The model learns which features visitors with similar preferences use. Its hits are recorded
    alongside those of a baseline that recommends the most popular features overall.
    """
    sink = Output(spark, output)
    events = Tables(spark, source).events(FEATURE)
    test_days = DayRange(shift_days(dates.as_of, -SUGGESTION_TEST_DAYS), dates.as_of)
    train_events = events.filter(F.col("event_day") < test_days.first)
    train_usage = materialize_with_stats(recommendations.used_features(train_events))

    model_path = "models/feature_recommendations"
    if retrain:
        sink.replace(model_path, recommendations.fit(train_usage))
    elif not sink.holds(model_path):
        raise FileNotFoundError(
            f"there is no saved model in {sink.location(model_path)}"
        )
    model = sink.read(model_path, recommendations.MODEL_SCHEMA)

    suggestions = sink.replace(
        "feature_suggestions", recommendations.recommend(model, train_usage)
    )
    test_usage = recommendations.used_features(
        events.filter(test_days.contains("event_day"))
    )
    hits = recommendations.count_hits(suggestions, train_usage, test_usage)
    sink.replace_day("quality/feature_recommendations", hits, dates.report_day)
    return suggestions


def signup_forecast(
    spark: SparkSession,
    source: Source,
    dates: ReportDates = DEFAULT_DATES,
    output: str | None = None,
) -> DataFrame:
    """Forecast the last four weeks of signups from all earlier data, alongside the actuals.

    The error is recorded for the forecast and for a baseline, the mean of the preceding four
    weeks. A run with ``as_of`` four weeks ahead forecasts future days.
    """
    days = DayRange(shift_days(dates.as_of, -forecast.FORECAST_DAYS), dates.report_day)
    trial_signups = Tables(spark, source)["trial_signups"]
    baseline_start = F.lit(shift_days(days.first, -forecast.BASELINE_DAYS))
    first_day = trial_signups.agg(
        F.least(F.min(day_of("signup_date")), baseline_start)
    ).first()[0]
    series = signups.build_daily_series(trial_signups, DayRange(first_day, days.last))
    sink = Output(spark, output)
    forecasts = sink.replace("signup_forecast", forecast.forecast(series, days.first))
    sink.replace_day(
        "quality/signup_forecast",
        forecast.evaluate_forecast(forecasts),
        dates.report_day,
    )
    return forecasts.withColumnRenamed("signups", "actual").drop("baseline")


def coupon_uplift(
    spark: SparkSession, source: Source, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Estimate each coupon's conversion uplift relative to similar signups without a coupon.

    A raw conversion rate is confounded by who gets a coupon. The uplift is per trial and has a
    95% confidence interval. A subscriber counts once for each code that they signed up with, and
    every code has a row, with nulls where there is no data to estimate from.
    """
    trial_signups, status_records, events = load_journey_inputs(Tables(spark, source))
    first_trials = trials.first_trials(
        trial_signups, status_records, dates.as_of, per_code=True
    )
    return uplift.estimate_uplift(uplift.stratify(first_trials, events), trial_signups)
