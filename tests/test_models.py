"""Tests for model holdout accuracy, data leakage and robustness to edge-case rows."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from daybook import plain_sql
from daybook.dates import DayRange
from daybook.models import classifier, clusters, recommendations
from daybook.plans import predictions
from daybook.scratch import materialize_with_stats
from daybook.sources.schemas import conform_to_schema
from daybook.sources.tables import Tables
from tests.comparison import assert_same_rows, connect, run_sql
from tests.odd_rows import generate_edge_case_tables

MODEL_JOBS = [
    predictions.trial_conversion_model,
    predictions.cancel_risk_model,
    predictions.visitor_clusters,
    predictions.feature_recommendations,
    predictions.signup_forecast,
    predictions.coupon_uplift,
]


def roc_auc(rows, label_col):
    positives = np.array([row["score"] for row in rows if row[label_col]])
    negatives = np.array([row["score"] for row in rows if not row[label_col]])
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def read_quality_metrics(output, model_name):
    return output.spark.read.parquet(output.location("quality", model_name))


def refuse_to_train(*_):
    raise AssertionError("the saved model should have been used")


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_models_run_on_empty_input(spark, warehouse, job):
    assert job(spark, warehouse.path).count() == (
        56 if job is predictions.signup_forecast else 0
    )


@pytest.mark.parametrize(("job", "rows"), list(zip(MODEL_JOBS, (1, 1, 1, 0, 56, 1))))
def test_models_run_on_single_subscriber(spark, warehouse, job, rows):
    warehouse.add("trial_signups", ("SAVE", "2023-12-01", "a", 1))
    warehouse.add("signup_churn", ("a", "Conversion", "2023-12-08"))
    warehouse.add("feature_events", (1, "only", "2023-12-02", 3))
    assert job(spark, warehouse.path).count() == rows


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", MODEL_JOBS)
def test_scores_are_finite_for_edge_case_rows(spark, odd_source, job):
    rows = [row.asDict() for row in job(spark, odd_source).collect()]
    assert rows
    assert all(
        math.isfinite(row.get(name, 0))
        for row in rows
        for name in ("score", "forecast")
    )
    assert all(
        row.get("cluster_id", 0) in range(5) and row.get("clicks", 1) > 0
        for row in rows
    )


def test_uplift_covers_every_coupon_with_valid_intervals(spark, odd_source):
    rows = predictions.coupon_uplift(spark, odd_source).collect()
    mature_trials_sql = """
        SELECT coupon_code, count(DISTINCT email) FILTER (signup_date < DATE '2024-03-01')
        FROM trial_signups WHERE coupon_code <> 'No Coupon Code' GROUP BY coupon_code"""
    assert_same_rows([row[:2] for row in rows], run_sql(odd_source, mature_trials_sql))
    estimates = [row for row in rows if row["uplift"] is not None]
    assert estimates and all(row["trials"] for row in estimates)
    for row in estimates:
        assert -1 <= row["uplift_low"] <= row["uplift"] <= row["uplift_high"] <= 1


def test_conversion_model_generalizes_to_holdout(
    spark, sample_tables, output, monkeypatch
):
    rows = predictions.trial_conversion_model(
        spark, sample_tables, output=output.path
    ).collect()
    labels_sql = plain_sql.load_statement("trial_outcomes")
    assert_same_rows([row[:4] for row in rows], run_sql(sample_tables, labels_sql))
    holdout = [row for row in rows if row["split"] == "test"]
    assert roc_auc(holdout, "converted") >= 0.62
    assert abs(np.mean([row["score"] - row["converted"] for row in holdout])) <= 0.08
    quality = (
        read_quality_metrics(output, "trial_conversion").where("split = 'test'").first()
    )
    assert quality["roc_auc"] == pytest.approx(roc_auc(holdout, "converted"), abs=1e-3)

    monkeypatch.setattr(classifier, "fit", refuse_to_train)
    rescored_df = predictions.trial_conversion_model(
        spark, sample_tables, output=output.path, retrain=False
    )
    assert_same_rows(rescored_df.collect(), rows)


def test_cancellations_are_predicted_a_month_ahead(
    spark, sample_tables, output, monkeypatch
):
    rows = predictions.cancel_risk_model(
        spark, sample_tables, output=output.path
    ).collect()
    labels_sql = plain_sql.load_statement("payer_outcomes")
    assert_same_rows([row[:2] for row in rows], run_sql(sample_tables, labels_sql))
    assert roc_auc(rows, "canceled") >= 0.6
    [quality] = read_quality_metrics(output, "cancel_risk").collect()
    assert quality["rows"] == len(rows)
    assert quality["roc_auc"] == pytest.approx(roc_auc(rows, "canceled"), abs=1e-3)

    monkeypatch.setattr(classifier, "fit", refuse_to_train)
    rescored_df = predictions.cancel_risk_model(
        spark, sample_tables, output=output.path, retrain=False
    )
    assert_same_rows(rescored_df.collect(), rows)


def test_cancel_risk_training_cutoff_limit_is_configurable(
    spark, warehouse, monkeypatch
):
    def raise_example_count(training_df, *_):
        raise StopIteration(training_df.count())

    monkeypatch.setattr(classifier, "fit", raise_example_count)
    warehouse.add("signup_churn", ("a", "Conversion", "2023-01-01"))
    with pytest.raises(StopIteration, match="^9$"):
        predictions.cancel_risk_model(spark, warehouse.path, training_moments=9)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (predictions.cancel_risk_model, ["email", "round(score, 5)"]),
        (predictions.feature_recommendations, ["*"]),
        (predictions.signup_forecast, ["signup_day", "with_coupon", "forecast"]),
        (
            predictions.trial_conversion_model,
            ["email", "if(split = 'open', 0, round(score, 5))"],
        ),
    ],
)
def test_future_rows_do_not_leak_into_scores(spark, warehouse, job, columns):
    tables = generate_edge_case_tables(seed=3)
    for table, rows in tables.items():
        warehouse.add(table, *rows)
    expected = job(spark, warehouse.path).selectExpr(*columns).collect()

    users = [(email, visitor) for _, _, email, visitor, _ in tables["trial_signups"]]
    warehouse.add(
        "signup_churn", *((email, "Canceled", "2024-03-10") for email, _ in users)
    )
    warehouse.add(
        "trial_signups", *(("NEW", "2024-03-26", email, 777) for email, _ in users)
    )
    warehouse.add(
        "feature_events", *((visitor, "new", "2024-03-10", 9) for _, visitor in users)
    )
    warehouse.add("page_events", (777, "one", "2024-02-27", 50))
    assert_same_rows(
        job(spark, warehouse.path).selectExpr(*columns).collect(), expected
    )


def test_clusters_fit_profiles_and_are_stored_as_segments(spark, sample_tables, output):
    assignments = predictions.visitor_clusters(
        spark, sample_tables, output.path
    ).toPandas()
    assignments = assignments.set_index("visitor_id").sort_index()
    events = (
        connect(sample_tables).execute(plain_sql.load_statement("feature_uses")).df()
    )
    clicks = events.pivot_table(
        "num_events", "visitor_id", "feature_id", "sum", fill_value=0
    )
    assert assignments["clicks"].to_dict() == clicks.sum(axis=1).to_dict()

    profiles = clicks.div(clicks.sum(axis=1), axis=0).to_numpy(float)
    labels = assignments["cluster_id"].to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.9
    assert ((profiles - centroids[labels]) ** 2).sum() <= 0.93 * profiles.var(
        axis=0
    ).sum() * len(labels)

    members_df = conform_to_schema(
        spark.read.parquet(output.location("cluster_members")), "segment_members"
    )
    assert members_df.count() == len(labels)
    for row in spark.read.parquet(output.location("cluster_profiles")).collect():
        expected_share = centroids[
            row["cluster_id"], clicks.columns.get_loc(row["feature_id"])
        ]
        assert row["mean_share"] == pytest.approx(expected_share)


def test_feature_indices_are_unique_and_contiguous(spark):
    clicks_df = spark.range(130_000).selectExpr("string(id % 120000) AS feature_id")
    indices = clusters.index_features(clicks_df).toArrow()["coordinate"].to_pylist()
    assert sorted(indices) == list(range(120_000))


def test_equal_profiles_share_a_cluster(spark, warehouse):
    rows = [
        (100 * scale + profile, f"feature {profile} {index}", None, scale * (index + 1))
        for profile in range(5)
        for scale in (1, 3, 7)
        for index in range(40)
    ]
    clusters_df = predictions.visitor_clusters(
        spark, warehouse.add("feature_events", *rows).path
    )
    assignments = {
        (row["visitor_id"] % 100, row["cluster_id"]) for row in clusters_df.collect()
    }
    assert len(assignments) == len({cluster for _, cluster in assignments}) == 5


def test_recommendations_beat_popularity_baseline(
    spark, sample_tables, output, monkeypatch
):
    rows = predictions.feature_recommendations(
        spark, sample_tables, output=output.path
    ).collect()
    events = [
        row
        for row in run_sql(sample_tables, plain_sql.load_statement("feature_uses"))
        if row[2]
    ]
    history = {row[:2] for row in events if row[2] < date(2024, 3, 1)}
    holdout = {
        row[:2] for row in events if date(2024, 3, 1) <= row[2] <= date(2024, 3, 31)
    }
    features_by_visitor = defaultdict(set)
    for visitor, feature in history:
        features_by_visitor[visitor].add(feature)
    visitor_counts = Counter(feature for _, feature in history)
    ranked_features = sorted(
        visitor_counts, key=lambda feature: (-visitor_counts[feature], feature)
    )
    baseline = {
        (visitor, feature)
        for visitor, features in features_by_visitor.items()
        for feature in [
            candidate for candidate in ranked_features if candidate not in features
        ][:3]
    }

    recommended = {(row["visitor_id"], row["feature_id"]) for row in rows}
    assert len(rows) == len(recommended) == len(baseline)
    assert recommended.isdisjoint(history)
    assert len(recommended & holdout) >= 1.15 * len(baseline & holdout)
    hits = read_quality_metrics(output, "feature_recommendations").first()
    assert hits[:2] == (len(recommended & holdout), len(baseline & holdout))

    monkeypatch.setattr(recommendations, "fit", refuse_to_train)
    rescored_df = predictions.feature_recommendations(
        spark, sample_tables, output=output.path, retrain=False
    )
    assert_same_rows(rescored_df.collect(), rows)


def test_candidates_scale_linearly_when_visitor_uses_every_feature(spark, warehouse):
    typical = [
        (visitor, str(visitor % 400 * 5 + n))
        for visitor in range(3000)
        for n in range(4)
    ]
    interactions = [*typical, *((-1, str(feature)) for feature in range(2000))]
    warehouse.add(
        "feature_events", *((*pair, "2024-01-01", 1) for pair in interactions)
    )
    history_df = recommendations.used_features(
        Tables(spark, warehouse.path).events("feature")
    )
    model = materialize_with_stats(recommendations.fit(history_df))
    assert model.count() == recommendations.NUM_PREFERENCE_GROUPS * 2000
    assert (
        recommendations.generate_candidates(model, history_df).count()
        == len(interactions) + 3 * 3000
    )


def test_fewer_recommendations_when_few_unused_features_remain(spark, warehouse):
    usage = {1: "abc", 2: "ab", 3: "z"}
    rows = (
        (visitor, feature, "2024-01-01", 1)
        for visitor in usage
        for feature in usage[visitor]
    )
    recommendations_df = predictions.feature_recommendations(
        spark, warehouse.add("feature_events", *rows).path
    )
    assert sorted(row[:3] for row in recommendations_df.collect()) == [
        *[(1, 1, "z"), (2, 1, "c"), (2, 2, "z")],
        *[(3, 1, "a"), (3, 2, "b"), (3, 3, "c")],
    ]


def test_scoring_requires_saved_model(spark, odd_source, output):
    with pytest.raises(FileNotFoundError, match="feature_recommendations"):
        predictions.feature_recommendations(
            spark, odd_source, output=output.path, retrain=False
        )


def test_forecast_beats_trailing_mean_baseline(spark, sample_tables, output):
    rows = predictions.signup_forecast(
        spark, sample_tables, output=output.path
    ).collect()
    signups_sql = """
        SELECT signup_date::DATE, coalesce(coupon_code <> 'No Coupon Code', false)
        FROM trial_signups"""
    actual = Counter(run_sql(sample_tables, signups_sql))
    assert [row["actual"] for row in rows] == [actual[row[:2]] for row in rows]

    lookback = DayRange(date(2024, 2, 4), date(2024, 3, 2))
    baseline = [
        np.mean([actual[day, with_coupon] for day in lookback])
        for with_coupon in (0, 1)
    ]
    baseline_mae = np.mean(
        [abs(row["actual"] - baseline[row["with_coupon"]]) for row in rows]
    )
    forecast_mae = np.mean([abs(row["actual"] - row["forecast"]) for row in rows])
    errors = read_quality_metrics(output, "signup_forecast").first()
    assert errors[:2] == pytest.approx((forecast_mae, baseline_mae))
    assert forecast_mae <= 0.9 * baseline_mae


def test_forecast_trains_on_full_history(spark, warehouse):
    def load_and_forecast(start, end, per_day):
        warehouse.add(
            "trial_signups",
            *[(None, str(day)) for day in DayRange(start, end)] * per_day,
        )
        return sum(
            row["forecast"]
            for row in predictions.signup_forecast(spark, source).collect()
        )

    source = warehouse.path
    baseline = load_and_forecast(date(2023, 8, 1), date(2024, 3, 2), per_day=5)
    assert baseline == pytest.approx(5 * 28)
    assert (
        load_and_forecast(date(2023, 3, 1), date(2023, 7, 31), per_day=1)
        > 1.05 * baseline
    )


def test_forecast_fits_trend_and_weekly_seasonality_despite_outlier(spark, warehouse):
    for day_index, day in enumerate(DayRange(date(2023, 11, 1), date(2024, 3, 30))):
        baseline = (40 + day_index // 2) // (2 if day.weekday() >= 5 else 1)
        campaign_spike = 1500 if day == date(2024, 2, 27) else 0
        warehouse.add(
            "trial_signups", *[("SAVE", str(day))] * (baseline + campaign_spike)
        )
    for row in predictions.signup_forecast(spark, warehouse.path).collect():
        assert row["forecast"] == pytest.approx(row["actual"], rel=0.06)


def test_uplift_adjusts_for_selection_bias(spark, warehouse):
    """LOYAL targets returning devices with higher baseline conversion; only BOOST has an effect."""
    groups = [
        (None, False, 20),
        (None, False, 20),
        (None, True, 60),
        ("LOYAL", True, 60),
    ]
    groups += [("BOOST", False, 35), ("BOOST", True, 75)]
    signups, conversions, views = [], [], []
    for user_id in range(9000):
        code, is_returning, conversion_pct = groups[user_id // 1500]
        signups.append((code, "2024-01-10", str(user_id), user_id))
        if is_returning:
            views.append((user_id, "home", "2024-01-05", 1))
        if user_id % 100 < conversion_pct:
            conversions.append((str(user_id), "Conversion", "2024-01-20"))
    warehouse.add(
        "trial_signups", *signups, ("ALONE", "2023-05-01", "nobody to compare with")
    )
    warehouse.add("signup_churn", *conversions).add("page_events", *views)

    by_coupon = {
        row[0]: row
        for row in predictions.coupon_uplift(spark, warehouse.path).collect()
    }
    assert (
        -0.06
        < by_coupon["LOYAL"]["uplift_low"]
        < 0
        < by_coupon["LOYAL"]["uplift_high"]
        < 0.06
    )
    assert (
        0.1
        < by_coupon["BOOST"]["uplift_low"]
        < 0.15
        < by_coupon["BOOST"]["uplift_high"]
        < 0.2
    )
    assert by_coupon["LOYAL"]["uplift"] == pytest.approx(0, abs=0.001)
    assert by_coupon["BOOST"]["uplift"] == pytest.approx(0.15, abs=0.001)
    assert by_coupon["ALONE"]["uplift"] is None
