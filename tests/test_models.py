"""Tests for model prediction coverage, out-of-time accuracy and data leakage."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.attendance.records import load_parsed
from starmart.models import (
    experience,
    forecast,
    outcomes,
    queries,
    recommendations,
    segments,
)
from starmart.models.features import FeatureSet
from starmart.plans.stages import NotConvergedError
from starmart.sources.datasets import load
from starmart.warehouse.columns import (
    END,
    EXPERIENCE,
    HAS_DIPLOMA,
    MEASURES,
    PROGRESS,
    START,
    parse_for_reporting,
)
from tests.brute_force import area_under_roc, group_by_key
from tests.support import (
    to_multiset,
    check_each_data_set,
    run_reference_sql,
    sample_data_dir,
)

CUT = queries.TRAINING_CUTOFF
ENDED_BEFORE_CUTOFF = f"coalesce({END} < '{CUT}', false)"
STARTED_BEFORE_CUTOFF = f"coalesce({START} < '{CUT}', false)"
LINKED_SUBSCRIPTIONS_SQL = f"measured_extract JOIN name_links USING (student) WHERE {START} - {END} IS NOT NULL"


@pytest.fixture
def rows(spark, awkward_data):
    return parse_for_reporting(load(spark, awkward_data, "raw_subscriptions"))


def get_finalized_subscription_ids(data_dir: str) -> set[int]:
    """Return the row numbers of subscriptions whose outcome was final at extract time."""
    return {
        n
        for (n,) in run_reference_sql(
            f"SELECT row_no FROM typed_extract WHERE {END} < '2024-11-01'", data_dir
        )
    }


def collect_last_column_by_key(df) -> dict:
    return {row[0]: row[-1] for row in df.collect()}


def test_predicts_diploma_probability_for_every_holdout_row(spark, data_sets):
    def check(data_dir):
        predictions = queries.predict_diploma(spark, data_dir).collect()
        expected = run_reference_sql(
            f"SELECT row_no, {HAS_DIPLOMA} FROM measured_extract WHERE NOT {ENDED_BEFORE_CUTOFF}",
            data_dir,
        )
        assert sorted(row[:2] for row in predictions) == sorted(expected)
        assert all(0 <= row.probability <= 1 for row in predictions)

    check_each_data_set(spark, data_sets, check)


def test_diploma_model_meets_holdout_auc_threshold(spark, larger_data):
    finalized_ids = get_finalized_subscription_ids(larger_data)
    predictions = [
        row
        for row in queries.predict_diploma(spark, larger_data).collect()
        if row.row_no in finalized_ids
    ]
    scores_by_label = (
        [row.probability for row in predictions if row.has_diploma == label]
        for label in (1, 0)
    )
    assert area_under_roc(*scores_by_label) >= 0.65


def test_saved_diploma_model_reproduces_scores_without_label_leakage(rows, tmp_path):
    flipped_df = rows.withColumns(
        {m: F.expr(f"IF({ENDED_BEFORE_CUTOFF}, {m}, 1 - {m})") for m in MEASURES}
    )
    outcomes.train_diploma_model(flipped_df, CUT, str(tmp_path))
    saved_model = outcomes.load_diploma_model(str(tmp_path))
    scores = collect_last_column_by_key(
        outcomes.score_diploma(
            saved_model, flipped_df.filter(f"NOT {ENDED_BEFORE_CUTOFF}")
        )
    )
    assert scores == pytest.approx(
        collect_last_column_by_key(outcomes.predict_diploma(rows, CUT, str(tmp_path)))
    )


def test_counts_early_sessions_and_predicts_progress_for_every_linked_holdout_row(
    spark, data_sets
):
    def check(data_dir):
        predictions = queries.predict_progress_from_attendance(
            spark, data_dir
        ).collect()
        expected = run_reference_sql(
            f"""SELECT row_no,
                       (SELECT count(DISTINCT session_id) FROM check_ins c
                        WHERE c.student_id = name_links.student_id
                          AND checked_in_at::DATE - {START}::DATE BETWEEN 0 AND 27),
                       {PROGRESS}
                FROM {LINKED_SUBSCRIPTIONS_SQL} AND NOT {ENDED_BEFORE_CUTOFF}""",
            data_dir,
        )
        assert sorted(row[:3] for row in predictions) == sorted(expected)
        assert all(0 <= row.predicted_progress <= 1 for row in predictions)

    check_each_data_set(spark, data_sets, check)


def test_progress_model_beats_mean_baseline(spark, larger_data):
    finalized_ids = get_finalized_subscription_ids(larger_data)
    predictions = queries.predict_progress_from_attendance(spark, larger_data).collect()
    actual, predicted = np.array(
        [row[2:] for row in predictions if row.row_no in finalized_ids]
    ).T
    ((mean,),) = run_reference_sql(
        f"SELECT avg({PROGRESS}) FROM {LINKED_SUBSCRIPTIONS_SQL} AND {ENDED_BEFORE_CUTOFF}",
        larger_data,
    )
    assert np.linalg.norm(actual - predicted) <= 0.86 * np.linalg.norm(actual - mean)


def test_experience_imputation_covers_every_row(spark, data_sets):
    def check(data_dir):
        imputed = queries.impute_experience(spark, data_dir).collect()
        expected = run_reference_sql(
            f"SELECT row_no, {EXPERIENCE} FROM typed_extract", data_dir
        )
        assert sorted(row[:2] for row in imputed) == sorted(expected)
        assert all(row.estimated >= 0 for row in imputed)
        assert all(
            row.filled == (row.estimated if row.observed is None else row.observed)
            for row in imputed
        )

    check_each_data_set(spark, data_sets, check)


def test_experience_imputation_beats_median_baseline_on_holdout(spark, larger_data):
    training = dict(
        run_reference_sql(
            f"SELECT row_no, {EXPERIENCE} FROM typed_extract WHERE {STARTED_BEFORE_CUTOFF}",
            larger_data,
        )
    )
    median = np.median([value for value in training.values() if value is not None])
    imputed = queries.impute_experience(spark, larger_data).dropna().collect()
    observed, estimated = np.array(
        [row[1:3] for row in imputed if row.row_no not in training]
    ).T
    assert abs(observed - estimated).sum() <= 0.65 * abs(observed - median).sum()


def test_experience_estimates_ignore_holdout_labels(rows):
    altered_df = rows.withColumn(
        EXPERIENCE, F.expr(f"IF({STARTED_BEFORE_CUTOFF}, {EXPERIENCE}, 50)")
    )
    expected_df, actual_df = (
        experience.impute_experience(df, CUT).drop("filled")
        for df in (rows, altered_df)
    )
    assert collect_last_column_by_key(expected_df) == pytest.approx(
        collect_last_column_by_key(actual_df)
    )


def compute_squared_centroid_distances(
    assignments,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each student's squared distance to the assigned, nearest and global centroids."""
    features = np.array([row[1:5] for row in assignments], float)
    points = features / np.where(features.std(axis=0) > 0, features.std(axis=0), 1)
    segment_ids, labels = np.unique(
        [row.segment for row in assignments], return_inverse=True
    )
    centroids = np.array(
        [points[labels == i].mean(axis=0) for i in range(len(segment_ids))]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    global_dist = ((points - points.mean(axis=0)) ** 2).sum(axis=1)
    return distances[np.arange(len(points)), labels], distances.min(axis=1), global_dist


def test_segmentation_computes_features_and_assigns_nearest_centroid(spark, data_sets):
    def check(data_dir):
        assignments = sorted(queries.student_segments(spark, data_dir).collect())
        expected = run_reference_sql(
            f"""SELECT student, count(*), avg({PROGRESS}), avg({HAS_DIPLOMA}),
                       coalesce(max({EXPERIENCE}), (SELECT experience_median FROM fill_statistics), 0)
                FROM measured_extract WHERE student IS NOT NULL GROUP BY 1 ORDER BY 1""",
            data_dir,
        )
        assert [row[:5] for row in assignments] == [
            pytest.approx(row) for row in expected
        ]
        assert {row.segment for row in assignments} <= set(range(6))
        if assignments:
            assigned_dist, nearest_dist, _ = compute_squared_centroid_distances(
                assignments
            )
            assert (assigned_dist <= nearest_dist).mean() >= 0.95

    check_each_data_set(spark, data_sets, check)


def test_segments_explain_most_of_the_variance(spark, larger_data):
    assigned_dist, nearest_dist, global_dist = compute_squared_centroid_distances(
        queries.student_segments(spark, larger_data).collect()
    )
    assert (assigned_dist <= nearest_dist).mean() >= 0.95
    assert assigned_dist.sum() <= 0.4 * global_dist.sum()


def test_identical_students_share_one_segment(spark):
    identical_df = spark.range(9).selectExpr(
        "string(id) AS student",
        f"0.1D AS {PROGRESS}",
        f"1 AS {HAS_DIPLOMA}",
        f"double(NULL) AS {EXPERIENCE}",
    )
    assert to_multiset(segments.segment_students(identical_df).drop("student")) == {
        (1, 0.1, 1.0, 0.0, 0): 9
    }


def get_modules_by_student(data_dir: str, comparison: str) -> dict[int, set[str]]:
    return group_by_key(
        run_reference_sql(
            f"""SELECT student_id, module_name FROM check_ins JOIN parsed_sessions USING (session_id)
                WHERE module_name IS NOT NULL
                  AND checked_in_at {comparison} '{queries.MODULE_HISTORY_CUTOFF}'""",
            data_dir,
        )
    )


def test_recommends_up_to_five_unseen_modules_per_student(spark, data_sets):
    def check(data_dir):
        history = get_modules_by_student(data_dir, "<")
        known_modules = set().union(*history.values())
        recommended = queries.recommend_modules(spark, data_dir).collect()
        assert sorted(row[:2] for row in recommended) == sorted(
            (student, position + 1)
            for student, seen in history.items()
            for position in range(min(5, len(known_modules - seen)))
        )
        assert len({(row.student_id, row.module_name) for row in recommended}) == len(
            recommended
        )
        assert all(
            row.module_name in known_modules - history[row.student_id]
            for row in recommended
        )

    check_each_data_set(spark, data_sets, check)


def test_recommendations_beat_popularity_baseline_without_leakage(spark, larger_data):
    history = get_modules_by_student(larger_data, "<")
    holdout = get_modules_by_student(larger_data, ">=")
    student_counts = Counter(module for seen in history.values() for module in seen)
    popular_modules = sorted(
        student_counts, key=lambda module: (-student_counts[module], module)
    )
    baseline = {
        s: [module for module in popular_modules if module not in seen][:5]
        for s, seen in history.items()
    }
    baseline_hits = sum(
        len(holdout[student].intersection(modules))
        for student, modules in baseline.items()
    )
    recommended = to_multiset(queries.recommend_modules(spark, larger_data))
    assert (
        sum(module in holdout[student] for student, _, module in recommended)
        >= 1.1 * baseline_hits
    )

    sessions_df, attendance_df = load_parsed(
        spark, larger_data, "sessions", "attendance"
    )
    history_df = attendance_df.filter(
        f"checked_in_at < '{queries.MODULE_HISTORY_CUTOFF}'"
    )
    assert (
        to_multiset(
            recommendations.recommend_modules(sessions_df, history_df, "2099-01-01")
        )
        == recommended
    )


def test_forecasts_twelve_months_for_every_country_with_history(spark, data_sets):
    def check(data_dir):
        starts = run_reference_sql(
            f"SELECT country, date_trunc('month', {START})::DATE FROM typed_extract",
            data_dir,
        )
        counts = Counter(start for start in starts if None not in start)
        countries = {country for country, month in counts if month.year < 2024}
        forecasts = queries.forecast_subscriptions(spark, data_dir).collect()
        assert sorted(
            (row.country, str(row.start_month)) for row in forecasts
        ) == sorted(
            (country, f"2024-{month:02}-01")
            for country in countries
            for month in range(1, 13)
        )
        assert all(
            row.actual == counts[row[:2]] and row.forecast >= 0 for row in forecasts
        )

    check_each_data_set(spark, data_sets, check)


def test_forecast_beats_prior_year_average_without_leakage(spark):
    data_dir = sample_data_dir("sf0.1")
    starts = run_reference_sql(
        f"SELECT country FROM typed_extract WHERE year({START}) = 2023", data_dir
    )
    prior_year_counts = Counter(country for (country,) in starts)
    forecasts = sorted(queries.forecast_subscriptions(spark, data_dir).collect())
    naive_error = sum(
        abs(row.actual - prior_year_counts[row.country] / 12) for row in forecasts
    )
    assert sum(abs(row.actual - row.forecast) for row in forecasts) <= 0.9 * naive_error

    history_df = parse_for_reporting(load(spark, data_dir, "raw_subscriptions")).filter(
        STARTED_BEFORE_CUTOFF
    )
    history_only_forecasts = sorted(
        forecast.forecast_subscriptions(history_df, CUT).collect()
    )
    assert [row.forecast for row in history_only_forecasts] == pytest.approx(
        [row.forecast for row in forecasts]
    )


@pytest.mark.parametrize(
    ("monthly", "expected"),
    [
        ([], 0),
        ([2, 4], 3),
        ([5] * 12, 5),
        ([10] * 12 + [20] * 12, 30),
        ([90] * 12 + [1] * 12, 0),
    ],
)
def test_forecast_extrapolates_short_growing_and_declining_series(monthly, expected):
    assert forecast.forecast_next_year(np.array(monthly, float)) == pytest.approx(
        [expected] * 12
    )


def test_forecast_uses_full_history():
    assert forecast.forecast_next_year(
        np.array([7.0] * 24 + [0] * 48)
    ) == pytest.approx([7] * 12)
    baseline, with_spike = (
        forecast.forecast_next_year(np.array([first] + [10.0] * 60))
        for first in (10, 500)
    )
    assert (
        baseline == pytest.approx([10] * 12)
        and with_spike.sum() < 0.99 * baseline.sum()
    )


def test_training_converges_or_raises(rows, tmp_path):
    losses = (
        outcomes.train_diploma_model(rows, CUT, str(tmp_path))
        .stages[-1]
        .summary.objectiveHistory
    )
    assert losses[-2] - losses[-1] < 1e-6
    with pytest.raises(NotConvergedError):
        outcomes.train_diploma_model(
            rows, CUT, str(tmp_path), outcomes.TrainingConfig(max_passes=2)
        )
    with pytest.raises(NotConvergedError):
        segments.segment_students(rows, starts=1, max_steps=1)


def test_feature_hash_size_scales_with_column_cardinality(spark):
    df = spark.range(20_000).selectExpr("id AS instructor", "id % 3 AS track")
    _, instructor_hasher, track_hasher, _ = FeatureSet(
        (), ("instructor", "track")
    ).stages(df)
    assert (
        instructor_hasher.getNumFeatures() > 10 * 20_000
        and track_hasher.getNumFeatures() < 100
    )
