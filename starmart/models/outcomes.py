"""Outcome models trained on ended subscriptions. Input must be parsed with `parse_for_reporting`."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.attendance.engagement import linked_periods, add_sessions_attended
from starmart.attendance.records import name_links
from starmart.functions.dates import timestamp_literal
from starmart.models.features import FeatureSet, FeatureLimits, build_enrolment_features
from starmart.operators.projection import union_all
from starmart.plans.checkpoints import Checkpoint, materialize
from starmart.plans.stages import NotConvergedError
from starmart.warehouse.columns import END, HAS_DIPLOMA, PROGRESS, ROW_NO

EARLY_DAYS = 28

# Sessions are counted from each day offset to the end of the early period, to capture declining attendance.
_SESSION_WINDOW_START_DAYS = {
    "early_sessions": 0,
    "from_week_2": 7,
    "from_week_3": 14,
    "from_week_4": 21,
}

# The L2 penalty weakens as data grows: rare categories shrink toward zero, common ones are barely affected.
_PRIOR_PRECISION = 4.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the outcome models.

    Training converges when the loss changes by less than `tolerance`, and fails after `max_passes`
    iterations. Session counts, capped at `distinct_counts`, are also crossed with the schedule.
    """

    limits: FeatureLimits = FeatureLimits()
    distinct_counts: int = 4
    tolerance: float = 1e-4
    max_passes: int = 1000


def _build_early_attendance_features(config: TrainingConfig) -> FeatureSet:
    enrolment_features = build_enrolment_features(config.limits)
    interactions = (
        f"concat(product_schedule, least({name}, {config.distinct_counts}))"
        for name in _SESSION_WINDOW_START_DAYS
    )
    return FeatureSet(
        numbers=(
            *enrolment_features.numbers,
            *(f"log1p({name})" for name in _SESSION_WINDOW_START_DAYS),
        ),
        categories=(*enrolment_features.categories, *interactions),
    )


def _ended_before(cutoff: str) -> Column:
    return F.coalesce(F.col(END) < timestamp_literal(cutoff), F.lit(False))


def _fit_fractional_logit(
    df: DataFrame, features: FeatureSet, target_column: str, config: TrainingConfig
) -> PipelineModel:
    """Fit a logistic regression to a target in [0, 1], splitting each row into a weighted positive and negative.

    One dummy row per class is added, so empty or single-class training data still yields a model.
    """
    positive_weight = f"greatest(0D, least(1D, {target_column}))"
    stack_expr = (
        f"stack(2, 1D, {positive_weight}, 0D, 1 - {positive_weight}) AS (label, weight)"
    )
    weighted_df = df.selectExpr(*features.columns_read(df), stack_expr)
    prior_df = df.sparkSession.sql(
        "SELECT explode(array(0D, 1D)) AS label, 1D AS weight"
    )
    training = Checkpoint(
        union_all([weighted_df.filter("weight > 0"), prior_df]), size=F.sum("weight")
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_PRECISION / training["size"],
        standardization=False,
        tol=config.tolerance,
        maxIter=config.max_passes,
        probabilityCol="chances",
    )
    model = features.fit(regression, training.rows, "label", "weight")
    if model.stages[-1].summary.totalIterations >= config.max_passes:
        raise NotConvergedError(f"the model of {target_column}", config.max_passes)
    return model


def _predicted_probability() -> Column:
    return vector_to_array(F.col("chances"))[1]


def train_diploma_model(
    df: DataFrame,
    ended_before: str,
    model_dir: str,
    config: TrainingConfig = TrainingConfig(),
) -> PipelineModel:
    """Train a diploma classifier on enrolment features and save it under `model_dir`."""
    model = _fit_fractional_logit(
        df.filter(_ended_before(ended_before)),
        build_enrolment_features(config.limits),
        HAS_DIPLOMA,
        config,
    )
    model.write().overwrite().save(f"{model_dir}/diploma_model")
    return model


def load_diploma_model(model_dir: str) -> PipelineModel:
    return PipelineModel.load(f"{model_dir}/diploma_model")


def score_diploma(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Return the actual diploma flag and predicted probability for each row."""
    return model.transform(df).select(
        ROW_NO,
        F.col(HAS_DIPLOMA).alias("has_diploma"),
        _predicted_probability().alias("probability"),
    )


def predict_diploma(
    df: DataFrame,
    ended_before: str,
    model_dir: str,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on subscriptions that ended before the cutoff and score the rest."""
    model = train_diploma_model(df, ended_before, model_dir, config)
    return score_diploma(model, df.filter(~_ended_before(ended_before)))


def predict_progress_from_attendance(
    df: DataFrame,
    students_df: DataFrame,
    attendance_df: DataFrame,
    ended_before: str,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Predict the final progress of linked subscriptions from their first four weeks.

    Trains on subscriptions that ended before the cutoff and scores the rest.
    """
    periods_df = materialize(linked_periods(df, name_links(students_df)))
    windows_df = periods_df.select(
        "*",
        F.explode(F.lit(list(_SESSION_WINDOW_START_DAYS.values()))).alias("skipped"),
    ).selectExpr(
        ROW_NO,
        "student_id",
        "skipped",
        f"first_day + {EARLY_DAYS - 1} AS last_day",
        "first_day + skipped AS first_day",
    )
    session_counts = (
        F.expr(f"max(IF(skipped = {start_day}, sessions, 0)) AS {name}")
        for name, start_day in _SESSION_WINDOW_START_DAYS.items()
    )
    early_sessions_df = (
        add_sessions_attended(windows_df, attendance_df, "sessions")
        .groupBy(ROW_NO)
        .agg(*session_counts)
    )
    examples_df = materialize(periods_df.join(early_sessions_df, ROW_NO))

    has_ended = _ended_before(ended_before)
    model = _fit_fractional_logit(
        examples_df.filter(has_ended),
        _build_early_attendance_features(config),
        PROGRESS,
        config,
    )
    return model.transform(examples_df.filter(~has_ended)).select(
        ROW_NO,
        "early_sessions",
        F.col(PROGRESS).alias("actual_progress"),
        _predicted_probability().alias("predicted_progress"),
    )
