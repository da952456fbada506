"""Entry points that run the models on a dataset directory, training on earlier data and scoring the rest."""

from pyspark.sql import DataFrame, SparkSession

from starmart.attendance.records import load_parsed
from starmart.models import experience, forecast, outcomes, recommendations, segments
from starmart.plans.checkpoints import scratch_path
from starmart.sources.datasets import load
from starmart.warehouse.columns import parse_for_reporting

TRAINING_CUTOFF = "2024-01-01"
MODULE_HISTORY_CUTOFF = "2024-07-01"


def _load_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_for_reporting(load(spark, data_dir, "raw_subscriptions"))


def predict_diploma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a diploma from enrolment features."""
    model_dir = scratch_path(spark, "models")
    return outcomes.predict_diploma(
        _load_subscriptions(spark, data_dir), TRAINING_CUTOFF, model_dir
    )


def predict_progress_from_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a subscription's final progress from its first four weeks of attendance."""
    tables = load_parsed(spark, data_dir, "students", "attendance")
    return outcomes.predict_progress_from_attendance(
        _load_subscriptions(spark, data_dir), *tables, TRAINING_CUTOFF
    )


def impute_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing professional experience with a regression model."""
    return experience.impute_experience(
        _load_subscriptions(spark, data_dir), TRAINING_CUTOFF
    )


def student_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster students into six segments."""
    return segments.segment_students(_load_subscriptions(spark, data_dir))


def recommend_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new modules for each student."""
    tables = load_parsed(spark, data_dir, "sessions", "attendance")
    return recommendations.recommend_modules(*tables, MODULE_HISTORY_CUTOFF)


def forecast_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a year of forecast and actual monthly subscriptions per country."""
    return forecast.forecast_subscriptions(
        _load_subscriptions(spark, data_dir), TRAINING_CUTOFF
    )
