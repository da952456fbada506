"""Update jobs that run against a dataset directory and write their output to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from starmart.changes import snapshots, star, students, subscriptions, updates
from starmart.plans.checkpoints import scratch_path
from starmart.sources.datasets import load, load_all
from starmart.warehouse.columns import (
    DIPLOMA_DATE,
    END,
    MEASURES,
    START,
    SUBSCRIPTION_KEY,
)


def _load_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "subscription_updates")


def _load_extract_and_updates(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_all(spark, data_dir, "raw_subscriptions", "subscription_updates")


def quarantine_bad_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid updates, pass valid ones through, and report each validation error."""
    return updates.quarantine(
        _load_updates(spark, data_dir), scratch_path(spark, "updates")
    )


def upsert_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all updates and cancellations into the stored subscriptions and return the result."""
    current_subscriptions = subscriptions.upsert_subscriptions(
        *_load_extract_and_updates(spark, data_dir), scratch_path(spark, "store")
    )
    return current_subscriptions.select(
        *SUBSCRIPTION_KEY,
        "track_name",
        "country",
        START,
        END,
        DIPLOMA_DATE,
        *MEASURES,
        "update_id"
    )


def update_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update all five star schema tables, preserving surrogate keys, and return the stored fact table."""
    return star.update_star(
        *_load_extract_and_updates(spark, data_dir), scratch_path(spark, "star")
    )


def subscription_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the updates add, remove or change relative to the extract."""
    return updates.change_report(*_load_extract_and_updates(spark, data_dir))


def extend_dim_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new profiles from the updates to the stored student dimension and return it."""
    return students.extend_dim_student(
        *_load_extract_and_updates(spark, data_dir), scratch_path(spark, "students")
    )


def student_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the effective-dated history of each student's industry and experience."""
    return students.store_profile_history(
        _load_updates(spark, data_dir), scratch_path(spark, "history")
    )


def month_end_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return month-end snapshots of every updated subscription."""
    return snapshots.store_month_end_snapshots(
        _load_updates(spark, data_dir), scratch_path(spark, "snapshots")
    )
