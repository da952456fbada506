"""Approximate queries over a dataset directory. Output is written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from starmart.attendance.records import load_parsed
from starmart.plans.checkpoints import scratch_path
from starmart.sketches.audiences import ModuleAudienceSketches, estimate_rolling_reach
from starmart.sketches.distributions import (
    find_heavy_hitters,
    estimate_imputation_quantiles,
)
from starmart.sources.datasets import load
from starmart.warehouse.columns import parse_extract


def approx_students_per_module(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct students per module and year, and over all years, from stored sketches."""
    sketches = ModuleAudienceSketches(spark, scratch_path(spark, "sketches"))
    sketches.extend(*load_parsed(spark, data_dir, "sessions", "attendance"))
    return sketches.estimates()


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 1-day, 7-day and 28-day active students for every day."""
    return estimate_rolling_reach(*load_parsed(spark, data_dir, "attendance"))


def approx_fill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and other quantiles of experience and the four date columns."""
    return estimate_imputation_quantiles(
        parse_extract(load(spark, data_dir, "raw_subscriptions"))
    )


def approx_dominant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sessions, groups, instructors and sites that make up at least 1% of their table."""
    subscriptions = parse_extract(load(spark, data_dir, "raw_subscriptions"))
    return find_heavy_hitters(
        *load_parsed(spark, data_dir, "attendance"), ["session_id"]
    ).union(
        find_heavy_hitters(
            subscriptions, ["group_name", "instructor_full_name", "hackerspace"]
        )
    )
