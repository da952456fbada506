"""Data quality queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from starmart.attendance.records import load_parsed
from starmart.quality import extract, keys
from starmart.sources.datasets import load


def profile_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each extract column for missing and unparseable values, cardinality and length."""
    return extract.profile_extract(load(spark, data_dir, "raw_subscriptions"))


def inconsistent_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report extract rows whose dates, progress and diploma flag are inconsistent."""
    return extract.find_inconsistent_subscriptions(
        load(spark, data_dir, "raw_subscriptions")
    )


def duplicate_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report subscriptions that appear more than once in the extract."""
    return extract.find_duplicate_subscriptions(
        load(spark, data_dir, "raw_subscriptions")
    )


def lookup_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lookup keys that match multiple dimension rows and so inflate dashboard metrics."""
    return extract.audit_lookup_fanout(load(spark, data_dir, "raw_subscriptions"))


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate ids in the student and session tables."""
    return keys.find_duplicate_or_null_ids(
        *load_parsed(spark, data_dir, "students", "sessions")
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids in attendance that have no matching student or session."""
    return keys.find_orphan_ids(
        *load_parsed(spark, data_dir, "students", "sessions", "attendance")
    )
