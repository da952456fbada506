"""Individual graph load steps over a dataset directory, for debugging where rows are dropped."""

from pyspark.sql import DataFrame, SparkSession

from starmart.attendance.records import ID_COLUMNS, load_attendance_tables, parse
from starmart.operators.joins import filter_by_foreign_keys
from starmart.operators.projection import filter_equals, drop_null_keys
from starmart.sources.datasets import load


def parsed_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all attendance rows with their IDs parsed. Invalid IDs become null."""
    return parse(load(spark, data_dir, "attendance"))


def readable_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attendance rows where both IDs parsed successfully."""
    return drop_null_keys(parsed_attendance(spark, data_dir), ID_COLUMNS)


def matched_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attendance rows that reference an existing student and session, keeping duplicates."""
    students_df, sessions_df, attendance_df = load_attendance_tables(spark, data_dir)
    return filter_by_foreign_keys(
        attendance_df, student_id=students_df, session_id=sessions_df
    )


def students_named(
    spark: SparkSession, data_dir: str, name: str = "Alice"
) -> DataFrame:
    """Return the students that match `name` exactly, used as start nodes for traversals."""
    return filter_equals(parse(load(spark, data_dir, "students")), "student_name", name)
