"""Attendance reports that run against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from starmart.attendance import engagement, linking, modules, participation, teaching
from starmart.attendance.records import load_attendance_tables, load_parsed
from starmart.sources.datasets import EXTRACT_END_DATE, load
from starmart.warehouse.columns import parse_for_reporting


def _load_subscriptions_and_attendance(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    subscriptions = parse_for_reporting(load(spark, data_dir, "raw_subscriptions"))
    return [subscriptions, *load_parsed(spark, data_dir, "students", "attendance")]


def sessions_of_student(
    spark: SparkSession, data_dir: str, name: str = "Alice"
) -> DataFrame:
    """Return the ids and dates of sessions attended by students with the given name."""
    return participation.sessions_of_student(
        *load_attendance_tables(spark, data_dir), name
    )


def top_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three student names with the most attendance records."""
    return participation.top_students(
        *load_parsed(spark, data_dir, "students", "attendance")
    )


def students_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attendance records with a non-null student id per session."""
    tables = load_parsed(spark, data_dir, "sessions", "attendance")
    return participation.students_per_session(*tables)


def unique_students_per_module(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct students who attended each module."""
    tables = load_parsed(spark, data_dir, "sessions", "attendance")
    return participation.unique_students_per_module(*tables)


def students_without_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students with no recorded session attendance."""
    tables = load_parsed(spark, data_dir, "students", "attendance")
    return participation.students_without_attendance(*tables)


def link_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each subscription's student id, using attendance to disambiguate shared names."""
    return linking.link_students(
        parse_for_reporting(load(spark, data_dir, "raw_subscriptions")),
        *load_attendance_tables(spark, data_dir)
    )


def instructor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions, modules, attendances and distinct students per instructor."""
    return teaching.instructor_reach(*load_attendance_tables(spark, data_dir))


def student_main_instructor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's most frequent instructor."""
    return teaching.student_main_instructor(*load_attendance_tables(spark, data_dir))


def module_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, empty and unstaffed sessions per module, with the share of students attending."""
    return modules.module_coverage(*load_attendance_tables(spark, data_dir))


def module_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure student overlap between pairs of modules."""
    return modules.module_overlap(*load_attendance_tables(spark, data_dir))


def module_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four modules taken together by at least 2% of attending students."""
    return modules.module_bundles(*load_attendance_tables(spark, data_dir))


def attendance_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly cohort that checks in during each subsequent week."""
    return engagement.attendance_retention(*load_parsed(spark, data_dir, "attendance"))


def attendance_vs_diploma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report progress and diploma rate by the number of sessions attended during the subscription."""
    return engagement.attendance_vs_diploma(
        *_load_subscriptions_and_attendance(spark, data_dir)
    )


def check_ins_outside_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students who checked in on days outside all their subscription periods."""
    return engagement.check_ins_outside_subscription(
        *_load_subscriptions_and_attendance(spark, data_dir), EXTRACT_END_DATE
    )
