"""Instructor and student metrics. A session with multiple instructors counts in full for each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.attendance.records import (
    join_session_details,
    select_non_null,
    select_distinct_non_null,
)
from starmart.operators.projection import union_all
from starmart.plans.partitions import estimate_tasks_for_tables


def instructor_reach(
    students: DataFrame, sessions: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Count sessions, modules, attendances and distinct students per instructor."""
    session_instructors = (
        sessions.filter("instructor IS NOT NULL")
        .select("session_id", "instructor")
        .distinct()
    )
    session_counts = (
        session_instructors.join(
            select_distinct_non_null(sessions, "session_id", "module_name"),
            "session_id",
            "left",
        )
        .groupBy("instructor")
        .agg(
            F.count_distinct("session_id").alias("session_count"),
            F.count_distinct("module_name").alias("module_count"),
        )
    )
    attendance_counts = (
        join_session_details(students, session_instructors, attendance)
        .groupBy("instructor")
        .agg(
            F.count("*").alias("attendances"),
            F.count_distinct("student_id").alias("unique_students"),
        )
    )
    return session_counts.join(attendance_counts, "instructor", "left").fillna(0)


def student_main_instructor(
    students: DataFrame, sessions: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Return each student's most frequent instructor (ties broken by name) and distinct instructor count."""
    # Add a null-instructor row for every session so that each student's total session count
    # is computed in the same aggregation.
    session_instructors = union_all(
        [
            select_non_null(sessions, "session_id", "instructor"),
            select_non_null(sessions, "session_id"),
        ]
    )
    sort_key = "IF(instructor IS NULL, NULL, struct(-count AS minus_count, instructor))"
    return (
        join_session_details(students, session_instructors, attendance)
        .repartition(estimate_tasks_for_tables(attendance), "student_id")
        .groupBy("student_id", "instructor")
        .count()
        .groupBy("student_id")
        .agg(
            F.expr(f"min({sort_key}) AS main"),
            F.count("instructor").alias("instructors_met"),
            F.max("count").alias("all_sessions"),
        )
        .filter("instructors_met > 0")
        .selectExpr(
            "student_id",
            "main.instructor",
            "-main.minus_count AS sessions_together",
            "instructors_met",
            "-main.minus_count / all_sessions AS share",
        )
    )
