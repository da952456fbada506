"""The five core attendance queries. They count records, including duplicates, rather than distinct pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.attendance.records import with_modules
from starmart.functions import fields
from starmart.operators.projection import filter_equals, repeat_rows
from starmart.plans.checkpoints import materialize
from starmart.plans.partitions import (
    deduplicate_rows,
    estimate_tasks_for_tables,
    sum_by_key,
)


def sessions_of_student(
    students: DataFrame, sessions: DataFrame, attendance: DataFrame, student_name: str
) -> DataFrame:
    """Return the session id and date for each attendance record of students named `student_name`.

    Spark can't estimate the name filter's selectivity. Materializing the filtered rows exposes their
    size, so Spark broadcasts them and scans the large tables without shuffling them.
    """
    student_ids = materialize(
        filter_equals(students, "student_name", student_name).select("student_id")
    )
    attended_sessions = materialize(
        attendance.join(student_ids, "student_id").select("session_id")
    )
    return sessions.join(attended_sessions, "session_id").select(
        "session_id",
        fields.timestamp("session_date").cast("date").alias("session_date"),
    )


def _aggregate_attendance_by_id(
    dimension: DataFrame,
    attendance: DataFrame,
    how: str,
    num_partitions: int,
    **measures: Column
) -> DataFrame:
    """Count each distinct `dimension` row as `listings` and join attendance totals on its first column."""
    join_key = dimension.columns[0]
    row_counts = (
        dimension.repartition(num_partitions, join_key)
        .groupBy(*dimension.columns)
        .agg(F.count("*").alias("listings"))
    )
    return row_counts.join(
        sum_by_key(attendance, join_key, num_partitions, **measures), join_key, how
    )


def top_students(students: DataFrame, attendance: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` names by attendance count, combining same-name students and breaking ties by name."""
    num_partitions = estimate_tasks_for_tables(students, attendance)
    attendance_counts = _aggregate_attendance_by_id(
        students.select("student_id", "student_name"),
        attendance,
        "inner",
        num_partitions,
        records=F.lit(1),
    )
    return (
        sum_by_key(
            attendance_counts,
            "student_name",
            num_partitions,
            session_count=F.col("listings") * F.col("records"),
        )
        .orderBy(F.desc("session_count"), "student_name")
        .limit(k)
    )


def students_per_session(sessions: DataFrame, attendance: DataFrame) -> DataFrame:
    """Count records with a student id per attended session, multiplied by its row count in `sessions`."""
    has_student_id = F.isnotnull("student_id").cast("int")
    num_partitions = estimate_tasks_for_tables(sessions, attendance)
    attendance_counts = _aggregate_attendance_by_id(
        sessions.select("session_id"),
        attendance,
        "inner",
        num_partitions,
        records=has_student_id,
    )
    return attendance_counts.selectExpr(
        "session_id", "listings * records AS student_count"
    )


def unique_students_per_module(sessions: DataFrame, attendance: DataFrame) -> DataFrame:
    """Return the exact count of distinct student ids per module. Null modules form their own group."""
    module_attendance = with_modules(attendance, sessions).select(
        "module_name", "student_id"
    )
    return (
        deduplicate_rows(module_attendance, estimate_tasks_for_tables(attendance))
        .groupBy("module_name")
        .agg(F.count("student_id").alias("unique_students"))
    )


def students_without_attendance(
    students: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Return each student row once if it has no attendance, otherwise once per record with a null session id."""
    missing_session_id = F.isnull("session_id").cast("int")
    num_partitions = estimate_tasks_for_tables(students, attendance)
    attendance_counts = _aggregate_attendance_by_id(
        students.select("student_id", "student_name"),
        attendance,
        "left",
        num_partitions,
        blanks=missing_session_id,
    )
    repeat_counts = attendance_counts.selectExpr(
        "student_name", "student_id", "listings * coalesce(blanks, 1) AS times"
    )
    return repeat_rows(repeat_counts, "times")
