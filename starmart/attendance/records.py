"""Loading, id parsing and shared joins for the students, sessions and attendance tables.

The rest of this package expects tables that have already been processed by `parse`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.cleaning import parse_ids
from starmart.operators.joins import join_on_id, filter_by_foreign_keys
from starmart.operators.projection import drop_null_keys
from starmart.plans.partitions import (
    deduplicate_rows,
    build_lookup_table,
    estimate_tasks_for_tables,
)
from starmart.sources.csv_files import read_csv
from starmart.sources.datasets import load_all

ID_COLUMNS = ("student_id", "session_id")
SHORT_HEADERS = {
    "student_name": "name",
    "session_date": "date",
    "module_name": "module",
}
CHECK_IN_COLUMNS = (*ID_COLUMNS, "checked_in_at")
ATTENDANCE_SCHEMA = "student_id STRING, session_id STRING, checked_in_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"


def parse(df: DataFrame) -> DataFrame:
    """Parse `student_id` and `session_id` where present, leaving names unchanged."""
    return parse_ids(df, [column for column in ID_COLUMNS if column in df.columns])


def read_parsed_csv(spark: SparkSession, csv_path: str, *columns: str) -> DataFrame:
    """Read the given CSV columns and parse the ids. Header aliases in `SHORT_HEADERS` are accepted."""
    return parse(read_csv(spark, csv_path, columns, aliases=SHORT_HEADERS))


def load_parsed(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [parse(df) for df in load_all(spark, data_dir, *tables)]


def load_attendance_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load and parse a dataset's students, sessions and attendance tables, in that order."""
    return load_parsed(spark, data_dir, "students", "sessions", "attendance")


def select_non_null(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` and drop rows with a null in any of them. Duplicates are preserved."""
    return drop_null_keys(df.select(*columns), columns)


def select_distinct_non_null(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns`, drop rows with a null in any of them, and deduplicate."""
    return deduplicate_rows(
        select_non_null(df, *columns), estimate_tasks_for_tables(df)
    )


def attended(
    students: DataFrame, sessions: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Return distinct (student_id, session_id) pairs whose ids exist in `students` and `sessions`."""
    return filter_by_foreign_keys(
        select_distinct_non_null(attendance, *ID_COLUMNS),
        session_id=sessions,
        student_id=students,
    )


def join_session_details(
    students: DataFrame, session_details: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Join distinct (student_id, session_id) pairs for known students to deduplicated `session_details`."""
    pairs = filter_by_foreign_keys(
        select_distinct_non_null(attendance, *ID_COLUMNS), student_id=students
    )
    return join_on_id(pairs, build_lookup_table(session_details), "session_id")


def distinct_session_modules(sessions: DataFrame) -> DataFrame:
    """Return distinct (session_id, module_name) pairs, including null modules."""
    return build_lookup_table(sessions.select("session_id", "module_name"))


def with_modules(
    check_ins: DataFrame, sessions: DataFrame, prepared: bool = False
) -> DataFrame:
    """Join check-ins to known sessions, producing one row per check-in and module, including null modules.

    Set `prepared` if `sessions` is already the output of `distinct_session_modules`.
    """
    return join_on_id(
        check_ins,
        sessions if prepared else distinct_session_modules(sessions),
        "session_id",
    )


def name_links(students: DataFrame) -> DataFrame:
    """Return (student, student_id) for names that map to exactly one id.

    Subscriptions identify students only by name, so ambiguous names can't be linked to attendance.
    """
    return (
        select_non_null(students, "student_name", "student_id")
        .groupBy(F.col("student_name").alias("student"))
        .agg(
            F.min("student_id").alias("student_id"),
            F.max("student_id").alias("highest"),
        )
        .filter("student_id = highest")
        .drop("highest")
    )
