"""Key constraint checks for the student, session and attendance tables. Ids must already be parsed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.constraints import (
    find_foreign_key_violations,
    find_primary_key_violations,
)
from starmart.operators.projection import union_all


def find_duplicate_or_null_ids(students: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the ids that violate the primary key of the student or session table."""
    tables = (
        ("students", students, "student_id"),
        ("sessions", sessions, "session_id"),
    )
    return union_all(
        find_primary_key_violations(df, key).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name, df, key in tables
    )


def find_orphan_ids(
    students: DataFrame, sessions: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Return the ids in attendance that have no matching student or session."""
    return union_all(
        find_foreign_key_violations(attendance, key, parent_df, key).select(
            F.lit(key).alias("column_name"), "*"
        )
        for key, parent_df in (("student_id", students), ("session_id", sessions))
    )
