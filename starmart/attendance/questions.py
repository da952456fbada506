"""Run the five core attendance queries together on the students, sessions and attendance CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.attendance import participation
from starmart.attendance.records import ID_COLUMNS, read_parsed_csv
from starmart.operators.projection import union_all
from starmart.plans.checkpoints import materialize
from starmart.plans.stages import run_concurrently, stage


def answer_questions(
    spark: SparkSession,
    students_csv: str,
    sessions_csv: str,
    attendance_csv: str,
    student_name: str,
) -> DataFrame:
    """Union the five query results, tagged by `question` number, with nulls in columns that don't apply.

    The queries are (1) sessions attended by students named `student_name`, (2) top students,
    (3) students per session, (4) distinct students per module and (5) students without attendance.
    `total` holds the count for queries 2, 3 and 4.
    """

    def read_table(path: str, *columns: str) -> DataFrame:
        return materialize(read_parsed_csv(spark, path, *columns))

    with stage("extract"):
        students, sessions, attendance = run_concurrently(
            spark,
            partial(read_table, students_csv, "student_id", "student_name"),
            partial(
                read_table, sessions_csv, "session_id", "session_date", "module_name"
            ),
            partial(read_table, attendance_csv, *ID_COLUMNS),
        )
    results = (
        participation.sessions_of_student(students, sessions, attendance, student_name),
        participation.top_students(students, attendance).toDF("student_name", "total"),
        participation.students_per_session(sessions, attendance).toDF(
            "session_id", "total"
        ),
        participation.unique_students_per_module(sessions, attendance).toDF(
            "module_name", "total"
        ),
        participation.students_without_attendance(students, attendance),
    )
    tagged_results = (
        df.withColumn("question", F.lit(number))
        for number, df in enumerate(results, start=1)
    )
    return union_all(tagged_results).select(
        "question",
        "student_id",
        "student_name",
        "session_id",
        "session_date",
        "module_name",
        "total",
    )
