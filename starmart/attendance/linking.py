"""Record linkage from subscriptions to student ids, as the extract identifies students only by name."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.attendance.records import ID_COLUMNS, select_non_null
from starmart.functions import fields
from starmart.functions.dates import day_of
from starmart.operators.intervals import count_distinct_in_ranges
from starmart.operators.joins import lookup, join_on_id
from starmart.operators.ordering import add_row_numbers
from starmart.operators.projection import union_all
from starmart.plans.checkpoints import Checkpoint, materialize
from starmart.plans.partitions import build_lookup_table, estimate_tasks_for_tables
from starmart.plans.stages import run_concurrently
from starmart.warehouse.columns import END, ROW_NO, START

_COURSE_COLUMNS = ("name", "teacher", "first_day", "last_day")
_STUDENT_INSTRUCTOR_KEY = ("student_id", "teacher_no")


def name_key(column: str) -> Column:
    """Build a join key from a name's sorted, distinct, lowercase words, or null if it has none."""

    # Spark has no function for Unicode normalization.
    @F.pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    words = F.regexp_extract_all(
        F.lower(normalize_nfc(F.coalesce(column, F.lit("")))), F.lit(r"\p{L}+"), 0
    )
    return F.nullif(F.array_join(F.sort_array(F.array_distinct(words)), " "), F.lit(""))


def link_students(
    subscriptions: DataFrame,
    students: DataFrame,
    sessions: DataFrame,
    attendance: DataFrame,
) -> DataFrame:
    """Return (row_no, student_id, best_candidates, evidence) for each parsed subscription.

    `evidence` is the number of sessions a student attended with the subscription's instructor during
    the course. A candidate's name must have the same words as the subscription's, or a subset or
    superset if there is evidence. Candidates rank by evidence, then exact match. Ties give a null id.
    """

    def prepare_subscriptions() -> DataFrame:
        course_columns = (
            name_key("student"),
            name_key("instructor_full_name"),
            day_of(START),
            day_of(END),
        )
        keyed_subscriptions = subscriptions.select(ROW_NO, *course_columns).toDF(
            ROW_NO, *_COURSE_COLUMNS
        )
        return materialize(
            keyed_subscriptions.withColumn("row_id", F.monotonically_increasing_id())
        )

    def prepare_instructor_attendance() -> tuple[DataFrame, DataFrame]:
        """Return instructors with a surrogate key, and attendance with that key in place of the name."""
        day = fields.timestamp("session_date").cast("date").alias("day")
        session_instructors = materialize(
            sessions.select("session_id", name_key("instructor").alias("teacher"), day)
        ).dropna()
        instructors = add_row_numbers(
            session_instructors.select("teacher").distinct(), ["teacher"], "teacher_no"
        )
        keyed_sessions = materialize(
            lookup(session_instructors, instructors, ["teacher"], "inner").drop(
                "teacher"
            )
        )
        return instructors, materialize(
            join_on_id(
                select_non_null(attendance, *ID_COLUMNS),
                build_lookup_table(keyed_sessions),
                "session_id",
            )
        )

    def prepare_student_names() -> DataFrame:
        return materialize(
            students.select(
                "student_id", name_key("student_name").alias("other")
            ).distinct()
        ).dropna()

    subscriptions, (instructors, instructor_attendance), student_names = (
        run_concurrently(
            subscriptions.sparkSession,
            prepare_subscriptions,
            prepare_instructor_attendance,
            prepare_student_names,
        )
    )
    exact_matches = student_names.groupBy(F.col("other").alias("name")).agg(
        F.expr(
            "struct(0L AS evidence, true AS equal, count(*) AS ids, min(student_id) AS id) AS by_name"
        )
    )
    # A course's id is its minimum row_id, so only courses with multiple rows need a lookup.
    distinct_courses = (
        subscriptions.dropna(subset=list(_COURSE_COLUMNS))
        .groupBy(*_COURSE_COLUMNS)
        .agg(F.min("row_id").alias("course_id"), F.expr("count(*) > 1 AS repeated"))
    )
    courses_with_instructor = materialize(
        lookup(distinct_courses, instructors, ["teacher"], "inner")
    )
    subscription_courses = lookup(
        subscriptions,
        courses_with_instructor.where("repeated").select(*_COURSE_COLUMNS, "course_id"),
        _COURSE_COLUMNS,
    ).selectExpr(ROW_NO, "name", "coalesce(course_id, row_id) AS course_id")
    evidence_matches = _best_matches_by_evidence(
        courses_with_instructor, instructor_attendance, student_names
    )
    matches = join_on_id(
        lookup(subscription_courses, exact_matches, ["name"]),
        evidence_matches,
        "course_id",
        "left",
    )
    return matches.withColumn("best", F.coalesce("by_evidence", "by_name")).selectExpr(
        ROW_NO,
        "IF(best.ids = 1, best.id, NULL) AS student_id",
        "zeroifnull(best.ids) AS best_candidates",
        "best.evidence AS evidence",
    )


def _explode_single_word_matches(
    df: DataFrame, name_column: str, other_names: DataFrame
) -> DataFrame:
    """Return one row per `word` in `name_column` that matches a single-word name in `other_names`."""
    single_word_names = materialize(
        other_names.toDF("word").where("NOT contains(word, ' ')").distinct()
    )
    return lookup(
        df.selectExpr("*", f"explode(split({name_column}, ' ')) AS word"),
        single_word_names,
        ["word"],
        "left_semi",
    )


def _student_name_variants(
    student_names: DataFrame, courses: DataFrame, num_partitions: int
) -> DataFrame:
    """Collect each student's names, plus `short_names`: their words that match a single-word name in `courses`."""
    return (
        union_all(
            [
                student_names,
                _explode_single_word_matches(
                    student_names, "other", courses.select("name")
                ).drop("other"),
            ]
        )
        .repartition(num_partitions, "student_id")
        .groupBy("student_id")
        .agg(
            F.sort_array(F.collect_list("other")).alias("spellings"),
            F.sort_array(F.collect_list("word")).alias("short_names"),
        )
    )


def _students_by_instructor(
    instructor_attendance: DataFrame, name_variants: DataFrame, num_partitions: int
) -> DataFrame:
    """Return each instructor's students, one row per name variant, with their first and last session dates.

    Students with the same name whose only session with an instructor is the same one are
    indistinguishable, and a school-wide session can have arbitrarily many. They are collapsed into
    their minimum id: `ids` counts them and `lessons` is their maximum row count in `instructor_attendance`.
    """
    group_columns = (
        "teacher_no",
        "spellings",
        "short_names",
        "since",
        "until",
        "only_session",
        "regular",
    )
    return (
        instructor_attendance.repartition(num_partitions, "student_id")
        .groupBy(*_STUDENT_INSTRUCTOR_KEY)
        .agg(
            F.min("day").alias("since"),
            F.max("day").alias("until"),
            F.count("*").alias("lessons"),
            F.expr(
                "IF(min(session_id) = max(session_id), min(session_id), NULL) AS only_session"
            ),
            F.expr(
                "IF(min(session_id) < max(session_id), student_id, NULL) AS regular"
            ),
        )
        .join(name_variants, "student_id")
        .groupBy(*group_columns)
        .agg(
            F.min("student_id").alias("student_id"),
            F.count("*").alias("ids"),
            F.max("lessons").alias("lessons"),
        )
        .selectExpr(
            *_STUDENT_INSTRUCTOR_KEY,
            "explode(spellings) AS other",
            "short_names",
            "ids",
            "since",
            "until",
            "lessons",
        )
    )


def _best_matches_by_evidence(
    courses: DataFrame, instructor_attendance: DataFrame, student_names: DataFrame
) -> DataFrame:
    """Find each course's best match, blocking on instructor since only their students can have evidence."""
    num_partitions = estimate_tasks_for_tables(instructor_attendance)
    students_checkpoint = Checkpoint(
        _students_by_instructor(
            instructor_attendance,
            _student_name_variants(student_names, courses, num_partitions),
            num_partitions,
        ),
        lessons=F.max("lessons"),
    )
    candidates = materialize(
        _join_on_name_containment(courses, students_checkpoint.rows, student_names)
        .groupBy("course_id", "first_day", "last_day", *_STUDENT_INSTRUCTOR_KEY, "ids")
        .agg(F.expr("max(name = other) equal"))
    )
    # Double the partitions because a task may hold both the sorted attendance rows and their daily counts.
    return (
        count_distinct_in_ranges(
            candidates,
            instructor_attendance,
            _STUDENT_INSTRUCTOR_KEY,
            "session_id",
            "evidence",
            2 * num_partitions,
            students_checkpoint["lessons"],
        )
        .where("evidence > 0")
        .groupBy("course_id", "evidence", "equal")
        .agg(F.sum("ids").alias("ids"), F.min("student_id").alias("id"))
        .groupBy("course_id")
        .agg(F.expr("max(struct(evidence, equal, ids, id)) AS by_evidence"))
    )


def _join_on_name_containment(
    courses: DataFrame, instructor_students: DataFrame, student_names: DataFrame
) -> DataFrame:
    """Join each instructor's courses and students where dates overlap and one name has all words of the other.

    Word pairs are the blocking keys, so a common first name alone produces no candidate pairs. A course
    with just the name "ana" joins on "ana", and a student named just "ana" joins longer names on "ana +".
    """
    multi_word_courses = _explode_single_word_matches(
        courses, "name", student_names.select("other")
    ).where("word != name")
    keyed_courses = union_all(
        [
            courses.selectExpr(
                "*",
                f"explode(IF(contains(name, ' '), {_word_pairs('name')}, array(name))) AS shared",
            ),
            multi_word_courses.selectExpr(*courses.columns, "word || ' +' AS shared"),
        ]
    )
    blocking_keys = (
        f"IF(contains(other, ' '), {_word_pairs('other')}, array(other || ' +'))"
    )
    keyed_students = instructor_students.selectExpr(
        "*",
        f"explode({blocking_keys} || array_intersect(split(other, ' '), short_names)) AS shared",
    )
    dates_overlap = F.expr("since <= last_day AND until >= first_day")
    shorter_name, longer_name = (
        f"IF(length(name) {op} length(other), name, other)" for op in ("<", ">=")
    )
    return (
        lookup(
            keyed_courses,
            keyed_students,
            ["teacher_no", "shared"],
            "inner",
            dates_overlap,
        )
        # Long names match on several word pairs, so deduplicate by keeping the shorter name's first pair.
        .where(f"startswith(shared, substring_index({shorter_name}, ' ', 2))").where(
            f"size(array_except(split({shorter_name}, ' '), split({longer_name}, ' '))) = 0"
        )
    )


def _word_pairs(name_column: str) -> str:
    words = f"split({name_column}, ' ')"
    pairs_for_word = f"transform(slice({words}, place + 2, size({words})), later -> earlier || ' ' || later)"
    return f"flatten(transform({words}, (earlier, place) -> {pairs_for_word}))"
