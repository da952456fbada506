"""Module coverage, pairwise overlap and frequent module sets."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.attendance.records import (
    join_session_details,
    select_non_null,
    select_distinct_non_null,
)
from starmart.operators.itemsets import find_frequent_itemsets, build_weighted_baskets
from starmart.operators.projection import union_all
from starmart.plans.checkpoints import materialize
from starmart.plans.partitions import deduplicate_rows, estimate_tasks_for_tables


def module_coverage(
    students: DataFrame, sessions: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Count total, empty and unstaffed sessions per module, with the number and share of students attending."""
    num_partitions = estimate_tasks_for_tables(sessions, attendance)
    session_modules = select_non_null(sessions, "session_id", "module_name")
    module_attendance = materialize(
        join_session_details(students, session_modules, attendance)
    )
    attended_sessions = (
        module_attendance.select("session_id")
        .distinct()
        .withColumn("visited", F.lit(True))
    )
    session_flags = (
        union_all(
            [
                sessions.select("session_id", "instructor", "module_name"),
                attended_sessions,
            ]
        )
        .filter("session_id IS NOT NULL")
        .repartition(num_partitions, "session_id")
        .groupBy("session_id")
        .agg(
            F.collect_set("module_name").alias("modules"),
            (F.count("visited") == 0).alias("empty"),
            (F.count("instructor") == 0).alias("unstaffed"),
        )
        .selectExpr(
            "session_id", "empty", "unstaffed", "explode(modules) AS module_name"
        )
    )
    modules_without_session_id = select_non_null(
        sessions.filter("session_id IS NULL"), "module_name"
    )
    session_counts = (
        union_all([session_flags, modules_without_session_id])
        .groupBy("module_name")
        .agg(
            F.count("session_id").alias("session_count"),
            F.count_if("empty").alias("empty_sessions"),
            F.count_if("unstaffed").alias("unstaffed_sessions"),
        )
    )
    student_counts = (
        deduplicate_rows(
            module_attendance.select("module_name", "student_id"), num_partitions
        )
        .groupBy("module_name")
        .agg(F.count("*").alias("unique_students"))
    )
    total_students = F.lit(select_distinct_non_null(students, "student_id").count())
    return (
        session_counts.join(student_counts, "module_name", "left")
        .fillna(0)
        .withColumn("student_share", F.try_divide("unique_students", total_students))
    )


def _module_baskets(
    students: DataFrame, sessions: DataFrame, attendance: DataFrame
) -> tuple[DataFrame, int]:
    module_attendance = join_session_details(
        students, select_non_null(sessions, "session_id", "module_name"), attendance
    )
    return build_weighted_baskets(
        module_attendance.select("student_id", "module_name").repartition(
            estimate_tasks_for_tables(attendance), "student_id"
        )
    )


def module_overlap(
    students: DataFrame, sessions: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Compute shared students, Jaccard index and lift for each module pair with a student in common."""
    baskets, total_students = _module_baskets(students, sessions, attendance)
    singletons, pairs = find_frequent_itemsets(baskets, max_size=2)
    student_counts = singletons.selectExpr("items[0]", "holders")
    return (
        pairs.selectExpr(
            "items[0] AS module_a", "items[1] AS module_b", "holders AS shared_students"
        )
        .join(student_counts.toDF("module_a", "in_a"), "module_a")
        .join(student_counts.toDF("module_b", "in_b"), "module_b")
        .selectExpr(
            "module_a",
            "module_b",
            "shared_students",
            "shared_students / (in_a + in_b - shared_students) AS jaccard",
            f"shared_students / in_a * {total_students} / in_b AS lift",
        )
    )


def module_bundles(
    students: DataFrame,
    sessions: DataFrame,
    attendance: DataFrame,
    min_support: Fraction = Fraction(2, 100),
    max_size: int = 4,
) -> DataFrame:
    """Find sets of two to `max_size` modules taken by at least `min_support` of attending students."""
    baskets, total_students = _module_baskets(students, sessions, attendance)
    _, *itemsets = find_frequent_itemsets(
        baskets, max_size, math.ceil(min_support * total_students)
    )
    return union_all(itemsets).selectExpr(
        "items AS modules",
        "holders AS student_count",
        f"try_divide(holders, {total_students}) AS support",
    )
