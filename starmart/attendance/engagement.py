"""Attendance retention and reports that compare attendance with subscriptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.attendance.records import (
    CHECK_IN_COLUMNS,
    select_non_null,
    select_distinct_non_null,
    name_links,
)
from starmart.dashboard.measures import outcomes_by
from starmart.functions.dates import day_of, timestamp_literal, week_of
from starmart.operators.cohorts import compute_cohort_activity
from starmart.operators.intervals import count_distinct_in_ranges, merge_intervals
from starmart.operators.joins import lookup
from starmart.plans.checkpoints import materialize
from starmart.plans.partitions import estimate_tasks_for_tables
from starmart.warehouse.columns import END, START


def attendance_retention(attendance: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the week of each student's first check-in."""
    activity = compute_cohort_activity(
        select_non_null(attendance, *CHECK_IN_COLUMNS),
        "student_id",
        week_of("checked_in_at"),
    )
    return activity.selectExpr(
        "cohort AS cohort_week",
        "int(datediff(period, cohort) DIV 7) AS weeks_since",
        "active AS active_students",
        "cohort_size",
        "rate AS retention",
    )


def linked_periods(subscriptions: DataFrame, student_links: DataFrame) -> DataFrame:
    """Add `student_id`, `first_day` and `last_day` to parsed subscriptions, dropping rows missing any of them."""
    periods = subscriptions.withColumns(
        {"first_day": day_of(START), "last_day": day_of(END)}
    )
    return lookup(
        periods.dropna(subset=["first_day", "last_day"]),
        student_links,
        ["student"],
        "inner",
    )


def add_sessions_attended(
    periods: DataFrame, attendance: DataFrame, output_column: str
) -> DataFrame:
    """Add the count of distinct sessions the student checked in to from `first_day` to `last_day`."""
    check_ins = select_non_null(attendance, *CHECK_IN_COLUMNS).withColumn(
        "day", day_of("checked_in_at")
    )
    return count_distinct_in_ranges(
        periods,
        check_ins,
        "student_id",
        "session_id",
        output_column,
        estimate_tasks_for_tables(attendance),
    )


def attendance_vs_diploma(
    subscriptions: DataFrame, students: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Aggregate outcomes by the number of sessions attended during the subscription."""
    periods = linked_periods(subscriptions, name_links(students))
    periods_with_counts = add_sessions_attended(
        periods, attendance, "sessions_attended"
    )
    return outcomes_by(periods_with_counts, "sessions_attended")


def check_ins_outside_subscription(
    subscriptions: DataFrame,
    students: DataFrame,
    attendance: DataFrame,
    cutoff_date: str,
) -> DataFrame:
    """Return linked students with check-ins before `cutoff_date` that fall outside all their subscriptions.

    Check-ins are aggregated by day and subscriptions are merged into disjoint intervals before the
    range join, so each day matches at most one interval.
    """
    student_links = materialize(name_links(students))
    periods = linked_periods(subscriptions, student_links).filter(
        "first_day <= last_day"
    )
    merged_periods = merge_intervals(periods, ["student_id"], "first_day", "last_day")
    daily_check_ins = (
        select_distinct_non_null(
            attendance.filter(F.col("checked_in_at") < timestamp_literal(cutoff_date)),
            *CHECK_IN_COLUMNS,
        )
        .groupBy("student_id", day_of("checked_in_at").alias("day"))
        .agg(
            F.count("*").alias("count"),
            F.min("checked_in_at").alias("earliest"),
            F.max("checked_in_at").alias("latest"),
        )
    )
    join_condition = F.expr(
        "student_id = covered_id AND day BETWEEN first_day AND last_day"
    )
    uncovered_filter = "FILTER (WHERE covered_id IS NULL)"
    return (
        daily_check_ins.join(student_links, "student_id", "left_semi")
        .join(
            merged_periods.withColumnRenamed("student_id", "covered_id"),
            join_condition,
            "left",
        )
        .groupBy("student_id")
        .agg(
            F.expr(f"sum(count) {uncovered_filter} AS uncovered"),
            F.sum("count").alias("check_ins"),
            F.expr(f"min(earliest) {uncovered_filter} AS first_uncovered_at"),
            F.expr(f"max(latest) {uncovered_filter} AS last_uncovered_at"),
        )
        .filter("uncovered > 0")
    )
