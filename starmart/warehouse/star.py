"""Build four dimensions and a fact table from cleaned subscriptions, and denormalize them into one table."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from starmart.operators.dimensions import (
    add_date_parts,
    build_dimension,
    distinct_first_seen,
    union_distinct_values,
)
from starmart.operators.fanout import Matches, numbered_matches
from starmart.operators.joins import (
    join_dimension,
    lookup_surrogate_key,
    lookup_role_playing_keys,
)
from starmart.operators.ordering import add_row_numbers
from starmart.operators.projection import project_if_present, project_rename
from starmart.plans.checkpoints import materialize
from starmart.plans.stages import run_concurrently
from starmart.sources.tables import Table
from starmart.warehouse.columns import (
    DIPLOMA_DATE,
    END,
    INSTRUCTOR_COLUMNS,
    INSTRUCTOR_CONTACT_COLUMNS,
    MEASURES,
    OFFERING_COLUMNS,
    PROFILE_COLUMNS,
    ROW_NO,
    START,
    SUBSCRIPTION_KEY,
)
from starmart.warehouse.schema import FACT_SUBSCRIPTION, STAR_TABLES

# Source date column for each role of the role-playing time dimension.
TIME_ROLES = {"start": START, "end": END, "diploma": DIPLOMA_DATE}
TIME_KEYS = {date_column: f"{role}_time_id" for role, date_column in TIME_ROLES.items()}
_DATE_PARTS = ("year", "month", "day")

FLAT_ORDER = (
    "subscription_id",
    *PROFILE_COLUMNS,
    *OFFERING_COLUMNS,
    "instructor_id",
    *INSTRUCTOR_COLUMNS,
    *(
        name
        for role, date_column in TIME_ROLES.items()
        for name in (date_column, *(f"{role}_{part}" for part in _DATE_PARTS))
    ),
    *MEASURES,
)


class StarSchema(NamedTuple):
    """The five star schema tables. Experience keeps its fractional part until they are written."""

    dim_student: DataFrame
    dim_instructor: DataFrame
    dim_course_offering: DataFrame
    dim_time: DataFrame
    fact_subscription: DataFrame

    def by_table(self) -> dict[Table, DataFrame]:
        return {table: getattr(self, table.name) for table in STAR_TABLES}


def dim_student(clean: DataFrame) -> DataFrame:
    """Return one row per distinct profile. A student whose attributes changed has multiple rows."""
    return build_dimension(clean, PROFILE_COLUMNS, ROW_NO, "student_id")


def dim_instructor(clean: DataFrame) -> DataFrame:
    """Return one row per distinct instructor name, email and diploma."""
    return build_dimension(clean, INSTRUCTOR_COLUMNS, ROW_NO, "instructor_id")


def dim_course_offering(
    clean: DataFrame, instructors: DataFrame, whole_keys: bool = False
) -> DataFrame:
    """Return one row per distinct offering and matching instructor.

    Instructors are joined on name and email, plus diploma when `whole_keys` is set.
    """
    join_keys = INSTRUCTOR_COLUMNS if whole_keys else INSTRUCTOR_CONTACT_COLUMNS
    offerings = distinct_first_seen(clean, [*OFFERING_COLUMNS, *join_keys], ROW_NO)
    joined = lookup_surrogate_key(
        offerings, instructors, join_keys, "instructor_id"
    ).drop(*join_keys)
    return add_row_numbers(
        joined, [ROW_NO, "instructor_id"], "course_offering_id"
    ).drop(ROW_NO)


def dim_time(clean: DataFrame) -> DataFrame:
    """Return one row per distinct timestamp, assigning keys to start, then end, then diploma dates."""
    dates = union_distinct_values(clean, list(TIME_ROLES.values()), ROW_NO, "date")
    keyed = add_row_numbers(dates, ["column_no", ROW_NO], "time_id")
    return add_date_parts(keyed.select("time_id", "date"), "date")


def build_star(
    parsed: DataFrame,
    impute: Callable[[DataFrame], DataFrame],
    whole_keys: bool = False,
) -> StarSchema:
    """Build the star schema, filling nulls with `impute`. `parsed` should be cheap to read repeatedly.

    By default, offerings are joined on group name and students on name alone, producing one fact
    per pair of matches, so duplicate student names and reused group names cause join fan-out. With
    `whole_keys`, the joins use every attribute and each row produces exactly one fact.

    The fan-out is recomputed every time the facts are read, so it is best to materialize them once.
    """

    def build_course_dims() -> tuple[DataFrame, DataFrame]:
        # Both dimensions derive from the distinct offering-instructor pairs, so they share one scan.
        offering_instructors = materialize(
            distinct_first_seen(
                parsed, [*OFFERING_COLUMNS, *INSTRUCTOR_COLUMNS], ROW_NO
            )
        )
        instructor_dim = dim_instructor(offering_instructors)
        return instructor_dim, dim_course_offering(
            offering_instructors, instructor_dim, whole_keys
        )

    def build_imputed_dims() -> list[DataFrame]:
        imputed = impute(parsed)
        return [
            imputed,
            *run_concurrently(
                parsed.sparkSession,
                partial(dim_student, imputed),
                partial(dim_time, imputed),
            ),
        ]

    # Instructor and offering columns are never imputed, so those dimensions needn't wait for the statistics.
    (clean, students, times), (instructors, offerings) = run_concurrently(
        parsed.sparkSession, build_imputed_dims, build_course_dims
    )

    facts = lookup_role_playing_keys(clean, times, "date", "time_id", TIME_KEYS)
    fact_columns = [ROW_NO, *TIME_KEYS.values(), *MEASURES]
    if whole_keys:
        offering_lookup = join_dimension(offerings, instructors, "instructor_id")
        facts = lookup_surrogate_key(
            facts,
            offering_lookup,
            [*OFFERING_COLUMNS, *INSTRUCTOR_COLUMNS],
            "course_offering_id",
        )
        facts = lookup_surrogate_key(facts, students, PROFILE_COLUMNS, "student_id")
        facts = add_row_numbers(
            facts.select(*fact_columns, "course_offering_id", "student_id"),
            [ROW_NO],
            "subscription_id",
        )
    else:
        name_lookups = [
            Matches(offerings, "group_name", "course_offering_id"),
            Matches(students, "student", "student_id"),
        ]
        facts = numbered_matches(
            facts.select(*fact_columns, *SUBSCRIPTION_KEY),
            ROW_NO,
            name_lookups,
            "subscription_id",
        )
    return StarSchema(
        students,
        instructors,
        offerings,
        times,
        facts.select(*FACT_SUBSCRIPTION.columns),
    )


def flatten_star(star: StarSchema, with_instructor: bool = False) -> DataFrame:
    """Denormalize to one row per fact, with the attributes of its student, offering and three dates.

    `with_instructor` adds the fact's primary key and the instructor's name, email and diploma.
    """
    offerings = star.dim_course_offering
    if with_instructor:
        offerings = join_dimension(offerings, star.dim_instructor, "instructor_id")
    flat = star.fact_subscription
    for role, date_column in TIME_ROLES.items():
        aliases = {
            "date": date_column,
            **{name: f"{role}_{name}" for name in ("time_id", *_DATE_PARTS)},
        }
        flat = join_dimension(
            flat, project_rename(star.dim_time, aliases), aliases["time_id"]
        )
    flat = join_dimension(flat, star.dim_student, "student_id")
    flat = join_dimension(flat, offerings, "course_offering_id")
    return project_if_present(
        flat, FLAT_ORDER, drop=() if with_instructor else ["subscription_id"]
    )
