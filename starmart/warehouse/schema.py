"""Definitions of the five star schema tables."""

from starmart.sources.tables import Table
from starmart.warehouse.columns import (
    BIRTH,
    EXPERIENCE,
    HAS_DIPLOMA,
    INSTRUCTOR_COLUMNS,
    OFFERING_COLUMNS,
    PROGRESS,
)

DIM_STUDENT = Table(
    "dim_student",
    {
        "student_id": "bigint",
        "student": "string",
        "student_gender": "string",
        BIRTH: "timestamp_ntz",
        EXPERIENCE: "int",
        "industry": "string",
    },
)
DIM_INSTRUCTOR = Table(
    "dim_instructor",
    {"instructor_id": "bigint", **dict.fromkeys(INSTRUCTOR_COLUMNS, "string")},
)
DIM_TIME = Table(
    "dim_time",
    {
        "time_id": "bigint",
        "date": "timestamp_ntz",
        "year": "int",
        "month": "int",
        "day": "int",
    },
)
DIM_COURSE_OFFERING = Table(
    "dim_course_offering",
    {
        "course_offering_id": "bigint",
        **dict.fromkeys(OFFERING_COLUMNS, "string"),
        "instructor_id": "bigint",
    },
    foreign_keys={"instructor_id": DIM_INSTRUCTOR},
)

_FACT_KEYS = {
    "course_offering_id": DIM_COURSE_OFFERING,
    "student_id": DIM_STUDENT,
    "start_time_id": DIM_TIME,
    "end_time_id": DIM_TIME,
    "diploma_time_id": DIM_TIME,
}
FACT_SUBSCRIPTION = Table(
    "fact_subscription",
    {
        "subscription_id": "bigint",
        **dict.fromkeys(_FACT_KEYS, "bigint"),
        PROGRESS: "double",
        HAS_DIPLOMA: "int",
    },
    foreign_keys=_FACT_KEYS,
)

# Tables depend only on earlier waves, so those within a wave can be loaded concurrently.
LOAD_WAVES = (
    (DIM_STUDENT, DIM_INSTRUCTOR, DIM_TIME),
    (DIM_COURSE_OFFERING,),
    (FACT_SUBSCRIPTION,),
)
STAR_TABLES = tuple(table for wave in LOAD_WAVES for table in wave)
