"""Names, types and parsers for the 19 columns of a subscription record."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import fields
from starmart.operators.cleaning import ColumnParser

# Maps each column name to its CSV header, in extract order.
HEADERS = {
    "student": "Student",
    "student_gender": "StudentGender",
    "student_birth_date": "StudentBirthDate",
    "professional_experience": "professionalExperience",
    "industry": "Industry",
    "group_name": "GroupName",
    "session_name": "SessionName",
    "track_name": "TrackName",
    "hackerspace": "Hackerspace",
    "country": "Country",
    "product_schedule": "ProductSchedule",
    "instructor_full_name": "InstructorFullName",
    "instructor_email": "InstructorEmail",
    "instructor_diploma": "instructor_diploma",
    "subscription_start_date": "SubscriptionStartDate",
    "subscription_end_date": "SubscriptionEndDate",
    "diploma_date": "DiplomaDate",
    "subscription_progress": "SubscriptionProgress",
    "subscription_has_diploma": "SubscriptionHasDiploma",
}
COLUMNS = tuple(HEADERS)

ROW_NO = "row_no"
BIRTH = "student_birth_date"
EXPERIENCE = "professional_experience"
START = "subscription_start_date"
END = "subscription_end_date"
DIPLOMA_DATE = "diploma_date"
PROGRESS = "subscription_progress"
HAS_DIPLOMA = "subscription_has_diploma"

DATES = (BIRTH, START, END, DIPLOMA_DATE)
MEASURES = (PROGRESS, HAS_DIPLOMA)
SUBSCRIPTION_KEY = ("student", "group_name")
PROFILE_COLUMNS = ("student", "student_gender", BIRTH, EXPERIENCE, "industry")
OFFERING_COLUMNS = (
    "group_name",
    "session_name",
    "track_name",
    "hackerspace",
    "country",
    "product_schedule",
)
INSTRUCTOR_CONTACT_COLUMNS = ("instructor_full_name", "instructor_email")
INSTRUCTOR_COLUMNS = (*INSTRUCTOR_CONTACT_COLUMNS, "instructor_diploma")

# Parsers for the non-string columns.
PARSERS: dict[str, ColumnParser] = {
    EXPERIENCE: fields.number,
    PROGRESS: fields.percentage,
    HAS_DIPLOMA: fields.flag,
    **dict.fromkeys(DATES, fields.timestamp),
}
_TYPES = {
    EXPERIENCE: "DOUBLE",
    PROGRESS: "DOUBLE",
    HAS_DIPLOMA: "INT",
    **dict.fromkeys(DATES, "TIMESTAMP_NTZ"),
}
TEXT_SCHEMA = ", ".join(f"{name} STRING" for name in COLUMNS)
TYPED_SCHEMA = ", ".join(f"{name} {_TYPES.get(name, 'STRING')}" for name in COLUMNS)


def dashboard_header(column: str) -> str:
    """Return the dashboard header for a column, such as StartTimeID for start_time_id."""
    return HEADERS.get(column) or "".join(
        "ID" if word == "id" else word.title() for word in column.split("_")
    )


def parse_extract(raw: DataFrame, extra_date_formats: Sequence[str] = ()) -> DataFrame:
    """Parse the subscription columns. Missing and invalid values become null."""
    parsers = PARSERS | dict.fromkeys(
        DATES, partial(fields.timestamp, extra_formats=extra_date_formats)
    )
    return raw.withColumns(
        {name: parsers.get(name, fields.text)(name) for name in COLUMNS}
    )


def zero_fill_measures(df: DataFrame) -> DataFrame:
    """Replace null progress and diploma flags with 0."""
    return df.withColumns({name: F.expr(f"coalesce({name}, 0)") for name in MEASURES})


def parse_for_reporting(
    raw: DataFrame, extra_date_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse rows for reporting, defaulting null measures to 0 without imputing other columns."""
    return zero_fill_measures(parse_extract(raw, extra_date_formats))
