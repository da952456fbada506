"""Cleaning stage: parse the extract and impute missing values from table-wide statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmart.functions import fields
from starmart.operators import cleaning
from starmart.operators.projection import project_rename
from starmart.operators.statistics import fill_statistics
from starmart.warehouse.columns import (
    BIRTH,
    COLUMNS,
    DATES,
    DIPLOMA_DATE,
    END,
    EXPERIENCE,
    HAS_DIPLOMA,
    PROGRESS,
    PARSERS,
    START,
    parse_extract,
)

MEDIAN_IMPUTED_COLUMNS = (EXPERIENCE, *DATES)
MODE_IMPUTED_COLUMNS = ("student_gender", "industry")

STATISTIC_NAMES = {
    EXPERIENCE: "experience_median",
    "student_gender": "gender_mode",
    "industry": "industry_mode",
    BIRTH: "birth_date_median",
    START: "start_date_median",
    END: "end_date_median",
    DIPLOMA_DATE: "diploma_date_median",
}


def compute_imputation_statistics(raw: DataFrame) -> DataFrame:
    """Return the seven medians and modes used for imputation as a single row."""
    return project_rename(
        fill_statistics(
            parse_extract(raw), MEDIAN_IMPUTED_COLUMNS, MODE_IMPUTED_COLUMNS
        ),
        STATISTIC_NAMES,
    )


def impute_from_statistics(rows: DataFrame, statistics: DataFrame) -> DataFrame:
    """Impute parsed rows from stored `compute_imputation_statistics` output to keep loads consistent."""
    fill_values = statistics.first()
    return cleaning.fill_nulls(
        rows, {column: fill_values[name] for column, name in STATISTIC_NAMES.items()}
    )


def impute_missing_values(
    rows: DataFrame, columns: Sequence[str] = COLUMNS
) -> DataFrame:
    """Impute nulls in eligible `columns` with the median or mode of the parsed input rows."""
    return cleaning.impute(
        rows,
        medians=[name for name in MEDIAN_IMPUTED_COLUMNS if name in columns],
        modes=[name for name in MODE_IMPUTED_COLUMNS if name in columns],
    )


def parse_extract_strict(
    raw: DataFrame, extra_date_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse the extract, failing on invalid experience, progress or flag values. Invalid dates become null."""
    df = raw.withColumns(
        {name: fields.text(name) for name in COLUMNS if name not in PARSERS}
    )
    df = df.withColumn(
        EXPERIENCE, cleaning.make_strict_parser(fields.number)(EXPERIENCE)
    )
    df = cleaning.parse_timestamps(df, DATES, extra_date_formats)
    return cleaning.flag_to_int(cleaning.percent_to_fraction(df, PROGRESS), HAS_DIPLOMA)


def fill_strictly(rows: DataFrame) -> DataFrame:
    """Impute missing values, failing if gender or industry has no value to impute from."""
    return cleaning.impute(
        rows,
        MEDIAN_IMPUTED_COLUMNS,
        MODE_IMPUTED_COLUMNS,
        required=MODE_IMPUTED_COLUMNS,
    )


def clean_subscriptions(
    raw: DataFrame, extra_date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return one parsed and imputed row per extract row.

    The diploma date is imputed even for students without a diploma, so only the flag indicates
    whether one was earned.
    """
    return fill_strictly(parse_extract_strict(raw, extra_date_formats))
