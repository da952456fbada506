"""Run individual refresh steps on a dataset directory to inspect their output."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import (
    cleaning,
    constraints,
    dimensions,
    joins,
    ordering,
    projection,
)
from starmart.plans.checkpoints import scratch_path
from starmart.sources import csv_files, tables
from starmart.sources.datasets import load
from starmart.warehouse import jobs, queries, star
from starmart.warehouse.cleaning import MODE_IMPUTED_COLUMNS, impute_missing_values
from starmart.warehouse.columns import (
    COLUMNS,
    DATES,
    EXPERIENCE,
    HAS_DIPLOMA,
    HEADERS,
    INSTRUCTOR_CONTACT_COLUMNS,
    OFFERING_COLUMNS,
    PROGRESS,
    ROW_NO,
    START,
    parse_extract,
)
from starmart.warehouse.reconcile import table_totals
from starmart.warehouse.schema import DIM_STUDENT, STAR_TABLES


def _load_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "raw_subscriptions")


def _load_imputed_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return impute_missing_values(
        parse_extract(_load_extract(spark, data_dir)), columns
    ).select(ROW_NO, *columns)


def validated_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract after validating that all 19 columns are present."""
    return constraints.require_columns(_load_extract(spark, data_dir), COLUMNS)


def extract_under_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 19 columns and rename them to their CSV headers."""
    return projection.project_rename(_load_extract(spark, data_dir), HEADERS)


def extract_in_flat_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the flat table columns present in the extract, excluding instructor contact details."""
    return projection.project_if_present(
        _load_extract(spark, data_dir), star.FLAT_ORDER, INSTRUCTOR_CONTACT_COLUMNS
    )


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the four date columns as timestamps. Invalid values become null."""
    return cleaning.parse_timestamps(
        _load_extract(spark, data_dir).select(ROW_NO, *DATES), DATES
    )


def progress_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert progress to a fraction, defaulting missing values to 0."""
    return cleaning.percent_to_fraction(
        _load_extract(spark, data_dir).select(ROW_NO, PROGRESS), PROGRESS
    )


def diploma_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the diploma flag to 1 or 0, defaulting missing values to 0."""
    return cleaning.flag_to_int(
        _load_extract(spark, data_dir).select(ROW_NO, HAS_DIPLOMA), HAS_DIPLOMA
    )


def filled_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing experience with the exact median."""
    return _load_imputed_columns(spark, data_dir, EXPERIENCE)


def filled_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing gender and industry with each column's mode."""
    return _load_imputed_columns(spark, data_dir, *MODE_IMPUTED_COLUMNS)


def filled_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the four date columns with each column's exact median."""
    return _load_imputed_columns(spark, data_dir, *DATES)


def start_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's start date with its year, month and day."""
    return dimensions.add_date_parts(
        parse_extract(_load_extract(spark, data_dir)).select(ROW_NO, START), START
    )


def first_seen_offerings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct offerings, each with the row number of its first occurrence."""
    return dimensions.distinct_first_seen(
        parse_extract(_load_extract(spark, data_dir)), OFFERING_COLUMNS, ROW_NO
    )


def first_seen_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct start, end and diploma dates, each with the position of its first occurrence."""
    parsed = parse_extract(_load_extract(spark, data_dir))
    return dimensions.union_distinct_values(
        parsed, list(star.TIME_KEYS), ROW_NO, "date"
    )


def gapless_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the extract's rows consecutively from 1."""
    return ordering.add_row_numbers(
        _load_extract(spark, data_dir).select(ROW_NO), [ROW_NO], "position"
    )


def instructor_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the surrogate key of every instructor that matches each row on name and email."""
    parsed = parse_extract(_load_extract(spark, data_dir))
    keyed = joins.lookup_surrogate_key(
        parsed, star.dim_instructor(parsed), INSTRUCTOR_CONTACT_COLUMNS, "instructor_id"
    )
    return keyed.select(ROW_NO, "instructor_id")


def time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the time dimension keys for each row's imputed start, end and diploma dates."""
    imputed = _load_imputed_columns(spark, data_dir, *star.TIME_KEYS)
    keyed = joins.lookup_role_playing_keys(
        imputed, star.dim_time(imputed), "date", "time_id", star.TIME_KEYS
    )
    return keyed.select(ROW_NO, *star.TIME_KEYS.values())


def offerings_with_instructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the offering dimension to the instructor dimension."""
    parsed = parse_extract(_load_extract(spark, data_dir))
    instructors = star.dim_instructor(parsed)
    offerings = star.dim_course_offering(parsed, instructors)
    return joins.join_dimension(offerings, instructors, "instructor_id")


def stored_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the student dimension to a catalog table and read it back in full."""
    schema = tables.create_scratch_schema(spark)
    tables.replace_tables(
        spark, schema, {DIM_STUDENT: queries.dim_student(spark, data_dir)}
    )
    return tables.read_table(spark, schema, DIM_STUDENT)


def stored_star_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five tables into a catalog schema and return their control totals."""
    schema = tables.create_scratch_schema(spark)
    jobs.load_star(_load_extract(spark, data_dir), schema)
    return table_totals(
        {table: tables.read_table(spark, schema, table) for table in STAR_TABLES}
    )


def exported_clean_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned extract as CSV and read it back."""
    clean = queries.clean_subscriptions(spark, data_dir)
    path = csv_files.write_csv(
        clean, scratch_path(spark, "export"), "clean_subscriptions"
    )
    return csv_files.read_export(spark, path, clean.schema)
