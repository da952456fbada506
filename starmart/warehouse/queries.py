"""Star schema queries and jobs that run on a dataset directory. All writes go to scratch space."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.checkpoints import scratch_path
from starmart.sources.database import embedded_database, get_connection_settings
from starmart.sources.datasets import load
from starmart.sources.tables import read_table, create_scratch_schema
from starmart.warehouse import cleaning, jobs, star
from starmart.warehouse.columns import PROFILE_COLUMNS, parse_extract
from starmart.warehouse.schema import DIM_STUDENT, FACT_SUBSCRIPTION


def _extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "raw_subscriptions")


def clean_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the extract and impute missing values with medians and modes."""
    return cleaning.clean_subscriptions(_extract(spark, data_dir))


def fill_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the seven medians and modes used for imputation in later loads."""
    return jobs.store_fill_statistics(
        _extract(spark, data_dir), scratch_path(spark, "statistics")
    )


def dim_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct imputed student profiles, with surrogate keys in first-seen order."""
    profiles = cleaning.impute_missing_values(
        parse_extract(_extract(spark, data_dir)), PROFILE_COLUMNS
    )
    return DIM_STUDENT.conform(star.dim_student(profiles))


def dim_instructor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct instructors, with surrogate keys in first-seen order."""
    return star.dim_instructor(parse_extract(_extract(spark, data_dir)))


def dim_course_offering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct offering-instructor pairs, with surrogate keys in first-seen order."""
    parsed = parse_extract(_extract(spark, data_dir))
    return star.dim_course_offering(parsed, star.dim_instructor(parsed))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct start, end and diploma timestamps, with surrogate keys and date parts."""
    date_columns = list(star.TIME_ROLES.values())
    return star.dim_time(
        cleaning.impute_missing_values(
            parse_extract(_extract(spark, data_dir)), date_columns
        )
    )


def fact_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table using student name and group name as join keys."""
    return jobs.prepare_star(_extract(spark, data_dir)).fact_subscription


def fact_one_per_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema using full natural keys and return the facts, one per extract row."""
    schema = create_scratch_schema(spark)
    jobs.load_star(_extract(spark, data_dir), schema, whole_keys=True)
    return read_table(spark, schema, FACT_SUBSCRIPTION)


def flatten_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to the student, offering and time dimensions."""
    return star.flatten_star(jobs.prepare_star(_extract(spark, data_dir)))


def flat_with_instructor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the reporting table: one denormalized row per extract row, with its instructor."""
    return jobs.store_flat_table(
        _extract(spark, data_dir), scratch_path(spark, "reporting")
    )


def export_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, export its tables as CSV and return control totals per exported column."""
    schema = create_scratch_schema(spark)
    jobs.load_star(_extract(spark, data_dir), schema)
    return jobs.export_star_tables(spark, schema, scratch_path(spark, "export"))


def load_star_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema into a database and return control totals for the loaded tables.

    Connects using the session's `spark.starmart.database.*` settings, falling back to an embedded
    database if none are set.
    """
    session_settings = get_connection_settings(spark)
    with (
        nullcontext(session_settings) if session_settings else embedded_database(spark)
    ) as settings:
        return jobs.load_star_database(_extract(spark, data_dir), settings)
