"""Batch jobs that refresh and export the star schema. Each is safe to rerun after any failure."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.constraints import require_columns
from starmart.operators.projection import project_rename
from starmart.plans.checkpoints import materialize, scratch_scope
from starmart.plans.stages import run_concurrently, stage
from starmart.sources import tables
from starmart.sources.csv_files import read_csv, read_export, write_csv
from starmart.sources.database import Database
from starmart.sources.datasets import store
from starmart.sources.tables import Table
from starmart.warehouse.cleaning import (
    compute_imputation_statistics,
    fill_strictly,
    parse_extract_strict,
)
from starmart.warehouse.columns import COLUMNS, HEADERS, ROW_NO, dashboard_header
from starmart.warehouse.reconcile import broken_keys, column_totals, table_totals
from starmart.warehouse.schema import FACT_SUBSCRIPTION, LOAD_WAVES, STAR_TABLES
from starmart.warehouse.star import StarSchema, build_star, flatten_star

FLAT_TABLE = "flat_subscriptions"
STATISTICS_TABLE = "fill_statistics"


def read_extract(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read the 19 subscription columns of a CSV extract as strings, with row order in `row_no`."""
    with stage("extract"):
        records = read_csv(spark, csv_path, list(HEADERS.values()), order=ROW_NO)
    return project_rename(
        records, {ROW_NO: ROW_NO, **{header: name for name, header in HEADERS.items()}}
    )


def _build_star_from_extract(
    raw: DataFrame, whole_keys: bool, extra_date_formats: Sequence[str]
) -> StarSchema:
    with stage("validate"):
        require_columns(raw, [ROW_NO, *COLUMNS])
    with stage("clean"):
        parsed = materialize(parse_extract_strict(raw, extra_date_formats))
    with stage("model"):
        return build_star(parsed, stage("clean")(fill_strictly), whole_keys)


def prepare_star(
    raw: DataFrame, whole_keys: bool = False, extra_date_formats: Sequence[str] = ()
) -> StarSchema:
    """Validate, clean and model an extract and check key constraints, without writing to any target."""
    star = _build_star_from_extract(raw, whole_keys, extra_date_formats)
    if not whole_keys:
        with stage("model"):
            star = star._replace(fact_subscription=materialize(star.fact_subscription))
    with stage("check keys"):
        validate_keys(star)
    return star


def rebuild_star(
    raw: DataFrame,
    schema: str,
    whole_keys: bool = False,
    extra_date_formats: Sequence[str] = (),
) -> StarSchema:
    """Like `prepare_star` followed by `store_star`, but the fact table is written only once."""
    star = _build_star_from_extract(raw, whole_keys, extra_date_formats)
    store_star(star, schema)
    return star._replace(
        fact_subscription=tables.read_table(raw.sparkSession, schema, FACT_SUBSCRIPTION)
    )


def validate_keys(star: StarSchema) -> None:
    """Check primary and foreign keys, raising a ValueError that lists every violated constraint."""
    violations = broken_keys(star.by_table())
    if violations:
        details = ", ".join(
            f"{key} ({count} values)" for key, count in sorted(violations.items())
        )
        raise ValueError(f"broken keys: {details}")


def store_star(star: StarSchema, schema: str) -> None:
    """Replace the five tables in a catalog schema, dimensions first.

    The existing tables stay in place until all five are written and pass key validation.
    """

    @stage("check keys")
    def audit_keys(staged_tables: Mapping[Table, DataFrame]) -> None:
        validate_keys(
            StarSchema(**{table.name: df for table, df in staged_tables.items()})
        )

    dimensions = star.by_table()
    facts = {FACT_SUBSCRIPTION: dimensions.pop(FACT_SUBSCRIPTION)}
    with stage("load"):
        tables.replace_tables(
            star.fact_subscription.sparkSession,
            schema,
            dimensions,
            facts,
            audit=audit_keys,
        )


def read_star(spark: SparkSession, schema: str) -> StarSchema:
    return StarSchema(
        **{table.name: tables.read_table(spark, schema, table) for table in STAR_TABLES}
    )


def insert_star(star: StarSchema, database: Database) -> None:
    """Replace the five tables in a database, loading them in foreign key dependency order."""
    with stage("load"):
        database.reset(STAR_TABLES)
        for wave in LOAD_WAVES:
            run_concurrently(
                database.spark,
                *(
                    partial(database.insert, star.by_table()[table], table)
                    for table in wave
                ),
            )


def load_star(raw: DataFrame, schema: str, whole_keys: bool = False) -> None:
    """Rebuild the star schema tables in `schema` from an extract DataFrame."""
    with scratch_scope(raw.sparkSession):
        rebuild_star(raw, schema, whole_keys)


def refresh_star(
    spark: SparkSession,
    csv_path: str,
    schema: str,
    whole_keys: bool = False,
    extra_date_formats: Sequence[str] = (),
) -> None:
    """Rebuild the star schema tables in `schema` from a CSV extract, keeping the old ones on failure."""
    with scratch_scope(spark):
        rebuild_star(
            read_extract(spark, csv_path), schema, whole_keys, extra_date_formats
        )


def export(
    df: DataFrame, export_dir: str, name: str, dashboard_headers: bool = False
) -> DataFrame:
    """Export a DataFrame as CSV, optionally with dashboard headers, and read it back."""
    if dashboard_headers:
        df = df.toDF(*map(dashboard_header, df.columns))
    with stage("export"):
        return read_export(df.sparkSession, write_csv(df, export_dir, name), df.schema)


def export_flat_csv(
    spark: SparkSession,
    csv_path: str,
    schema: str,
    export_dir: str,
    whole_keys: bool = False,
    extra_date_formats: Sequence[str] = (),
    dashboard_headers: bool = False,
) -> DataFrame:
    """Refresh the star schema, export it as one denormalized CSV dataset and read it back."""
    with scratch_scope(spark):
        star = rebuild_star(
            read_extract(spark, csv_path), schema, whole_keys, extra_date_formats
        )
        return export(flatten_star(star), export_dir, FLAT_TABLE, dashboard_headers)


def export_tables(
    spark: SparkSession,
    read_table: Callable[[Table], DataFrame],
    export_dir: str,
    dashboard_headers: bool,
) -> dict[str, DataFrame]:
    """Export each of the five tables under its own name and read the exports back."""

    def export_table(table: Table) -> tuple[str, DataFrame]:
        return table.name, export(
            read_table(table), export_dir, table.name, dashboard_headers
        )

    with stage("export"):
        return dict(
            run_concurrently(
                spark, *(partial(export_table, table) for table in STAR_TABLES)
            )
        )


def export_star_tables(
    spark: SparkSession, schema: str, export_dir: str, dashboard_headers: bool = False
) -> DataFrame:
    """Export each catalog table as CSV under its own name and return control totals for the files."""
    read_table = partial(tables.read_table, spark, schema)
    return column_totals(
        export_tables(spark, read_table, export_dir, dashboard_headers)
    )


def export_database_tables(
    spark: SparkSession,
    settings: Mapping[str, str | None],
    export_dir: str,
    dashboard_headers: bool = False,
) -> DataFrame:
    """Like `export_star_tables`, for a star schema stored in a database."""
    with stage("configure"):
        database = Database.from_settings(spark, settings)
    return column_totals(
        export_tables(spark, database.read, export_dir, dashboard_headers)
    )


def load_star_database(
    raw: DataFrame,
    settings: Mapping[str, str | None],
    whole_keys: bool = False,
    extra_date_formats: Sequence[str] = (),
    sum_type: str = "bigint",
) -> DataFrame:
    """Rebuild the star schema in a database with key constraints and return `table_totals` of the loaded data."""
    with stage("configure"):
        database = Database.from_settings(raw.sparkSession, settings)
    with scratch_scope(raw.sparkSession):
        insert_star(prepare_star(raw, whole_keys, extra_date_formats), database)
    with stage("reconcile"):
        return materialize(
            table_totals(
                {table: database.read(table) for table in STAR_TABLES}, sum_type
            )
        )


def store_flat_table(raw: DataFrame, folder: str) -> DataFrame:
    """Write a reporting table with one row per extract row, including instructor attributes."""
    with scratch_scope(raw.sparkSession):
        flat = flatten_star(prepare_star(raw, whole_keys=True), with_instructor=True)
        with stage("load"):
            return store(flat, folder, FLAT_TABLE)


def store_fill_statistics(raw: DataFrame, folder: str) -> DataFrame:
    """Store the extract's medians and modes for imputation in later loads."""
    return store(compute_imputation_statistics(raw), folder, STATISTICS_TABLE)
