"""Publish the warehouse tables and dashboard exports from a single star schema build."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.dashboard.charts import store_charts
from starmart.plans.checkpoints import scratch_scope
from starmart.plans.stages import run_concurrently, stage
from starmart.sources.database import Database
from starmart.sources.tables import read_table
from starmart.warehouse import jobs
from starmart.warehouse.reconcile import column_profiles
from starmart.warehouse.star import flatten_star

FLAT_EXPORT = "flattened_subscription_data"


def publish_warehouse(
    spark: SparkSession,
    csv_path: str,
    target: str | Mapping[str, str | None],
    export_dir: str,
    whole_keys: bool = False,
    extra_date_formats: Sequence[str] = (),
) -> DataFrame:
    """Load the star schema and write its five tables, flattened view and chart tables to `export_dir`.

    `target` is a catalog schema name or a mapping of database connection settings. The six CSV exports
    use the headers that dashboards expect. Returns column profiles of the exports as read back.
    """
    with stage("configure"):
        database = (
            None if isinstance(target, str) else Database.from_settings(spark, target)
        )
    table_reader = database.read if database else partial(read_table, spark, target)

    def export_flat_and_charts(flat_df: DataFrame) -> DataFrame:
        exported_df = jobs.export(
            flat_df, export_dir, FLAT_EXPORT, dashboard_headers=True
        )
        store_charts(exported_df.toDF(*flat_df.columns), export_dir)
        return exported_df

    with scratch_scope(spark):
        raw_df = jobs.read_extract(spark, csv_path)
        if database:
            star = jobs.prepare_star(raw_df, whole_keys, extra_date_formats)
            jobs.insert_star(star, database)
        else:
            star = jobs.rebuild_star(raw_df, target, whole_keys, extra_date_formats)
        tables, flat_df = run_concurrently(
            spark,
            lambda: jobs.export_tables(
                spark, table_reader, export_dir, dashboard_headers=True
            ),
            lambda: export_flat_and_charts(flatten_star(star)),
        )
    column_renames = {"table_name": "export_name", "column_name": "header"}
    return (
        column_profiles({**tables, FLAT_EXPORT: flat_df})
        .withColumnsRenamed(column_renames)
        .drop("text_length")
    )
