"""Table definitions and helpers for storing tables in a Spark catalog schema."""

import atexit
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.checkpoints import scratch_path
from starmart.plans.stages import run_concurrently
from starmart.sources.folders import list_committed_outputs, mark_committed


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, its columns with their Spark types, and its foreign keys."""

    name: str
    columns: Mapping[str, str]
    foreign_keys: Mapping[str, "Table"] = field(default_factory=dict)

    @property
    def key(self) -> str:
        """The primary key, which is the first column."""
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns. `int` columns are rounded, as on a database insert."""

        def build_cast_expr(name: str, dtype: str) -> str:
            value = f"round(`{name}`)" if dtype == "int" else f"`{name}`"
            return f"CAST({value} AS {dtype}) AS `{name}`"

        return df.selectExpr(
            *(build_cast_expr(name, dtype) for name, dtype in self.columns.items())
        )


def sql_string_literal(text: str) -> str:
    """Quote `text` as a SQL string literal, for clauses that do not support parameter markers."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_schema(
    spark: SparkSession, schema: str, location: str | None = None
) -> None:
    """Create a catalog schema if it does not exist, by default in the session's warehouse directory."""
    statement = "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:schema)"
    if location is not None:
        statement += f" LOCATION {sql_string_literal(location)}"
    spark.sql(statement, args={"schema": schema})


def create_scratch_schema(spark: SparkSession) -> str:
    """Create a uniquely named schema in scratch space. It is dropped when the process exits."""
    location = scratch_path(spark, "scratch")
    schema = location.rpartition("/")[2]
    create_schema(spark, schema, location)

    @atexit.register
    def drop_schema() -> None:
        if SparkSession.getActiveSession() is not None:
            spark.sql(f"DROP SCHEMA IF EXISTS {schema} CASCADE")

    return schema


def replace_tables(
    spark: SparkSession,
    schema: str,
    *table_groups: Mapping[Table, DataFrame],
    audit: Callable[[dict[Table, DataFrame]], None] | None = None,
) -> None:
    """Replace a schema's declared tables in a single commit, writing one group at a time.

    Loads alternate between two directories. The old tables stay readable until all new ones are
    written and a single marker commits the load, so an uncommitted load has no effect. `audit`
    receives the staged tables and can reject them by raising an exception.
    """
    create_schema(spark, schema)
    location = _location(spark, schema)
    tables = [table for group in table_groups for table in group]
    load_number = _get_latest_load_number(spark, location) + 1
    if load_number > 1:
        # A crash just after the last commit would leave the catalog pointing at the directory about to be reused.
        _register_tables(spark, schema, tables, _folder(location, load_number - 1))

    def write_table(table: Table, df: DataFrame) -> None:
        table.conform(df).write.mode("overwrite").parquet(
            f"{_folder(location, load_number)}/{table.name}"
        )

    for group in table_groups:
        run_concurrently(
            spark, *(partial(write_table, table, df) for table, df in group.items())
        )
    if audit:
        audit(
            {
                table: _read_table_files(spark, _folder(location, load_number), table)
                for table in tables
            }
        )
    mark_committed(spark, f"{location}/loads/{load_number}")
    _register_tables(spark, schema, tables, _folder(location, load_number))


def read_table(spark: SparkSession, schema: str, table: Table) -> DataFrame:
    """Read a table as of the latest committed load. Works in a new session even without a metastore."""
    create_schema(spark, schema)
    location = _location(spark, schema)
    return _read_table_files(
        spark, _folder(location, _get_latest_load_number(spark, location)), table
    )


def _read_table_files(spark: SparkSession, load_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(f"{load_dir}/{table.name}")


def _register_tables(
    spark: SparkSession, schema: str, tables: Sequence[Table], load_dir: str
) -> None:
    for table in tables:
        qualified_name = f"{schema}.{table.name}"
        path = sql_string_literal(f"{load_dir}/{table.name}")
        if spark.catalog.tableExists(qualified_name):
            spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {path}")
        else:
            spark.sql(
                f"CREATE TABLE {qualified_name} ({table.ddl}) USING parquet LOCATION {path}"
            )


def _get_latest_load_number(spark: SparkSession, location: str) -> int:
    return max(map(int, list_committed_outputs(spark, f"{location}/loads")), default=0)


def _folder(location: str, load_number: int) -> str:
    return f"{location}/{'odd' if load_number % 2 else 'even'}"


def _location(spark: SparkSession, schema: str) -> str:
    return spark.catalog.getDatabase(schema).locationUri
