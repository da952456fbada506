"""Helpers for comparing Spark results with DuckDB and with plain Python."""

import io
import math
import os
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from functools import partial
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from starmart.definitions import expand_sql_dependencies
from starmart.plans.stages import run_concurrently

TABLES = (
    "raw_subscriptions",
    "subscription_updates",
    "subscription_files",
    "students",
    "sessions",
    "attendance",
    "dashboard_filters",
)


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def to_multiset(df: DataFrame) -> Counter:
    """Collect the DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return the final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        children = (node.children().apply(i) for i in range(node.children().size()))
        return (metric.get().value() if metric.isDefined() else 0) + sum(
            map(sum_shuffle_records, children)
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "list" if pa.types.is_list(f.type) else str(f.type))
        for f in table.schema
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_equal, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(df.toArrow(), connect_duckdb(data_dir).sql(sql).to_arrow_table())


def run_reference_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query that can reference the raw tables and any of the library's SQL definitions."""
    return connect_duckdb(data_dir).sql(expand_sql_dependencies(sql)).fetchall()


def check_each_data_set(
    spark: SparkSession, data_sets: Sequence[str], check: Callable[[str], None]
) -> None:
    """Run a check on each dataset concurrently, including the dataset path in any failure."""

    def run_check(data_dir: str) -> None:
        try:
            check(data_dir)
        except Exception as error:
            raise AssertionError(f"on {data_dir}: {error}") from error

    run_concurrently(spark, *(partial(run_check, data_dir) for data_dir in data_sets))


@contextmanager
def stopping_at_write(path_part: str) -> Iterator[None]:
    """Simulate an interrupted Parquet write to a matching path, leaving files but no _SUCCESS marker."""
    original_write = DataFrameWriter.parquet

    def write_and_interrupt(writer: DataFrameWriter, path: str) -> None:
        if path_part not in path:
            return original_write(writer, path)
        original_write(
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"),
            path,
        )
        raise InterruptedError("stopped by the test")

    with mock.patch.object(DataFrameWriter, "parquet", write_and_interrupt):
        yield
