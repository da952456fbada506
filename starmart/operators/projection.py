"""Helpers for selecting, renaming and unpivoting columns, and simple row filters."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_REPEATS_PER_CHUNK = 4096


def project_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in `column_mapping`, in mapping order."""
    return df.selectExpr(
        *(f"`{old}` AS `{new}`" for old, new in column_mapping.items())
    )


def project_if_present(
    df: DataFrame, columns: Sequence[str], drop: Sequence[str] = ()
) -> DataFrame:
    """Select `columns` in order, skipping any that are missing or listed in `drop`."""
    available_cols = set(df.columns) - set(drop)
    return df.select(*(name for name in columns if name in available_cols))


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop the rows in which any of `keys` is null."""
    return df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Keep the rows where `column` equals `value`. The predicate is pushed down to the scan."""
    return df.filter(F.col(column) == F.lit(value))


def unpivot(
    df: DataFrame, values: Mapping[str, Column], name_col: str, value_col: str
) -> DataFrame:
    """Return one (`name_col`, `value_col`) row per input row and entry of `values`, including nulls."""
    projected = df.select(*(column.alias(label) for label, column in values.items()))
    return projected.unpivot([], list(values), name_col, value_col)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times and drop that column. Large counts are split across tasks."""
    chunks = df.filter(F.col(count_col) > 0).selectExpr(
        "*", f"explode(sequence(1, `{count_col}`, {_REPEATS_PER_CHUNK})) AS _from"
    )
    copies = F.explode(
        F.expr(
            f"sequence(_from, least(_from + {_REPEATS_PER_CHUNK - 1}, `{count_col}`))"
        )
    )
    return (
        chunks.repartition(*chunks.columns)
        .withColumn("_copy", copies)
        .drop(count_col, "_from", "_copy")
    )


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a table that has fewer files than cores. Use before a step that multiplies its rows."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if len(df.inputFiles()) < num_cores else df
