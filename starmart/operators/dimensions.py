"""Dimension tables with surrogate keys assigned in order of first appearance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.ordering import add_row_numbers


def distinct_first_seen(
    df: DataFrame, columns: Sequence[str], order_column: str
) -> DataFrame:
    """Deduplicate on `columns`, treating nulls as equal and keeping the minimum `order_column`."""
    return df.groupBy(*columns).agg(F.min(order_column).alias(order_column))


def union_distinct_values(
    df: DataFrame, columns: Sequence[str], order_column: str, output_column: str
) -> DataFrame:
    """Stack `columns` into `output_column` and return the distinct non-null values.

    Each value includes its first occurrence: the zero-based `column_no` and the minimum
    `order_column` within that column.
    """
    stacked_df = df.select(
        F.posexplode(F.array(*columns)).alias("column_no", output_column), order_column
    )
    return (
        distinct_first_seen(
            stacked_df.filter(F.col(output_column).isNotNull()),
            [output_column, "column_no"],
            order_column,
        )
        .groupBy(output_column)
        .agg(
            F.min("column_no").alias("column_no"),
            F.min_by(order_column, "column_no").alias(order_column),
        )
    )


def build_dimension(
    df: DataFrame, columns: Sequence[str], order_column: str, surrogate_key: str
) -> DataFrame:
    """Return the distinct combinations of `columns`, with a `surrogate_key` from 1 to N by first appearance."""
    return add_row_numbers(
        distinct_first_seen(df, columns, order_column), [order_column], surrogate_key
    ).drop(order_column)


def add_date_parts(df: DataFrame, column: str) -> DataFrame:
    """Add the `year`, `month` and `day` of a date or timestamp."""
    return df.withColumns(
        {"year": F.year(column), "month": F.month(column), "day": F.dayofmonth(column)}
    )
