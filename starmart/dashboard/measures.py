"""Outcome metrics shared by most charts: subscription count, mean progress and diploma rate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.warehouse.columns import HAS_DIPLOMA, PROGRESS


def outcomes_by(df: DataFrame, *group_columns: str | Column) -> DataFrame:
    """Compute the outcome metrics per group, or as a single row if no grouping columns are given."""
    return df.groupBy(*group_columns).agg(
        F.count("*").alias("subscriptions"),
        F.avg(PROGRESS).alias("mean_progress"),
        F.avg(HAS_DIPLOMA).alias("diploma_rate"),
    )


def partial_aggregates_by(df: DataFrame, *group_columns: str | Column) -> DataFrame:
    """Compute additive totals per group, which `outcomes_from_partials` can roll up to any coarser grain."""
    return df.groupBy(*group_columns).agg(
        F.count("*").alias("cell_rows"),
        F.sum(PROGRESS).alias("cell_progress"),
        F.sum(HAS_DIPLOMA).alias("cell_diplomas"),
    )


def outcomes_from_partials() -> list[Column]:
    """Return aggregate expressions that derive the outcome metrics from `partial_aggregates_by` output."""
    return [
        F.expr("coalesce(sum(cell_rows), 0) AS subscriptions"),
        F.expr("sum(cell_progress) / sum(cell_rows) AS mean_progress"),
        F.expr("sum(cell_diplomas) / sum(cell_rows) AS diploma_rate"),
    ]
