"""Schema, primary key and foreign key constraints that file-based storage can't enforce."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.partitions import (
    deduplicate_rows,
    estimate_tasks_for_tables,
    sum_by_key,
)


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns. `missing` lists all of them."""

    def __init__(self, missing: Sequence[str], source: str):
        super().__init__(f"{source} lacks the columns {', '.join(missing)}")
        self.missing = list(missing)


def require_names(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise a single MissingColumnsError listing any `required` names not `available` in `source`."""
    available_names = set(available)
    missing = [name for name in required if name not in available_names]
    if missing:
        raise MissingColumnsError(missing, source)


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Validate that `df` has all `columns` (case-sensitive) and return it unchanged."""
    require_names(df.columns, columns, "the table")
    return df


def _count_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(F.col(key).alias("key_value")).agg(
        F.count("*").alias("row_count")
    )


def find_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return (key_value, row_count) for null and duplicate keys."""
    return _count_by_key(df, key).filter("key_value IS NULL OR row_count > 1")


def find_foreign_key_violations(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, primary_key: str
) -> DataFrame:
    """Return (key_value, row_count) for each non-null foreign key missing from the parent table.

    Both sides are reduced to one row per key before the join, so hot keys don't cause skew.
    """
    num_partitions = estimate_tasks_for_tables(child_df, parent_df)
    parent_keys_df = deduplicate_rows(
        parent_df.select(F.col(primary_key).alias("key_value")), num_partitions
    )
    child_keys_df = child_df.select(F.col(foreign_key).alias("key_value"))
    child_counts_df = sum_by_key(
        child_keys_df, "key_value", num_partitions, row_count=F.lit(1)
    ).filter("key_value IS NOT NULL")
    return child_counts_df.join(parent_keys_df, "key_value", "left_anti")
