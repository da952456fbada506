"""Joins against lookup tables whose size is not known in advance.

No table is broadcast without a size check. Spark broadcasts a lookup table that it measures to be
small and otherwise shuffles both sides, where adaptive query execution (AQE) splits skewed partitions.

AQE won't split a partition that the join shares with an aggregation on the same key, such as the
one that deduplicated the lookup table. The joins here compare expressions of their join keys, so
they never reuse another operator's partitioning.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.plans.partitions import build_lookup_table

_BROADCAST_BYTES = 64 << 20
_BYTES_PER_KEY_COLUMN = 32


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join on the shared `keys` with null-safe equality, keeping the key columns of `df`."""
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    if condition is not None:
        join_condition &= condition
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_on_id(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a single integer id, which Spark hashes and sorts fastest. Null ids never match."""
    key_alias = f"_lookup_{key}"
    join_condition = F.expr(f"~`{key}` = ~`{key_alias}`")
    return df.join(
        lookup_df.withColumnRenamed(key, key_alias), join_condition, how
    ).drop(key_alias)


def lookup_surrogate_key(
    df: DataFrame, dimension: DataFrame, natural_key: Sequence[str], key: str
) -> DataFrame:
    """Add the dimension's surrogate `key` by joining on `natural_key`.

    A row is repeated for every match, and gets a null key if there is none.
    """
    return lookup(df, dimension.select(*natural_key, key), natural_key)


def lookup_role_playing_keys(
    df: DataFrame,
    dimension: DataFrame,
    value_col: str,
    key: str,
    roles: Mapping[str, str],
) -> DataFrame:
    """Look up surrogate keys in a role-playing dimension. `roles` maps input columns to output keys."""
    for column, role_key in roles.items():
        role_dimension = dimension.withColumnsRenamed(
            {value_col: column, key: role_key}
        )
        df = lookup_surrogate_key(df, role_dimension, [column], role_key)
    return df


def join_dimension(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Add dimension attributes to the facts with a left join on the surrogate `key`."""
    return facts.join(dimension, key, "left")


def filter_by_foreign_keys(df: DataFrame, **parent_tables: DataFrame) -> DataFrame:
    """Keep the rows whose id in each named column exists in the same column of its parent table."""
    for column, parent_df in parent_tables.items():
        df = join_on_id(df, build_lookup_table(parent_df.select(column)), column)
    return df


def key_stats_aggregates(keys_df: DataFrame) -> list[Column]:
    """Return aggregates for the estimated broadcast bytes of `keys_df` and its first column's min and max."""
    leading_key = F.col(keys_df.columns[0])
    string_sizes = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in keys_df.dtypes
        if dtype == "string"
    ]
    row_bytes = F.expr(
        " + ".join([str(_BYTES_PER_KEY_COLUMN * len(keys_df.columns)), *string_sizes])
    )
    return [F.zeroifnull(F.sum(row_bytes)), F.min(leading_key), F.max(leading_key)]


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key_stats: Sequence = (), exact: bool = True
) -> DataFrame:
    """Filter a large table with a null-safe semi join on all columns of `keys_df`.

    `keys_df` is read twice, so it should be cheap to read. Unless it is too large to broadcast, `df`
    is only scanned and never shuffled. A range filter on the first key column (numeric or string) is
    pushed down to that scan, which enables file skipping if the table is clustered by that column.

    Pass precomputed `key_stats_aggregates` values as `key_stats` to save one read. If `exact` is
    false and the keys are too large to broadcast, only the range filter is applied, avoiding a shuffle.
    """
    leading_key = F.col(keys_df.columns[0])
    size_bytes, min_key, max_key = (
        key_stats or keys_df.agg(*key_stats_aggregates(keys_df)).first()
    )
    in_range = df.filter(leading_key.between(min_key, max_key) | leading_key.isNull())
    if size_bytes <= _BROADCAST_BYTES:
        return lookup(in_range, F.broadcast(keys_df), keys_df.columns, "left_semi")
    return (
        lookup(in_range, keys_df.distinct(), keys_df.columns, "left_semi")
        if exact
        else in_range
    )


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, key_stats: Sequence = ()
) -> DataFrame:
    """Return the `incoming` rows not in `existing`, compared on the incoming columns. Duplicates are kept."""
    columns = incoming.columns
    candidates = filter_by_keys(
        existing.select(*columns), incoming, key_stats, exact=False
    )
    return lookup(incoming, candidates, columns, "left_anti")
