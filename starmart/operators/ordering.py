"""Row numbers and running aggregates that never put a whole table or a whole group in one task.

A window function needs each of its groups in one task. Here the rows are range-partitioned into
sorted, evenly sized partitions instead, so a skewed group spans many partitions, and only one
summary row per partition boundary is passed between them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.plans.checkpoints import materialize

# `monotonically_increasing_id` stores the row index within a partition in its lowest 33 bits.
_ROW_MASK = (1 << 33) - 1


def _range_partition_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add the partition id `_slice` and row index `_place`. Materialized because range bounds are sampled."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_MASK)
    return materialize(
        sorted_df.withColumns({"_slice": F.spark_partition_id(), "_place": row_index})
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], name: str, first: int = 1
) -> DataFrame:
    """Prepend a column of consecutive row numbers. `order_by` must have no ties."""
    partitioned = _range_partition_rows(df, order_by)
    sizes = dict(partitioned.groupBy("_slice").count().collect())
    return partitioned.select(
        (_partition_offset(sizes, first) + F.col("_place")).alias(name), *df.columns
    )


def allocate_number_ranges(
    df: DataFrame, order_by: Sequence[str], name: str, count: Column
) -> tuple[DataFrame, int]:
    """Reserve `count` consecutive numbers per row. Return the rows with their range starts, and the total."""
    partitioned = _range_partition_rows(df, order_by)
    sizes = dict(partitioned.groupBy("_slice").agg(F.sum(count)).collect())
    row_offset = (
        F.sum(count).over(Window.partitionBy("_slice").orderBy("_place")) - count
    )
    return partitioned.select(
        (_partition_offset(sizes, 1) + row_offset).alias(name), *df.columns
    ), sum(sizes.values())


def _partition_offset(sizes: dict[int, int], first: int) -> Column:
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=first
    )
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]")


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows strictly before, or strictly after, a row in its group."""

    value: Column
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(self, value: Column, partition_by: Sequence[str], order_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(
            F.desc(order_by) if self.looks_ahead else order_by
        )
        return self.fold(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def sum_before(value: Column) -> RunningAggregate:
    """Return a running sum over the preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry)
    )


def max_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def previous_row(*columns: str) -> RunningAggregate:
    """Return the previous row's `columns` as a struct, like `lag`. Null for the first row."""
    return max_before(F.struct("_slice", "_place", *columns))


def add_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within each `group_by` group, ordered by `order_by`."""
    partitioned = _range_partition_rows(df, [*group_by, *order_by])
    local_group_keys = ["_slice", *group_by]

    # A group crosses a partition boundary only if it contains a partition's first row, so both
    # broadcasts hold at most two rows per partition.
    boundary_groups = partitioned.filter(F.col("_place") == 0).select(*group_by)
    partial_aggs = (
        lookup(partitioned, F.broadcast(boundary_groups), group_by, "left_semi")
        .groupBy(*local_group_keys)
        .agg(*(agg.fold(agg.value).alias(name) for name, agg in aggregates.items()))
    )
    carry_aggs = partial_aggs.select(
        *local_group_keys,
        *(
            agg.over(F.col(name), group_by, "_slice").alias(f"_{name}")
            for name, agg in aggregates.items()
        ),
    )

    local_aggs = partitioned.withColumns(
        {
            name: agg.over(agg.value, local_group_keys, "_place")
            for name, agg in aggregates.items()
        }
    )
    return lookup(local_aggs, F.broadcast(carry_aggs), local_group_keys).select(
        *df.columns,
        *(
            agg.combine(F.col(name), F.col(f"_{name}")).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row for each key, ordered by `order_by` with nulls first.

    `aggregates` are computed over all of the key's rows and add or replace columns. Using an
    aggregation reduces skewed keys on the map side, before the shuffle.
    """
    struct_cols = [
        *order_by,
        *(name for name in df.columns if name not in {*keys, *order_by, *aggregates}),
    ]
    fields = ", ".join(f"`{name}`" for name in struct_cols)
    grouped = df.groupBy(*keys).agg(
        F.expr(f"max(struct({fields})) AS _last"),
        *(agg.alias(name) for name, agg in aggregates.items()),
    )
    output_cols = dict.fromkeys([*df.columns, *aggregates])
    return grouped.selectExpr(
        *(
            f"_last.`{name}`" if name in struct_cols else f"`{name}`"
            for name in output_cols
        )
    )
