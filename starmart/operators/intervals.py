"""Time interval operators. Data per key in a task is bounded by the date range, not the row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import day_of, days
from starmart.operators.joins import lookup
from starmart.plans.partitions import get_rows_per_task, estimate_tasks_for_tables

# Number of salt buckets: each key's events are aggregated to daily counts in up to this many tasks.
_LANES = 64


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start_column: str,
    end_column: str,
    gap_days: int = 1,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `gap_days` apart, summing the `sums` columns.

    Intervals that start on the same day always merge, so they are pre-aggregated before the window.
    """
    if gap_days < 1:
        raise ValueError("gap_days must be at least 1")
    aggregates = [
        F.min(start_column).alias(start_column),
        F.max(end_column).alias(end_column),
        *(F.sum(name).alias(name) for name in sums),
    ]
    window = Window.partitionBy(*keys).orderBy(start_column)
    previous_max_end = F.max(end_column).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.groupBy(*keys, day_of(start_column).alias("_day"))
        .agg(*aggregates)
        .withColumn(
            "_after_gap", F.col(start_column) > previous_max_end + days(gap_days)
        )
        .withColumn("_chain", F.count_if("_after_gap").over(window))
        .groupBy(*keys, "_chain")
        .agg(*aggregates)
        .drop("_chain")
    )


def count_distinct_in_ranges(
    ranges_df: DataFrame,
    events_df: DataFrame,
    key: str | Sequence[str],
    item_column: str,
    output_column: str,
    num_partitions: int | None = None,
    most_events: int | None = None,
) -> DataFrame:
    """Add to each range the count of distinct items among its key's events in that range.

    Ranges run from `first_day` to `last_day` inclusive, and events have a `day`. An item is counted
    on its first day in a range, identified by the date of its previous occurrence. Ranges therefore
    join to daily counts rather than raw events. By default `num_partitions` scales with the event count.

    Salting a key's events across tasks requires a second shuffle. It is skipped if `most_events`, the
    maximum event count for any key, is given and is small relative to the target rows per task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    num_partitions = num_partitions or estimate_tasks_for_tables(events_df)

    def count_by_day(df: DataFrame, *group_columns: str) -> DataFrame:
        previous_day = F.lag("day").over(
            Window.partitionBy(*group_columns, item_column).orderBy("day")
        )
        return (
            df.select(*group_columns, item_column, "day")
            .repartition(num_partitions, *group_columns)
            .withColumn("seen_before", previous_day)
            .filter("day IS DISTINCT FROM seen_before")
            .groupBy(*group_columns, "day", "seen_before")
            .count()
        )

    if most_events is not None and 10 * most_events <= get_rows_per_task(
        events_df.sparkSession
    ):
        daily_counts_df = count_by_day(events_df, *keys)
    else:
        daily_counts_df = (
            count_by_day(
                events_df.withColumn(
                    "lane", F.pmod(F.xxhash64(item_column), F.lit(_LANES))
                ),
                *keys,
                "lane"
            )
            .repartition(num_partitions, *keys)
            .groupBy(*keys, "day", "seen_before")
            .agg(F.sum("count").alias("count"))
        )
    range_keys = [*keys, "first_day", "last_day"]
    range_counts_df = (
        ranges_df.select(*range_keys)
        .filter("first_day <= last_day")
        .repartition(num_partitions, *keys)
        .distinct()
        .join(daily_counts_df, keys)
        .filter("day BETWEEN first_day AND last_day")
        .filter("seen_before IS NULL OR seen_before < first_day")
        .groupBy(*range_keys)
        .agg(F.sum("count").alias(output_column))
    )
    return lookup(ranges_df, range_counts_df, range_keys).withColumn(
        output_column, F.zeroifnull(output_column)
    )
