"""Shuffles that scale the number of tasks with the row count to keep per-task memory bounded.

Spark sizes partitions by their compressed bytes. A row of ids compresses to a few bytes but takes
ten times that in a hash table or a sort, and row fan-out isn't accounted for at all.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ROWS_PER_TASK_KEY = "spark.starmart.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000
_MIN_ROWS_PER_CORE = 20_000
# After a shuffle into one partition, Spark would keep every later step in that task too.
_MIN_TASKS = 2


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(_ROWS_PER_TASK_KEY, str(_DEFAULT_ROWS_PER_TASK)))


def estimate_task_count(spark: SparkSession, row_count: float) -> int:
    """Estimate the tasks needed for `row_count` rows, with at least one per core unless the input is small."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / _MIN_ROWS_PER_CORE)
    )
    return max(
        _MIN_TASKS, usable_cores, math.ceil(row_count / get_rows_per_task(spark))
    )


def estimate_tasks_for_tables(*tables: DataFrame, fan_out: int = 1) -> int:
    """Estimate the task count if each row becomes `fan_out` rows. `tables` should be cheap to count."""
    return estimate_task_count(
        tables[0].sparkSession, fan_out * sum(table.count() for table in tables)
    )


def deduplicate_rows(df: DataFrame, num_tasks: int) -> DataFrame:
    return df.repartition(num_tasks, *df.columns).distinct()


def sum_by_key(df: DataFrame, key: str, num_tasks: int, **amounts: Column) -> DataFrame:
    """Sum `amounts` per key in two phases to spread skewed keys across tasks. Output is partitioned by `key`."""
    sums = [F.sum(name).alias(name) for name in amounts]
    amount_cols = (amount.alias(name) for name, amount in amounts.items())
    salted = df.select(key, F.spark_partition_id().alias("_origin"), *amount_cols)
    subtotals = (
        salted.repartition(num_tasks, key, "_origin").groupBy(key, "_origin").agg(*sums)
    )
    return subtotals.repartition(num_tasks, key).groupBy(key).agg(*sums)


def hint_hash_join(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a shuffle hash join with `df` as the build side, so the other side is streamed unsorted.

    `df` should have few rows per key. A small table gets no hint, so Spark can broadcast it.
    """
    return (
        df
        if 5 * row_count <= get_rows_per_task(df.sparkSession)
        else df.hint("shuffle_hash")
    )


def build_lookup_table(df: DataFrame) -> DataFrame:
    """Deduplicate `df` and apply `hint_hash_join` for a join with a much larger table."""
    row_count = df.count()
    return hint_hash_join(
        deduplicate_rows(df, estimate_task_count(df.sparkSession, row_count)), row_count
    )
