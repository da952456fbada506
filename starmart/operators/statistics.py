"""Exact whole-table medians and modes for columns of any cardinality.

Spark's built-in `median` and `mode` collect every distinct value in one task. These implementations
count each value first and then work only on the counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import epoch_seconds, from_epoch_seconds
from starmart.operators.joins import lookup
from starmart.operators.projection import unpivot, union_all

# Buckets are 0.01% wide: about two days for a present-day timestamp, or 0.001 for a value near 10.
_BUCKETS_PER_LOG_UNIT = 10_000


def _value_counts(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    counts = unpivot(df, values, "name", "value").groupBy("name", "value").count()
    return counts.filter(F.col("value").isNotNull())


def _cumulative_count_before(partition_by: Sequence[str], order_by: str) -> Column:
    return F.sum("count").over(
        Window.partitionBy(*partition_by).orderBy(order_by)
    ) - F.col("count")


def _compute_medians(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Find the log-scale buckets that contain the median rank, then the middle values within them."""
    bucket = F.floor(
        F.signum("value") * F.log1p(F.abs("value")) * _BUCKETS_PER_LOG_UNIT
    )
    counts = _value_counts(df, values).withColumn("band", bucket)
    contains_median = "2 * below <= total AND total <= 2 * (below + count)"
    median_buckets = (
        counts.groupBy("name", "band")
        .agg(F.sum("count").alias("count"))
        .withColumn("below", _cumulative_count_before(["name"], "band"))
        .withColumn("total", F.sum("count").over(Window.partitionBy("name")))
        .filter(contains_median)
        .drop("count")
    )
    # Safe to broadcast: at most two buckets per column contain a middle value.
    return (
        lookup(counts, F.broadcast(median_buckets), ["name", "band"], "inner")
        .withColumn(
            "below",
            F.col("below") + _cumulative_count_before(["name", "band"], "value"),
        )
        .filter(contains_median)
        .select("name", F.col("value").alias("middle_value"))
    )


def fill_statistics(
    df: DataFrame, medians: Sequence[str] = (), modes: Sequence[str] = ()
) -> DataFrame:
    """Return one row with the median or mode of each named column, under that column's name.

    Medians apply to numbers or timestamps and average the two middle values of an even count. Modes
    apply to strings, with ties broken by the lowest value. An empty or all-null column yields null.
    """
    timestamp_cols = {name for name, dtype in df.dtypes if dtype == "timestamp_ntz"}
    candidates, statistics = [], {}
    if medians:
        numeric_values = {
            name: (
                epoch_seconds(name)
                if name in timestamp_cols
                else F.col(name).cast("double")
            )
            for name in medians
        }
        candidates.append(_compute_medians(df, numeric_values))
    if modes:
        candidates.append(_value_counts(df, {name: F.col(name) for name in modes}))
    for name in medians:
        median = F.avg(F.when(F.col("name") == name, F.col("middle_value")))
        statistics[name] = (
            from_epoch_seconds(median) if name in timestamp_cols else median
        )
    for name in modes:
        sort_key = F.when(F.col("name") == name, F.struct(-F.col("count"), "value"))
        statistics[name] = F.min(sort_key)["value"]
    return union_all(candidates).agg(
        *(value.alias(name) for name, value in statistics.items())
    )
