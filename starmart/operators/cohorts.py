"""Cohort retention: active members per period, grouped by the period in which they first appeared."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def compute_cohort_activity(
    df: DataFrame, member_column: str, period: Column
) -> DataFrame:
    """Return (cohort, period, active, cohort_size, rate), ignoring rows with a null member or period.

    Rows are deduplicated by member and period first, so partitions of both windows have at most
    one row per period.
    """
    activity_df = df.select(member_column, period.alias("period")).distinct().dropna()
    return (
        activity_df.withColumn(
            "cohort", F.min("period").over(Window.partitionBy(member_column))
        )
        .groupBy("cohort", "period")
        .agg(F.count("*").alias("active"))
        .withColumn("cohort_size", F.max("active").over(Window.partitionBy("cohort")))
        .withColumn("rate", F.col("active") / F.col("cohort_size"))
    )
