"""Monthly snapshot fact table of subscription progress."""

import calendar
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.changes.updates import RECENCY_COLUMNS, get_valid_updates
from starmart.functions.dates import month_of, month_sequence
from starmart.operators.ordering import latest
from starmart.sources.datasets import load_like, store, table_path
from starmart.warehouse.columns import MEASURES, SUBSCRIPTION_KEY, zero_fill_measures

SNAPSHOT_TABLE = "month_end_progress"


def month_end_progress(updates: DataFrame) -> DataFrame:
    """Return the state of every updated subscription at each month end until it is cancelled."""
    changes = zero_fill_measures(get_valid_updates(updates)).select(
        *SUBSCRIPTION_KEY,
        month_of("changed_at").alias("month"),
        *RECENCY_COLUMNS,
        "cancelled",
        *MEASURES,
    )
    max_month = changes.agg(F.max("month")).scalar()
    # With one row per subscription and month, window partition size is bounded by the number of months.
    next_change_month = F.lead("month").over(
        Window.partitionBy(*SUBSCRIPTION_KEY).orderBy("month")
    )
    return (
        latest(changes, [*SUBSCRIPTION_KEY, "month"], RECENCY_COLUMNS)
        .withColumn(
            "holds_until", F.coalesce(F.add_months(next_change_month, -1), max_month)
        )
        .filter("NOT cancelled")
        .withColumn(
            "month", F.explode(month_sequence(F.col("month"), F.col("holds_until")))
        )
        .select(
            *SUBSCRIPTION_KEY,
            F.last_day("month").alias("month_end"),
            "update_id",
            *MEASURES,
        )
    )


def store_month_end_snapshots(
    updates: DataFrame, output_dir: str, month: date | None = None
) -> DataFrame:
    """Write the snapshots partitioned by month and return the full stored table.

    If `month` is given (as any date in that month), overwrite only that month's partition.
    """
    snapshots = month_end_progress(updates)
    if month is None:
        return store(snapshots, output_dir, SNAPSHOT_TABLE, partition_by=["month_end"])
    month_end = month.replace(day=calendar.monthrange(month.year, month.month)[1])
    partition_path = f"{table_path(output_dir, SNAPSHOT_TABLE)}/month_end={month_end}"
    month_snapshot = snapshots.filter(F.col("month_end") == month_end).drop("month_end")
    month_snapshot.write.mode("overwrite").parquet(partition_path)
    return load_like(snapshots, output_dir, SNAPSHOT_TABLE)
