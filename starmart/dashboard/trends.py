"""Subscription time series. Window functions here run over date-level aggregates, never raw rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import day_of, month_of, month_sequence
from starmart.operators.intervals import merge_intervals
from starmart.operators.joins import lookup
from starmart.operators.projection import union_all
from starmart.plans.checkpoints import Checkpoint
from starmart.warehouse.columns import DIPLOMA_DATE, END, HAS_DIPLOMA, START


def country_trend_growth(df: DataFrame) -> DataFrame:
    """Return zero-filled monthly starts per country with running total, moving average and YoY growth."""
    monthly_counts = Checkpoint(
        df.groupBy("country", month_of(START).alias("start_month"))
        .agg(F.count("*").alias("subscriptions"))
        .filter("start_month IS NOT NULL"),
        first=F.min("start_month").cast("string"),
        last=F.max("start_month").cast("string"),
    )
    months = month_sequence(
        F.lit(monthly_counts["first"]).cast("date"),
        F.lit(monthly_counts["last"]).cast("date"),
    )
    date_spine_df = (
        monthly_counts.rows.select("country")
        .distinct()
        .withColumn("start_month", F.explode(months))
    )

    month_window = Window.partitionBy("country").orderBy("start_month")
    prior_year_count = F.lag("subscriptions", 12).over(month_window)
    return (
        lookup(date_spine_df, monthly_counts.rows, ["country", "start_month"])
        .withColumn("subscriptions", F.zeroifnull("subscriptions"))
        .withColumns(
            {
                "running_total": F.sum("subscriptions").over(month_window),
                "moving_mean": F.avg("subscriptions").over(
                    month_window.rowsBetween(-2, 0)
                ),
                "yearly_growth": F.try_divide(
                    F.col("subscriptions") - prior_year_count, prior_year_count
                ),
            }
        )
    )


def active_subscriptions_daily(df: DataFrame) -> DataFrame:
    """Count active subscriptions and distinct active students per country and day.

    Each interval emits +1 on its first day and -1 on the day after its last. The counts are running
    sums of these deltas, so the cost doesn't grow with course length.
    """
    intervals_df = df.select(
        "country",
        "student",
        day_of(START).alias("first_day"),
        day_of(END).alias("last_day"),
    ).filter("first_day <= last_day")
    enrolments_df = merge_intervals(
        intervals_df.filter("student IS NOT NULL"),
        ["country", "student"],
        "first_day",
        "last_day",
    )
    intervals_by_metric = {
        "active_subscriptions": intervals_df,
        "active_students": enrolments_df,
    }
    deltas_df = union_all(
        source_df.selectExpr(
            "country", f"stack(2, first_day, 1, last_day + 1, -1) AS (day, {metric})"
        )
        for metric, source_df in intervals_by_metric.items()
    )

    day_window = Window.partitionBy("country").orderBy("day")
    return (
        deltas_df.groupBy("country", "day")
        .agg(
            *(
                F.sum(F.zeroifnull(metric)).alias(metric)
                for metric in intervals_by_metric
            )
        )
        .withColumns(
            {metric: F.sum(metric).over(day_window) for metric in intervals_by_metric}
        )
        .withColumn("until", F.lead("day").over(day_window) - 1)
        .filter("active_subscriptions > 0")
        .select(
            "country",
            F.explode(F.sequence("day", "until")).alias("active_day"),
            *intervals_by_metric,
        )
    )


def monthly_starts_ends_diplomas(df: DataFrame) -> DataFrame:
    """Count subscription starts, ends and earned diplomas per track and calendar month."""
    event_months = {
        "starts": month_of(START),
        "ends": month_of(END),
        "diplomas": F.when(F.col(HAS_DIPLOMA) == 1, month_of(DIPLOMA_DATE)),
    }
    events = F.posexplode(F.array(*event_months.values())).alias(
        "kind", "calendar_month"
    )
    return (
        df.select("track_name", events)
        .filter("calendar_month IS NOT NULL")
        .groupBy("track_name", "calendar_month")
        .agg(
            *(
                F.count_if(F.col("kind") == index).alias(metric)
                for index, metric in enumerate(event_months)
            )
        )
    )
