"""Student journey metrics: cohort retention, time to diploma, churn funnel and track transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import day_of, timestamp_literal, month_of
from starmart.operators.cohorts import compute_cohort_activity
from starmart.operators.ordering import latest, previous_row, add_running_aggregates
from starmart.warehouse.columns import (
    DIPLOMA_DATE,
    END,
    HAS_DIPLOMA,
    PROGRESS,
    ROW_NO,
    START,
    SUBSCRIPTION_KEY,
)

FUNNEL_STAGES = (
    "true",
    f"{PROGRESS} > 0",
    *(f"{PROGRESS} >= {threshold}" for threshold in (0.25, 0.5, 0.75, 1)),
    f"{PROGRESS} >= 1 AND {HAS_DIPLOMA} = 1",
)


def cohort_return_rates(df: DataFrame) -> DataFrame:
    """Group students by first start month and compute the share that starts again in each later month."""
    return compute_cohort_activity(df, "student", month_of(START)).selectExpr(
        "cohort AS cohort_month",
        "12 * (year(period) - year(cohort)) + month(period) - month(cohort) AS months_since",
        "active AS starting_students",
        "cohort_size",
        "rate AS return_rate",
    )


def time_to_diploma(df: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of days to diploma by track and schedule.

    Graduates are pre-aggregated by duration in days to bound the percentile's memory use.
    """
    course_key = ["track_name", "product_schedule"]
    return (
        df.filter(F.col(HAS_DIPLOMA) == 1)
        .groupBy(
            *course_key, F.datediff(day_of(DIPLOMA_DATE), day_of(START)).alias("days")
        )
        .count()
        .filter("days >= 0")
        .groupBy(*course_key)
        .agg(
            F.sum("count").alias("graduates"),
            F.expr("sum(days * count) / sum(count) AS mean_days"),
            F.percentile("days", 0.5, F.col("count")).alias("median_days"),
            F.percentile("days", 0.9, F.col("count")).alias("p90_days"),
        )
    )


def churn_funnel(df: DataFrame, ended_before: str) -> DataFrame:
    """Count the ended subscriptions that reach each of `FUNNEL_STAGES` by track, with drop-off rates."""
    stage_counts = F.array(
        *(F.count_if(F.expr(condition)) for condition in FUNNEL_STAGES)
    )
    previous_count = F.get("counts", F.col("stage") - 1)
    return (
        df.filter(F.col(END) < timestamp_literal(ended_before))
        .groupBy("track_name")
        .agg(stage_counts.alias("counts"))
        .select("*", F.posexplode("counts").alias("stage", "reached"))
        .withColumn(
            "drop_rate", F.try_divide(previous_count - F.col("reached"), previous_count)
        )
        .drop("counts")
    )


def track_transitions(df: DataFrame) -> DataFrame:
    """Return the count, share and mean gap in days of transitions between students' consecutive tracks."""
    complete_rows = df.select(*SUBSCRIPTION_KEY, ROW_NO, "track_name", START).dropna()
    subscriptions = latest(complete_rows, SUBSCRIPTION_KEY, [ROW_NO]).drop("group_name")
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_track"))
    return (
        add_running_aggregates(
            subscriptions,
            ["student"],
            [START, ROW_NO],
            earlier=previous_row("track_name", START),
        )
        .filter("earlier IS NOT NULL")
        .groupBy(
            F.col("earlier.track_name").alias("from_track"),
            F.col("track_name").alias("to_track"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.avg(F.datediff(day_of(START), day_of(f"earlier.{START}"))).alias(
                "mean_gap_days"
            ),
        )
        .withColumn("share", F.col("transitions") / total_outgoing)
        .select("from_track", "to_track", "transitions", "share", "mean_gap_days")
    )
