"""Outcome metrics broken down by student demographics, location and instructor."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.dashboard.measures import (
    partial_aggregates_by,
    outcomes_by,
    outcomes_from_partials,
)
from starmart.functions.dates import completed_years
from starmart.operators.joins import lookup
from starmart.plans.checkpoints import materialize
from starmart.plans.partitions import estimate_tasks_for_tables
from starmart.sources.datasets import store
from starmart.warehouse.cleaning import impute_missing_values
from starmart.warehouse.columns import (
    BIRTH,
    EXPERIENCE,
    HAS_DIPLOMA,
    START,
    parse_for_reporting,
)

HIERARCHY = ("country", "hackerspace", "track_name", "group_name")


def cohort_demographics(
    df: DataFrame, demographic_column: str = "industry"
) -> DataFrame:
    """Aggregate outcomes by start month and a demographic column."""
    cohort_columns = F.year(START).alias("start_year"), F.month(START).alias(
        "start_month"
    )
    return outcomes_by(df, *cohort_columns, demographic_column)


def age_band_outcomes(df: DataFrame, band_width: int = 5) -> DataFrame:
    """Aggregate outcomes by age band at the start date and experience band. Nulls form their own band."""

    def bucketize(years: Column) -> Column:
        return F.try_multiply(F.floor(years / band_width), F.lit(band_width))

    return outcomes_by(
        df,
        bucketize(completed_years(BIRTH, START)).cast("int").alias("age_from"),
        bucketize(F.col(EXPERIENCE)).alias("experience_from"),
    )


def dashboard_cube(df: DataFrame) -> DataFrame:
    """Build a cube of outcomes and distinct student counts over country, industry, diploma and year.

    `rolled_up` is a bitmask of the rolled-up columns: 8, 4, 2 and 1 respectively.
    """
    grouping_bits = {"country": 8, "industry": 4, "has_diploma": 2, "start_year": 1}
    cube_input = df.withColumns(
        {"has_diploma": F.col(HAS_DIPLOMA), "start_year": F.year(START)}
    )
    # `cube` would shuffle sixteen copies of each student's partial aggregates for the distinct count.
    # Exploding preserves the partitioning by student, so only the totals are shuffled.
    return (
        partial_aggregates_by(cube_input, "student", *grouping_bits)
        .repartition(
            estimate_tasks_for_tables(df, fan_out=2 ** len(grouping_bits)), "student"
        )
        .selectExpr(
            "*", f"explode(sequence(0, {sum(grouping_bits.values())})) AS rolled_up"
        )
        .withColumns(
            {
                name: F.expr(f"IF(rolled_up & {bit} = 0, {name}, NULL)")
                for name, bit in grouping_bits.items()
            }
        )
        .groupBy("rolled_up", *grouping_bits)
        .agg(
            *outcomes_from_partials(),
            F.count_distinct("student").alias("unique_students"),
        )
    )


def refresh_cube(
    raw: DataFrame, folder: str, extra_date_formats: Sequence[str] = ()
) -> DataFrame:
    """Rebuild the stored cube from an extract, imputing missing industries and start dates."""
    imputed = impute_missing_values(
        parse_for_reporting(raw, extra_date_formats), ["industry", START]
    )
    return store(dashboard_cube(imputed), folder, "dashboard_cube")


def offering_rollup(df: DataFrame) -> DataFrame:
    """Roll up outcomes from groups to the grand total, with each row's share of its parent's subscriptions."""
    depth = len(HIERARCHY) - F.bit_count(F.grouping_id())
    levels = materialize(
        partial_aggregates_by(df, *HIERARCHY)
        .rollup(*HIERARCHY)
        .agg(depth.alias("depth"), *outcomes_from_partials())
    )

    def build_parent_key(depth_expr: str) -> Column:
        path_expr = f"slice(array({', '.join(HIERARCHY)}), 1, {depth_expr})"
        return F.expr(f"CASE WHEN {depth_expr} >= 0 THEN {path_expr} END AS parent")

    # The number of groups per track is unbounded, so get parent totals with a join instead of a window.
    parents = levels.filter(F.col("depth") < len(HIERARCHY)).select(
        build_parent_key("depth"), F.col("subscriptions").alias("in_parent")
    )
    return (
        levels.select("*", build_parent_key("depth - 1"))
        .join(parents, "parent", "left")
        .selectExpr(
            "depth",
            *HIERARCHY,
            "subscriptions",
            "mean_progress",
            "diploma_rate",
            "subscriptions / in_parent AS share_of_parent",
        )
    )


def instructor_scorecard(df: DataFrame) -> DataFrame:
    """Rank instructors by diploma rate within each country, with the expected rate for their track mix."""
    instructor_key = ["country", "instructor_full_name"]
    partials = materialize(
        partial_aggregates_by(df, *instructor_key, "track_name", "group_name")
    )
    track_rates = partials.groupBy("track_name").agg(
        F.expr("sum(cell_diplomas) / sum(cell_rows) AS track_rate")
    )
    scorecards = materialize(
        lookup(
            partials.filter("instructor_full_name IS NOT NULL"),
            track_rates,
            ["track_name"],
        )
        .groupBy(*instructor_key)
        .agg(
            *outcomes_from_partials(),
            F.count_distinct("group_name").alias("group_count"),
            F.expr("sum(cell_rows * track_rate) / sum(cell_rows) AS expected_rate"),
        )
    )
    # Window over each country's distinct rates, since there are far fewer of them than instructors.
    rank_window = Window.partitionBy("country").orderBy(F.desc("diploma_rate"))
    ranks = (
        scorecards.groupBy("country", "diploma_rate")
        .count()
        .withColumn(
            "country_rank", F.sum("count").over(rank_window) - F.col("count") + 1
        )
        .drop("count")
    )
    return lookup(scorecards, ranks, ["country", "diploma_rate"])
