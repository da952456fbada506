"""Queries for the five dashboard charts and the job that refreshes the stored chart tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.dashboard.measures import (
    partial_aggregates_by,
    outcomes_by,
    outcomes_from_partials,
)
from starmart.functions.dates import day_of
from starmart.operators.projection import union_all
from starmart.plans.checkpoints import scratch_scope
from starmart.plans.stages import stage
from starmart.sources.datasets import store
from starmart.warehouse.columns import HAS_DIPLOMA, START
from starmart.warehouse.jobs import FLAT_TABLE, rebuild_star
from starmart.warehouse.star import flatten_star


def subscription_kpis(df: DataFrame) -> DataFrame:
    """Return the headline KPIs: total subscriptions and mean progress."""
    return outcomes_by(df).drop("diploma_rate")


def diploma_completion(df: DataFrame) -> DataFrame:
    """Return the count and share of subscriptions by diploma flag. The diploma date is ignored."""
    return (
        partial_aggregates_by(df)
        .selectExpr(
            "stack(2, 1, cell_diplomas, 0, cell_rows - cell_diplomas) AS (has_diploma, subscriptions)",
            "cell_rows",
        )
        .filter("subscriptions > 0")
        .selectExpr(
            "has_diploma", "subscriptions", "subscriptions / cell_rows AS share"
        )
    )


def subscription_trend(df: DataFrame, grain: str = "month") -> DataFrame:
    """Count subscriptions by start week, month, quarter or year."""
    if grain not in ("week", "month", "quarter", "year"):
        raise ValueError(f"unknown grain: {grain}")
    period = F.trunc(day_of(START), grain).alias(f"start_{grain}")
    return df.groupBy(period).agg(F.count("*").alias("subscriptions"))


def progress_by_country(df: DataFrame) -> DataFrame:
    """Return the subscription count and mean progress by country, without normalizing spellings."""
    return outcomes_by(df, "country").drop("diploma_rate")


def gender_analysis(df: DataFrame) -> DataFrame:
    """Aggregate outcomes by gender, without normalizing spellings."""
    return outcomes_by(df, "student_gender")


def chart_tables(flat_df: DataFrame) -> DataFrame:
    """Aggregate outcomes by chart and category in a single pass over the input."""
    categories = {
        "diploma": F.col(HAS_DIPLOMA).cast("string"),
        "month": day_of(START).cast("string").substr(1, len("yyyy-MM")),
        "country": F.col("country"),
        "gender": F.col("student_gender"),
    }
    partials = partial_aggregates_by(
        flat_df, *(expr.alias(name) for name, expr in categories.items())
    )
    measure_columns = [name for name in partials.columns if name not in categories]
    unpivoted = partials.selectExpr("*", "string(NULL) AS total").unpivot(
        measure_columns, None, "chart", "category"
    )
    # A placeholder with null measures guarantees a total row for empty input without affecting the sums.
    placeholder = flat_df.sparkSession.range(1, numPartitions=1).selectExpr(
        "'total' AS chart"
    )
    return (
        union_all([unpivoted, placeholder])
        .groupBy("chart", "category")
        .agg(*outcomes_from_partials())
    )


def store_charts(flat_df: DataFrame, folder: str) -> DataFrame:
    with stage("charts"):
        return store(chart_tables(flat_df), folder, "charts", partition_by=["chart"])


def refresh_dashboard(
    raw: DataFrame,
    schema: str,
    folder: str,
    whole_keys: bool = False,
    extra_date_formats: Sequence[str] = (),
) -> DataFrame:
    """Rebuild the star tables in `schema`, then the flattened table and chart tables in `folder`."""
    with scratch_scope(raw.sparkSession):
        star = rebuild_star(raw, schema, whole_keys, extra_date_formats)
        with stage("flatten"):
            flat_df = store(flatten_star(star), folder, FLAT_TABLE)
        return store_charts(flat_df, folder)
