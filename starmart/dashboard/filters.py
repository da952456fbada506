"""The dashboard's four filters: country, industry, diploma status and start date range."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.dashboard.measures import partial_aggregates_by, outcomes_from_partials
from starmart.functions.dates import day_of
from starmart.operators.joins import lookup
from starmart.operators.projection import union_all
from starmart.warehouse.columns import HAS_DIPLOMA, START

# Maps each filtered column to the saved filter's array of allowed values.
_LIST_FILTERS = {"country": "countries", "industry": "industries"}


def apply_dashboard_filter(
    df: DataFrame,
    countries: Sequence[str] | None = None,
    industries: Sequence[str] | None = None,
    has_diploma: bool | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return the rows that match all given filters. None or an empty list disables a filter."""
    if countries:
        df = df.filter(F.col("country").isin(*countries))
    if industries:
        df = df.filter(F.col("industry").isin(*industries))
    if has_diploma is not None:
        df = df.filter(F.col(HAS_DIPLOMA) == int(has_diploma))
    if first_day is not None:
        df = df.filter(day_of(START) >= first_day)
    if last_day is not None:
        df = df.filter(day_of(START) <= last_day)
    return df


def saved_filter_outcomes(df: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute the outcomes for each saved filter in `filters`.

    To avoid a cross join, rows are pre-aggregated by start date and diploma flag over every grouping
    set of country and industry, with rolled-up columns acting as wildcards. Each filter then joins
    only the aggregates it matches.
    """
    wildcard_columns = [f"any_{column}" for column in _LIST_FILTERS]
    base_keys = ["start_day", HAS_DIPLOMA]
    partials = (
        partial_aggregates_by(
            df, *_LIST_FILTERS, day_of(START).alias("start_day"), HAS_DIPLOMA
        )
        .groupingSets(
            [
                [*base_keys, *extra_keys]
                for extra_keys in ([], ["country"], ["industry"], _LIST_FILTERS)
            ],
            *base_keys,
            *_LIST_FILTERS,
        )
        .agg(
            *(
                F.expr(f"grouping({column}) = 1 AS any_{column}")
                for column in _LIST_FILTERS
            ),
            *(
                F.sum(measure).alias(measure)
                for measure in ("cell_rows", "cell_progress", "cell_diplomas")
            ),
        )
    )

    exploded_filters = filters
    for column, array_column in _LIST_FILTERS.items():
        exploded_filters = (
            exploded_filters.withColumn(
                f"any_{column}", F.zeroifnull(F.array_size(array_column)) == 0
            )
            .withColumn(column, F.explode_outer(F.array_distinct(array_column)))
            .filter(f"any_{column} OR {column} IS NOT NULL")
        )
    join_condition = F.expr(f"""
        (has_diploma IS NULL OR int(has_diploma) = {HAS_DIPLOMA})
        AND (date_range.first_day IS NULL OR start_day >= date_range.first_day)
        AND (date_range.last_day IS NULL OR start_day <= date_range.last_day)""")
    matched = lookup(
        partials,
        exploded_filters,
        [*_LIST_FILTERS, *wildcard_columns],
        "inner",
        join_condition,
    )
    filter_ids = filters.select("filter_id")
    return (
        union_all([matched, filter_ids])
        .groupBy("filter_id")
        .agg(*outcomes_from_partials())
    )
