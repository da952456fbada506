"""Dashboard queries over a dataset directory. Any output is written to scratch storage.

Except for `refresh_dashboard`, these count each extract row once and don't need the star schema.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.dashboard import breakdowns, charts, filters, journeys, trends
from starmart.operators.sampling import stratified_sample
from starmart.plans.checkpoints import scratch_path
from starmart.sources.datasets import EXTRACT_END_DATE, load
from starmart.sources.tables import create_scratch_schema
from starmart.warehouse.cleaning import impute_missing_values
from starmart.warehouse.columns import (
    MEASURES,
    PROGRESS,
    ROW_NO,
    START,
    parse_for_reporting,
)


def _load_dashboard_rows(
    spark: SparkSession, data_dir: str, *impute_columns: str
) -> DataFrame:
    df = parse_for_reporting(load(spark, data_dir, "raw_subscriptions"))
    return impute_missing_values(df, impute_columns) if impute_columns else df


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and return all five chart tables from the flattened star schema."""
    raw_df = load(spark, data_dir, "raw_subscriptions")
    return charts.refresh_dashboard(
        raw_df, create_scratch_schema(spark), scratch_path(spark, "dashboard")
    )


def subscription_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total subscription count and mean progress."""
    return charts.subscription_kpis(_load_dashboard_rows(spark, data_dir))


def diploma_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of subscriptions with and without a diploma."""
    return charts.diploma_completion(_load_dashboard_rows(spark, data_dir))


def subscription_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscriptions per start month, imputing missing start dates with the median."""
    return charts.subscription_trend(_load_dashboard_rows(spark, data_dir, START))


def progress_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscription count and mean progress per country."""
    return charts.progress_by_country(_load_dashboard_rows(spark, data_dir))


def gender_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes by gender, imputing missing genders with the mode."""
    return charts.gender_analysis(
        _load_dashboard_rows(spark, data_dir, "student_gender")
    )


def graduates_since(
    spark: SparkSession, data_dir: str, first_day: date = date(2022, 1, 1)
) -> DataFrame:
    """Return the dashboard rows for graduates who started on or after `first_day`."""
    df = _load_dashboard_rows(spark, data_dir, "industry", START)
    filtered_df = filters.apply_dashboard_filter(
        df, has_diploma=True, first_day=first_day
    )
    return filtered_df.select(ROW_NO, "country", "industry", START, *MEASURES)


def filtered_dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs for each saved filter."""
    df = _load_dashboard_rows(spark, data_dir, "industry", START)
    return filters.saved_filter_outcomes(df, load(spark, data_dir, "dashboard_filters"))


def cohort_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes by start month and industry, imputing missing values in both."""
    return breakdowns.cohort_demographics(
        _load_dashboard_rows(spark, data_dir, "industry", START)
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the metrics cube over country, industry, diploma status and start year."""
    raw_df = load(spark, data_dir, "raw_subscriptions")
    return breakdowns.refresh_cube(raw_df, scratch_path(spark, "dashboard"))


def offering_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a rollup by country, site, track and group, including the school-wide total."""
    return breakdowns.offering_rollup(_load_dashboard_rows(spark, data_dir))


def age_band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes by five-year age and experience bands."""
    return breakdowns.age_band_outcomes(_load_dashboard_rows(spark, data_dir))


def instructor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank instructors by diploma rate within each country."""
    return breakdowns.instructor_scorecard(_load_dashboard_rows(spark, data_dir))


def country_trend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly subscriptions per country with running total, moving average and growth."""
    return trends.country_trend_growth(_load_dashboard_rows(spark, data_dir))


def active_subscriptions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active subscriptions and students per country and day."""
    return trends.active_subscriptions_daily(_load_dashboard_rows(spark, data_dir))


def monthly_starts_ends_diplomas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscription starts, ends and diplomas per track and month."""
    return trends.monthly_starts_ends_diplomas(_load_dashboard_rows(spark, data_dir))


def cohort_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each cohort of first-time students that re-enrols in each later month."""
    return journeys.cohort_return_rates(_load_dashboard_rows(spark, data_dir))


def time_to_diploma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise days from start to diploma per track and schedule."""
    return journeys.time_to_diploma(_load_dashboard_rows(spark, data_dir))


def churn_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop-off funnel for subscriptions that ended before the extract's end date."""
    return journeys.churn_funnel(
        _load_dashboard_rows(spark, data_dir), ended_before=EXTRACT_END_DATE
    )


def track_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how often and how soon students move from one track to the next."""
    return journeys.track_transitions(_load_dashboard_rows(spark, data_dir))


def dashboard_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted 5% sample, stratified by country, for BI tools that can't load every row."""
    df = _load_dashboard_rows(spark, data_dir).select(ROW_NO, "country", PROGRESS)
    return stratified_sample(df, "country", ROW_NO, one_in=20)
