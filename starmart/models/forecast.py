"""Twelve-month forecast of monthly subscriptions per country.

Whole classes start at once, so per-country series are too noisy to show trend and seasonality. The
forecast is therefore top-down: fitted for the whole school, then allocated by recent country share.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.checkpoints import materialize
from starmart.warehouse.columns import START

_TREND_HALF_LIFE_YEARS = 2
_SHARE_HALF_LIFE_MONTHS = 12


def forecast_next_year(monthly_totals: np.ndarray) -> np.ndarray:
    """Forecast the next twelve months as a linear trend in annual totals times seasonal shares.

    All months contribute, with exponentially decaying weights. Years with no subscription starts
    are treated as missing data.
    """
    monthly_totals = np.trim_zeros(monthly_totals, "f")
    if len(monthly_totals) < 12:
        return np.full(12, monthly_totals.mean() if len(monthly_totals) else 0.0)
    by_year = np.append(
        np.full(-len(monthly_totals) % 12, np.nan), monthly_totals
    ).reshape(-1, 12)
    years = np.flatnonzero(np.nansum(by_year, axis=1))
    is_observed = ~np.isnan(by_year[years])
    counts = np.nan_to_num(by_year[years])
    weights = 0.5 ** ((years[-1] - years) / _TREND_HALF_LIFE_YEARS)

    seasonality = (weights * is_observed.all(axis=1)) @ counts + 1
    seasonality /= seasonality.sum()
    # Scale up a partial first year and down-weight it in proportion to its coverage.
    coverage = is_observed @ seasonality
    trend = np.polyfit(
        years - years[-1],
        counts.sum(axis=1) / coverage,
        min(1, len(years) - 1),
        w=(weights * coverage) ** 0.5,
    )
    return max(np.polyval(trend, 1), 0.0) * seasonality


def forecast_subscriptions(df: DataFrame, first_month: str) -> DataFrame:
    """Return forecast and actual starts for twelve months from `first_month`, fitting only on earlier months."""
    origin = F.trunc(F.lit(first_month).cast("date"), "month")
    month_offset = (
        (F.year(START) - F.year(origin)) * 12 + F.month(START) - F.month(origin)
    )
    counts_df = materialize(
        df.groupBy("country", month_offset.alias("month_no"))
        .agg(F.count("*").alias("actual"))
        .dropna()
    )
    history_df = counts_df.filter("month_no < 0")

    # Safe to collect: one row per month is at most a few thousand rows.
    totals = dict(history_df.groupBy("month_no").sum("actual").collect())
    school_forecast = forecast_next_year(
        np.array([totals.get(n, 0) for n in range(min(totals, default=0), 0)], float)
    )

    weights_df = history_df.groupBy("country").agg(
        F.expr(f"sum(actual * pow(2, month_no / {_SHARE_HALF_LIFE_MONTHS})) AS weight")
    )
    share = F.col("weight") / weights_df.agg(F.sum("weight")).scalar()
    return (
        weights_df.withColumn("share", share)
        .select(
            "*",
            F.posexplode(F.lit(school_forecast.tolist())).alias("month_no", "school"),
        )
        .join(counts_df, ["country", "month_no"], "left")
        .select(
            "country",
            F.add_months(origin, F.col("month_no")).alias("start_month"),
            F.zeroifnull("actual").alias("actual"),
            (F.col("share") * F.col("school")).alias("forecast"),
        )
    )
