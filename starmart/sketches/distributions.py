"""Approximate quantiles and heavy hitters, computed in one pass with bounded memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import epoch_seconds
from starmart.operators.projection import unpivot
from starmart.warehouse.columns import DATES, EXPERIENCE


def estimate_imputation_quantiles(
    df: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate quantiles of experience and the four date columns (in epoch seconds) from parsed rows."""
    values = {
        EXPERIENCE: F.col(EXPERIENCE),
        **{name: epoch_seconds(name) for name in DATES},
    }
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.percentile_approx(name, probabilities, int(1 / rank_error)).alias(
                "estimates"
            ),
        )
        for name in values
    )
    return (
        df.withColumns(values)
        .agg(F.inline(F.array(*summaries)))
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("position", "percent")
        )
        .selectExpr(
            "column_name", "percent", "value_count", "estimates[position] AS estimate"
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find values that make up at least `min_share` of a column's non-null rows.

    Values below half of `min_share` are never returned. A frequent-items sketch with k counters has
    an error of at most 3.5 / k of the rows, which here is under a tenth of `min_share`.
    """
    threshold = 0.75 * min_share
    top_k_expr = f"approx_top_k(key_value, {int(2 / min_share)}, {int(40 / min_share)})"
    values = {name: F.col(name).cast("string") for name in columns}
    return (
        unpivot(df, values, "column_name", "key_value")
        .dropna()
        .groupBy("column_name")
        .agg(F.count("*").alias("total"), F.expr(top_k_expr).alias("top"))
        .select(
            "column_name", "total", F.inline("top").alias("key_value", "approx_rows")
        )
        .filter(F.col("approx_rows") >= F.col("total") * threshold)
        .drop("total")
    )
