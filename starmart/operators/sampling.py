"""Deterministic sampling with exact sample sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.plans.checkpoints import materialize

_BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame, stratum_col: str, key: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(n / `one_in`) rows from each stratum of n rows and add a `weight` column.

    The rows with the lowest hashes of the unique `key` are selected. Row counts per hash bucket
    identify the cutoff bucket where a stratum reaches its quota, so only that bucket has to be sorted.
    """
    bucketed = df.withColumn("_lot", F.xxhash64(key, F.lit(seed))).withColumn(
        "_band", F.shiftright("_lot", 64 - _BUCKET_BITS)
    )
    stratum_window = Window.partitionBy(stratum_col)
    cutoff_buckets = materialize(
        bucketed.groupBy(stratum_col, "_band")
        .count()
        .withColumn("size", F.sum("count").over(stratum_window))
        .withColumn(
            "below",
            F.sum("count").over(stratum_window.orderBy("_band")) - F.col("count"),
        )
        .withColumn("quota", F.expr(f"(size + {one_in - 1}) DIV {one_in}"))
        .filter("below < quota AND quota <= below + count")
        .selectExpr(
            stratum_col,
            "_band AS _last_band",
            "quota - below AS _open",
            "size / quota AS weight",
        )
    )
    weighted = lookup(bucketed, cutoff_buckets, [stratum_col], "inner")
    cutoff_sample = (
        weighted.filter("_band = _last_band")
        .withColumn("_rank", F.row_number().over(stratum_window.orderBy("_lot", key)))
        .filter("_rank <= _open")
    )
    columns = [*df.columns, "weight"]
    return (
        weighted.filter("_band < _last_band")
        .select(*columns)
        .union(cutoff_sample.select(*columns))
    )
