"""Frequent itemset mining for catalogues of modest size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.operators.projection import repartition_across_cores
from starmart.plans.checkpoints import Checkpoint, materialize


def build_baskets(holder_items_df: DataFrame) -> DataFrame:
    """Group (holder, item) rows into one sorted `basket` of distinct items per holder."""
    distinct_df = holder_items_df.toDF("holder", "item").distinct()
    return distinct_df.groupBy("holder").agg(
        F.sort_array(F.collect_list("item")).alias("basket")
    )


def build_weighted_baskets(holder_items_df: DataFrame) -> tuple[DataFrame, int]:
    """Return distinct sorted baskets with their `holders` counts, and the total number of holders.

    Input rows are (holder, item). Baskets are deduplicated, so downstream work scales with the
    number of distinct baskets rather than the row count.
    """
    baskets = Checkpoint(
        build_baskets(holder_items_df)
        .groupBy("basket")
        .agg(F.count("*").alias("holders")),
        holders=F.sum("holders"),
    )
    return baskets.rows, baskets["holders"] or 0


def find_frequent_itemsets(
    baskets_df: DataFrame, max_size: int, min_holders: int = 1
) -> list[DataFrame]:
    """Return one DataFrame of frequent itemsets for each size from 1 to `max_size`.

    Each row has the sorted `items` and their support count, `holders`, which is at least `min_holders`.

    Itemsets are extended one item at a time in sort order and pruned once infrequent (Apriori;
    Agrawal and Srikant, 1994). MLlib's FP-growth has no size limit, so a single large, frequent
    basket makes its cost exponential.
    """
    candidates_df = repartition_across_cores(baskets_df).selectExpr(
        "slice(basket, 1, 0) AS items", "basket AS rest", "holders"
    )
    itemsets_by_size = []
    for _ in range(max_size):
        candidates_df = candidates_df.selectExpr(
            "*", "posexplode(rest) AS (position, item)"
        ).selectExpr(
            "array_append(items, item) AS items",
            "slice(rest, position + 2, size(rest)) AS rest",
            "holders",
        )
        support_df = candidates_df.groupBy("items").agg(
            F.sum("holders").alias("holders")
        )
        if min_holders > 1:
            support_df = materialize(support_df.filter(F.col("holders") >= min_holders))
            candidates_df = lookup(
                candidates_df, support_df.select("items"), ["items"], "left_semi"
            )
        itemsets_by_size.append(support_df)
    return itemsets_by_size
