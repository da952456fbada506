"""Find cliques of mutually similar sets without pairwise comparisons.

Jaccard distance satisfies the triangle inequality. If sets are all within half the distance threshold
of a common *core* set, every pair is within the threshold, regardless of the clique's size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup, join_on_id
from starmart.plans.checkpoints import materialize


def find_cliques(
    profiles_df: DataFrame, candidates_df: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return (first, copies, clique) for profiles within half the distance threshold of their clique's core.

    `candidates_df` assigns each profile at most one candidate `clique`. A clique's core is the set of
    elements present in more than half of its candidates.
    """
    elements_df = profiles_df.join(candidates_df, "first").selectExpr(
        "first", "copies", "n_shingles", "clique", "inline(elements)"
    )
    clique_sizes_df = candidates_df.groupBy("clique").agg(F.count("*").alias("members"))
    element_counts_df = elements_df.groupBy("clique", "circle", "weight").count()
    cores_df = materialize(
        join_on_id(element_counts_df, clique_sizes_df, "clique").filter(
            "2 * count > members"
        )
    )
    overlaps_df = (
        lookup(
            elements_df,
            cores_df.select("clique", "circle"),
            ["clique", "circle"],
            "left_semi",
        )
        .groupBy("first", "copies", "n_shingles", "clique")
        .agg(F.sum("weight").alias("overlap"))
    )
    return materialize(
        join_on_id(
            overlaps_df,
            cores_df.groupBy("clique").agg(F.sum("weight").alias("core_size")),
            "clique",
        )
        .filter(
            f"200 * overlap >= {100 + threshold_pct} * (n_shingles + core_size - overlap)"
        )
        .select("first", "copies", "clique")
    )


def count_clique_links(cliques_df: DataFrame) -> DataFrame:
    """Return (first, label, links): each member, its clique's lowest profile ID and its degree in the clique."""
    totals_df = cliques_df.groupBy("clique").agg(
        F.min("first").alias("label"), (F.sum("copies") - 1).alias("links")
    )
    return join_on_id(cliques_df, totals_df, "clique").select("first", "label", "links")
