"""Connected components by random contraction (Bögeholz, Brand and Todor, 2020).

Each vertex merges into the vertex with the lowest hash among itself and its neighbours. The graph
shrinks by a constant factor per level, so even a very long path needs only O(log n) levels.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup, join_on_id
from starmart.plans.checkpoints import Checkpoint, materialize


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Relabel `column` using the (vertex, label) mapping `labels_df`, leaving unmatched vertices unchanged."""
    return (
        join_on_id(df, labels_df.toDF(column, "_label"), column, "left")
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )


def _contraction_levels(edges_df: DataFrame) -> list[DataFrame]:
    """Return one (vertex, label) mapping per level. Each level's labels are the next level's vertices."""
    levels = []
    checkpoint = Checkpoint(_normalize_edges(edges_df), edges=F.count("*"))
    while checkpoint["edges"]:
        # Reuse each hash salt for two levels, so a hub can first adopt the lowest label and then propagate it.
        label_expr = (
            f"min_by(candidate, xxhash64(candidate, {len(levels) // 2})) AS label"
        )
        candidates_df = checkpoint.rows.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (vertex, candidate)"
        )
        labels_df = materialize(candidates_df.groupBy("vertex").agg(F.expr(label_expr)))
        levels.append(labels_df)
        checkpoint = checkpoint.advance(
            _normalize_edges(
                _relabel(_relabel(checkpoint.rows, "a", labels_df), "b", labels_df)
            )
        )
    return levels


def find_connected_components(members_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return (member, component_id, component_size), connecting members transitively by shared keys.

    `members_df` has one column of distinct 64-bit IDs, and `links_df` has the columns (member, key).
    A component's ID is its minimum member ID. Members that share a key are linked to the minimum
    member rather than pairwise, so even a hot key produces only one edge per member.
    """
    links_df = materialize(links_df.toDF("a", "key"))
    representatives_df = links_df.groupBy("key").agg(F.min("a").alias("b"))
    initial_labels_df = members_df.toDF("vertex").selectExpr(
        "vertex", "vertex AS label"
    )
    *lower_levels, labels_df = [
        initial_labels_df,
        *_contraction_levels(lookup(links_df, representatives_df, ["key"])),
    ]
    for level_df in reversed(lower_levels):
        labels_df = _relabel(level_df, "label", labels_df)
    labels_df = materialize(labels_df)
    components_df = labels_df.groupBy("label").agg(
        F.min("vertex").alias("component_id"), F.count("*").alias("component_size")
    )
    return (
        join_on_id(labels_df, components_df, "label")
        .drop("label")
        .withColumnRenamed("vertex", "member")
    )
