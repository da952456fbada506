"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Best suited to graphs whose components are already close to stars, which converge in one or two
iterations. Any graph converges in a polylogarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import join_on_id
from starmart.plans.checkpoints import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return (high, low) rows mapping each vertex to the smallest in its component, omitting self-mappings."""
    edges = (
        pairs.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    while True:
        edges = materialize(edges.distinct())
        endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (vertex, upward)")
        unconverged = F.sum("upward").between(1, F.count("*") - 1) | (
            F.sum("upward") > 1
        )
        if (
            not endpoints.groupBy("vertex")
            .agg(unconverged.alias("tangled"))
            .filter("tangled")
            .count()
        ):
            return edges
        edges = _small_star(_large_star(edges))


def _lowest_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's higher neighbours to the minimum of the vertex and its neighbours."""
    joined = join_on_id(edges, _lowest_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its lower neighbours to its lowest neighbour."""
    joined = join_on_id(edges, _lowest_neighbours(edges, "high"), "high")
    return joined.selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
