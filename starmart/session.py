"""A Spark session configured for these jobs. They also run in any session that a caller supplies."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Joins rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A refresh compiles more stages than the default codegen cache holds, and loops reuse theirs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds classes to its session, and looking for them slows down every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "starmart", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and checkpoint directory come from `spark-submit`."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
