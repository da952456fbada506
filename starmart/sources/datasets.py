"""Read and write datasets: directories with one `<table>.parquet` per raw table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Exclusive end date of a dataset's extract. The update feed starts on this date.
EXTRACT_END_DATE = "2025-01-01"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def load_all(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [load(spark, data_dir, table) for table in tables]


def load_like(reference_df: DataFrame, data_dir: str, table: str) -> DataFrame:
    """Read a table with the schema and column order of `reference_df`, even if it has no data files."""
    stored_df = reference_df.sparkSession.read.schema(reference_df.schema).parquet(
        table_path(data_dir, table)
    )
    return stored_df.select(*reference_df.columns)


def store(
    df: DataFrame, data_dir: str, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite `table` in `data_dir` with `df` and return the stored table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(table_path(data_dir, table))
    return load_like(df, data_dir, table)
