"""Roster ingestion queries over a dataset directory. Output is written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.checkpoints import scratch_path
from starmart.rosters import files
from starmart.sources.datasets import load


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the encoding and missing headers of each submitted file."""
    return files.check_headers(load(spark, data_dir, "subscription_files"))


def read_subscription_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all records from the accepted files and return the stored raw table."""
    return files.ingest(
        load(spark, data_dir, "subscription_files"), scratch_path(spark, "rosters")
    )
