"""Graph queries over a dataset directory. Any output is written to scratch storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.attendance.records import attended, load_attendance_tables, load_parsed
from starmart.functions.dates import timestamp_literal
from starmart.graph import identity, jobs
from starmart.plans.checkpoints import scratch_path
from starmart.sources.datasets import EXTRACT_END_DATE, load
from starmart.warehouse.columns import parse_extract


def _load_attended_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return attended(*load_attendance_tables(spark, data_dir))


def _load_students_and_edges(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    students_df, sessions_df, attendance_df = load_attendance_tables(spark, data_dir)
    return students_df, attended(students_df, sessions_df, attendance_df)


def merge_attended_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the graph as of the extract's end date, merge late-arriving attendance and flag new edges."""
    students_df, sessions_df, attendance_df = load_attendance_tables(spark, data_dir)
    is_on_time = F.col("received_at") < timestamp_literal(EXTRACT_END_DATE)
    graph_dir = scratch_path(spark, "graph")
    jobs.GraphStore(spark, graph_dir).load(
        students_df, sessions_df, attendance_df.filter(is_on_time)
    )
    return jobs.merge_attended_edges(attendance_df.filter(~is_on_time), graph_dir)


def graph_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the attendance rows that produce no edge, with their rejection reasons."""
    return jobs.store_rejects(
        *load_parsed(spark, data_dir, "students", "sessions"),
        load(spark, data_dir, "attendance"),
        scratch_path(spark, "graph"),
    )


def resolve_instructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each instructor (name, email) in the extract to a `person_id`."""
    return identity.resolve_instructors(
        parse_extract(load(spark, data_dir, "raw_subscriptions"))
    )
