"""Graph load jobs. Loads only append missing nodes and edges, so they are idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.attendance.records import ID_COLUMNS, read_parsed_csv
from starmart.graph import model
from starmart.operators.joins import find_new_rows, filter_by_keys
from starmart.plans.checkpoints import Checkpoint, materialize, scratch_scope
from starmart.plans.partitions import estimate_tasks_for_tables
from starmart.plans.stages import run_concurrently, stage
from starmart.sources.datasets import store
from starmart.sources.versions import AppendTable


class GraphStore:
    """The `nodes` and `edges` tables stored in a directory. Each load appends a new version.

    An edge's `delivery` identifies the merge that inserted it, and is null for edges added by `load`.
    """

    def __init__(self, spark: SparkSession, graph_dir: str):
        self._spark = spark
        self.nodes = AppendTable(spark, f"{graph_dir}/nodes", model.NODES_SCHEMA)
        self.edges = AppendTable(
            spark,
            f"{graph_dir}/edges",
            f"{model.EDGES_SCHEMA}, delivery STRING",
            ["edge_type"],
        )

    def load(
        self, students_df: DataFrame, sessions_df: DataFrame, attendance_df: DataFrame
    ) -> None:
        """Append new nodes and edges from the parsed inputs, nodes first to avoid dangling edges."""
        with scratch_scope(self._spark):
            with stage("nodes"):
                self.nodes.append(
                    self.nodes.lacking(model.graph_nodes(students_df, sessions_df))
                )
            with stage("edges"):
                new_df = self.edges.lacking(
                    model.graph_edges(students_df, sessions_df, attendance_df)
                )
                # Size partitions to the input, since each write task sorts its rows by edge type.
                new_df = new_df.repartition(
                    estimate_tasks_for_tables(sessions_df, attendance_df), "src", "dst"
                )
                self.edges.append(new_df.selectExpr("*", "string(NULL) AS delivery"))

    def merge_attendance(self, attendance_df: DataFrame) -> str:
        """Append new edges from a parsed incremental delivery, skipping any with an unknown endpoint.

        Returns the delivery ID, a fingerprint of its edges that stays the same if it is merged again.
        """
        with scratch_scope(self._spark), stage("edges"):
            pairs_df = materialize(attendance_df.select(*ID_COLUMNS))
            endpoint_dfs = (
                self._known(label, pairs_df, key)
                for label, key in zip(model.ENDPOINTS["ATTENDED"], ID_COLUMNS)
            )
            edges = Checkpoint(
                model.edges_attended(*endpoint_dfs, pairs_df),
                name=F.expr(
                    "concat_ws('-', count(*), hex(bit_xor(xxhash64(src, dst))))"
                ),
            )
            self.edges.append(
                find_new_rows(edges.rows, self.edges.read()).withColumn(
                    "delivery", F.lit(edges["name"])
                )
            )
        return edges["name"]

    def attended(self, delivery_id: str) -> DataFrame:
        """Return the stored ATTENDED edges, with `added` flagging those inserted by `delivery_id`."""
        is_added = F.col("delivery").eqNullSafe(delivery_id).alias("added")
        endpoint_ids = (
            F.col(column).try_cast("bigint").alias(key)
            for column, key in zip(("src", "dst"), ID_COLUMNS)
        )
        return (
            self.edges.read()
            .filter("edge_type = 'ATTENDED'")
            .select(*endpoint_ids, is_added)
        )

    def _known(self, label: str, df: DataFrame, key: str) -> DataFrame:
        """Return the IDs in column `key` of `df` that exist as stored nodes with the given label."""
        nodes_df = self.nodes.read().filter(F.col("node_label") == label)
        matched_df = filter_by_keys(
            nodes_df, df.selectExpr(f"string({key}) AS node_id")
        )
        return materialize(
            matched_df.selectExpr(f"try_cast(node_id AS BIGINT) AS {key}")
        )


def load_attendance_graph(
    spark: SparkSession,
    students_csv: str,
    sessions_csv: str,
    attendance_csv: str,
    graph_dir: str,
) -> DataFrame:
    """Load three CSV inputs into the graph in `graph_dir` and return all its edges."""
    graph = GraphStore(spark, graph_dir)
    with scratch_scope(spark):
        with stage("extract"):
            input_dfs = run_concurrently(
                spark,
                lambda: materialize(read_parsed_csv(spark, students_csv, "student_id")),
                lambda: materialize(
                    read_parsed_csv(
                        spark, sessions_csv, "session_id", "instructor", "module_name"
                    )
                ),
                lambda: materialize(
                    read_parsed_csv(spark, attendance_csv, *ID_COLUMNS)
                ),
            )
        graph.load(*input_dfs)
    return graph.edges.read().drop("delivery")


def merge_attended_edges(attendance_df: DataFrame, graph_dir: str) -> DataFrame:
    """Merge parsed attendance into a stored graph and flag the edges inserted by this delivery."""
    graph = GraphStore(attendance_df.sparkSession, graph_dir)
    return graph.attended(graph.merge_attendance(attendance_df))


def store_rejects(
    students_df: DataFrame,
    sessions_df: DataFrame,
    raw_attendance_df: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write and return the attendance rows that a load rejects, with their rejection reasons."""
    rejected_df = model.rejected_attendance(students_df, sessions_df, raw_attendance_df)
    return store(rejected_df, output_dir, "rejected_attendance")
