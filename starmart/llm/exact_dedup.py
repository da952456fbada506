"""Incremental exact deduplication of document batches against a persistent digest index."""

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.documents import WHITE_SPACE, normalise_documents
from starmart.operators.joins import lookup
from starmart.plans.checkpoints import materialize
from starmart.sources.folders import list_committed_outputs
from starmart.sources.tables import sql_string_literal


def text_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of the text with all whitespace removed."""
    return F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256)


@dataclass(frozen=True)
class DigestIndex:
    """A persistent index under `folder` that maps each text digest to its canonical doc_id.

    The table is bucketed and sorted by digest, so batches are sort-merge joined against it without
    shuffling the index. Each bucket is processed by one task: allow one bucket per ten million
    texts that the index will ever hold. The table is registered in the catalog under `schema` and
    supports only one writer at a time.
    """

    spark: SparkSession
    folder: str
    buckets: int
    schema: str = "default"

    def entries(self) -> DataFrame:
        """Return (text_sha256, keep_id). Any session can open the index given its folder and bucket count."""
        return self.spark.table(self._table())

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose text_sha256 is not in the index."""
        return df.join(self.entries().hint("merge"), "text_sha256", "left_anti")

    def add(self, docs_df: DataFrame) -> DataFrame:
        """Index a batch's new texts and return (doc_id, keep_id, group_size, kept, text_sha256).

        Texts that differ only in whitespace are duplicates, so null, empty and blank texts form one
        group. A text that is already indexed keeps its canonical document. Otherwise the longest
        original text is kept, with ties broken by lowest doc_id. `group_size` counts the batch's
        documents with that text. Null and duplicate IDs are handled as in `normalise_documents`.

        Adding the same batch again is idempotent and returns the same result, so a failed job can be
        rerun. An empty batch returns no rows.
        """
        text = F.col("text")
        digests_df = materialize(
            normalise_documents(docs_df).select(
                "doc_id",
                text_digest(text).alias("text_sha256"),
                F.length(text).alias("length"),
            )
        )
        groups_df = materialize(
            digests_df.groupBy("text_sha256").agg(
                F.min_by("doc_id", F.struct(-F.col("length"), "doc_id")).alias(
                    "keep_id"
                ),
                F.count("*").alias("group_size"),
            )
        )
        new_entries_df = self.unseen(groups_df).select("text_sha256", "keep_id")
        new_entries_df.repartition(self.buckets, "text_sha256").write.insertInto(
            self._table()
        )

        canonical_df = groups_df.drop("keep_id").join(
            self.entries().hint("merge"), "text_sha256"
        )
        return lookup(digests_df, canonical_df, ["text_sha256"]).select(
            "doc_id",
            "keep_id",
            "group_size",
            F.expr("doc_id = keep_id AS kept"),
            "text_sha256",
        )

    def _table(self) -> str:
        """Register the index table and return its name. The data directory's name encodes the bucket count."""
        dir_name = f"digests_{self.buckets}"
        if unexpected_dirs := set(list_committed_outputs(self.spark, self.folder)) - {
            dir_name
        }:
            raise ValueError(
                f"{self.folder} holds {', '.join(unexpected_dirs)}, not an index of {self.buckets} buckets"
            )
        table_name = (
            f"{self.schema}.{dir_name}_{sha256(self.folder.encode()).hexdigest()[:16]}"
        )
        location = sql_string_literal(f"{self.folder}/{dir_name}")
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} (text_sha256 string, keep_id long) USING parquet
                CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {self.buckets} BUCKETS
                LOCATION {location}"""
        )
        self.spark.catalog.refreshTable(table_name)
        return table_name
