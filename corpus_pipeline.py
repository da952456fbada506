"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the dataset directory containing `documents`
and `labels`. All stages except the last return input rows with every column unchanged. Null text is
treated as empty, rows with the same id are one document, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.documents import deduplicate_by_doc_id, select_documents
from starmart.llm.jaccard_join import jaccard_join
from starmart.llm.packing import pack_chunks
from starmart.llm.queries import (
    new_digest_index,
    standard_mix,
    toxicity_model,
    training_chunks,
)
from starmart.llm.toxicity import filter_non_toxic
from starmart.plans.checkpoints import scratch_path, scratch_scope
from starmart.plans.stages import stage
from starmart.sources.datasets import load, store
from starmart.sources.folders import OwnedFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as non-toxic by a model trained on the dataset's labels."""
    return filter_non_toxic(deduplicate_by_doc_id(docs), toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return select_documents(docs, new_digest_index(spark).add(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each connected component of near-duplicates."""
    return select_documents(docs, jaccard_join(docs).filter("doc_id = component_id"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to the mixture weights, emitting each zero to three times."""
    return select_documents(docs, standard_mix(docs).whole_documents())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with token ids and packed positions. Repeated documents are packed once per row.

    Use `assemble_sequences` to convert the result to one row per sequence.
    """
    return pack_chunks(training_chunks(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Each result is written as Parquet and read by the next stage."""
    docs = load(spark, sf_dir, "documents")
    previous_folder = None
    for stage_name, stage_fn in STAGES:
        folder = OwnedFolder(spark, scratch_path(spark, stage_name))
        with stage(stage_name), scratch_scope(spark):
            docs = store(stage_fn(spark, docs, sf_dir), folder.path, stage_name)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
