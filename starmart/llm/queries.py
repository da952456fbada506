"""Queries that run the corpus operators with production settings on a dataset's `documents` and `labels`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.documents import WHITE_SPACE
from starmart.llm.exact_dedup import DigestIndex
from starmart.llm.identifiers import IDENTIFIER_RULES
from starmart.llm.jaccard_join import jaccard_join
from starmart.llm.mixing import MixPlan, mix_sources, cyclic_weights
from starmart.llm.packing import chunk_documents, pack_chunks
from starmart.llm.quality import score_quality, train_quality_model
from starmart.llm.sanitising import sanitise
from starmart.llm.sharding import assign_shards, document_bytes
from starmart.llm.substring_dedup import remove_repeated_passages
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.llm.tokenizing import Vocabulary
from starmart.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from starmart.plans.checkpoints import scratch_path
from starmart.sources.datasets import load, load_all
from starmart.sources.tables import create_scratch_schema

STORAGE_TOKENIZER = "byte_bpe_50k.json"
TRAINING_TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality probability and filter decision."""
    docs, labels = load_all(spark, data_dir, "documents", "labels")
    return score_quality(
        docs, train_quality_model(docs, labels.select("doc_id", "quality"))
    )


def new_digest_index(spark: SparkSession) -> DigestIndex:
    """Create an empty index in scratch space, with one bucket per shuffle partition."""
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return DigestIndex(
        spark, scratch_path(spark, "index"), n_buckets, create_scratch_schema(spark)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text."""
    return new_digest_index(spark).add(load(spark, data_dir, "documents"))


def standard_mix(docs: DataFrame) -> MixPlan:
    return mix_sources(docs, cyclic_weights(*SOURCE_WEIGHTS))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    return standard_mix(load(spark, data_dir, "documents")).taken()


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifiers and revealing terms as `kind:start:end`, and its sanitised text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    identifier_kinds = [rule.name for rule in IDENTIFIER_RULES]
    return sanitise(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in identifier_kinds
        ),
        F.sha2(format_spans(filter_spans(*identifier_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.col("text").alias("sanitised_text"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    output_dir = scratch_path(spark, "tokens")
    write_token_files(
        load(spark, data_dir, "documents"),
        Vocabulary.from_file(STORAGE_TOKENIZER),
        output_dir,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def training_chunks(docs: DataFrame) -> DataFrame:
    """Split each document into chunks of token ids, with a checksum per chunk."""
    return chunk_documents(docs, Vocabulary.from_file(TRAINING_TOKENIZER)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each chunk's packed position, with a checksum in place of its token ids."""
    return pack_chunks(training_chunks(docs).drop("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of every document chunk."""
    return packing_layout(load(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed by substring deduplication, and a digest of the rest."""
    normalised_text = F.trim(F.regexp_replace("text", WHITE_SPACE, " "))
    return remove_repeated_passages(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shards, then read back each document with its shard and size."""
    stored_docs = assign_shards(load(spark, data_dir, "documents")).write(
        scratch_path(spark, "shards")
    )
    return stored_docs.withColumn("n_bytes", document_bytes())


def is_held_out() -> Column:
    """Flag the 20% of ids whose labels must be excluded from toxicity training. Null ids are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    docs, labels = load_all(spark, data_dir, "documents", "labels")
    return train_toxicity_model(
        docs, labels.filter(~is_held_out()).select("doc_id", "toxic")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    scores = score_toxicity(
        load(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of matches."""
    return jaccard_join(load(spark, data_dir, "documents"))
