"""Mix sources according to target weights, in blocks of a fixed number of words.

Each source's documents are concatenated and split into blocks. Every output shard samples how many
blocks to take from each source. A source's draws are numbered across shards and mapped to its
blocks by a pseudorandom permutation that changes every epoch. Planning uses only word counts:
no text is shuffled until `MixPlan.blocks` builds the output.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.documents import WORD, normalise_documents
from starmart.operators.joins import lookup
from starmart.operators.ordering import (
    add_row_numbers,
    add_running_aggregates,
    sum_before,
)
from starmart.plans.checkpoints import materialize

_SHUFFLE_ROUNDS = 32
_DRAWS_PER_ROW = 1 << 16


def cyclic_weights(*weights: float) -> Column:
    """Assign `weights` round-robin to the sources, sorted in code point order with the null source last."""
    return F.array(*(F.lit(float(weight)) for weight in weights))[
        F.col("source_no") % len(weights)
    ]


def named_weights(weights: Mapping[str, float], default: float = 0) -> Column:
    weight_map = F.create_map(
        *(
            F.lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    return F.coalesce(F.try_element_at(weight_map, "source"), F.lit(float(default)))


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a keyed pseudorandom permutation of [0, size).

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which works for any size.
    """

    def apply_round(position: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), size) - position, size)
        return F.when(
            F.xxhash64(key, round_no, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), apply_round
    )


@dataclass(frozen=True)
class MixPlan:
    """A plan that maps document spans to the blocks of the mixed corpus.

    `documents` has columns (doc_id, source, size) and `sources` has (source, source_size, target).
    Each row of `spans` maps `length` words of a document, from word `start`, to `offset` within the
    block at (`shard`, `slot`), for one `epoch` of its source.
    """

    documents: DataFrame
    sources: DataFrame
    spans: DataFrame

    def taken(self) -> DataFrame:
        """Count the words sampled from each document, as (doc_id, size, source_size, target, taken, source)."""
        sampled_counts = self.spans.groupBy("doc_id").agg(
            F.sum("length").alias("taken")
        )
        return lookup(
            self.documents.join(sampled_counts, "doc_id", "left"),
            self.sources,
            ["source"],
        ).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "source",
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Build the mixed corpus as (shard, slot, source, words)."""
        spans_by_doc = self.spans.groupBy("doc_id").agg(
            F.collect_list(F.struct("*")).alias("spans")
        )
        words = F.explode(F.array(F.regexp_extract_all("text", F.lit(WORD), 0))).alias(
            "words"
        )
        slice_sql = "struct(s.shard, s.slot, s.source, s.offset, slice(words, int(s.start) + 1, int(s.length)) AS words)"
        spans_with_words = (
            normalise_documents(docs)
            .join(spans_by_doc, "doc_id")
            .select("spans", words)
        )
        return (
            spans_with_words.selectExpr(f"inline(transform(spans, s -> {slice_sql}))")
            .groupBy("shard", "slot", "source")
            .agg(
                F.expr(
                    "flatten(sort_array(collect_list(struct(offset, words))).words) AS words"
                )
            )
        )

    def whole_documents(self) -> DataFrame:
        """Round the mix to whole documents and return (doc_id, epoch) for each use of a document.

        Just enough partially sampled documents are included in full to keep each source's total
        within half a document. The larger the sampled fraction, the likelier a document is included.
        """
        usage = self.spans.groupBy("doc_id", "epoch").agg(
            F.sum("length").alias("taken")
        )
        usage = materialize(usage.join(self.documents, "doc_id"))
        partial_docs = usage.filter("taken < size")
        word_budgets = partial_docs.groupBy("source").agg(F.sum("taken").alias("owed"))
        sort_key = F.expr(
            "shiftrightunsigned(xxhash64(doc_id, epoch), 11) / taken * size"
        )
        running_totals = add_running_aggregates(
            partial_docs.withColumn("luck", sort_key),
            ["source"],
            ["luck", "doc_id"],
            before=sum_before(F.col("size")),
        )
        rounded_up = lookup(running_totals, word_budgets, ["source"]).filter(
            "before + size / 2 <= owed"
        )
        return (
            usage.filter("taken = size")
            .select("doc_id", "epoch")
            .union(rounded_up.select("doc_id", "epoch"))
        )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the corpus word count, allocated across sources by `weight`.

    Each source is capped at `max_epochs` times its size, and any shortfall is redistributed by
    weight. Each source's target is met to the nearest word. Only a source's last block and the
    block that completes its target can be partial. The mix is deterministic for a given seed.

    Null is treated as a regular source. Documents without words are never sampled, null and duplicate
    ids are handled as in `normalise_documents`, and an empty corpus produces an empty mix.
    """
    word_count = F.regexp_count("text", F.lit(WORD)).cast("long")
    documents = materialize(
        normalise_documents(docs, "source").select(
            "doc_id", F.col("source").cast("string"), word_count.alias("size")
        )
    )
    sources = _compute_source_targets(documents, weight, share, max_epochs)
    quotas = sources.filter("target >= 0.5").selectExpr(
        "source",
        "source_size",
        "bigint(round(target)) AS words",
        f"(source_size + {block_words - 1}) DIV {block_words} AS blocks",
        f"words DIV source_size * blocks + (words % source_size + {block_words - 1}) DIV {block_words} AS draws",
    )
    slots = _assign_blocks_to_slots(
        _sample_shard_counts(quotas, shard_blocks, seed), quotas, block_words, seed
    )
    # Hint a sort-merge join: Spark underestimates the size of exploded rows and would broadcast them.
    spans = (
        lookup(
            slots.hint("merge"),
            _pack_blocks(documents, block_words, seed),
            ["source", "block"],
            "inner",
        )
        .filter("offset < words_left")
        .withColumn("length", F.expr("least(length, words_left - offset)"))
        .select(
            "shard", "slot", "source", "epoch", "offset", "doc_id", "start", "length"
        )
    )
    return MixPlan(documents, sources, spans)


def _compute_source_targets(
    documents: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit of weight until no more sources hit their cap."""
    totals = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = add_row_numbers(
        totals.withColumn("unnamed", F.isnull("source")),
        ["unnamed", "source"],
        "source_no",
        0,
    )
    cap = F.col("source_size") * max_epochs
    scale, prev_n_capped = 0.0, None
    while True:
        capped = cap <= scale * weight
        total_words, n_capped, capped_words, uncapped_weight = ranked.agg(
            F.sum("source_size"),
            F.count_if(capped),
            F.sum(F.when(capped, cap)),
            F.sum(F.when(~capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return ranked.select(
                "source", "source_size", F.least(cap, scale * weight).alias("target")
            )
        scale = max(
            scale, (share * total_words - (capped_words or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def _pack_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Pack documents into blocks and return (source, block, offset, doc_id, start, length) for each span."""
    shuffled = documents.filter("size > 0").withColumn(
        "luck", F.xxhash64("doc_id", F.lit(seed))
    )
    with_offsets = add_running_aggregates(
        shuffled, ["source"], ["luck", "doc_id"], first=sum_before(F.col("size"))
    )
    return with_offsets.selectExpr(
        "*",
        f"explode(sequence(first DIV {block_words}, (first + size - 1) DIV {block_words})) AS block",
    ).selectExpr(
        "source",
        "block",
        f"greatest(first - block * {block_words}, 0) AS offset",
        "doc_id",
        f"greatest(block * {block_words} - first, 0) AS start",
        f"least(size - start, {block_words} - offset) AS length",
    )


def _tasks(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions.

    An explicit partition count stops Spark from coalescing small partitions just before an explode.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _sample_shard_counts(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Sample (shard, source, count) from a multinomial per shard, conditioned on the per-source totals.

    Independent draws would miss a small source's target by a wide margin. Shuffling one row per
    required block and splitting the rows into shards gives exactly the conditional distribution.
    """
    draws = (
        quotas.selectExpr(
            "source",
            "draws",
            f"explode(sequence(0, draws - 1, {_DRAWS_PER_ROW})) AS first",
        )
        .repartition(_tasks(quotas), "source", "first")
        .selectExpr(
            "source",
            f"explode(sequence(first, least(first + {_DRAWS_PER_ROW}, draws) - 1)) AS ticket",
        )
        .withColumn("luck", F.xxhash64("source", "ticket", F.lit(seed)))
    )
    shuffled = add_row_numbers(draws, ["luck", "source", "ticket"], "place", 0)
    return shuffled.groupBy(
        F.expr(f"place DIV {shard_blocks}").alias("shard"), "source"
    ).count()


def _assign_blocks_to_slots(
    shard_counts: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign a source block to every shard slot. A source's partial block is drawn last in each epoch."""
    shard_counts = add_running_aggregates(
        shard_counts, ["source"], ["shard"], drawn=sum_before(F.col("count"))
    )
    draws = (
        lookup(shard_counts, quotas, ["source"])
        .repartition(_tasks(shard_counts), "shard")
        .selectExpr("*", "explode(sequence(drawn, drawn + count - 1)) AS draw")
        .selectExpr("*", "draw DIV blocks AS epoch", "draw % blocks AS turn")
    )
    index_in_epoch = F.col("turn")
    n_full_blocks = F.expr(f"source_size DIV {block_words}")
    permuted = permute(
        index_in_epoch, n_full_blocks, F.xxhash64("source", "epoch", F.lit(seed))
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("draw", "source", F.lit(seed)), "source", "draw"
    )
    return draws.select(
        "shard",
        (F.row_number().over(shard_window) - 1).alias("slot"),
        "source",
        "epoch",
        F.when(index_in_epoch < n_full_blocks, permuted)
        .otherwise(index_in_epoch)
        .alias("block"),
        F.expr(f"words - epoch * source_size - turn * {block_words} AS words_left"),
    )
