"""Exact Jaccard similarity self-join of documents on their word shingles, using prefix trees.

1. Documents with the same set size and shared elements have the same overlap with every other
   document, so they are deduplicated into a single *profile*, regardless of the number of copies.
2. Prefix filtering: two linked sets must share one of their rarest elements, their *prefix*. Each
   prefix element maps to a *bucket* (`home`), keyed by the first profile with it in its prefix.
   A profile is replicated to the buckets of all its prefix elements.
3. Each bucket is self-joined using a trie. Oversized buckets are split into blocks, and each task
   handles one *tile*, probing the trie of one block with the sets of another.
4. Near-duplicates in an oversized bucket mostly form a *clique*, whose link counts follow from its
   size. Its blocks are compared only with the blocks of other profiles, not with each other.
5. Each task emits link counts and a spanning forest instead of the individual pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import run_start_mask
from starmart.llm.batches import Columns, map_groups
from starmart.llm.cliques import count_clique_links, find_cliques
from starmart.llm.documents import normalise_documents
from starmart.llm.prefix_tree import PrefixTree, Sets
from starmart.llm.shingle_sets import shingle_sets
from starmart.llm.stars import connected_components
from starmart.operators.joins import lookup, join_on_id
from starmart.plans.checkpoints import materialize

# Block sizes are measured in units of this many elements, rounded up for each set.
_ELEMENTS_PER_UNIT = 256


def jaccard_join(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold_pct: int = 80,
    block_size: int = 1024,
) -> DataFrame:
    """Cluster near-duplicates and return (doc_id, n_shingles, component_id, n_links) for every document.

    Each document is represented by its set of `shingle_size`-word shingles, with A-Z lowercased. A
    shorter document yields one shingle of all its words. Two documents are linked if their Jaccard
    similarity is at least `threshold_pct` percent. `component_id` is the smallest doc_id in the
    connected component, and `n_links` counts the document's direct links. `block_size` only affects
    how the work is partitioned.

    Null and blank texts have no shingles and no links. Null and duplicate ids are handled as in
    `normalise_documents`.
    """
    if shingle_size < 1 or not 0 < threshold_pct <= 100:
        raise ValueError(
            "shingles need a word at least, and the threshold is from 1 to 100 percent"
        )
    sets = materialize(
        shingle_sets(normalise_documents(docs), shingle_size).selectExpr(
            "*",
            "aggregate(elements.weight, 0L, (total, weight) -> total + weight) AS n_shared",
            f"""IF(n_shared > 0 AND 100 * n_shared >= {threshold_pct} * n_shingles,
                   struct(elements[0].circle AS rarest, xxhash64(n_shingles, elements) AS rest), NULL) AS profile""",
        )
    )
    candidates = sets.filter("profile IS NOT NULL")
    profiles = materialize(
        candidates.groupBy("profile", "n_shingles", "n_shared", "elements").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("copies")
        )
    )
    assignments = _assign_prefix_buckets(profiles, threshold_pct)
    cliques = find_cliques(
        profiles, _propose_cliques(assignments, block_size), threshold_pct
    )
    assignments = assignments.join(cliques.select("first", "clique"), "first", "left")
    tiles = _build_tiles(profiles, assignments, block_size).groupBy(
        "home", "stored_block", "probing_block"
    )
    tile_links = map_groups(
        tiles,
        lambda t: _find_tile_links(t, threshold_pct),
        "first long, label long, links long",
    )
    links = materialize(tile_links.union(count_clique_links(cliques)))

    link_counts = links.groupBy("first").agg(F.sum("links").alias("n_links"))
    components = connected_components(links.select("first", "label")).toDF(
        "first", "smallest"
    )
    profile_results = (
        profiles.join(link_counts, "first")
        .join(components, "first", "left")
        .select("profile", F.coalesce("smallest", "first").alias("smallest"), "n_links")
    )
    candidate_results = lookup(candidates, profile_results, ["profile"])
    return candidate_results.unionByName(
        sets.filter("profile IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(smallest, doc_id) AS component_id",
        "zeroifnull(n_links) AS n_links",
    )


def _assign_prefix_buckets(profiles: DataFrame, threshold_pct: int) -> DataFrame:
    """Return (first, units, home, leading) per profile and bucket. `leading` lists the elements mapped to it."""
    # An element is in the prefix if the remaining weight, including its own, still meets the threshold.
    prefix_length = f"""aggregate(
        elements.weight,
        struct(0 AS length, n_shared AS rest),
        (so_far, weight) -> struct(
            so_far.length + int(100 * so_far.rest >= {threshold_pct} * n_shingles) AS length,
            so_far.rest - weight AS rest)
    ).length"""
    prefixes = profiles.selectExpr(
        "first",
        f"ceil(size(elements) / {_ELEMENTS_PER_UNIT}) AS units",
        f"explode(slice(elements.circle, 1, {prefix_length})) AS circle",
    )
    buckets = prefixes.groupBy("circle").agg(F.min("first").alias("home"))
    return materialize(
        join_on_id(prefixes, buckets, "circle")
        .groupBy("first", "units", "home")
        .agg(F.collect_list("circle").alias("leading"))
    )


def _propose_cliques(assignments: DataFrame, block_size: int) -> DataFrame:
    """Return (first, clique), proposing each profile's largest bucket as its clique if it exceeds one block."""
    oversized = (
        assignments.groupBy("home")
        .agg(F.sum("units").alias("crowd"))
        .filter(F.col("crowd") > block_size)
    )
    largest_bucket = F.max_by("home", F.struct("crowd", "home")).alias("clique")
    return materialize(
        join_on_id(assignments, oversized, "home").groupBy("first").agg(largest_bucket)
    )


def _build_tiles(
    profiles: DataFrame, assignments: DataFrame, block_size: int
) -> DataFrame:
    """Replicate each profile to every block pair it belongs to, in each of its buckets.

    A bucket's largest clique (`settled`) gets dedicated blocks, numbered after the `open_blocks`
    that hold the remaining profiles.
    """
    block_counts = (
        assignments.groupBy("home", "clique")
        .agg(F.sum("units").alias("units"))
        .groupBy("home")
        .agg(
            F.expr("sum(units) AS crowd"),
            F.expr("max(IF(clique IS NULL, NULL, struct(units, clique))) AS largest"),
        )
        .selectExpr(
            "home",
            "largest.clique AS settled",
            f"ceil(zeroifnull(largest.units) / {block_size}) AS settled_blocks",
            f"ceil((crowd - zeroifnull(largest.units)) / {block_size}) AS open_blocks",
        )
    )
    return (
        join_on_id(assignments, block_counts.filter("open_blocks > 0"), "home")
        .selectExpr(
            "*",
            """IF(clique = settled, open_blocks + pmod(xxhash64(first), settled_blocks),
                  pmod(xxhash64(first), open_blocks)) AS block""",
            "explode(sequence(0, open_blocks + IF(clique = settled, 0, settled_blocks) - 1)) AS other",
        )
        .join(profiles, "first")
        .selectExpr(
            "home",
            "least(block, other) AS stored_block",
            "greatest(block, other) AS probing_block",
            "block <= other AS is_stored",
            "block >= other AS is_probe",
            *("first", "copies", "n_shingles", "elements", "leading", "clique"),
        )
    )


def _ranked_sets(tile: pa.RecordBatch) -> tuple[Sets, np.ndarray, np.ndarray]:
    """Return the tile's sets as dense ranks in global element order, plus each element's weight and id (`circle`)."""
    frequencies, element_ids, weights = (
        field.to_numpy() for field in tile["elements"].flatten().flatten()
    )
    order = np.lexsort((element_ids, frequencies))
    is_run_start = run_start_mask(element_ids[order])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(is_run_start) - 1
    sets = Sets(
        ranks,
        tile["elements"].value_lengths().to_numpy(),
        tile["n_shingles"].to_numpy(),
    )
    return sets, weights[order[is_run_start]], element_ids[order[is_run_start]]


def _find_tile_links(tile: pa.RecordBatch, threshold_pct: int) -> Columns:
    """Return the link count and component label (smallest profile id) for each linked profile in the tile.

    A pair is counted only in the bucket of its first common element. A self-match means that the
    profile's documents link to each other. Pairs within a clique are excluded.
    """
    sets, weights, element_ids = _ranked_sets(tile)
    ids = tile["first"].to_numpy()
    copies = tile["copies"].to_numpy()
    build_rows, probe_rows = (
        np.flatnonzero(tile[flag].to_numpy(False)) for flag in ("is_stored", "is_probe")
    )
    link_counts = np.zeros(len(ids), np.int64)
    labels = np.arange(len(ids))
    cliques = (
        tile["clique"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    )
    in_clique = tile["clique"].is_valid().to_numpy(False)

    def add_link_counts(rows: np.ndarray, matched_rows: np.ndarray) -> None:
        link_counts[rows] += copies[matched_rows].sum()
        members = matched_rows[in_clique[matched_rows]]
        if len(members):
            link_counts[rows] -= np.bincount(
                cliques[members], copies[members], len(ids)
            )[cliques[rows]].astype(int)

    if len(build_rows):
        tree = PrefixTree(sets.take(build_rows), weights)
        in_bucket = np.isin(element_ids, tile["leading"].flatten().to_numpy())
        is_same_block = np.array_equal(build_rows, probe_rows)
        for build_matches, probe_matches in tree.search(
            sets.take(probe_rows), threshold_pct, in_bucket
        ):
            left_rows = build_rows[build_matches]
            right_rows = probe_rows[probe_matches]
            add_link_counts(right_rows, left_rows)
            if is_same_block:
                link_counts[
                    np.intersect1d(
                        left_rows[~in_clique[left_rows]], right_rows, assume_unique=True
                    )
                ] -= 1
            else:
                add_link_counts(left_rows, right_rows)
            merge_mask = np.zeros(len(ids), bool)
            merge_mask[labels[left_rows]] = merge_mask[labels[right_rows]] = True
            labels[merge_mask[labels]] = np.flatnonzero(merge_mask)[
                ids[merge_mask].argmin()
            ]
    has_links = link_counts > 0
    return {
        "first": ids[has_links],
        "label": ids[labels[has_links]],
        "links": link_counts[has_links],
    }
