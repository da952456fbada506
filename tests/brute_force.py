"""Brute-force Python reference implementations for logic that SQL cannot express."""

import csv
import io
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from itertools import count

import numpy as np

from starmart.functions.fields import MISSING_MARKERS
from starmart.warehouse.columns import HEADERS

Pairs = Iterable[tuple[Hashable, Hashable]]


def group_by_key(pairs: Pairs) -> dict[Hashable, set]:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def connected_components(nodes: Iterable[int], node_keys: Pairs) -> dict[int, int]:
    """Map each node to the minimum node ID in its component. Nodes that share a key are connected."""
    component_ids = {node: node for node in nodes}
    groups = group_by_key((key, node) for node, key in node_keys).values()
    while any(len({component_ids[node] for node in group}) > 1 for group in groups):
        for group in groups:
            component_ids |= dict.fromkeys(
                group, min(component_ids[node] for node in group)
            )
    return component_ids


def nearest_sources(
    sources: Iterable[int], node_keys: Pairs
) -> dict[int, tuple[int, int]]:
    """Return (hops, nearest source) for each reachable node, using multi-source breadth-first search."""
    visited = {source: (0, source) for source in sources}
    groups = group_by_key((key, node) for node, key in node_keys).values()
    for hops in count(1):
        frontier = defaultdict(list)
        for group in groups:
            min_source = min(
                (visited[node][1] for node in group if node in visited), default=None
            )
            for node in group:
                if min_source is not None and node not in visited:
                    frontier[node].append(min_source)
        if not frontier:
            return visited
        visited |= {
            node: (hops, min(candidates)) for node, candidates in frontier.items()
        }


def bipartite_k_core(edges: Pairs, min_degree: int) -> tuple[Counter, Counter]:
    """Return the degrees of the left and right vertices in the k-core."""
    edges = list(edges)
    while True:
        left_degrees, right_degrees = Counter(a for a, _ in edges), Counter(
            b for _, b in edges
        )
        remaining_edges = [
            (a, b)
            for a, b in edges
            if min(left_degrees[a], right_degrees[b]) >= min_degree
        ]
        if len(remaining_edges) == len(edges):
            return left_degrees, right_degrees
        edges = remaining_edges


def pagerank(
    nodes: list, edges: Pairs, damping: float = 0.85
) -> dict[Hashable, tuple[int, float]]:
    """Return (degree, PageRank score) for each node of an undirected graph, using power iteration."""
    num_nodes = len(nodes)
    node_index = {node: i for i, node in enumerate(nodes)}
    endpoints = np.array(
        [(node_index[a], node_index[b]) for a, b in edges], int
    ).reshape(-1, 2)
    source, target = np.concatenate([endpoints, endpoints[:, ::-1]]).T
    degree = np.bincount(source, minlength=num_nodes)
    score = np.ones(num_nodes) / max(num_nodes, 1)
    for _ in range(200):
        contributions = damping * np.bincount(
            target, score[source] / degree[source], minlength=num_nodes
        )
        score = contributions + (1 - contributions.sum()) / max(num_nodes, 1)
    return dict(zip(nodes, zip(degree.tolist(), score.tolist())))


def modularity(edges: list[tuple[int, int]], community: dict[int, int]) -> float:
    num_internal_edges = sum(community[a] == community[b] for a, b in edges)
    community_degrees = Counter(community[node] for edge in edges for node in edge)
    return num_internal_edges / len(edges) - sum(
        (n / (2 * len(edges))) ** 2 for n in community_degrees.values()
    )


def area_under_roc(positives: Iterable[float], negatives: Iterable[float]) -> float:
    positives = np.array(list(positives))
    negatives = np.sort(list(negatives))
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / (2 * len(negatives))


def parse_roster(content: bytes) -> tuple[str, list[str], list[tuple]]:
    """Parse a roster file into (encoding, header, records). Return no records if a required column is missing."""
    try:
        encoding, text = "utf-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "cp1252", content.decode("cp1252")
    header, *rows = [
        row for row in csv.reader(io.StringIO(text, newline="")) if row
    ] or [[]]
    if not set(HEADERS.values()) <= set(header):
        return encoding, header, []
    records = (
        {h: v for h, v in zip(header, row) if v not in MISSING_MARKERS} for row in rows
    )
    return (
        encoding,
        header,
        [tuple(map(record.get, HEADERS.values())) for record in records],
    )
