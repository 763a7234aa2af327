"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

from collections import defaultdict

import numpy


def connected_components(records) -> dict:
    """Map each id in ``(id, *keys)`` rows to its component's minimum id, ignoring empty keys."""
    ids_by_key = defaultdict(list)
    for id_, *keys in records:
        for key_index, key in enumerate(keys):
            if key:
                ids_by_key[key_index, key].append(id_)
    labels = {id_: id_ for id_, *_ in records}
    previous_labels = None
    while labels != previous_labels:
        previous_labels = dict(labels)
        for ids in ids_by_key.values():
            labels.update(dict.fromkeys(ids, min(labels[id_] for id_ in ids)))
    return labels


def pagerank(edges, damping: float = 0.85) -> dict:
    """Compute PageRank scores by solving the linear system directly."""
    nodes, weights = _adjacency_matrix(edges, absent=0.0)
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    teleport = numpy.full(len(nodes), (1 - damping) / len(nodes))
    scores = numpy.linalg.solve(
        numpy.eye(len(nodes)) - damping * transitions.T, teleport
    )
    return dict(zip(nodes, scores.tolist(), strict=True))


def shortest_paths(edges) -> list[tuple]:
    """Return ``(source, target, minimum cost)`` tuples using the Floyd-Warshall algorithm."""
    nodes, costs = _adjacency_matrix(edges, absent=numpy.inf)
    for via in range(len(nodes)):
        costs = numpy.minimum(costs, costs[:, [via]] + costs[[via], :])
    reachable = numpy.argwhere(numpy.isfinite(costs))
    return [(nodes[a], nodes[b], int(costs[a, b])) for a, b in reachable if a != b]


def is_one_edit_apart(left: str, right: str) -> bool:
    """Return whether the Levenshtein distance between two strings is exactly one."""
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def match_key(text: str | None) -> str:
    """Trim spaces and lowercase ASCII letters."""
    return (text or "").strip(" ").encode().lower().decode()


def _adjacency_matrix(edges, absent: float):
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    node_index = {node: i for i, node in enumerate(nodes)}
    matrix = numpy.full((len(nodes), len(nodes)), absent)
    for source, target, weight in edges:
        matrix[node_index[source], node_index[target]] = weight
    return nodes, matrix
