"""Build a robust-pruned flat graph over one shard's unit vectors and run batched searches on it.

A graph is stored as a matrix with one row of neighbors per node, padded with -1.
Based on Subramanya et al., "DiskANN", 2019.
"""

from __future__ import annotations

import numpy as np

from fourleaf.llm.texts import lengths_to_offsets, places

MAX_DEGREE = 12
PRUNE_ALPHA = 1.2

_NO_NODE = -1
_NUM_MEDOIDS = 8
_EXPANDED_PER_STEP = 4
_INSERT_BATCHES_PER_SHARD = 12
_BATCH_VALUES = 1 << 18


def pair_cosines(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute the dot product of left[i] and right[j] for each index pair (i, j), in the precision of the vectors."""
    cosines = np.empty(len(left_indices), left.dtype)
    batch_size = max(_BATCH_VALUES // left.shape[1], 1)
    for start in range(0, len(left_indices), batch_size):
        batch = slice(start, start + batch_size)
        cosines[batch] = np.einsum(
            "ij,ij->i",
            left.take(left_indices[batch], axis=0),
            right.take(right_indices[batch], axis=0),
        )
    return cosines


def build_padded_adjacency(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Build padded adjacency lists from an edge list, preserving the edge order within each row."""
    offsets = lengths_to_offsets(np.bincount(sources, minlength=num_nodes))
    order = np.argsort(sources, kind="stable")
    graph = np.full((num_nodes, np.diff(offsets).max(initial=1)), _NO_NODE)
    graph[sources[order], places(offsets)] = targets[order]
    return graph


def find_medoids(vectors: np.ndarray) -> np.ndarray:
    """Return the medoid indices of a few regions, so that search entry points do not all fall in one dense cluster."""
    seeds = [0]
    for _ in range(_NUM_MEDOIDS - 1):
        seeds.append((vectors @ vectors[seeds].T).max(axis=1).argmin())
    labels = (vectors @ vectors[seeds].T).argmax(axis=1)
    return np.unique(
        [
            (vectors @ vectors[labels == label].mean(axis=0)).argmax()
            for label in np.unique(labels)
        ]
    )


def greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a best-first search from `entry_points` and return each query's `beam` nearest visited nodes and cosines."""
    nodes = np.full((len(queries), beam), _NO_NODE)
    cosines = np.full((len(queries), beam), -np.inf, vectors.dtype)
    unexpanded = np.zeros(nodes.shape, bool)
    # Padding (-1) indexes the extra last column, which is marked as visited so that it is skipped.
    visited = np.zeros((len(queries), len(vectors) + 1), bool)
    visited[:, _NO_NODE] = True
    active_queries = np.arange(len(queries))
    candidate_batches = [np.tile(entry_points, (len(queries), 1))]
    while len(active_queries):
        is_new = []
        for candidates in candidate_batches:
            is_new.append(~visited[active_queries[:, None], candidates])
            visited[active_queries[:, None], candidates] = True
        candidates = np.hstack(candidate_batches)
        is_new = np.hstack(is_new)
        candidate_cosines = np.full(candidates.shape, -np.inf, vectors.dtype)
        candidate_cosines[is_new] = pair_cosines(
            queries, active_queries[is_new.nonzero()[0]], vectors, candidates[is_new]
        )
        top_indices = np.argsort(
            -np.hstack([cosines[active_queries], candidate_cosines])
        )[:, :beam]
        for beam_values, new_values in (
            (nodes, np.where(is_new, candidates, _NO_NODE)),
            (cosines, candidate_cosines),
            (unexpanded, is_new),
        ):
            beam_values[active_queries] = np.take_along_axis(
                np.hstack([beam_values[active_queries], new_values]),
                top_indices,
                axis=1,
            )
        active_queries = active_queries[unexpanded[active_queries].any(axis=1)]
        candidate_batches = []
        for _ in range(_EXPANDED_PER_STEP):
            nearest = unexpanded[active_queries].argmax(axis=1)
            unexpanded[active_queries, nearest] = False
            candidate_batches.append(graph[nodes[active_queries, nearest]])
    return nodes, cosines


def robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select up to `MAX_DEGREE` neighbors per node, nearest first, and return the edges as row indices and targets.

    The first pass prunes a candidate if it is closer to a selected neighbor than to the node. The second pass fills
    any remaining slots with candidates for which no selected neighbor is `PRUNE_ALPHA` times closer.
    """
    cosines = pair_cosines(
        vectors, np.repeat(nodes, candidates.shape[1]), vectors, candidates.ravel()
    )
    distances = np.where(
        candidates == _NO_NODE, np.inf, 1 - cosines.reshape(candidates.shape)
    )
    order = np.argsort(distances)
    candidates, distances = np.take_along_axis(
        candidates, order, axis=1
    ), np.take_along_axis(distances, order, axis=1)
    batch_size = max(_BATCH_VALUES // vectors.shape[1] // candidates.shape[1], 1)
    batches = (
        vectors[candidates[start : start + batch_size]]
        for start in range(0, len(nodes), batch_size)
    )
    pairwise_distances = np.concatenate(
        [1 - batch @ batch.transpose(0, 2, 1) for batch in batches]
    )

    selected = np.zeros(candidates.shape, bool)
    degrees = np.zeros(len(nodes), int)
    distance_to_selected = np.full(candidates.shape, np.inf, vectors.dtype)
    # Cosine distance between unit vectors is proportional to squared Euclidean distance, so alpha is squared too.
    for factor in (1, PRUNE_ALPHA**2):
        for column in range(candidates.shape[1]):
            is_eligible = (
                factor * distance_to_selected[:, column] > distances[:, column]
            )
            rows = np.flatnonzero(
                is_eligible & ~selected[:, column] & (degrees < MAX_DEGREE)
            )
            selected[rows, column] = True
            degrees[rows] += 1
            distance_to_selected[rows] = np.minimum(
                distance_to_selected[rows], pairwise_distances[rows, column]
            )
    return selected.nonzero()[0], candidates[selected]


def _append_edges(
    graph: np.ndarray, vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> None:
    """Add edges in place and re-prune any row that overflows. At most one row width of new edges is used per node."""
    nodes, rows = np.unique(sources, return_inverse=True)
    width = graph.shape[1]
    neighbor_lists = -np.sort(
        -np.hstack(
            [graph[nodes], build_padded_adjacency(rows, targets, len(nodes))[:, :width]]
        )
    )
    if (overflows := neighbor_lists[:, width] != _NO_NODE).any():
        pruned = build_padded_adjacency(
            *robust_prune(vectors, nodes[overflows], neighbor_lists[overflows]),
            overflows.sum(),
        )
        neighbor_lists[overflows] = np.pad(
            pruned,
            ((0, 0), (0, neighbor_lists.shape[1] - pruned.shape[1])),
            constant_values=_NO_NODE,
        )
    graph[nodes] = neighbor_lists[:, :width]


def build_graph(vectors: np.ndarray, beam: int) -> np.ndarray:
    """Build the graph in growing batches: search for each vector, prune the results, and add edges in both directions."""
    graph = np.full((len(vectors), 2 * MAX_DEGREE), _NO_NODE)
    entry_points = find_medoids(vectors)
    graph[entry_points, 0] = np.roll(entry_points, 1)
    pending = np.random.default_rng(0).permutation(
        np.setdiff1d(np.arange(len(vectors)), entry_points)
    )
    batch_size = _NUM_MEDOIDS
    while len(pending):
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        rows, targets = robust_prune(
            vectors,
            batch,
            greedy_search(vectors, graph, entry_points, vectors[batch], beam)[0],
        )
        _append_edges(
            graph,
            vectors,
            np.concatenate([batch[rows], targets]),
            np.concatenate([targets, batch[rows]]),
        )
        batch_size = min(
            2 * batch_size, len(vectors) // _INSERT_BATCHES_PER_SHARD + _NUM_MEDOIDS
        )
    return graph


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    beam: int,
    min_cosine: float,
) -> np.ndarray:
    """Return a boolean mask of the nodes found for each query with a cosine of at least `min_cosine`.

    A greedy search from the medoids finds the initial matches. A breadth-first search then follows the edges of every
    match in both directions until it finds no more, so the beam width does not limit the number of results.
    """
    nodes, cosines = greedy_search(vectors, graph, find_medoids(vectors), queries, beam)
    matches = np.zeros((len(queries), len(vectors)), bool)
    matches[(cosines >= min_cosine).nonzero()[0], nodes[cosines >= min_cosine]] = True
    adjacency = np.zeros((len(vectors), len(vectors) + 1), bool)
    adjacency[np.arange(len(vectors))[:, None], graph] = True
    adjacency = np.packbits(adjacency[:, :_NO_NODE] | adjacency[:, :_NO_NODE].T, axis=1)
    for query_index in np.flatnonzero(matches.any(axis=1)):
        visited = matches[query_index].copy()
        frontier = np.flatnonzero(matches[query_index])
        while len(frontier):
            is_neighbor = np.unpackbits(
                np.bitwise_or.reduce(adjacency[frontier]), count=len(vectors)
            ).view(bool)
            new_nodes = np.flatnonzero(is_neighbor & ~visited)
            visited[new_nodes] = True
            frontier = new_nodes[
                vectors[new_nodes] @ queries[query_index] >= min_cosine
            ]
            matches[query_index, frontier] = True
    return matches
