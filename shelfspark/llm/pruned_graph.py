"""Build and search the robust-pruned graph of one shard (Subramanya et al., NeurIPS 2019).

Points are unit vectors. A graph is a matrix with one row of out-neighbours per point, where a
self-loop marks an empty slot. Search and pruning are vectorised over batches of queries or nodes.
"""

from __future__ import annotations

import numpy as np

from shelfspark.llm.arrays import segment_ids, run_offsets

# Searches start from the first points, which are a random sample of the shard.
_ENTRY_POINTS = 16
_EXPANDED_PER_STEP = 4
SEARCHES_PER_BATCH = 128


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build the graph by inserting points, which must be in random order, in growing batches.

    The nodes expanded by a greedy search for each new point are its candidate neighbours. Pruning
    keeps at most ``degree`` of them, and each of those gets the reverse edge as a candidate. An
    extra edge from each point to the next forms a ring, so that every point is reachable.
    """
    num_points = len(points)
    graph = np.repeat(np.arange(num_points)[:, None], degree, axis=1)
    inserted = 1
    while inserted < num_points:
        new_nodes = np.arange(
            inserted, min(num_points, inserted + max(1, inserted // 4))
        )
        for batch in _split_batches(new_nodes):
            _, expanded = beam_search(
                points[:inserted], graph[:inserted], points[batch], beam_width
            )
            graph[batch] = robust_prune(points, batch, expanded, degree, alpha)
        targets, in_neighbours = _reverse_edges(new_nodes, graph[new_nodes])
        for batch in _split_batches(np.arange(len(targets))):
            candidates = np.hstack([graph[targets[batch]], in_neighbours[batch]])
            graph[targets[batch]] = robust_prune(
                points, targets[batch], candidates, degree, alpha
            )
        inserted += len(new_nodes)
    return np.column_stack([graph, (np.arange(num_points) + 1) % num_points])


def beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``width`` nearest points found and the expanded points for each query.

    Each step expands the nearest few unexpanded points in the beam, until none remain. Rows are
    padded with duplicates.
    """
    num_entries = min(_ENTRY_POINTS, width, len(points))
    per_step = min(_EXPANDED_PER_STEP, width)
    beam = np.zeros((len(queries), width), graph.dtype)
    scores = np.full(beam.shape, -np.inf, points.dtype)
    beam[:, :num_entries], scores[:, :num_entries] = (
        np.arange(num_entries),
        queries @ points[:num_entries].T,
    )
    frontier_scores = scores.copy()
    # Zero until a query visits a point; then the 1-based index, within that step, of the edge used.
    visited = np.zeros((len(queries), len(points)), np.uint16)
    visited[:, :num_entries] = 1

    rows = np.arange(len(queries))[:, None]
    expanded = []
    while frontier_scores.max() > -np.inf:
        best = (
            np.argpartition(-frontier_scores, per_step - 1, axis=1)[:, :per_step]
            + rows * width
        )
        frontier_scores.put(best, -np.inf)
        expanded.append(beam.take(best))

        neighbours = graph.take(expanded[-1], axis=0).reshape(len(queries), -1)
        flat_indices = neighbours + rows * len(points)
        new = np.flatnonzero(visited.take(flat_indices) == 0)
        flat_indices = flat_indices.take(new)
        edge_ids = new % neighbours.shape[1] + 1
        visited.put(flat_indices, edge_ids)
        new = new[visited.take(flat_indices) == edge_ids]
        new_scores = np.full(neighbours.shape, -np.inf, points.dtype)
        query_vectors = queries.take(new // neighbours.shape[1], axis=0)
        new_scores.put(
            new,
            np.einsum(
                "ij,ij->i", points.take(neighbours.take(new), axis=0), query_vectors
            ),
        )

        merged = np.hstack([scores, new_scores])
        top_k = (
            np.argpartition(-merged, width - 1, axis=1)[:, :width]
            + rows * merged.shape[1]
        )
        scores = merged.take(top_k)
        beam = np.hstack([beam, neighbours]).take(top_k)
        frontier_scores = np.hstack([frontier_scores, new_scores]).take(top_k)
    return beam, np.hstack(expanded)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select each node's out-neighbours from its row of candidates, nearest first.

    A candidate is pruned if a selected neighbour is ``alpha`` times closer to it than the node is.
    A strict pass runs before the relaxed one, so that near-duplicates cannot fill every slot.
    """
    rows = np.arange(len(nodes))
    candidates = np.sort(candidates, axis=1)
    vectors = points.take(candidates, axis=0)
    # Half the squared distances. Infinity masks the node itself, duplicates and selected points.
    node_dist = np.maximum(1 - (vectors @ points[nodes, :, None])[:, :, 0], 0)
    node_dist[candidates == nodes[:, None]] = np.inf
    node_dist[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = np.inf
    cosines = vectors @ vectors.transpose(0, 2, 1).copy()
    selected_dist = np.full(candidates.shape, np.inf, points.dtype)

    selected = np.repeat(nodes[:, None], degree, axis=1)
    out_degrees = np.zeros(len(nodes), np.int64)
    for factor in (1.0, alpha**2):
        active = rows
        while len(active := active[out_degrees[active] < degree]):
            eligible_dist = node_dist[active]
            eligible_dist[factor * selected_dist[active] < eligible_dist] = np.inf
            nearest = eligible_dist.argmin(axis=1)
            has_candidate = eligible_dist[np.arange(len(active)), nearest] < np.inf
            active = active[has_candidate]
            nearest = nearest[has_candidate]
            selected[active, out_degrees[active]] = candidates[active, nearest]
            out_degrees[active] += 1
            node_dist[active, nearest] = np.inf
            selected_dist[active] = np.minimum(
                selected_dist[active], 1 - cosines[active, nearest]
            )
    return selected


def _reverse_edges(
    nodes: np.ndarray, neighbours: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct edge targets of ``nodes`` and up to ``degree`` source nodes for each."""
    degree = neighbours.shape[1]
    # Column-major order prioritises the edges that pruning selected first.
    targets = neighbours.T.ravel()
    sources = np.tile(nodes, degree)
    order = np.argsort(targets, stable=True)
    offsets = run_offsets(targets[order])
    targets = targets[order][offsets[:-1]]
    rows = segment_ids(offsets)
    slots = np.arange(len(order)) - offsets[rows]
    in_neighbours = np.repeat(targets[:, None], degree, axis=1)
    in_bounds = slots < degree
    in_neighbours[rows[in_bounds], slots[in_bounds]] = sources[order][in_bounds]
    return targets, in_neighbours


def _split_batches(values: np.ndarray) -> list[np.ndarray]:
    return np.array_split(values, -(-len(values) // SEARCHES_PER_BATCH))
