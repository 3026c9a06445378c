"""Build and search a robust-pruned directed graph for a single shard.

Implements Vamana (Subramanya et al., 2019), inserting points in batches to vectorize the searches
with NumPy. Points are unit vectors, so a larger inner product means a smaller distance. ``edges``
is an adjacency list with one row of neighbours per point; unused slots are padded with the point's
own id.
"""

import numpy as np

_SEARCH_BATCH_SIZE = 256
_VISITS_PER_STEP = 4


def build_graph(
    points: np.ndarray, degree: int, width: int, relaxation: float
) -> np.ndarray:
    """Link each point to up to ``degree`` previously inserted points found by greedy search.

    Reverse edges are added too, and any adjacency list that overflows is pruned again. An extra
    edge from each point to the next keeps every point reachable regardless of pruning.
    """
    point_ids = np.arange(len(points), dtype=np.int32)
    edges = np.tile(point_ids[:, None], degree + degree // 2)
    n_inserted = 1
    while n_inserted < len(points):
        batch = point_ids[
            n_inserted : n_inserted + min(n_inserted // 8 + 1, _SEARCH_BATCH_SIZE)
        ]
        candidates = beam_search(points[:n_inserted], edges, points[batch], width)
        edges[batch, :degree] = robust_prune(
            points, batch, candidates, degree, relaxation
        )
        _add_reverse_edges(points, edges, batch, degree, relaxation)
        n_inserted += len(batch)
    return np.column_stack([edges, np.roll(point_ids, -1)])


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    """Return the ``width`` approximate nearest neighbours of each query, nearest first.

    The first ``width`` points are the entry points of the search.
    """
    starts = range(0, len(queries), _SEARCH_BATCH_SIZE)
    batches = (queries[start : start + _SEARCH_BATCH_SIZE] for start in starts)
    return np.concatenate([_search(points, edges, batch, width) for batch in batches])


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    relaxation: float,
) -> np.ndarray:
    """Select each node's neighbours from its row of ``candidates``, nearest first.

    A candidate is skipped if it is closer to a selected neighbour than to the node. If slots
    remain, a second pass skips it only if it is closer by a factor of ``relaxation``.
    """
    distances = 1 - (points[candidates] @ points[nodes, :, None])[:, :, 0]
    order = np.argsort(distances, axis=1)
    candidates = np.take_along_axis(candidates, order, axis=1)
    distances = np.maximum(np.take_along_axis(distances, order, axis=1), 1e-7)
    vectors = points[candidates]
    rows = np.arange(len(nodes))
    # The numerator and denominator are both half the squared distance.
    distance_ratios = distances[:, None, :] / np.maximum(
        1 - vectors @ vectors.mT.copy(), 1e-7
    )

    occlusion = np.where(
        candidates == nodes[:, None], np.float32(np.inf), np.float32(0)
    )
    neighbours = np.empty((len(nodes), degree), candidates.dtype)
    for slot in range(degree):
        eligible_pass = (occlusion >= 1).view(np.int8) + (occlusion >= relaxation**2)
        best = eligible_pass.argmin(axis=1)
        neighbours[:, slot] = np.where(
            eligible_pass[rows, best] < 2, candidates[rows, best], nodes
        )
        np.maximum(occlusion, distance_ratios[rows, best], out=occlusion)
        occlusion[rows, best] = np.inf
    return neighbours


def _search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    width = min(width, len(points))
    seen = np.zeros((len(queries), len(points)), bool)
    seen[:, :width] = True
    beams = np.sort(_entries(queries @ points[:width].T, np.arange(width)), axis=1)
    while len(active := np.flatnonzero((beams & 1).any(axis=1))):
        beam = beams[active]
        is_unvisited = (beam & 1).astype(bool)
        to_visit = np.argsort(~is_unvisited, axis=1, kind="stable")[
            :, :_VISITS_PER_STEP
        ]
        visited = np.take_along_axis(beam, to_visit, axis=1)
        np.put_along_axis(beam, to_visit, visited & ~1, axis=1)

        neighbours = edges[_unpack_point_ids(visited)]
        is_new = np.empty(neighbours.shape, bool)
        for visit in range(neighbours.shape[1]):
            flat_indices = active[:, None] * len(points) + neighbours[:, visit]
            is_new[:, visit] = ~seen.take(flat_indices)
            seen.put(flat_indices, True)
        neighbours, is_new = neighbours.reshape(len(active), -1), is_new.reshape(
            len(active), -1
        )
        scores = np.array(
            [points.take(n, axis=0) @ q for n, q in zip(neighbours, queries[active])]
        )
        candidates = np.where(
            is_new, _entries(scores, neighbours), np.iinfo(np.int64).max
        )
        beams[active] = np.sort(np.hstack([beam, candidates]), axis=1)[:, :width]
    return _unpack_point_ids(beams)


def _entries(scores: np.ndarray, point_ids: np.ndarray) -> np.ndarray:
    """Pack distance bits, point id and an unvisited flag into beam entries sortable by distance."""
    distances = np.maximum(1 - scores, 0, dtype=np.float32).view(np.int32)
    return distances.astype(np.int64) << 32 | point_ids << 1 | 1


def _unpack_point_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    batch: np.ndarray,
    degree: int,
    relaxation: float,
) -> None:
    sources = np.repeat(batch, degree)
    targets = edges[batch, :degree].ravel()
    order = np.argsort(targets, kind="stable")
    order = order[sources[order] != targets[order]]
    nodes, rows = np.unique(targets[order], return_inverse=True)
    slots = np.arange(len(rows)) - np.searchsorted(rows, rows)
    slots += (edges[nodes] != nodes[:, None]).sum(axis=1)[rows]

    capacity = edges.shape[1]
    merged = np.tile(nodes[:, None], max(slots.max(initial=0), capacity) + 1)
    merged[:, :capacity] = edges[nodes]
    merged[rows, slots] = sources[order]
    overflow_rows = np.flatnonzero(merged[:, capacity] != nodes)
    for start in range(0, len(overflow_rows), _SEARCH_BATCH_SIZE):
        idx = overflow_rows[start : start + _SEARCH_BATCH_SIZE]
        merged[idx, :degree] = robust_prune(
            points, nodes[idx], merged[idx], degree, relaxation
        )
        merged[idx, degree:] = nodes[idx, None]
    edges[nodes] = merged[:, :capacity]
