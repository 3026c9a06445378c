"""Vantage-point trees for partitioning 64-bit fingerprints across and within shards.

A split routes a fingerprint to the inner or outer subtree by its Hamming distance to a vantage
point. By the triangle inequality, if two fingerprints are within a given radius of each other,
their distances to the vantage point differ by at most that radius. Only fingerprints near the
boundary therefore need to be replicated to the other side.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

ALL_BITS = 2**64 - 1

_VANTAGE_TRIALS = 8
_TRIAL_POINTS = 1024
_MIN_SPLIT_FRACTION = 0.1
_LEAF_POINTS = 256
_DISTANCES_PER_TILE = 1 << 20


class BitBand(NamedTuple):
    """A bit mask for measuring distance, and the radius within which all pairs must be found."""

    bits: int
    radius: int


class Split(NamedTuple):
    """A split whose inner side holds fingerprints within ``boundary`` of the ``vantage`` point."""

    view: BitBand
    vantage: int
    boundary: int

    def distances(self, points: np.ndarray) -> np.ndarray:
        differing_bits = (points ^ np.uint64(self.vantage)) & np.uint64(self.view.bits)
        return np.bitwise_count(differing_bits).view(np.int8)


# Either a leaf id or a (split, inner subtree, outer subtree) tuple.
Tree = int | tuple


def build_bit_bands(max_distance: int) -> list[BitBand]:
    """Build disjoint bit bands such that every near-duplicate pair is within some band's radius.

    Over all 64 bits, two thirds of random fingerprints lie within distance 4 of any boundary, so a
    tree prunes poorly. Trees over bands with a radius of 1 or 0 halve that fraction at each level.
    A pair can exceed every band's radius only if it differs in more than ``max_distance`` bits.
    """
    n_segments = max_distance + 1
    bounds = [*range(0, n_segments, 2), n_segments]
    return [
        BitBand(
            (1 << 64 * high // n_segments) - (1 << 64 * low // n_segments),
            high - low - 1,
        )
        for low, high in zip(bounds, bounds[1:])
    ]


def grow(
    points: np.ndarray, band: BitBand, max_distance: int, leaf_points: float
) -> tuple[Tree, int]:
    """Build a tree over distinct ``points`` with up to ``leaf_points`` per leaf.

    Returns the tree and its leaf count. Falls back to splitting on all bits where points agree on
    the band's bits, as near duplicates do.
    """
    leaf_ids = count()

    def build_subtree(subset: np.ndarray) -> Tree:
        split = None
        if len(subset) > leaf_points:
            split = _best_split(subset, band) or _best_split(
                subset, BitBand(ALL_BITS, max_distance)
            )
        if split is None:
            return next(leaf_ids)
        inside = split.distances(subset) <= split.boundary
        return split, build_subtree(subset[inside]), build_subtree(subset[~inside])

    return build_subtree(np.random.default_rng(0).permutation(np.sort(points))), next(
        leaf_ids
    )


def route_to_leaves(
    tree: Tree, primaries: np.ndarray, replicas: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each non-empty leaf's id, the ``primaries`` it owns and the ``replicas`` sent to it.

    A pair spanning a boundary needs to be compared only once, so only its outer point is
    replicated.
    """
    if not (len(primaries) or len(replicas)):
        return
    if isinstance(tree, int):
        yield tree, primaries, replicas
        return
    split, inner, outer = tree
    primary_dist = split.distances(primaries)
    replica_dist = split.distances(replicas)
    inside = primary_dist <= split.boundary
    radius = split.view.radius
    overlap = primaries[~inside & (primary_dist <= split.boundary + radius)]
    inner_replicas = np.concatenate(
        [replicas[replica_dist <= split.boundary + radius], overlap]
    )
    yield from route_to_leaves(inner, primaries[inside], inner_replicas)
    yield from route_to_leaves(
        outer, primaries[~inside], replicas[replica_dist > split.boundary - radius]
    )


def link_shard(
    primaries: np.ndarray, replicas: np.ndarray, band: BitBand, max_distance: int
) -> np.ndarray:
    """Return a ``(2, n)`` array of edges connecting a shard's near-duplicate pairs.

    Covers every such pair that includes a primary point and is within the band's radius.
    """
    tree, _ = grow(primaries, band, max_distance, _LEAF_POINTS)
    edges = [np.empty((2, 0), np.uint64)]
    n_buffered = 0
    for _, points, overlap in route_to_leaves(tree, primaries, replicas):
        candidates = np.concatenate([points, overlap])
        step = _DISTANCES_PER_TILE // (len(points) + 1) + 1
        for start in range(0, len(candidates), step):
            tile = candidates[start : start + step]
            matches = np.flatnonzero(
                np.bitwise_count(points[:, None] ^ tile) <= max_distance
            )
            pairs = np.stack([points[matches // len(tile)], tile[matches % len(tile)]])
            edges.append(pairs[:, pairs[0] != pairs[1]])
            n_buffered += len(matches)
            if n_buffered > _DISTANCES_PER_TILE:
                edges = [_to_star_forest(np.hstack(edges))]
                n_buffered = 0
    return _to_star_forest(np.hstack(edges))


def _best_split(points: np.ndarray, band: BitBand) -> Split | None:
    """Try a few balanced splits of pre-shuffled points and pick the one with the fewest pairs."""
    best_split, min_cost = None, np.inf
    for vantage in points[:_VANTAGE_TRIALS].tolist():
        distances = Split(band, vantage, 0).distances(points[:_TRIAL_POINTS])
        cdf = np.cumsum(np.bincount(distances, minlength=65 + band.radius)) / len(
            distances
        )
        inner_frac = cdf[:65]
        with_overlap = cdf[band.radius :]
        costs = (
            inner_frac**2
            + (1 - inner_frac) ** 2
            + 2 * inner_frac * (with_overlap - inner_frac)
        )
        costs[np.minimum(inner_frac, 1 - inner_frac) < _MIN_SPLIT_FRACTION] = np.inf
        if costs.min() < min_cost:
            best_split = Split(band, vantage, int(costs.argmin()))
            min_cost = costs.min()
    return best_split


def _to_star_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce edges to one from each point to its component's minimum, preserving connectivity."""
    points, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(points))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([points, points[roots]])[:, points != points[roots]]
