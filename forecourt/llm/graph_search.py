"""Approximate nearest neighbour search by inner product, using one pruned graph per shard.

Spark partitions the vectors into shards, builds their graphs in parallel and stores them as a
table. Each query block is run against every shard, and the results are merged as in exact search.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, exists, lit, try_divide

from forecourt.functions.arrays import retain_freed_memory
from forecourt.llm.exact_search import top_k
from forecourt.llm.pruned_graph import beam_search, build_graph
from forecourt.llm.runs import lengths_to_offsets, offsets_to_segment_ids
from forecourt.llm.tiles import Arrays, Blocks, is_finite, pack_vectors, search_tiles

# Search cost is strongly sublinear in shard size, so shard size scales with the square root of the
# row count. Building a maximum-size shard takes one task a few minutes.
_LEAST_SHARD_ROWS = 1 << 13
_MOST_SHARD_ROWS = 1 << 17
# Beam width at the minimum shard size, and the exponent that scales it with shard size. These keep
# recall near 0.95 even on unstructured vectors.
_LEAST_BEAM, _BEAM_GROWTH = 128, 0.4
_QUERY_ROWS = 1 << 12


def build_index(
    vectors: DataFrame,
    shard_rows: int | None = None,
    degree: int = 32,
    beam_width: int = 64,
    relaxation: float = 1.2,
) -> Blocks:
    """Build a graph index over ``id`` and ``vector``. Duplicate vectors in a shard share a node.

    Rows are skipped if the id is null, or the vector is null, zero or has a null or non-finite
    component. Shorter vectors are zero-padded and duplicate ids count once.
    """
    if shard_rows is None:
        shard_rows = min(
            max(32 * math.isqrt(vectors.count()), _LEAST_SHARD_ROWS), _MOST_SHARD_ROWS
        )
    build_fn = partial(
        _index_shard, degree=degree, width=beam_width, relaxation=relaxation
    )
    return pack_vectors(_filter_valid_vectors(vectors), shard_rows, build_fn)


def search_index(
    index: Blocks, queries: DataFrame, k: int, beam_width: int | None = None
) -> DataFrame:
    """Return the approximate top ``k`` per query by inner product, excluding the query's own id.

    Returns ``query_id``, ``rank``, ``id`` and ``score``, computed from the original vectors in
    double precision. Ties are broken by ascending id. Queries follow the same input rules as in
    :func:`build_index`.
    """
    search_fn = partial(_search_shard, k=k, width=beam_width)
    return search_tiles(
        pack_vectors(_filter_valid_vectors(queries), _QUERY_ROWS),
        index,
        search_fn,
        k,
        "double",
    )


def measure_recall(
    results: DataFrame, queries: DataFrame, vectors: DataFrame, k: int
) -> float:
    """Return recall@k of ``results`` against exact search, or 1 if the exact result is empty."""
    ground_truth = top_k(
        _filter_valid_vectors(queries), _filter_valid_vectors(vectors), k
    )
    hits = results.select("query_id", "id", lit(1).alias("hit"))
    joined = ground_truth.join(hits, ["query_id", "id"], "left")
    return joined.agg(coalesce(try_divide(count("hit"), count("*")), lit(1.0))).head()[
        0
    ]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(is_finite(col("vector")) & exists("vector", lambda x: x != 0))


def _index_shard(shard: Arrays, degree: int, width: int, relaxation: float) -> Arrays:
    """Return distinct ``vectors``, their ``edges`` and their ``ids`` delimited by ``offsets``."""
    retain_freed_memory()
    unique_vectors, node_ids = np.unique(shard["vectors"], axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    # High-norm vectors rank first for most queries, so insert them first to serve as entry points.
    norms = np.linalg.norm(_scale_by_max_norm(unique_vectors), axis=1).round(2)
    order = permutation[np.argsort(-norms[permutation], kind="stable")]
    vectors = unique_vectors[order]
    node_ids = np.argsort(order)[node_ids]
    edges = build_graph(_augment_to_unit_norm(vectors), degree, width, relaxation)
    return {
        "vectors": vectors,
        "edges": edges.astype(np.min_scalar_type(len(vectors))),
        "ids": shard["ids"][np.argsort(node_ids, kind="stable")],
        "offsets": lengths_to_offsets(np.bincount(node_ids)),
    }


def _search_shard(
    block: Arrays, shard: Arrays, k: int, width: int | None
) -> tuple[np.ndarray, ...]:
    retain_freed_memory()
    beam_scale = max(len(shard["vectors"]) / _LEAST_SHARD_ROWS, 1) ** _BEAM_GROWTH
    width = max(width or round(_LEAST_BEAM * beam_scale), 2 * k + 2)
    vectors = shard["vectors"].astype(float)
    points = _augment_to_unit_norm(shard["vectors"])
    queries = np.zeros((len(block["ids"]), points.shape[1]))
    n_dims = min(block["vectors"].shape[1], vectors.shape[1])
    queries[:, :n_dims] = block["vectors"][:, :n_dims]
    unit_queries = np.array(
        [_scale_by_max_norm(query[None])[0] for query in queries], np.float32
    )
    beams = beam_search(points, shard["edges"].astype(np.int32), unit_queries, width)

    # Sum from left to right so identical vectors get identical scores across shards.
    scores = np.zeros(beams.shape)
    for components, query_components in zip(vectors.T.copy(), queries.T):
        scores += components[beams] * query_components[:, None]
    ids, offsets = shard["ids"], shard["offsets"]
    top_indices = np.lexsort((ids[offsets[beams]], -scores))[:, : k + 1]
    beams, scores = (
        np.take_along_axis(arr, top_indices, axis=1).ravel() for arr in (beams, scores)
    )

    hit_offsets = lengths_to_offsets(np.minimum(np.diff(offsets)[beams], k + 1))
    hits = offsets_to_segment_ids(hit_offsets)
    rows = hits // top_indices.shape[1]
    hit_ids = ids[offsets[beams[hits]] + np.arange(len(hits)) - hit_offsets[hits]]
    not_self = hit_ids != block["ids"][rows]
    return rows[not_self], hit_ids[not_self], scores[hits[not_self]]


def _scale_by_max_norm(vectors: np.ndarray) -> np.ndarray:
    """Scale all vectors by a common factor so the maximum L2 norm is 1."""
    scaled = vectors / (np.abs(vectors, dtype=float).max() or 1.0)
    return scaled / (np.linalg.norm(scaled, axis=1).max() or 1.0)


def _augment_to_unit_norm(vectors: np.ndarray) -> np.ndarray:
    """Scale the vectors and append a dimension that gives each one unit norm.

    Queries are zero in the extra dimension, so it does not affect inner products.
    """
    scaled = _scale_by_max_norm(vectors)
    extra_dim = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
    return np.column_stack([scaled, extra_dim]).astype(np.float32)
