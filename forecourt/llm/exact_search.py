"""Exact top-k inner product search using tiled matrix multiplication."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, transform, when
from pyspark.sql.types import IntegralType

from forecourt.llm.tiles import Arrays, is_finite, pack_vectors, search_tiles

BLOCK_ROWS = 1 << 15

_SCORES_PER_PRODUCT = 1 << 21
_LARGEST_SCORE = 2**63 - 1
# Integer sums below this limit are exact in double precision.
_EXACT_IN_DOUBLES = 2**53


def quantize(vector: Column, steps_per_unit: int) -> Column:
    """Scale components by ``steps_per_unit`` and floor them. Return null unless all are finite."""
    quantized = transform(vector, lambda x: floor(x.cast("double") * steps_per_unit))
    return when(is_finite(vector), quantized)


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the top ``k`` candidates per query by inner product, excluding the query's own id.

    Both inputs have ``id`` and ``vector``; the result has ``query_id``, ``rank``, ``id`` and
    ``score``, with ties broken by ascending id. Integer vectors produce exact ``bigint`` scores,
    clamped to that type's range. Other vectors produce doubles.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Shorter
    vectors are zero-padded and duplicate ids count once. Queries with no candidates yield no rows.
    """
    inputs = (queries, candidates)
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in inputs
    )
    blocks, shards = (
        pack_vectors(
            df.filter(is_finite(col("vector"))),
            block_rows,
            _downcast_block if is_integral else dict,
        )
        for df in inputs
    )
    search_fn = partial(_search_tile, k=k, whole=is_integral)
    return search_tiles(
        blocks, shards, search_fn, k, "bigint" if is_integral else "double"
    )


def _downcast_block(block: Arrays) -> Arrays:
    """Downcast the block's integer vectors to the smallest signed dtype that fits."""
    vectors = block["vectors"]
    lower_bound = min(int(vectors.min(initial=0)), -1 - int(vectors.max(initial=0)))
    return block | {"vectors": vectors.astype(np.min_scalar_type(lower_bound))}


def _search_tile(
    block: Arrays, shard: Arrays, k: int, whole: bool
) -> tuple[np.ndarray, ...]:
    n_dims = min(block["vectors"].shape[1], shard["vectors"].shape[1])
    matrices = [arrays["vectors"][:, :n_dims] for arrays in (block, shard)]
    queries, candidates = (matrix.astype(float) for matrix in matrices)
    score_bound = np.abs(queries).sum(axis=1).max() * np.abs(candidates).max(initial=0)
    may_lose_precision = whole and score_bound >= _EXACT_IN_DOUBLES
    if may_lose_precision:
        queries, candidates = (matrix.astype(object) for matrix in matrices)

    results = []
    batch_size = max(_SCORES_PER_PRODUCT // len(candidates), 1)
    for start in range(0, len(queries), batch_size):
        scores = queries[start : start + batch_size] @ candidates.T
        if may_lose_precision:
            scores = scores.clip(-_LARGEST_SCORE, _LARGEST_SCORE).astype(np.int64)
        # Take k + 1 because one result may be a self-match.
        rows, columns = _top_k_indices(scores, k + 1)
        results.append((start + rows, shard["ids"][columns], scores[rows, columns]))
    rows, ids, scores = map(np.concatenate, zip(*results))
    not_self = ids != block["ids"][rows]
    return (
        rows[not_self],
        ids[not_self],
        scores[not_self].astype(np.int64 if whole else float),
    )


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` scores without sorting (leftmost on ties)."""
    kth = max(scores.shape[1] - k, 0)
    thresholds = np.partition(scores, kth, axis=1)[:, kth]
    rows, columns = np.divmod(
        np.flatnonzero(scores >= thresholds[:, None]), scores.shape[1]
    )
    is_tied = scores[rows, columns] == thresholds[rows]
    tie_rank = np.cumsum(is_tied) - is_tied
    tie_rank -= tie_rank[np.searchsorted(rows, rows)]
    in_top_k = ~is_tied | (tie_rank < k - np.bincount(rows, ~is_tied)[rows])
    return rows[in_top_k], columns[in_top_k]
