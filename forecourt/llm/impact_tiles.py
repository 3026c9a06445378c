"""Integer BM25 scoring of an item block against a document tile using matrix multiplication."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from forecourt.llm.runs import lengths_to_offsets, offsets_to_segment_ids

# The limit of a term's impact as its frequency approaches infinity.
FULL_IMPACT = 1_000_000
# Doubles represent every integer up to this limit exactly.
EXACT_LIMIT = 2**53
_TERMS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters (Robertson and Zaragoza, 2009), with k1 in tenths and b in percent."""

    k1_tenths: int = 8
    b_percent: int = 90


class DocumentTile(NamedTuple):
    """An inverted index over a batch of documents, sorted by ascending ``ids``.

    ``terms`` is also sorted. Each term has ``df`` postings, stored in ``holders`` (document
    indices) and ``tf`` (term frequencies).
    """

    ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    df: np.ndarray
    holders: np.ndarray
    tf: np.ndarray


class ItemBlock(NamedTuple):
    """A batch of query ``items``, their vocabulary and their sparse item-term matrix indices."""

    items: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    rows: np.ndarray
    columns: np.ndarray


def document_tile(documents: Iterable[tuple]) -> DocumentTile:
    """Build a tile from ``(id, length, terms, term frequencies)`` tuples."""
    ids, lengths, doc_terms, term_freqs = zip(
        *sorted(documents, key=lambda document: document[0])
    )
    flat_terms = np.concatenate(doc_terms)
    doc_indices = offsets_to_segment_ids(lengths_to_offsets(list(map(len, doc_terms))))
    order = np.argsort(flat_terms, kind="stable")
    postings = _downcast_counts(doc_indices[order]), _downcast_counts(
        np.concatenate(term_freqs)[order]
    )
    terms, doc_freqs = np.unique(flat_terms, return_counts=True)
    return DocumentTile(np.array(ids), np.array(lengths), terms, doc_freqs, *postings)


def build_item_block(
    item_terms: Mapping[int, set[int]], weights: np.ndarray
) -> ItemBlock:
    """Build an item block from each item's terms and the global term weights."""
    flat_terms = np.array(
        [term for terms in item_terms.values() for term in terms], np.int32
    )
    rows = offsets_to_segment_ids(
        lengths_to_offsets(list(map(len, item_terms.values())))
    )
    terms, columns = np.unique(flat_terms, return_inverse=True)
    return ItemBlock(
        np.array(list(item_terms)),
        terms,
        weights[terms],
        _downcast_counts(rows),
        _downcast_counts(columns),
    )


def compute_impacts(
    tile: DocumentTile, n_docs: int, n_terms: int, bm25: Bm25
) -> np.ndarray:
    """Compute each posting's saturated term frequency, given corpus document and term counts."""
    # Use Python integers because these products can overflow 64 bits on a large corpus.
    relative_lengths = (
        tile.lengths.astype(object) * (bm25.b_percent * n_docs) // n_terms
    )
    norms = 100 - bm25.b_percent + relative_lengths.astype(np.int64)
    tf = tile.tf.astype(np.int64)
    return FULL_IMPACT * 1000 * tf // (1000 * tf + bm25.k1_tenths * norms[tile.holders])


def score_tile(block: ItemBlock, tile: DocumentTile, impacts: np.ndarray) -> np.ndarray:
    """Compute the exact score for every item-document pair.

    Terms are batched so that no partial sum in a matrix product can reach :data:`EXACT_LIMIT`,
    regardless of summation order. The batch results are then accumulated as integers.
    """
    _, block_indices, tile_indices = np.intersect1d(
        block.terms, tile.terms, True, return_indices=True
    )
    max_exact_terms = (EXACT_LIMIT - 1) // (
        FULL_IMPACT * int(block.weights.max(initial=1))
    )
    batch_size = min(max_exact_terms, _TERMS_PER_PRODUCT)
    posting_offsets = lengths_to_offsets(tile.df)
    item_term_mask = np.zeros((len(block.items), len(block.terms)), bool)
    item_term_mask[block.rows, block.columns] = True
    scores = np.zeros((len(block.items), len(tile.ids)), np.int64)
    for start in range(0, len(block_indices), batch_size):
        columns = block_indices[start : start + batch_size]
        terms = tile_indices[start : start + batch_size]
        batch_offsets = lengths_to_offsets(tile.df[terms])
        rows = offsets_to_segment_ids(batch_offsets)
        postings = (posting_offsets[terms] - batch_offsets[:-1])[rows] + np.arange(
            len(rows)
        )
        impact_matrix = np.zeros((len(terms), len(tile.ids)))
        impact_matrix[rows, tile.holders[postings]] = impacts[postings]
        weights = item_term_mask[:, columns] * block.weights[columns].astype(float)
        scores += (weights @ impact_matrix).astype(np.int64)
    return scores


def top_k_cells(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top ``k`` positive entries (leftmost on ties)."""
    k = min(k, matrix.shape[1])
    thresholds = np.partition(matrix, -k, axis=1)[:, -k, None]
    is_above = matrix > thresholds
    is_tied = matrix == thresholds
    within_limit = is_tied.cumsum(axis=1) <= k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero((is_above | is_tied & within_limit) & (matrix > 0))


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))
