"""Document scoring with an n-gram language model smoothed by deleted interpolation.

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of all orders (Jelinek and Mercer, 1980). Interpolation weights are bucketed by the longest context
seen in training and the base-2 magnitude of its count. They are fitted by expectation-maximisation
on leave-one-out counts: each training document is removed from the counts in turn and predicted
from the rest.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.ngram_counts import (
    BLOCK_BYTES,
    TokenBlock,
    NgramCounts,
    CountedCorpus,
    Grouping,
    count_ngrams,
)
from forecourt.llm.runs import offsets_to_segment_ids, run_offsets
from forecourt.llm.stages import store

MAX_ORDER = 4

_BUCKETS_PER_ORDER = 64
# Held-out token estimates are binned on a log2 grid with this many steps per halving. The last bin
# represents zero. The weights depend only on the resulting histogram, whose size is bounded.
_STEPS_PER_HALVING = 2
_GRID = 128
_MAX_ITERATIONS = 500


def score_documents(
    docs: DataFrame, trains: Column, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Train on the rows where ``trains`` is true, then score the full ``text`` of every row.

    Tokens are the ASCII-lowercased words plus an end-of-text token; a null text has only the end
    token. All out-of-vocabulary words map to one unknown token. Duplicate rows are each counted and
    scored, and a null ``doc_id`` is preserved. Without training data, all scores are 0. Other
    columns are ignored, and empty input gives empty output.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (the log10 probability under add-half unigrams) and ``score`` (under the model).
    The model memorises its training texts, so ``deleted_score`` excludes each row's own counts.
    This makes all rows comparable, and texts duplicated in the corpus get noticeably high values.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}")
    corpus = count_ngrams(docs, trains, order, block_bytes)
    return score_corpus(corpus, fit_weights(corpus))


def fit_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit interpolation weights for the uniform distribution and each order, one row per bucket."""
    order = corpus.order
    n_docs = corpus.documents
    n_tokens = corpus.tokens
    uniform_prob = 1 / (corpus.vocabulary + 1)
    cells_per_bucket = _GRID**order

    def build_histogram(block: TokenBlock, ngram_counts: NgramCounts) -> pa.Table:
        lengths = np.diff(block.offsets)
        doc_idx = offsets_to_segment_ids(block.offsets)
        loo_counts = (
            counts - _in_document_counts(groups, doc_idx)
            for groups, counts in ngram_counts
        )
        cells, estimates = _estimate_token_probabilities(
            block, loo_counts, n_docs - 1, (n_tokens - lengths)[doc_idx]
        )
        for estimate in estimates:
            cells = cells * _GRID + _quantize_estimates(estimate)
        cells, cell_counts = np.unique(cells[block.trains[doc_idx]], return_counts=True)
        return pa.table(
            {"bucket": cells // cells_per_bucket, "cell": cells, "seen": cell_counts}
        )

    def fit_bucket(cells: pa.Table) -> pa.Table:
        cells, bucket = cells.sort_by("cell"), cells["bucket"][0].as_py()
        cell_idx = cells["cell"].to_numpy() % cells_per_bucket
        steps = np.array(np.unravel_index(cell_idx, [_GRID] * order))
        estimates = np.exp2(steps / -_STEPS_PER_HALVING) * (steps < _GRID - 1)
        components = np.insert(estimates, 0, uniform_prob, axis=0)
        weights = _run_em(
            _uniform_weights(order)[bucket], components, cells["seen"].to_numpy()
        )
        return pa.table({"bucket": [bucket], "weights": [weights]})

    histograms = corpus.per_block(
        build_histogram, "bucket bigint, cell bigint, seen bigint"
    )
    totals = histograms.groupBy("bucket", "cell").agg(F.sum("seen").alias("seen"))
    fitted = totals.groupBy("bucket").applyInArrow(
        fit_bucket, "bucket bigint, weights array<double>"
    )
    bucket_weights = _uniform_weights(order)
    for row in store(fitted).collect():
        bucket_weights[row.bucket] = row.weights
    return bucket_weights


def score_corpus(corpus: CountedCorpus, weights: np.ndarray) -> DataFrame:
    """Compute the output of :func:`score_documents` from precomputed counts and weights."""
    n_docs = corpus.documents
    n_tokens = corpus.tokens
    vocab_size = corpus.vocabulary + 1

    def compute_log_probs(block: TokenBlock, counts, n_docs, n_tokens) -> np.ndarray:
        buckets, estimates = _estimate_token_probabilities(
            block, counts, n_docs, n_tokens
        )
        components = zip(weights.T, [1 / vocab_size, *estimates])
        probs = sum(weight[buckets] * estimate for weight, estimate in components)
        return np.add.reduceat(np.log10(probs), block.offsets[:-1])

    def score_block(block: TokenBlock, ngram_counts: NgramCounts) -> pa.Table:
        starts = block.offsets[:-1]
        lengths = np.diff(block.offsets)
        doc_idx = offsets_to_segment_ids(block.offsets)
        counts = []
        loo_counts = []
        for groups, totals in ngram_counts:
            counts.append(totals)
            loo_counts.append(
                totals - _in_document_counts(groups, doc_idx) * block.trains[doc_idx]
            )
        loo_tokens = (n_tokens - lengths * block.trains)[doc_idx]
        unigram_probs = (counts[0] + 0.5) / (n_tokens + 0.5 * vocab_size)
        return pa.table(
            {
                "doc_id": block.ids,
                "n_tokens": lengths,
                "n_known": np.add.reduceat(counts[0] > 0, starts, dtype=np.int64),
                "train_tokens": np.full(len(starts), n_tokens),
                "base_score": np.add.reduceat(np.log10(unigram_probs), starts),
                "score": compute_log_probs(block, counts, n_docs, n_tokens),
                "deleted_score": compute_log_probs(
                    block, loo_counts, n_docs - block.trains, loo_tokens
                ),
            }
        )

    return corpus.per_block(
        score_block,
        "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double, deleted_score double",
    )


def _estimate_token_probabilities(
    block: TokenBlock, counts, n_docs, n_tokens
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimate for each order.

    A context's count equals that of the n-gram ending at the previous token, so it needs no lookup.
    """
    buckets = np.zeros(len(block.tokens), np.int64)
    estimates = []
    context_counts = n_tokens
    for order, totals in enumerate(counts, 1):
        # The count of the empty context is nearly constant, so it gets a single bucket.
        magnitude = np.frexp(context_counts)[1] if order > 1 else 0
        buckets = np.where(
            context_counts > 0, order * _BUCKETS_PER_ORDER + magnitude, buckets
        )
        estimates.append(totals / np.maximum(context_counts, 1))
        context_counts = block.previous(totals, n_docs)
    return buckets, estimates


def _in_document_counts(groups: Grouping, doc_idx: np.ndarray) -> np.ndarray:
    """Count the occurrences of each token's n-gram within its own document."""
    runs = run_offsets(offsets_to_segment_ids(groups.runs), doc_idx[groups.order])
    return Grouping(groups.order, runs).spread(np.diff(runs))


def _quantize_estimates(estimates: np.ndarray) -> np.ndarray:
    min_prob = 2 ** ((1 - _GRID) / _STEPS_PER_HALVING)
    neg_log_probs = -np.log2(np.clip(estimates, min_prob, 1), dtype=np.float32)
    return np.rint(neg_log_probs * _STEPS_PER_HALVING).astype(np.uint8)


def _uniform_weights(order: int) -> np.ndarray:
    """Return per-bucket weights: equal for components with an observed context, otherwise 0."""
    bucket_order = (
        np.arange((order + 1) * _BUCKETS_PER_ORDER)[:, None] // _BUCKETS_PER_ORDER
    )
    return (np.arange(order + 1) <= bucket_order) / (bucket_order + 1)


def _run_em(
    prior: np.ndarray, components: np.ndarray, cell_counts: np.ndarray
) -> np.ndarray:
    """Fit mixture weights by EM. One pseudocount, split by ``prior``, stops them decaying to 0."""
    weights = prior
    for _ in range(_MAX_ITERATIONS):
        expected = (
            weights * (components @ (cell_counts / (weights @ components))) + prior
        )
        prev_weights = weights
        weights = expected / expected.sum()
        if np.abs(weights - prev_weights).max() < 1e-7:
            break
    return weights
