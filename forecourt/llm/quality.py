"""Score document quality with regularised quadratic discriminant analysis.

Each full text is reduced to a few statistics, transformed to be roughly normal. Each class is
modelled as a Gaussian whose covariance is shrunk towards the pooled covariance and towards a
spherical one (Friedman, *Regularized Discriminant Analysis*, 1989).
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from forecourt.functions.arrays import as_lists, as_matrix
from forecourt.llm.runs import (
    argsort_hashes,
    offsets_to_segment_ids,
    run_offsets,
    splitmix64,
)
from forecourt.llm.stages import store, sum_arrays
from forecourt.llm.texts import (
    Words,
    code_points,
    map_characters,
    map_texts,
    split_words,
    drop_empty_words,
)

CHARACTER_KINDS = ("letters", "capitals", "digits", "spaces", "punctuation", "symbols")
RATIO_STATISTICS = (
    *CHARACTER_KINDS,
    "short_words",
    "commonest_word",
    "repeated_words",
    "doubled_words",
    "repeated_trigrams",
    "repeated_lines",
)
SIZE_STATISTICS = ("words", "word_length", "words_per_line")
STATISTICS = (*RATIO_STATISTICS, *SIZE_STATISTICS)

# Punctuation used in ordinary prose. All other marks count as symbols.
_PUNCTUATION = ".,;:?'\"()-’“”«»–—。、，"
_SHORT_WORD = 3


@dataclass(frozen=True)
class Discriminant:
    """Binary classifier with one Gaussian for each of the labels 0 and 1.

    ``whiteners`` are the inverse Cholesky factors of the covariances, precomputed at fit time.
    ``biases`` hold each class's log prior minus half its log determinant.
    """

    means: np.ndarray
    whiteners: np.ndarray
    biases: np.ndarray

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        whitened = (statistics - self.means[:, None]) @ self.whiteners.mT
        log_joint_0, log_joint_1 = (
            self.biases[:, None] - np.square(whitened).sum(axis=2) / 2
        )
        return np.exp(log_joint_1 - np.logaddexp(log_joint_0, log_joint_1))

    def score(self, statistics: Column) -> Column:
        """Return the probability of label 1 for a :func:`text_statistics` column."""

        @arrow_udf("double")
        def predict_proba(rows: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(as_matrix(rows)))

        return predict_proba(statistics)


def score_quality(docs: DataFrame, labels: DataFrame, **shrinkage: float) -> DataFrame:
    """Fit on all ``labels`` (``doc_id``, ``label``) and return each row's ``doc_id`` and ``score``.

    Texts are read once, and null text is treated as empty. Labels other than 0 and 1, and labels
    with no matching document, are ignored. Rows with null or duplicate ids are scored as usual.
    """
    stats_df = store(
        docs.select("doc_id", text_statistics(col("text")).alias("statistics"))
    )
    train_df = stats_df.join(labels.select("doc_id", "label").distinct(), "doc_id")
    model = fit_discriminant(train_df, **shrinkage)
    return stats_df.select("doc_id", model.score(col("statistics")).alias("score"))


def text_statistics(text: Column) -> Column:
    """Compute :data:`STATISTICS` over the full text: arcsine-sqrt of ratios, log1p of sizes."""
    return map_texts(
        lambda texts: as_lists(_compute_statistics(texts)), "array<float>", text
    )


def fit_discriminant(
    train_df: DataFrame, pooling: float = 0.3, sphering: float = 0.1
) -> Discriminant:
    """Fit on every row of ``statistics`` and ``label``. Tasks emit only per-class moments.

    ``pooling`` weights the pooled covariance, and ``sphering`` the identity matrix on standardized
    statistics. If either class is missing, every score is the smoothed proportion of label 1.
    """
    shape = (2, len(STATISTICS) + 1, len(STATISTICS) + 1)

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros(shape)
        for batch in batches:
            rows = np.insert(as_matrix(batch["statistics"]).astype(float), 0, 1, axis=1)
            for label in (0, 1):
                class_rows = rows[batch["label"].to_numpy() == label]
                moments[label] += class_rows.T @ class_rows
        yield pa.record_batch({"sums": as_lists(moments.reshape(1, -1))})

    labelled_df = train_df.select("statistics", "label").filter(col("label").isin(0, 1))
    moments = sum_arrays(
        labelled_df.mapInArrow(accumulate_moments, "sums array<double>"), shape
    )
    return _discriminant_from_moments(moments, pooling, sphering)


def _discriminant_from_moments(
    moments: np.ndarray, pooling: float, sphering: float
) -> Discriminant:
    counts = moments[:, 0, 0]
    dim = moments.shape[1] - 1
    log_priors = np.log(counts + 1)
    if not counts.all():
        return Discriminant(np.zeros((2, dim)), np.zeros((2, dim, dim)), log_priors)
    means = moments[:, 0, 1:] / counts[:, None]
    class_covs = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled_cov = np.average(class_covs, axis=0, weights=counts)
    global_moments = moments.sum(axis=0) / counts.sum()
    # The variance floor prevents a constant statistic from making the covariances singular.
    variances = np.maximum(
        global_moments.diagonal()[1:] - np.square(global_moments[0, 1:]), 1e-4
    )
    shrunk_covs = (1 - pooling) * class_covs + pooling * pooled_cov
    factors = np.linalg.cholesky(
        (1 - sphering) * shrunk_covs + sphering * np.diag(variances)
    )
    half_log_determinants = np.log(factors.diagonal(axis1=1, axis2=2)).sum(axis=1)
    return Discriminant(
        means, np.linalg.inv(factors), log_priors - half_log_determinants
    )


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    chars, offsets = code_points(texts)
    bins = offsets_to_segment_ids(offsets) * len(CHARACTER_KINDS) + map_characters(
        chars, _character_kind
    )
    counts = np.bincount(bins, minlength=len(texts) * len(CHARACTER_KINDS)).reshape(
        len(texts), -1
    )
    stats = dict(zip(CHARACTER_KINDS, counts.T / np.maximum(np.diff(offsets), 1)))

    words = split_words(texts)
    lines = drop_empty_words(pc.split_pattern(texts, "\n"))
    n_lines = np.maximum(np.diff(lines.offsets), 1)
    stats |= _word_statistics(words)
    stats["words_per_line"] = stats["words"] / n_lines
    stats["repeated_lines"] = (
        _count_repeats(_dictionary_encode(lines), lines.offsets)[0] / n_lines
    )

    ratios = [np.arcsin(np.sqrt(stats[name])) for name in RATIO_STATISTICS]
    return np.stack(
        ratios + [np.log1p(stats[name]) for name in SIZE_STATISTICS],
        axis=1,
        dtype=np.float32,
    )


def _word_statistics(words: Words) -> dict[str, np.ndarray]:
    counts = np.diff(words.offsets)
    text_ids = offsets_to_segment_ids(words.offsets)
    codes = _dictionary_encode(words)
    lengths = pc.utf8_length(words.values).to_numpy()
    positions = np.arange(len(codes)) - words.offsets[text_ids]
    lag1_codes, lag2_codes = (
        np.roll(codes, lag) * (positions >= lag) for lag in (1, 2)
    )
    trigrams = splitmix64(splitmix64(lag2_codes) + lag1_codes) + codes
    total_repeats, max_repeats = _count_repeats(codes, words.offsets)
    totals = {
        "word_length": np.bincount(text_ids, lengths, len(counts)),
        "short_words": np.bincount(text_ids, lengths <= _SHORT_WORD, len(counts)),
        "doubled_words": np.bincount(text_ids, codes == lag1_codes, len(counts)),
        "commonest_word": max_repeats,
        "repeated_words": total_repeats,
        "repeated_trigrams": _count_repeats(trigrams, words.offsets)[0],
    }
    return {"words": counts} | {
        name: n / np.maximum(counts, 1) for name, n in totals.items()
    }


def _dictionary_encode(tokens: Words) -> np.ndarray:
    """Map strings to 1-based integer codes, with equal strings sharing a code."""
    return tokens.values.dictionary_encode().indices.to_numpy().astype(
        np.uint64
    ) + np.uint64(1)


def _count_repeats(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total and maximum per-code repeat counts, excluding first occurrences."""
    text_ids = offsets_to_segment_ids(offsets)
    keys = splitmix64(splitmix64(codes) + text_ids.astype(np.uint64))
    order = argsort_hashes(keys)
    runs = run_offsets(keys[order])
    text_ids = text_ids[order[runs[:-1]]]
    repeats = np.diff(runs) - 1
    max_repeats = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(max_repeats, text_ids, repeats)
    return np.bincount(text_ids, repeats, len(max_repeats)), max_repeats


def _character_kind(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        kind = "capitals" if character.isupper() else "letters"
    elif character.isdigit():
        kind = "digits"
    elif character.isspace():
        kind = "spaces"
    else:
        kind = "punctuation" if character in _PUNCTUATION else "symbols"
    return CHARACTER_KINDS.index(kind)
