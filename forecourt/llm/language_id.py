"""Language identification using kernel ridge regression with a string kernel.

The kernel counts the distinct character n-grams, up to a maximum length, that two texts share,
normalised to 1 for identical texts. The Nyström method approximates it with a fixed number of
landmark texts, so fitting solves one small linear system for all one-versus-rest models, and
scoring multiplies an n-gram presence matrix by a weight matrix.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from forecourt.functions.arrays import as_lists
from forecourt.functions.draws import uniform
from forecourt.llm.runs import offsets_to_segment_ids, run_offsets
from forecourt.llm.stages import store, sum_arrays
from forecourt.llm.texts import (
    chunk_slices,
    code_points,
    map_characters,
    map_texts,
    sanitize_text,
)
from forecourt.operators.joins import lookup
from forecourt.operators.partitions import spread

UNDETERMINED = "und"
# Every task loads a matrix with one row per n-gram slot. Larger ones are rejected, not truncated.
MAX_MATRIX_BYTES = 1 << 30

# N-grams are hashed to slots of this many bits, which bounds the model size for any input.
_SLOT_BITS = 20
_SLOTS = 1 << _SLOT_BITS
_TEXTS_PER_PRODUCT = 32
# Number of top-ranked languages used to normalise the score. The rest only add noise, which grows
# with the number of languages.
_RIVALS = 4
_LEAST_LANDMARKS, _LANDMARKS_PER_LANGUAGE = 256, 4
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageClassifier:
    """Per-language regression weights for each n-gram slot that occurs in a landmark text."""

    languages: tuple[str, ...]
    longest_gram: int
    slots: np.ndarray
    weights: np.ndarray

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of the predicted ``lang`` for the full text and a ``score`` in [0, 1].

        The score is that language's share of the top four regression outputs. Ties are broken by
        language name. Null texts and texts without letters get ``und`` and 0, as do all texts if
        the model has no languages.
        """
        labels = pa.array([*self.languages, UNDETERMINED])
        max_n = self.longest_gram
        model_bc = spark.sparkContext.broadcast(
            (_build_slot_index(self.slots), self.weights)
        )

        def classify(texts: pa.Array) -> pa.Array:
            best_idx = np.full(len(texts), len(labels) - 1)
            score = np.zeros(len(texts))
            if len(labels) > 1:
                outputs = _presence_product(texts, max_n, *model_bc.value).astype(float)
                has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                    zero_copy_only=False
                )
                # Additive smoothing keeps the score low for texts that resemble no landmark.
                top_outputs = np.sort(outputs, axis=1)[:, -_RIVALS:]
                smoothed = np.maximum(top_outputs, 0) + 0.05 / top_outputs.shape[1]
                best_idx = np.where(has_letter, outputs.argmax(axis=1), best_idx)
                score = has_letter * (
                    smoothed.max(axis=1) / smoothed.sum(axis=1)
                ).round(4)
            return pa.StructArray.from_arrays(
                [labels.take(best_idx), score], ["lang", "score"]
            )

        return map_texts(classify, "lang string, score double", text)


def fit_languages(
    docs: DataFrame,
    rows_per_language: int = 2000,
    landmarks: int | None = None,
    longest_gram: int = 4,
    ridge: float = 1e-5,
) -> LanguageClassifier:
    """Fit a language classifier on the ``text`` and ``lang`` columns.

    Samples about ``rows_per_language`` rows per language, keyed on ``doc_id`` and ``text``. Rows
    with no language label or no letters are ignored. Landmarks are selected round-robin across
    languages; ``landmarks`` defaults to 256 or four per language, whichever is larger.
    """
    sample = _sample_training_texts(docs, rows_per_language)
    languages = tuple(
        sorted(row.lang for row in sample.select("lang").distinct().collect())
    )
    if not languages:
        return LanguageClassifier(
            (), longest_gram, np.empty(0, int), np.empty((0, 0), np.float32)
        )
    n_landmarks = landmarks or max(
        _LEAST_LANDMARKS, _LANDMARKS_PER_LANGUAGE * len(languages)
    )
    slots, presence = _select_landmarks(sample, n_landmarks, longest_gram)
    gram, targets = _normal_equations(sample, languages, longest_gram, slots, presence)

    chunks = np.array_split(presence, 64)
    scales = 1 / np.sqrt(presence.sum(axis=0))
    overlap_counts = sum(chunk.T @ chunk.astype(float) for chunk in chunks)
    eigenvalues, eigenvectors = np.linalg.eigh(
        overlap_counts * np.outer(scales, scales)
    )
    # Drop the near-zero eigenvalues caused by duplicate landmarks.
    mask = eigenvalues > 1e-4
    projection = scales[:, None] * eigenvectors[:, mask] / np.sqrt(eigenvalues[mask])
    covariance = projection.T @ gram @ projection
    penalty = ridge * np.trace(covariance) * np.eye(len(covariance))
    dual_coef = projection @ np.linalg.solve(
        covariance + penalty, projection.T @ targets
    )
    # Precompute per-slot weights once, so prediction can use presence rows instead of kernel rows.
    weights = np.concatenate([chunk @ dual_coef.astype(np.float32) for chunk in chunks])
    return LanguageClassifier(languages, longest_gram, slots, weights)


def identify_languages(docs: DataFrame, model: LanguageClassifier) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, replacing any existing columns with those names.

    Duplicate rows get the same values, and empty input gives empty output. Texts are not truncated
    and need about 100 bytes of task memory per character.
    """
    prediction = model.predict(docs.sparkSession, col("text"))
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageClassifier, min_score: float = 0.4
) -> DataFrame:
    """Drop rows predicted as ``und`` or scoring below ``min_score``, without shuffling any text.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(_LETTER))
    prediction = model.predict(docs.sparkSession, col("text"))
    return docs.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _sample_training_texts(docs: DataFrame, rows_per_language: int) -> DataFrame:
    labelled = docs.filter(col("lang").isNotNull())
    lang_counts = store(labelled.groupBy("lang").count())
    draws = labelled.select(
        "lang", "text", uniform(col("doc_id"), col("text")).alias("draw")
    )
    fraction = rows_per_language / col("count")
    sampled = lookup(draws, lang_counts, ["lang"]).filter(col("draw") < fraction)
    texts = sampled.select("lang", sanitize_text(col("text")).alias("text"), "draw")
    return store(texts.filter(col("text").rlike(_LETTER)))


def _select_landmarks(
    sample: DataFrame, count: int, max_n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select landmarks and return their n-gram slots and a slot-by-landmark presence matrix."""

    def extract_slots(texts: pa.Array) -> pa.Array:
        rows = [
            _extract_ngram_slots(texts[i : i + 1], max_n)[1] for i in range(len(texts))
        ]
        return pa.array(rows, pa.list_(pa.int32()))

    rank = row_number().over(Window.partitionBy("lang").orderBy("draw")).alias("turn")
    candidates = (
        sample.select("*", rank).filter(col("turn") <= count).orderBy("turn", "lang")
    )
    slots_col = map_texts(extract_slots, "array<int>", col("text")).alias("slots")
    landmark_slots = (
        candidates.limit(count).select(slots_col).toArrow()["slots"].combine_chunks()
    )
    slots, rows = np.unique(landmark_slots.flatten().to_numpy(), return_inverse=True)
    if len(slots) * count > MAX_MATRIX_BYTES:
        raise ValueError(
            f"{count} landmarks hold {len(slots)} n-grams; choose fewer of them"
        )
    presence = np.zeros((len(slots), len(landmark_slots)), bool)
    presence[rows, landmark_slots.value_parent_indices().to_numpy()] = True
    return slots, presence


def _normal_equations(
    sample: DataFrame,
    languages: tuple,
    max_n: int,
    slots: np.ndarray,
    presence: np.ndarray,
) -> list[np.ndarray]:
    """Compute ``K.T @ K`` and ``K.T @ Y`` for the sample's kernel matrix K and one-hot labels Y."""
    landmarks_bc = sample.sparkSession.sparkContext.broadcast(
        (_build_slot_index(slots), presence)
    )
    n_landmarks = presence.shape[1]
    shape = (n_landmarks, n_landmarks + len(languages))

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for rows in chunk_slices(batch["text"]):
                kernel = _presence_product(
                    batch["text"][rows], max_n, *landmarks_bc.value
                )
                labels = pc.index_in(
                    batch["lang"][rows], pa.array(languages)
                ).to_numpy()
                sums += kernel.T @ np.hstack([kernel, np.eye(len(languages))[labels]])
        yield pa.record_batch({"sums": as_lists(sums.reshape(1, -1))})

    sums = sum_arrays(
        spread(sample).mapInArrow(sum_products, "sums array<double>"), shape
    )
    landmarks_bc.unpersist()
    return np.hsplit(sums, [n_landmarks])


def _build_slot_index(slots: np.ndarray) -> np.ndarray:
    rows_by_slot = np.full(_SLOTS, -1, np.int32)
    rows_by_slot[slots] = np.arange(len(slots))
    return rows_by_slot


def _presence_product(
    texts: pa.Array, max_n: int, rows_by_slot: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Multiply the texts' L2-normalised presence vectors by a matrix with a row per known slot."""
    products = []
    for start in range(0, len(texts), _TEXTS_PER_PRODUCT):
        batch = texts[start : start + _TEXTS_PER_PRODUCT]
        text_idx, slots = _extract_ngram_slots(batch, max_n)
        norms = np.sqrt(np.maximum(np.bincount(text_idx, minlength=len(batch)), 1))
        rows = rows_by_slot[slots]
        text_idx = text_idx[rows >= 0]
        rows = rows[rows >= 0]
        row_mask = np.zeros(len(matrix), bool)
        row_mask[rows] = True
        presence = np.zeros((len(batch), row_mask.sum()), np.float32)
        presence[text_idx, np.cumsum(row_mask)[rows] - 1] = 1
        products.append(presence @ matrix[row_mask].astype(np.float32) / norms[:, None])
    return np.concatenate(products)


def _extract_ngram_slots(texts: pa.Array, max_n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram slot) pairs as two parallel arrays."""
    points, offsets = code_points(
        pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    )
    symbols = map_characters(points, _normalize_character)
    text_idx = offsets_to_segment_ids(offsets).view(np.uint32)
    # Collapse each run of separators between words into a single space.
    mask = symbols != ord(" ")
    mask[1:] |= mask[:-1].copy()
    mask[offsets[:-1]] = True
    symbols = symbols[mask]
    text_idx = text_idx[mask] << _SLOT_BITS

    hashes = np.zeros(len(symbols) + 1, np.uint32)
    pairs = []
    for shift in range(min(max_n, len(symbols))):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ symbols[shift:]) * np.uint32(
            0x9E3779B1
        )
        gram_text_idx = text_idx[: len(hashes)]
        pairs.append(
            (gram_text_idx | hashes >> 32 - _SLOT_BITS)[
                gram_text_idx == text_idx[shift:]
            ]
        )
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[run_offsets(pairs)[:-1]].view(np.int32)
    return pairs >> _SLOT_BITS, pairs & _SLOTS - 1


def _normalize_character(character: str) -> int:
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )
