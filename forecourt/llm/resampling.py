"""Sample documents that resemble a target corpus using importance resampling.

Both corpora are modelled as bags of hashed word n-grams, and a document's weight is its mean log
likelihood ratio. Adding Gumbel noise and taking the top k samples without replacement (Xie et al.,
"Data Selection for Language Models via Importance Resampling", 2023). Log values are stored as
fixed-point integers (thousandths), so results do not depend on summation order.

Texts are read twice, for counting and for scoring, and are never shuffled or materialized.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
)

from forecourt.functions.arrays import as_lists
from forecourt.llm.quickselect import kth_smallest_key
from forecourt.llm.stages import store, sum_arrays
from forecourt.llm.terms import split_terms
from forecourt.operators.joins import lookup
from forecourt.operators.ordering import ranked

_STEPS = 1000


@dataclass(frozen=True)
class NgramFeatures:
    """All n-grams of 1 to ``longest`` terms, joined by spaces and hashed into ``buckets``."""

    longest: int = 2
    buckets: int = 10_000

    def of(self, words: list[bytes]) -> np.ndarray:
        """Return the hash bucket of every n-gram, including duplicates."""
        hashes = [list(map(crc32, words))]
        for offset in range(1, self.longest):
            # Extend the (n-1)-gram's CRC incrementally to avoid building n-gram strings.
            hashes.append(
                list(map(crc32, words[offset:], map(crc32, repeat(b" "), hashes[-1])))
            )
        return (
            np.concatenate([np.array(crcs, np.int64) for crcs in hashes]) % self.buckets
        )


def count_features(
    docs: DataFrame, features: NgramFeatures = NgramFeatures()
) -> np.ndarray:
    """Count the ``text`` column's features per bucket. Each task emits one array of counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for words in split_terms(batch["text"]):
                np.add.at(counts, features.of(words), 1)
        yield pa.record_batch({"sums": as_lists(counts[None])})

    partial_counts_df = docs.select("text").mapInArrow(
        count_partition, "sums array<bigint>"
    )
    return sum_arrays(partial_counts_df, (features.buckets,))


def bucket_log_ratios(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's ``target``-to-``raw`` log likelihood ratio, with add-one smoothing."""
    raw, target = raw + 1.0, target + 1.0
    return np.floor(_STEPS * np.log(target * raw.sum() / (raw * target.sum()))).astype(
        np.int64
    )


def compute_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, features: NgramFeatures = NgramFeatures()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight`` (floored mean log ratio)."""

    def score_document(words: list[bytes]) -> tuple[int, int, int]:
        doc_log_ratios = log_ratios[features.of(words)]
        return (
            len(words),
            len(doc_log_ratios),
            doc_log_ratios.sum() // max(len(doc_log_ratios), 1),
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = np.fromiter(
                map(score_document, split_terms(batch["text"])), (np.int64, 3)
            )
            yield pa.record_batch([batch["doc_id"], *results.T], columns)

    columns = ["doc_id", "n_words", "n_features", "weight"]
    schema = ", ".join(f"{name} bigint" for name in columns)
    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        score_partition, schema
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    features: NgramFeatures = NgramFeatures(),
    seed: int = 7,
) -> DataFrame:
    """Sample ``percent`` of the documents with at least ``min_words`` words, rounded down.

    Returns the columns of :func:`compute_importance_weights`, plus ``score`` (the weight plus noise
    determined only by the seed and id) and ``rank`` (1-based by descending score, or null if not
    sampled). Ties are broken by ascending id. Only sampled rows are sorted.

    Null or empty text has no features and a weight of 0. Each text is scored in full, using about
    150 bytes of task memory per word. Duplicate rows are separate documents with consecutive ranks.
    A null id sorts first and gets the same noise as an empty id. Other columns are ignored, and
    empty input returns no rows.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    log_ratios = bucket_log_ratios(
        count_features(docs, features), count_features(target, features)
    )
    weights_df = compute_importance_weights(docs, log_ratios, features)
    noisy_df = weights_df.withColumn(
        "score", col("weight") + _gumbel_noise(col("doc_id"), seed)
    )
    # A row id makes sort keys unique, so even duplicates of one row are sorted across many tasks.
    scored_df = store(noisy_df.withColumn("row", monotonically_increasing_id()))
    is_eligible = col("n_words") >= min_words
    sort_cols = [-col("score"), "doc_id", "n_words", "row"]
    is_sampled = lit(False)
    key = struct(*sort_cols)
    if k := percent * scored_df.filter(is_eligible).count() // 100:
        is_sampled = is_eligible & (
            key <= kth_smallest_key(scored_df.filter(is_eligible), key, k)
        )
    sampled_df = ranked(scored_df.filter(is_sampled), [], sort_cols)
    unsampled_df = scored_df.filter(~is_sampled)
    return sampled_df.unionByName(unsampled_df, allowMissingColumns=True).select(
        *noisy_df.columns, "rank"
    )


def filter_sampled(docs: DataFrame, ranked_df: DataFrame) -> DataFrame:
    """Filter ``docs`` to the ids ranked by :func:`resample`, keeping all columns."""
    sampled_ids_df = store(
        ranked_df.filter(col("rank").isNotNull()).select("doc_id").distinct()
    )
    return lookup(docs, sampled_ids_df, ["doc_id"], "left_semi").select(*docs.columns)


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    digest = sha2(
        concat(lit(f"{seed}:"), coalesce(doc_id.cast("string"), lit(""))), 256
    )
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / 2**32
    return floor(-_STEPS * log(-log(uniform)))
