"""Fixed-length description vectors learned from word co-occurrence and association with price.

A word is predictive if listings containing it cost significantly more or less than their numeric
features predict. The first half of the vector holds binary indicators for the most predictive
words. The second half is an LSA topic embedding: the document's terms are IDF-weighted,
L2-normalized and projected onto the leading singular vectors of the corpus (Deerwester et al.,
"Indexing by Latent Semantic Analysis", 1990). The embedding does not saturate on long documents.
The most frequent words get dedicated terms and the rest share hash buckets, so none is dropped.
"""

import io
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log,
    pmod,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from forecourt.functions.arrays import as_binary, as_lists, retain_freed_memory
from forecourt.operators.corpus import tokenize_texts
from forecourt.operators.dictionary import WordLookup
from forecourt.operators.partials import merged_partials
from forecourt.session import computed_once, run_concurrently
from forecourt.sources import storage
from forecourt.sources.persistence import Persistent
from forecourt.sources.storage import load_table, materialize, save_table
from forecourt.sources.tables import create_small_df

VECTOR_SIZE = 256
_TABLE = "word_evidence"
_TOPICS_FILE = "topics.npy"
# Clip ln(price) residuals to this limit so that mistyped prices cannot make a word look predictive.
_RESIDUAL_LIMIT = math.log(2)
# Minimum absolute z-score for a predictive word; the false positive rate is 1 in 1.7 million.
_EVIDENCE_NEEDED = 5.0
# Weights are quantized to multiples of 1 / _STEPS. This makes their sums exact, so results do not
# depend on document order or on a document's position in a matrix product.
_STEPS = 4096
_TEXTS_PER_PRODUCT = 1024
# Up to this fraction of all terms, enumerating a document's pairs is faster than a matrix product.
_SPARSE_SHARE = 1 / 8


class TextVectorModel(Model, Persistent):
    """Fitted word statistics, with ``term`` and ``entry`` indices, and the ``topics`` matrix.

    ``topics`` has one row per term: its loadings followed by its squared IDF weight. ``transform``
    adds a ``vector`` column computed from ``words``. Out-of-vocabulary words are ignored.
    """

    def __init__(self, words: DataFrame, topics: np.ndarray):
        super().__init__()
        self.words, self.topics = words, topics

    @property
    def telling_words(self) -> DataFrame:
        """The model's predictive words; see :func:`telling_words`."""
        return telling_words(self.words)

    def save_files(self, spark: SparkSession, folder: str) -> "TextVectorModel":
        """Save the topic matrix and word table, and return a model backed by the saved table."""
        buffer = io.BytesIO()
        np.save(buffer, self.topics)
        storage.write_bytes(spark, f"{folder}/{_TOPICS_FILE}", buffer.getvalue())
        return TextVectorModel(save_table(self.words, folder, _TABLE), self.topics)

    @classmethod
    def load_files(cls, spark: SparkSession, folder: str) -> "TextVectorModel":
        """Load a model written by :meth:`save_files`."""
        topics = np.load(
            io.BytesIO(storage.read_bytes(spark, f"{folder}/{_TOPICS_FILE}"))
        )
        return cls(load_table(spark, folder, _TABLE), topics)

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        """Return whether :meth:`save_files` has finished writing to the folder."""
        return storage.is_done(spark, storage.table_path(folder, _TABLE))

    def with_packed_vectors(self, df: DataFrame, column: str) -> DataFrame:
        """Vectorize a token or text column like ``transform``, packing each ``vector`` as bytes.

        Spark stores and transfers a binary value in one piece, but an array element by element.
        """
        return self._with_vectors(df, column, packed=True)

    @computed_once
    def _dictionary(self) -> WordLookup:
        return _build_word_codes(self.words, len(self.topics))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._with_vectors(dataset, "words", packed=False)

    def _with_vectors(self, dataset: DataFrame, column: str, packed: bool) -> DataFrame:
        topics = self.topics
        n_terms = len(topics)
        n_topics = topics.shape[1] - 1
        prepared_df, encode_batches = self._dictionary.for_task(
            dataset, column, "vector"
        )

        @arrow_udf("binary" if packed else "array<float>")
        def text_vector(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoded_batches = encode_batches(batches)
            for term_presence, indicator_indices in (
                chunk
                for codes in encoded_batches
                for chunk in _iter_term_presence(codes, n_terms)
            ):
                projections = term_presence @ topics
                indicators = np.zeros((len(term_presence), n_topics + 1))
                indicators[indicator_indices] = 1
                embeddings = projections[:, :-1] / np.sqrt(
                    np.maximum(projections[:, -1:], 1 / _STEPS)
                )
                vectors = np.hstack([indicators[:, 1:], embeddings], dtype=np.float32)
                yield as_binary(vectors.view(np.uint8)) if packed else as_lists(vectors)

        return prepared_df.withColumn("vector", text_vector("vector"))


class TextVectorizer(Estimator):
    """Fits a :class:`TextVectorModel` on materialized ``words``, ``numbers`` and ``price`` columns.

    Listings should be deduplicated, as duplicates are not independent observations. Rows without a
    positive price contribute only to word co-occurrence. Topics are fitted in one pass, in which
    each task counts co-occurrences among ``terms`` terms, ``shared_terms`` of them hash buckets for
    rarer words. ``text`` names a column to tokenize instead of reading ``words``; this is faster.
    """

    def __init__(
        self,
        size: int = VECTOR_SIZE,
        terms: int = 1024,
        shared_terms: int = 32,
        text: str | None = None,
    ):
        super().__init__()
        self.size = size
        self.terms = terms
        self.shared_terms = shared_terms
        self.text = text

    def _fit(self, dataset: DataFrame) -> TextVectorModel:
        corpus = tokenize_texts(dataset, self.text) if self.text else dataset
        words = self._placed(materialize(word_evidence(corpus)))
        n_terms = self.terms
        prepared_df, encode_batches = _build_word_codes(words, n_terms).for_task(
            dataset, self.text or "words", "codes"
        )

        def count_cooccurrences(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            """Return the co-occurrence matrix, then document frequency and document count rows."""
            retain_freed_memory()
            counts = np.zeros((n_terms + 2, n_terms))
            upper_triangle = np.zeros((n_terms, n_terms))
            encoded_batches = encode_batches(batch["codes"] for batch in batches)
            for term_presence, _ in (
                chunk
                for codes in encoded_batches
                for chunk in _iter_term_presence(codes, n_terms)
            ):
                doc_lengths = term_presence.sum(axis=1)
                # Weight by inverse length so that long documents' many pairs do not dominate.
                doc_weights = np.ceil(_STEPS / np.maximum(doc_lengths, 1))
                is_dense = doc_lengths > n_terms * _SPARSE_SHARE
                _accumulate_cooccurrences(
                    upper_triangle, term_presence[~is_dense], doc_weights[~is_dense]
                )
                if is_dense.any():
                    dense_docs = term_presence[is_dense].astype(np.float32)
                    counts[:-2] += dense_docs.T @ (
                        dense_docs * doc_weights[is_dense, None].astype(np.float32)
                    )
                counts[-2] += term_presence.sum(axis=0)
                counts[-1] += len(term_presence)
            counts[:-2] += upper_triangle + np.triu(upper_triangle, 1).T
            return counts

        zero_counts = np.zeros((n_terms + 2, n_terms))
        num_partitions = dataset.rdd.getNumPartitions()
        counts = merged_partials(
            prepared_df.select("codes"),
            num_partitions,
            count_cooccurrences,
            np.add,
            zero_counts.nbytes,
        )
        topics = _compute_topic_vectors(
            zero_counts if counts is None else counts, self.size // 2
        )
        return TextVectorModel(words, topics)

    def _placed(self, words: DataFrame) -> DataFrame:
        """Assign each word a ``term`` index, and the most predictive words a 1-based ``entry``."""
        spark = words.sparkSession
        n_dedicated_terms = self.terms - self.shared_terms
        by_z_score = telling_words(words).orderBy(-F.round("evidence", 6), "word")
        most_predictive, most_frequent = run_concurrently(
            spark,
            lambda: by_z_score.head(self.size // 2),
            lambda: words.orderBy(desc("n_texts"), "word").head(n_dedicated_terms),
        )
        for index_col, rows, start_index in (
            ("entry", most_predictive, 1),
            ("term", most_frequent, 0),
        ):
            indexed_words = enumerate(sorted(row["word"] for row in rows), start_index)
            index_df = create_small_df(
                spark, indexed_words, f"{index_col} int, word string"
            )
            words = words.join(broadcast(index_df), "word", "left")
        hashed_term = n_dedicated_terms + pmod(F.hash("word"), lit(self.shared_terms))
        return words.withColumn("term", coalesce("term", hashed_term))


def word_evidence(listings: DataFrame) -> DataFrame:
    """Compute ``n_texts``, ``n_listings``, ``price_effect`` and ``evidence`` for each ``word``.

    The last three use only rows with a positive price. ``evidence`` is an absolute z-score.
    """
    raw_residual = log("price") - col("expected")
    clipped = greatest(least(raw_residual, lit(_RESIDUAL_LIMIT)), lit(-_RESIDUAL_LIMIT))
    residual = when(col("price") > 0, clipped).alias("residual")
    residuals = _with_expected_log_price(listings).select(residual, "words")
    centred = col("residual") - residuals.select(avg("residual")).scalar()
    word_residuals = residuals.withColumn("residual", centred).select(
        "residual", explode(array_distinct("words")).alias("word")
    )
    z_score = try_divide(F.abs(F.sum("residual")), sqrt(F.sum(col("residual") ** 2)))
    return word_residuals.groupBy("word").agg(
        count("*").alias("n_texts"),
        count("residual").alias("n_listings"),
        expm1(avg("residual")).alias("price_effect"),
        z_score.alias("evidence"),
    )


def telling_words(words: DataFrame) -> DataFrame:
    """Return each predictive ``word`` with ``n_listings``, ``price_effect`` and ``evidence``."""
    predictive_words = words.filter(col("evidence") >= _EVIDENCE_NEEDED)
    return predictive_words.select("word", "n_listings", "price_effect", "evidence")


def _build_word_codes(words: DataFrame, terms: int) -> WordLookup:
    """Build a lookup that encodes each word's ``entry`` and ``term`` indices as one integer."""
    code = zeroifnull("entry") * terms + col("term")
    return WordLookup(words.withColumn("value", code), uses=col("n_texts"))


def _iter_term_presence(
    codes: pa.Array, terms: int
) -> Iterator[tuple[np.ndarray, tuple]]:
    """Yield each chunk's binary document-term matrix and its words' (document, entry) indices."""
    for start in range(0, len(codes), _TEXTS_PER_PRODUCT):
        chunk = codes.slice(start, _TEXTS_PER_PRODUCT)
        doc_indices = np.repeat(np.arange(len(chunk)), chunk.value_lengths())
        entry_indices, term_indices = np.divmod(chunk.flatten().to_numpy(), terms)
        term_presence = np.zeros((len(chunk), terms), np.uint8)
        term_presence[doc_indices, term_indices] = 1
        yield term_presence, (doc_indices, entry_indices)


def _accumulate_cooccurrences(
    upper_triangle: np.ndarray, uses: np.ndarray, doc_weights: np.ndarray
) -> None:
    """Add weighted co-occurrences from document-term matrix ``uses`` to ``upper_triangle``.

    The matrix is updated in place, on and above the diagonal.
    """
    doc_indices, term_indices = np.divmod(
        np.flatnonzero(uses.view(bool)), len(upper_triangle)
    )
    n_following = (
        np.bincount(doc_indices).cumsum()[doc_indices] - np.arange(len(doc_indices)) - 1
    )
    # Sort descending so that terms with a same-document successor at a given offset form a prefix.
    sort_order = np.argsort(
        n_following.astype(np.min_scalar_type(len(upper_triangle))), stable=True
    )[::-1].copy()
    row_starts = term_indices[sort_order] * len(upper_triangle)
    weights = doc_weights[doc_indices[sort_order]]
    for offset, n_pairs in enumerate(np.bincount(n_following)[::-1].cumsum()[::-1]):
        flat_indices = row_starts[:n_pairs] + term_indices[offset:].take(
            sort_order[:n_pairs]
        )
        np.add.at(upper_triangle.ravel(), flat_indices, weights[:n_pairs])


def _compute_topic_vectors(counts: np.ndarray, n_topics: int) -> np.ndarray:
    cooccurrences, (doc_freq, n_docs) = counts[:-2], counts[-2:]
    idf = np.log((n_docs + 1) / (doc_freq + 0.5))
    eigenvalues, eigenvectors = np.linalg.eigh(cooccurrences * np.outer(idf, idf))
    components = (eigenvectors * (eigenvalues > 1e-9 * eigenvalues[-1]))[
        :, : -n_topics - 1 : -1
    ]
    return np.round(np.column_stack([components, idf]) * idf[:, None] * _STEPS) / _STEPS


def _with_expected_log_price(listings: DataFrame) -> DataFrame:
    """Add ``expected``, the least-squares fit of ln(price) on ``numbers``."""
    features_df = listings.withColumns(
        {"features": array_to_vector("numbers"), "label": log("price")}
    )
    train_df = features_df.filter(col("price") > 0).select("features", "label")
    if train_df.isEmpty():
        return listings.withColumn("expected", lit(0.0))
    # Some features are nearly collinear. Light L2 regularization keeps the solution unique.
    regression = LinearRegression(
        solver="normal", regParam=1e-6, predictionCol="expected"
    )
    return regression.fit(train_df).transform(features_df)
