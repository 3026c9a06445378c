"""Word frequency ranking, and encoding of texts as fixed-length sequences of ranks.

A corpus is a DataFrame with ``sample``, ``sell_id`` and the array column ``words``. Rows that share
the same ``sample`` and ``sell_id`` must be exact duplicates.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    asc_nulls_last,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    size,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from forecourt.functions.text import pad_left
from forecourt.operators.cleaning import LABELLED, SCORING
from forecourt.operators.dictionary import WordLookup
from forecourt.operators.ordering import ranked
from forecourt.operators.reshape import aggregate_to_rows
from forecourt.sources.storage import is_done, load_table, save_table, table_path

# Exclusive upper bound on word ids; 0 is reserved for padding.
VOCABULARY_CAP = 100_000
SEQUENCE_LENGTH = 256
_TABLE = "vocabulary"
_SKETCHES_PER_MERGE = 256


def rank_words(corpus: DataFrame, limit: int | None = None) -> DataFrame:
    """Return each ``word`` with its count ``n``, document count ``n_docs`` and frequency ``rank``.

    Ties are broken by first occurrence, ordered by sample, then listing id, then position.
    """
    # Prepend each text's distinct words, in first-occurrence order, to its full word list. The
    # prefix gives n_docs and positions and the rest gives n, so one hash aggregate computes all
    # three without a sort.
    occurrences = corpus.withColumn("firsts", array_distinct("words")).select(
        "sample",
        "sell_id",
        size("firsts").alias("n_firsts"),
        posexplode(concat("firsts", "words")).alias("place", "word"),
    )
    is_first = col("place") < col("n_firsts")
    first_seen_aggs, sort_keys = [], [desc("n")]
    for sample in (SCORING, LABELLED):
        doc_id = when(is_first & (col("sample") == sample), col("sell_id"))
        first_seen_aggs.append(F.min(doc_id).alias(f"text_{sample}"))
        first_seen_aggs.append(min_by("place", doc_id).alias(f"place_{sample}"))
        sort_keys += [asc_nulls_last(f"text_{sample}"), asc(f"place_{sample}")]
    counts = occurrences.groupBy("word").agg(
        count_if(~is_first).alias("n"),
        count_if(is_first).alias("n_docs"),
        *first_seen_aggs,
    )
    return ranked(counts, [], sort_keys, limit).select("word", "n", "n_docs", "rank")


def find_frequent_words(
    corpus: DataFrame, share: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Use a top-k sketch to find words that make up at least ``share`` of the ``total`` word count.

    Each estimate ``n`` is within ``error * total`` of the exact count, so words that miss the
    threshold by less than that may also be returned. Only fixed-size sketches are shuffled.
    """
    # A sketch that tracks m items overcounts by at most 3.5 / m of the total.
    max_tracked = round(3.5 / error)
    top_k = round(1 / (share - error)) + 1
    words = corpus.select(
        floor(spark_partition_id() / _SKETCHES_PER_MERGE).alias("merger"),
        explode("words").alias("word"),
    )
    sketches = words.groupBy("merger").agg(
        F.expr(f"approx_top_k_accumulate(word, {max_tracked})").alias("sketch"),
        count("*").alias("n"),
    )
    # Spark fails when combining zero sketches; a constant grouping key avoids this on empty input.
    merged = sketches.groupBy(lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("n").alias("total"),
    )
    estimates = merged.select(
        inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")).alias("word", "n"),
        "total",
    )
    return estimates.filter(col("n") >= col("total") * share * (1 - 1e-12))


class SequenceEncoding(Model):
    """Encodes texts using a fitted vocabulary with columns ``word`` and ``rank``.

    ``transform`` adds ``n_ids``, the number of in-vocabulary ``words`` in each row, and ``ids``,
    the last ``length`` of their ranks, left-padded with zeros.
    """

    def __init__(self, vocabulary: DataFrame, length: int = SEQUENCE_LENGTH):
        super().__init__()
        self.vocabulary, self.length = vocabulary, length
        self._dictionary = None

    def save(self, folder: str) -> "SequenceEncoding":
        """Write the vocabulary and return an encoding backed by the saved table."""
        return SequenceEncoding(
            save_table(self.vocabulary, folder, _TABLE), self.length
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, length: int = SEQUENCE_LENGTH
    ) -> "SequenceEncoding":
        """Load a vocabulary written by :meth:`save`."""
        return cls(load_table(spark, folder, _TABLE), length)

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        """Return whether :meth:`save` has finished writing to ``folder``."""
        return is_done(spark, table_path(folder, _TABLE))

    def with_ranks(self, corpus: DataFrame) -> DataFrame:
        """Add the ``ranks`` of each row's in-vocabulary words, without truncation or padding."""
        if self._dictionary is None:
            entries = self.vocabulary.select(
                "word", col("rank").cast("int").alias("value")
            )
            self._dictionary = WordLookup(entries)
        return self._dictionary.translate(corpus, col("words"), "ranks", unknown="drop")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        sequence_columns = {
            "n_ids": size("ranks"),
            "ids": pad_left(col("ranks"), self.length),
        }
        return self.with_ranks(dataset).withColumns(sequence_columns).drop("ranks")


class SequenceEncoder(Estimator):
    """Fits a :class:`SequenceEncoding` on the most frequent words (``rank < cap``)."""

    def __init__(self, cap: int = VOCABULARY_CAP, length: int = SEQUENCE_LENGTH):
        super().__init__()
        self.cap, self.length = cap, length

    def _fit(self, dataset: DataFrame) -> SequenceEncoding:
        return SequenceEncoding(rank_words(dataset, limit=self.cap - 1), self.length)


def compute_coverage(
    corpus: DataFrame, encoding: SequenceEncoding, caps: Sequence[int]
) -> DataFrame:
    """Count retained words, empty rows and truncated rows per sample and vocabulary cap."""

    def count_in_vocab(cap: int) -> Column:
        return size(F.filter("ranks", lambda rank: rank < cap)).alias(f"kept_{cap}")

    word_counts = encoding.with_ranks(corpus).select(
        "sample", size("words").alias("n_words"), *map(count_in_vocab, caps)
    )

    def build_summary(sample: int, cap: int) -> Column:
        in_sample = col("sample") == sample
        n_in_vocab = col(f"kept_{cap}")
        metrics = {
            "n_words": col("n_words"),
            "n_kept": n_in_vocab,
            "n_encoded": least(n_in_vocab, lit(encoding.length)),
            "n_empty": (n_in_vocab == 0).cast("int"),
            "n_cut": (n_in_vocab > encoding.length).cast("int"),
        }
        sums = [
            zeroifnull(F.sum(when(in_sample, expr))).alias(name)
            for name, expr in metrics.items()
        ]
        return struct(lit(sample).alias("sample"), lit(cap).alias("cap"), *sums)

    summaries = [
        build_summary(sample, cap) for sample in (LABELLED, SCORING) for cap in caps
    ]
    return aggregate_to_rows(word_counts, summaries)
