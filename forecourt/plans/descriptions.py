"""Jobs that clean listing descriptions, count their words and encode them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from forecourt.functions import text
from forecourt.operators import corpus
from forecourt.operators.cleaning import union_with_sample_tag, filter_known_owners
from forecourt.operators.corpus import RANK_BAND, TEXT_KEY, tokenize_texts
from forecourt.operators.examples import build_text_listings
from forecourt.operators.partitions import rebalance_scan
from forecourt.operators.splits import with_model_split
from forecourt.operators.text_vectors import (
    TextVectorizer,
    telling_words,
    word_evidence,
)
from forecourt.operators.vocabulary import (
    SEQUENCE_LENGTH,
    VOCABULARY_CAP,
    SequenceEncoder,
    SequenceEncoding,
    compute_coverage,
    find_frequent_words,
    rank_words,
)
from forecourt.sources.storage import materialize, resolve_output_folder
from forecourt.sources.tables import read_listings, read_table


def normalize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase descriptions, strip punctuation and digits, and collapse repeated characters."""
    normalized = text.normalize(col("description")).alias("normalized")
    texts = _read_descriptions(spark, data_dir).select(*TEXT_KEY, normalized)
    return texts.withColumn("squeezed", text.collapse_repeated_chars(col("normalized")))


def lemmatize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words and short words from descriptions and lemmatize the rest."""
    texts = corpus.with_lemma_text(
        _read_descriptions(spark, data_dir),
        *_read_stopwords_and_lemmas(spark, data_dir)
    )
    filtered_text = array_join("kept_words", " ").alias("kept_text")
    return texts.select(
        *TEXT_KEY, filtered_text, "lemma_text", size("kept_words").alias("n_words")
    )


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank every word in the descriptions."""
    return rank_words(tokenize_texts(_read_descriptions(spark, data_dir)))


def approx_frequent_words(
    spark: SparkSession, data_dir: str, share: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Estimate the most frequent words (stop word candidates) without ranking every word."""
    return find_frequent_words(
        tokenize_texts(_read_descriptions(spark, data_dir)), share, error
    )


def out_of_band_words(
    spark: SparkSession, data_dir: str, band: tuple[int, int] = RANK_BAND
) -> DataFrame:
    """List the words that corpus cleaning removes for being too common or too rare."""
    texts = corpus.with_lemma_text(
        _read_descriptions(spark, data_dir),
        *_read_stopwords_and_lemmas(spark, data_dir)
    )
    return corpus.out_of_band_words(tokenize_texts(texts, "lemma_text"), band)


def clean_corpus(
    spark: SparkSession, data_dir: str, band: tuple[int, int] = RANK_BAND
) -> DataFrame:
    """Normalize and lemmatize all descriptions, then remove the most and least frequent words."""
    return corpus.clean_corpus(
        _read_descriptions(spark, data_dir),
        *_read_stopwords_and_lemmas(spark, data_dir),
        band
    )


def description_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cap: int = VOCABULARY_CAP,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Fit and save a vocabulary, and encode each description as a padded sequence of word ids."""
    tokenized = tokenize_texts(_read_descriptions(spark, data_dir))
    folder = resolve_output_folder(spark, output_dir, "description_sequences")
    return (
        SequenceEncoder(cap, length)
        .fit(tokenized)
        .save(folder)
        .transform(tokenized)
        .drop("words")
    )


def clean_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cap: int = VOCABULARY_CAP,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Fit and save a vocabulary on all cleaned descriptions, and encode rows with known owners."""
    listings = with_model_split(union_with_sample_tag(*read_listings(spark, data_dir)))
    texts = rebalance_scan(
        listings.select(*TEXT_KEY, "split", "vladelzy", "description")
    )
    cleaned = materialize(
        corpus.clean_corpus(texts, *_read_stopwords_and_lemmas(spark, data_dir))
    )
    tokenized = tokenize_texts(cleaned, "clean_text")
    folder = resolve_output_folder(spark, output_dir, "clean_sequences")
    encoding = SequenceEncoder(cap, length).fit(tokenized).save(folder)
    return encoding.transform(filter_known_owners(tokenized)).select(
        "split", "sell_id", "n_ids", "ids"
    )


def vocabulary_coverage(
    spark: SparkSession,
    data_dir: str,
    caps: Sequence[int] = (1000, 5000, VOCABULARY_CAP),
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Report text coverage for each vocabulary cap at the given sequence length, to tune both."""
    tokenized = tokenize_texts(_read_descriptions(spark, data_dir))
    top_words = materialize(rank_words(tokenized, limit=max(caps) - 1))
    return compute_coverage(tokenized, SequenceEncoding(top_words, length), caps)


def price_telling_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """List words associated with prices clearly above or below what listing attributes predict."""
    return telling_words(
        word_evidence(build_text_listings(*read_listings(spark, data_dir)))
    )


def description_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a text vectorizer, and encode each listing as a 256-dimensional vector."""
    listings = build_text_listings(*read_listings(spark, data_dir))
    folder = resolve_output_folder(spark, output_dir, "description_vectors")
    model = TextVectorizer().fit(listings).save_files(spark, folder)
    n_words = size("words").alias("n_words")
    vector = col("vector").cast("array<double>")
    return model.transform(listings).select(*TEXT_KEY, n_words, vector)


def _read_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.union_descriptions(*read_listings(spark, data_dir))


def _read_stopwords_and_lemmas(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "stopwords"), read_table(
        spark, data_dir, "lemmas"
    )
