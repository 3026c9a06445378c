"""Description preprocessing: stop word removal, lemmatization and frequency filtering."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, get, lit, size, struct, when

from forecourt.functions import text
from forecourt.operators.cleaning import union_with_sample_tag
from forecourt.operators.dictionary import WordLookup
from forecourt.operators.partitions import rebalance_scan
from forecourt.operators.vocabulary import rank_words
from forecourt.sources.storage import materialize

TEXT_KEY = ["sample", "sell_id"]
# Inclusive range of frequency ranks kept by corpus cleaning.
RANK_BAND = (100, 5000)
# Word lists up to this size are inlined as a set in the query plan. Larger ones use WordLookup.
_MAX_LISTED_WORDS = 20_000


def union_descriptions(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union both listing tables, keeping ``sample``, ``sell_id`` and ``description``."""
    return rebalance_scan(
        union_with_sample_tag(train_df, test_df).select(*TEXT_KEY, "description")
    )


def tokenize_texts(texts_df: DataFrame, column: str = "description") -> DataFrame:
    """Build a corpus by replacing the text column with a ``words`` array of tokens."""
    return texts_df.withColumn("words", text.tokenize(col(column))).drop(column)


def with_lemma_text(
    texts_df: DataFrame, stopwords_df: DataFrame, lemmas_df: DataFrame
) -> DataFrame:
    """Add ``kept_words`` (normalized tokens without short or stop words) and ``lemma_text``.

    ``lemma_text`` joins those tokens, replacing each with its preferred lemma if it has one.
    """
    tokens = text.extract_long_words(
        text.collapse_repeated_chars(text.normalize(col("description")))
    )
    filtered_df = _filter_words(
        texts_df,
        tokens,
        stopwords_df,
        lambda word, is_stopword: ~is_stopword,
        "kept_words",
    )
    preferred_lemma = F.min(struct("choice", "lemma"))["lemma"].alias("value")
    lemma_lookup = WordLookup(lemmas_df.groupBy("word").agg(preferred_lemma))
    lemmatized_df = lemma_lookup.translate(
        filtered_df, col("kept_words"), "words", unknown="keep"
    )
    return lemmatized_df.withColumn("lemma_text", array_join("words", " ")).drop(
        "words"
    )


def out_of_band_words(
    corpus_df: DataFrame, band: tuple[int, int] = RANK_BAND
) -> DataFrame:
    """Return words whose frequency rank is outside ``band``, labelled "common" or "rare"."""
    label = when(col("rank") < band[0], "common").when(col("rank") > band[1], "rare")
    words_df = rank_words(corpus_df).select("word", "n", "rank", label.alias("band"))
    return words_df.filter(col("band").isNotNull())


def clean_corpus(
    texts_df: DataFrame,
    stopwords_df: DataFrame,
    lemmas_df: DataFrame,
    band: tuple[int, int] = RANK_BAND,
) -> DataFrame:
    """Replace ``description`` with ``clean_text`` (lemmas ranked within ``band``) and ``n_words``.

    The number of rare words grows with the corpus, so the lookup is limited to ranks up to the end
    of the band. Words that the ranking tokenizer splits, such as those containing an underscore,
    have no rank and are kept.
    """
    lemmatized_df = with_lemma_text(texts_df, stopwords_df, lemmas_df)
    lemma_text_df = materialize(lemmatized_df.drop("description", "kept_words"))
    top_words_df = rank_words(
        tokenize_texts(lemma_text_df, "lemma_text"), limit=band[1]
    )
    in_band_df = top_words_df.filter(col("rank") >= band[0])

    def should_keep(word: Column, is_in_band: Column) -> Column:
        return is_in_band | ~text.is_single_token(word)

    return (
        _filter_words(
            lemma_text_df,
            text.split_on_spaces(col("lemma_text")),
            in_band_df,
            should_keep,
            "words",
        )
        .withColumns({"clean_text": array_join("words", " "), "n_words": size("words")})
        .drop("lemma_text", "words")
    )


def _filter_words(
    df: DataFrame,
    words: Column,
    word_list_df: DataFrame,
    predicate: Callable[[Column, Column], Column],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, an array of the words that satisfy ``predicate(word, in_word_list)``."""
    head_rows = word_list_df.select("word").head(_MAX_LISTED_WORDS + 1)
    if len(head_rows) <= _MAX_LISTED_WORDS:
        word_list = [row["word"] for row in head_rows]
        return df.withColumn(
            output_col,
            F.filter(words, lambda w: predicate(w, text.is_in_values(w, word_list))),
        )
    word_lookup = WordLookup(
        word_list_df.select("word", lit(True).alias("value")).distinct()
    )
    flagged_df = word_lookup.translate(
        df.withColumn(output_col, words), col(output_col), "_listed", "null"
    )
    filtered_words = F.filter(
        output_col, lambda word, i: predicate(word, get("_listed", i).isNotNull())
    )
    return flagged_df.withColumn(output_col, filtered_words).drop("_listed")
