"""Jobs that run each corpus operator with production settings on the tables in a directory.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels``
(``doc_id``, ``quality``), ``embeddings`` (``vec_id``, ``embedding``), ``pages`` (``page_id``,
``url``, ``html``) and ``benchmark`` (``item_id``, ``text``). Jobs that train a model hold out one
fold of ids so that it can be evaluated on unseen documents. Rows with a null id are never held out.
"""

import os
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from forecourt.llm import (
    exact_search,
    graph_search,
    language_id,
    mixing,
    pieces,
    secret_scan,
)
from forecourt.llm.decontamination import find_contamination
from forecourt.llm.language_model import score_documents
from forecourt.llm.lexical_search import search_documents
from forecourt.llm.quality import score_quality
from forecourt.llm.resampling import resample
from forecourt.llm.simhash import find_near_duplicate_groups
from forecourt.llm.style_tree import extract_main_text
from forecourt.sources.storage import load_table

GOOD_QUALITY = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_TOLERANCE = 0.01
MAX_EPOCHS = 2
PIECE_MODEL = "piece_bpe_32k.model"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained on 75% of the labels."""
    held_out = _in_fold(2, of=4)
    labels = load_table(spark, data_dir, "labels").filter(~held_out)
    train_labels = labels.select("doc_id", col("quality").alias("label"))
    scored = score_quality(_load_documents(spark, data_dir), train_labels)
    predicted = (col("score") >= GOOD_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document log probabilities under a trigram model trained on 80% of the documents."""
    held_out = _in_fold(1, of=5)
    scored = score_documents(_load_documents(spark, data_dir), trains=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def piece_ids(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether the encoding round-trips."""
    return encode_corpus(_load_documents(spark, data_dir), model_file)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings to steps of 1/256 and find the top 5 inner products for every 50th."""
    quantized = exact_search.quantize(col("vector"), steps_per_unit=256)
    vectors = _load_embeddings(spark, data_dir).withColumn("vector", quantized)
    neighbours = exact_search.top_k(vectors.filter(col("id") % 50 == 0), vectors, k=5)
    return neighbours.withColumnRenamed("id", "vec_id")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document, with counts and a digest of the pattern-based matches."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    pattern_kinds = list(secret_scan.PATTERNS)
    return secret_scan.scan_secrets(_load_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the approximate top 20 inner products for every 20th."""
    vectors = _load_embeddings(spark, data_dir)
    index = graph_search.build_index(vectors)
    neighbours = graph_search.search_index(
        index, vectors.filter(col("id") % 20 == 0), k=20
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_load_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(
        load_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, and their placement."""
    return plan_corpus_mix(_load_documents(spark, data_dir)).report()


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on two thirds of the documents."""
    docs = _load_documents(spark, data_dir)
    predictions = language_id.identify_languages(docs, fit_corpus_languages(docs))
    return predictions.select(
        "doc_id", _language_fold().alias("held_out"), "lang_pred", "score"
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 25% of the documents with at least 20 words, weighted by benchmark similarity."""
    sampled = resample(
        _load_documents(spark, data_dir), _load_benchmark(spark, data_dir)
    )
    return sampled.select("doc_id", "n_features", "weight", "score", "rank")


def lexical_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    return search_documents(
        _load_documents(spark, data_dir), _load_benchmark(spark, data_dir)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 10-gram with the benchmark and summarize the matched items."""
    overlap = find_contamination(
        _load_documents(spark, data_dir), _load_benchmark(spark, data_dir)
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def fit_corpus_languages(docs: DataFrame) -> language_id.LanguageClassifier:
    """Fit a language classifier on the documents outside the held-out fold."""
    return language_id.fit_languages(docs.filter(~_language_fold()))


def plan_corpus_mix(
    docs: DataFrame, tolerance: float = MIX_TOLERANCE
) -> mixing.MixPlan:
    """Plan a training mix 1.5 times the size of the corpus, using each document at most twice."""
    weight_fn = partial(mixing.cycled_weights, weights=SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weight_fn, MIX_BUDGET, MAX_EPOCHS, tolerance=tolerance)


def encode_corpus(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Encode documents as token ids, using :data:`PIECE_MODEL` in ``$TOKENIZER_DIR`` by default."""
    if not model_file and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a SentencePiece model file, or set TOKENIZER_DIR")
    model_path = (
        model_file
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{PIECE_MODEL}"
    )
    encoded = pieces.encode_documents(
        docs, pieces.load_model(docs.sparkSession, model_path)
    )
    return encoded.select("doc_id", "ids", "n_tokens", "round_trip")


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents")


def _load_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "benchmark")


def _load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    embeddings = load_table(spark, data_dir, "embeddings")
    return embeddings.select("vec_id", "embedding").toDF("id", "vector")


def _language_fold() -> Column:
    return _in_fold(1, of=3)


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
