"""Pipeline that turns raw documents into token IDs for a training data mix.

Each stage processes the full output of the previous stage and is materialized before the next one
starts, so losing an executor costs at most one stage of work. All stages except the last preserve
the input columns, and every stage returns no rows for empty input.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from forecourt.llm.jobs import encode_corpus, fit_corpus_languages, plan_corpus_mix
from forecourt.llm.language_id import filter_by_language_score
from forecourt.llm.secret_scan import redact_secrets
from forecourt.llm.simhash import drop_near_duplicates
from forecourt.llm.stages import store
from forecourt.session import build_session
from forecourt.sources.storage import load_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that are null, contain no letters, or have a low language score."""
    return filter_by_language_score(docs, fit_corpus_languages(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, including repeated rows, keeping each group's lowest ID."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder and recompute ``n_chars`` if present. Keeps all rows."""
    redacted = redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))
    return redacted if "n_chars" in docs.columns else redacted.drop("n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights, and shuffle them into shards.

    Upsampled documents keep their IDs, documents without words are dropped, and none are truncated.
    """
    return plan_corpus_mix(docs, tolerance=1).documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize into ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``. Null text has no IDs."""
    return encode_corpus(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input returns no rows."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the table of token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
