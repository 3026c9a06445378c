"""Test each stage of the corpus pipeline. The corpus and the secrets in it are synthetic."""

import os
from collections import Counter
from pathlib import Path

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from forecourt.llm.jobs import PIECE_MODEL
from forecourt.sources.storage import load_table, materialize


def test_each_stage_transforms_edge_case_corpus(spark, odd_corpus):
    docs = load_table(spark, odd_corpus, "documents")
    outputs = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, odd_corpus))
        outputs.append(docs.collect())
    language_filtered, deduplicated, redacted, mixed, encoded = outputs

    def count_doc_ids(rows):
        return Counter(row.doc_id for row in rows if row.doc_id != 46)

    expected_counts = Counter([*range(40), None, 45, -48])
    assert count_doc_ids(language_filtered) == expected_counts + Counter([0, 47])
    assert count_doc_ids(deduplicated) == count_doc_ids(redacted) == expected_counts

    raw_texts, redacted_texts = (
        {row.doc_id: row.text for row in rows} for rows in (deduplicated, redacted)
    )
    assert redacted_texts == raw_texts | {
        -48: raw_texts[-48].replace("made-up-for-the-test", "[REDACTED]")
    }
    assert all(row.n_chars == len(row.text) for row in redacted)

    assert set(mixed) <= set(redacted) and max(count_doc_ids(mixed).values()) == 2
    processor = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    )
    assert count_doc_ids(encoded) == count_doc_ids(mixed)
    assert all(
        processor.decode(row.ids) == redacted_texts[row.doc_id] for row in encoded
    )


def test_returns_no_rows_for_empty_corpus(spark, empty_corpus):
    result_df = corpus_pipeline.run(spark, empty_corpus)
    assert (
        result_df.columns == ["doc_id", "ids", "n_tokens", "round_trip"]
        and result_df.isEmpty()
    )


def test_sample_tables_round_trip_on_large_table_code_paths(
    spark, small_dir, as_if_large
):
    rows = (
        corpus_pipeline.run(spark, small_dir).select("doc_id", "round_trip").collect()
    )
    copies = Counter(row.doc_id for row in rows)
    assert (
        all(row.round_trip for row in rows)
        and max(copies.values()) == 2
        and len(copies) > 500
    )
