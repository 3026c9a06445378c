"""Tests that optimized text vectorization matches the reference implementations."""

import numpy as np

from forecourt.operators import text_vectors
from forecourt.operators.corpus import tokenize_texts
from forecourt.operators.examples import with_text_vectors
from forecourt.operators.text_vectors import TextVectorizer
from forecourt.sources.storage import materialize
from forecourt.sources.tables import create_small_df
from tests.support import assert_same_rows, physical_plan

# Synthetic texts with characters that implementations could tokenize or lowercase differently.
DESCRIPTIONS = [
    None,
    "",
    " ,, ",
    "Один ВЛАДЕЛЕЦ, не бит!",
    "one_owner's\tcar\r\nno\u00a0rust\x00 ",
    "ΟΔΟΣ.Α ΟΔΟΣ",
    "İ 🚗~бит`car{one}",
    " ".join(map(chr, range(1, 256))),
]


def test_cooccurrences_match_upper_triangle_of_matrix_product():
    rng = np.random.default_rng(0)
    upper_triangle = np.zeros((40, 40))
    doc_terms = (rng.random((60, 40)) < np.linspace(0, 1, 60)[:, None]).astype(np.uint8)
    weights = rng.integers(1, 4096, 60).astype(float)
    for batch in (slice(0, 0), slice(0, 1), slice(1, 60)):
        text_vectors._accumulate_cooccurrences(
            upper_triangle, doc_terms[batch], weights[batch]
        )
    assert (
        upper_triangle == np.triu(doc_terms.T @ (doc_terms * weights[:, None]))
    ).all()


def test_fit_counts_all_cooccurrences_in_short_and_long_texts(spark):
    doc_terms = (
        np.random.default_rng(0).random((90, 64)) < np.linspace(0, 0.5, 90)[:, None]
    )
    doc_terms[:, -1] = False
    rows = [
        ([f"w{term:02d}" for term in np.flatnonzero(mask)] * 2, [0.0], None)
        for mask in doc_terms
    ]
    texts_df = create_small_df(
        spark, rows, "words array<string>, numbers array<double>, price double"
    )
    weights = np.ceil(4096 / np.maximum(doc_terms.sum(axis=1, keepdims=True), 1))
    counts = np.vstack(
        [doc_terms.T @ (doc_terms * weights), doc_terms.sum(axis=0), np.full(64, 90)]
    )
    assert (
        TextVectorizer(8, 64, 1).fit(texts_df).topics
        == text_vectors._compute_topic_vectors(counts, 4)
    ).all()


def test_cooccurrence_counting_uses_one_python_worker_per_task(spark, monkeypatch):
    input_dfs = []
    original_merge = text_vectors.merged_partials
    monkeypatch.setattr(
        text_vectors,
        "merged_partials",
        lambda *args: input_dfs.append(args[0]) or original_merge(*args),
    )
    schema = "words array<string>, numbers array<double>, price double"
    TextVectorizer(4, 16, 2).fit(
        create_small_df(spark, [(["one", "owner"], [0.0], None)], schema)
    )
    assert "Python" not in physical_plan(input_dfs[0])


def test_with_text_vectors_packs_vectors_as_float32_bytes(
    spark, either_size, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    schema = "description string, numbers array<double>, price double"
    texts_df = create_small_df(
        spark, [(text, [0.0], None) for text in DESCRIPTIONS], schema
    ).coalesce(1)
    tokenized_df = tokenize_texts(
        texts_df.withColumn("text", texts_df["description"]), "text"
    )
    model = TextVectorizer(8, 32, 4).fit(
        tokenized_df.filter("description NOT LIKE 'Один%'")
    )
    unpacked_rows = (
        model.transform(tokenized_df).select("description", "vector").collect()
    )
    packed_rows = (
        with_text_vectors(texts_df, model).select("description", "vector").collect()
    )
    assert dict(packed_rows) == {
        text: np.float32(vector).tobytes() for text, vector in unpacked_rows
    }


def test_tokenizing_in_workers_matches_fit_on_pretokenized_text(spark):
    schema = "description string, numbers array<double>, price double"
    texts_df = materialize(
        create_small_df(spark, [(text, [0.0], None) for text in DESCRIPTIONS], schema)
    )
    expected = TextVectorizer(8, 32, 4).fit(tokenize_texts(texts_df))
    model = TextVectorizer(8, 32, 4, text="description").fit(texts_df)
    assert_same_rows(model.words, expected.words)
    assert (model.topics == expected.topics).all()
    assert "split(" not in physical_plan(with_text_vectors(texts_df, model))
