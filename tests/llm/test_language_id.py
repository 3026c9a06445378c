"""Test language identification: the kernel, ridge regression and held-out accuracy."""

import random
import re
import string
from dataclasses import replace
from zlib import crc32

import numpy as np
import pytest

from forecourt.llm import jobs
from forecourt.llm.language_id import (
    fit_languages,
    identify_languages,
    filter_by_language_score,
)
from forecourt.sources.tables import create_small_df
from tests.llm.corpus import SYLLABLES, documents, generate_text, write_corpus_table
from tests.support import assert_same_rows, read_rows

LANGUAGES = sorted(SYLLABLES)
LABELLED_DOCS = [
    (i, generate_text(i, 12, LANGUAGES[i % 3]), LANGUAGES[i % 3]) for i in range(60)
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *LABELLED_DOCS,
        (60, "123", "digits"),
        (61, None, "none"),
        (62, "unlabelled", None),
    ]
    return fit_languages(
        create_small_df(spark, rows, "doc_id bigint, text string, lang string")
    )


def cosine_kernel(left_texts, right_texts):
    def extract_char_ngrams(text):
        padded = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
        return {
            padded[i : i + n] for n in (1, 2, 3, 4) for i in range(len(padded) - n + 1)
        }

    rows = list(map(extract_char_ngrams, left_texts))
    columns = list(map(extract_char_ngrams, right_texts))
    return np.array(
        [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in columns] for a in rows]
    )


def test_matches_kernel_ridge_regression_when_all_texts_are_landmarks(spark, model):
    train_texts = [text for _, text, _ in LABELLED_DOCS]
    test_texts = [
        generate_text(i, 9, LANGUAGES[i % 3]) + generate_text(i, i % 5, "north")
        for i in range(100, 130)
    ]
    dual_coefs = np.linalg.solve(
        cosine_kernel(train_texts, train_texts) + 60e-5 * np.eye(60),
        np.eye(3)[np.arange(60) % 3],
    )
    scores = (
        np.maximum(cosine_kernel(test_texts, train_texts) @ dual_coefs, 0) + 0.05 / 3
    )
    rows = sorted(identify_languages(documents(spark, test_texts), model).collect())
    assert [row.lang_pred for row in rows] == [
        LANGUAGES[best] for best in scores.argmax(axis=1)
    ]
    expected = scores.max(axis=1) / scores.sum(axis=1)
    assert [row.score for row in rows] == pytest.approx(expected, abs=0.01)


def test_rejects_texts_without_letters_or_known_script(spark, model):
    texts = [
        None,
        "",
        "12 + 3 = 15 😀",
        "ΑΒΓ δεζ",
        "7" * 100_000 + generate_text(0, language="east"),
    ]
    rows = sorted(identify_languages(documents(spark, texts), model).collect())
    assert [row[2:] for row in rows[:3]] == [("und", 0.0)] * 3
    assert rows[3].lang_pred in LANGUAGES and rows[4].lang_pred == "east"
    assert [
        row.doc_id
        for row in filter_by_language_score(documents(spark, texts), model).collect()
    ] == [4]


def test_untrained_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    rows = [(0, "Some words", None), (1, "42", None)]
    docs = create_small_df(spark, rows, "doc_id bigint, text string, lang string")
    untrained_model = fit_languages(docs)
    assert {
        row.lang_pred for row in identify_languages(docs, untrained_model).collect()
    } == {"und"}
    assert filter_by_language_score(docs, untrained_model).collect() == rows[:1]


def test_predicts_language_of_held_out_documents(spark, small_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(small_dir, "documents")}
    rows = jobs.languages(spark, small_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    results = []
    for replacement_label in ("north", "unheard"):
        held_out = [crc32(str(i).encode()) % 3 == 1 for i in range(len(LABELLED_DOCS))]
        rows = [
            (i, text, replacement_label if held_out[i] else lang)
            for i, text, lang in LABELLED_DOCS
        ]
        write_corpus_table(tmp_path, "documents", rows)
        results.append(jobs.languages(spark, str(tmp_path)).toArrow())
    assert_same_rows(*results)


def test_breaks_ties_by_language_name(spark, model):
    uniform_model = replace(model, weights=np.ones_like(model.weights))
    (row,) = identify_languages(
        documents(spark, [generate_text(1)]), uniform_model
    ).collect()
    assert row[2:] == (LANGUAGES[0], 0.3333)


def test_filter_keeps_identified_texts_with_120_languages(spark):
    rng, rows = random.Random(0), []
    for language in range(120):
        syllables = [
            "".join(rng.choices(string.ascii_lowercase, k=2)) for _ in range(20)
        ]
        for _ in range(35):
            words = (
                "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(40)
            )
            rows.append((len(rows), " ".join(words), f"made_up_{language}"))
    docs = create_small_df(spark, rows, "doc_id bigint, text string, lang string")
    classifier = fit_languages(docs.filter("doc_id % 7 > 0"))
    test_df = docs.filter("doc_id % 7 = 0")
    assert (
        identify_languages(test_df, classifier).filter("lang_pred = lang").count()
        == 600
    )
    assert filter_by_language_score(test_df, classifier).count() >= 594
