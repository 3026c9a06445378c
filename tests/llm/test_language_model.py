"""Test the interpolated n-gram model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from forecourt.llm import jobs
from forecourt.llm.language_model import fit_weights, score_corpus, score_documents
from forecourt.llm.ngram_counts import count_ngrams
from tests.llm.corpus import documents, words
from tests.support import read_rows

VOCABULARY = ["a", "B", "c", "d", "É", "é", "f,", "g"]


def chain(seed):
    """Generate Markov-chain text in which each word is usually determined by the previous one."""
    rng, word_ids = random.Random(seed), [seed % 8]
    for _ in range(rng.randrange(40)):
        word_ids.append(
            (word_ids[-1] * 3 + 1) % 8 if rng.random() < 0.7 else rng.randrange(8)
        )
    return (
        rng.choice(" \t\n").join(VOCABULARY[n] for n in word_ids) + f" rare{seed % 70}"
    )


TEXTS = [
    *map(chain, range(100)),
    chain(3),
    None,
    "",
    "  ",
    "a b",
    "never seen",
    "unheard of",
]


def trains(doc_id):
    return doc_id % 5 != 1


def grams(text):
    """Return each token's 1- to 3-grams, with a space as BOS and the empty string as EOS."""
    tokens = [" ", " ", *words(text), ""]
    return [
        [tuple(tokens[i - n : i + 1]) for n in range(3)] for i in range(2, len(tokens))
    ]


def counts_of(texts):
    ngrams = [
        gram for text in texts for token_ngrams in grams(text) for gram in token_ngrams
    ]
    return Counter(ngrams), Counter(gram[:-1] for gram in ngrams)


def interpolation_components(ngrams, counts, context_counts, vocab_size):
    max_order = max(len(gram) for gram in ngrams if context_counts[gram[:-1]])
    bucket = (
        64 * max_order
        + (max_order > 1) * context_counts[ngrams[max_order - 1][:-1]].bit_length()
    )
    estimates = [counts[gram] / max(context_counts[gram[:-1]], 1) for gram in ngrams]
    return bucket, np.array([1 / vocab_size, *estimates])


@pytest.fixture(scope="module")
def fitted(spark):
    corpus = count_ngrams(
        documents(spark, TEXTS), trains(col("doc_id")), 3, block_bytes=300
    )
    return corpus, fit_weights(corpus)


def test_counts_and_scores_match_reference(fitted):
    corpus, weights = fitted
    counts, context_counts = counts_of(
        text for i, text in enumerate(TEXTS) if trains(i)
    )
    vocab_size = 1 + sum(len(gram) == 1 for gram in counts)
    total_tokens = context_counts[()]
    rows = sorted(score_corpus(corpus, weights).collect())
    assert corpus.blocks.count() > 10
    for row, text in zip(rows, TEXTS, strict=True):
        unigram_counts = [counts[ngrams[0]] for ngrams in grams(text)]
        base_score = sum(
            math.log10((count + 0.5) / (total_tokens + 0.5 * vocab_size))
            for count in unigram_counts
        )
        mixtures = (
            interpolation_components(ngrams, counts, context_counts, vocab_size)
            for ngrams in grams(text)
        )
        score = sum(math.log10(weights[bucket] @ probs) for bucket, probs in mixtures)
        assert row[1:4] == (
            len(unigram_counts),
            np.count_nonzero(unigram_counts),
            total_tokens,
        )
        assert (row.base_score, row.score) == pytest.approx((base_score, score))


def test_deleted_score_uses_leave_one_out_counts(fitted):
    corpus, weights = fitted
    rows = sorted(score_corpus(corpus, weights).collect())
    vocab_size = corpus.vocabulary + 1
    for row, text in zip(rows, TEXTS, strict=True):
        other_counts = counts_of(
            other for i, other in enumerate(TEXTS) if trains(i) and i != row.doc_id
        )
        mixtures = (
            interpolation_components(ngrams, *other_counts, vocab_size)
            for ngrams in grams(text)
        )
        expected = sum(
            math.log10(weights[bucket] @ probs) for bucket, probs in mixtures
        )
        assert row.deleted_score == pytest.approx(expected)
        assert trains(row.doc_id) or row.deleted_score == row.score


def test_deleted_score_uses_uniform_distribution_for_single_document(spark):
    (row,) = score_documents(documents(spark, ["a b a"]), lit(True)).collect()
    assert row.deleted_score == pytest.approx(4 * math.log10(1 / 4))


def test_weights_maximise_leave_one_out_likelihood(fitted):
    corpus, weights = fitted
    train_texts = [text for i, text in enumerate(TEXTS) if trains(i)]
    corpus_counts = counts_of(train_texts)
    held_out_probs = defaultdict(list)
    for text in train_texts:
        other_counts = [
            totals - doc_counts
            for totals, doc_counts in zip(corpus_counts, counts_of([text]))
        ]
        for ngrams in grams(text):
            bucket, probs = interpolation_components(
                ngrams, *other_counts, corpus.vocabulary + 1
            )
            held_out_probs[bucket].append(probs)

    fitted_log_likelihood = optimal_log_likelihood = 0
    for bucket, probs in held_out_probs.items():
        probs = np.array(probs)
        optimal_weights = np.full(4, 0.25)
        for _ in range(500):
            optimal_weights *= (probs / (probs @ optimal_weights)[:, None]).mean(axis=0)
        fitted_log_likelihood += np.log(probs @ weights[bucket]).sum()
        optimal_log_likelihood += np.log(probs @ optimal_weights).sum()
    assert fitted_log_likelihood == pytest.approx(optimal_log_likelihood, rel=0.005)


def test_unseen_contexts_have_zero_weight(fitted):
    _, weights = fitted
    assert weights.sum(axis=1) == pytest.approx(1)
    assert (
        (weights > 0) == (np.arange(4) <= np.arange(len(weights))[:, None] // 64)
    ).all()


def test_scores_are_zero_without_training_data(spark):
    rows = score_documents(
        documents(spark, ["a b", None]), lit(None), order=2
    ).collect()
    assert sorted(rows) == [(0, 3, 0, 0, 0.0, 0.0, 0.0), (1, 1, 0, 0, 0.0, 0.0, 0.0)]


def test_outperforms_unigram_baseline_on_held_out_documents(spark, small_dir):
    docs = read_rows(small_dir, "documents")
    token_counts = {doc["doc_id"]: len(words(doc["text"])) + 1 for doc in docs}
    rows = jobs.language_model_scores(spark, small_dir).collect()
    assert {row.doc_id: row.n_tokens for row in rows} == token_counts
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 1) for row in rows)
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9
