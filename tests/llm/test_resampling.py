"""Tests for importance resampling and quickselect against sort-based Python references."""

import hashlib
import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit, struct

from forecourt.llm import jobs, resampling
from forecourt.llm.quickselect import kth_smallest_key
from forecourt.llm.resampling import NgramFeatures, filter_sampled, resample
from forecourt.sources.tables import create_small_df
from tests.llm.corpus import documents, items, generate_text, terms
from tests.support import read_rows, to_sorted_tuples


def reference_sample(
    docs, target, percent=25, min_words=20, max_ngram=2, num_buckets=10_000, seed=7
):
    def hash_ngrams(text):
        words = terms(text)
        lengths = range(1, max_ngram + 1)
        ngrams = (words[i : i + n] for n in lengths for i in range(len(words) - n + 1))
        return [zlib.crc32(" ".join(ngram).encode()) % num_buckets for ngram in ngrams]

    raw_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in target for bucket in hash_ngrams(text))
    n_raw = raw_counts.total() + num_buckets
    n_target = target_counts.total() + num_buckets
    ratios = (
        (target_counts[b] + 1) * n_raw / ((raw_counts[b] + 1) * n_target)
        for b in range(num_buckets)
    )
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    rows = []
    for doc_id, text in docs:
        features = hash_ngrams(text)
        weight = sum(log_ratios[bucket] for bucket in features) // max(len(features), 1)
        hash_key = f"{seed}:{'' if doc_id is None else doc_id}"
        uniform = (
            int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        rows.append([doc_id, len(features), weight, score, None])
    eligible = [
        row for row, (_, text) in zip(rows, docs) if len(terms(text)) >= min_words
    ]
    eligible.sort(key=lambda row: (-row[3], -math.inf if row[0] is None else row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return Counter(map(tuple, rows))


def reference_importance_sample(data_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    return reference_sample(
        docs, [row["text"] for row in read_rows(data_dir, "benchmark")]
    )


def test_importance_sample_matches_reference(spark, small_dir):
    assert Counter(
        to_sorted_tuples(jobs.importance_sample(spark, small_dir))
    ) == reference_importance_sample(small_dir)


def test_importance_sample_matches_reference_on_edge_cases(
    spark, odd_corpus, as_if_large
):
    assert Counter(
        to_sorted_tuples(jobs.importance_sample(spark, odd_corpus))
    ) == reference_importance_sample(odd_corpus)


def test_resample_handles_duplicates_at_cutoff_and_empty_target(spark):
    rows = [(1, generate_text(1, 5))] * 9 + [(2, "too short")]
    docs = create_small_df(spark, rows, "doc_id bigint, text string")
    sample_df = resample(
        docs, items(spark, []), 50, 3, NgramFeatures(3, 17), seed=1
    ).drop("n_words")
    assert Counter(to_sorted_tuples(sample_df)) == reference_sample(
        rows, [], 50, 3, 3, 17, seed=1
    )


def test_resample_favors_target_and_sorts_only_selected_rows(spark, monkeypatch):
    sorted_row_counts = []
    original_ranked = resampling.ranked

    def ranked_spy(df, *args):
        sorted_row_counts.append(df.count())
        return original_ranked(df, *args)

    monkeypatch.setattr(resampling, "ranked", ranked_spy)
    docs = documents(
        spark,
        [generate_text(i, 200, "south" if i % 5 else "north") for i in range(200)],
    )
    sample_df = resample(
        docs,
        items(spark, [generate_text(-i, 2000, "north") for i in range(20)]),
        percent=10,
    )
    selected = filter_sampled(docs.withColumn("rank", lit("own")), sample_df).collect()
    assert sorted_row_counts == [20] == [len(selected)] and {
        row["rank"] for row in selected
    } == {"own"}
    assert sum(row["doc_id"] % 5 == 0 for row in selected) >= 14


@pytest.mark.parametrize(("k", "pivots"), [(1, 3), (77, 1), (150, 63), (300, 7)])
def test_quickselect_matches_full_sort(spark, k, pivots):
    keys = [(n * n % 11, n % 7) if n % 3 else (5, 5) for n in range(300)]
    df = create_small_df(spark, keys, "first int, second bigint")
    kth_key = kth_smallest_key(df, struct("first", "second"), k, pivots)
    assert tuple(df.select(kth_key).head()[0]) == sorted(keys)[k - 1]


@pytest.mark.parametrize("k", [0, 4])
def test_quickselect_rejects_out_of_range_k(spark, k):
    with pytest.raises(ValueError, match="between 1 and"):
        kth_smallest_key(spark.range(3), struct("id"), k)
