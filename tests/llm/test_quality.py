"""Test the quality classifier: text statistics, scoring and held-out accuracy."""

import math
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col

from forecourt.llm import jobs
from forecourt.llm.quality import (
    SIZE_STATISTICS,
    RATIO_STATISTICS,
    fit_discriminant,
    score_quality,
    text_statistics,
)
from forecourt.sources.tables import create_small_df
from tests.llm.corpus import documents, generate_text, write_corpus_table
from tests.support import assert_same_rows, read_rows


def test_text_statistics_match_hand_computed_values(spark):
    texts = ["Go go go!\nGo go go!\n\nRoute 66.", None, ""]
    rows = (
        documents(spark, texts).select("doc_id", text_statistics(col("text"))).collect()
    )
    stats, null_stats, empty_stats = (values for _, values in sorted(rows))
    ratios = [math.sin(value) ** 2 for value in stats[: len(RATIO_STATISTICS)]]
    assert dict(zip(RATIO_STATISTICS, ratios)) == pytest.approx(
        {
            "letters": 14 / 30,
            "capitals": 3 / 30,
            "digits": 2 / 30,
            "spaces": 8 / 30,
            "punctuation": 1 / 30,
            "symbols": 2 / 30,
            "short_words": 7 / 8,
            "commonest_word": 3 / 8,
            "repeated_words": 4 / 8,
            "doubled_words": 2 / 8,
            "repeated_trigrams": 1 / 8,
            "repeated_lines": 1 / 3,
        }
    )
    sizes = dict(zip(SIZE_STATISTICS, map(math.expm1, stats[len(RATIO_STATISTICS) :])))
    assert sizes == pytest.approx(
        {"words": 8, "word_length": 22 / 8, "words_per_line": 8 / 3}
    )
    assert null_stats == empty_stats == [0.0] * len(stats)


def test_scores_match_gaussian_densities_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(0)
    labels = np.arange(300) % 3 > 0
    features = (
        rng.normal(size=(300, 15)) * (1 + labels[:, None]) + labels[:, None]
    ).astype("f4")
    records = zip(features.tolist(), map(int, labels))
    train_df = create_small_df(
        spark, records, "statistics array<float>, label int"
    ).repartition(4)
    model = fit_discriminant(train_df, pooling=0.2, sphering=0.1)

    features = features.astype(float)
    classes = features[~labels], features[labels]
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in classes
    ) / len(features)

    def compute_weighted_density(samples):
        blended_cov = 0.8 * np.cov(samples.T, bias=True) + 0.2 * pooled_cov
        covariance = 0.9 * blended_cov + 0.1 * np.diag(features.var(axis=0))
        centred = features - samples.mean(0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        return (
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    negative_density, positive_density = map(compute_weighted_density, classes)
    assert model.probabilities(features) == pytest.approx(
        positive_density / (negative_density + positive_density)
    )


def test_predicts_held_out_labels(spark, medium_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(medium_dir, "labels")}
    rows = jobs.quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.97


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    docs = [
        (i, generate_text(i) if i % 3 else generate_text(i).upper()) for i in range(60)
    ]
    write_corpus_table(tmp_path, "documents", docs)
    results = []
    for flip_held_out in (False, True):
        flip_mask = [
            flip_held_out and crc32(str(i).encode()) % 4 == 2 for i in range(60)
        ]
        labels = [(i, (i % 3 > 0) ^ int(flip_mask[i])) for i in range(60)]
        write_corpus_table(tmp_path, "labels", labels)
        results.append(jobs.quality_scores(spark, str(tmp_path)).toArrow())
    assert_same_rows(*results)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 1), (1, 1), (2, None)], 0.75)]
)
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    labels_df = create_small_df(spark, labels, "doc_id bigint, label int")
    rows = score_quality(
        documents(spark, ["One text.", "$$$", None]), labels_df
    ).collect()
    assert [row.score for row in rows] == pytest.approx([score] * 3)
