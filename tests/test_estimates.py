"""Tests that single-pass approximations match exact results within their stated error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from forecourt.plans import descriptions, exploration, pricing
from forecourt.plans.descriptions_sql import VOCABULARY
from forecourt.plans.exploration_sql import NUMERIC_VALUES, TABLE_PROFILE
from tests.support import run_sql, to_sorted_tuples


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def values_by_group(query, data_dir):
    groups = defaultdict(list)
    for *key, value in to_sorted_tuples(run_sql(query, data_dir)):
        groups[tuple(key)].append(value)
    return {key: np.array(values) for key, values in groups.items()}


def test_distinct_counts(spark, data_dir):
    query = f"SELECT sample, column_name, n_filled, n_distinct FROM ({TABLE_PROFILE})"
    estimates = to_sorted_tuples(exploration.approx_distinct_counts(spark, data_dir))
    for estimate, exact in zip(
        estimates, to_sorted_tuples(run_sql(query, data_dir)), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3] == pytest.approx(exact[3], rel=0.03)


def test_quartiles(spark, data_dir):
    groups = values_by_group(NUMERIC_VALUES, data_dir)
    for row in exploration.approx_quartiles(spark, data_dir).collect():
        values = groups.pop((row["sample"], row["measure"]))
        n = len(values)
        iqr_margin = 1.5 * (row["q3"] - row["q1"])
        assert (row["n"], row["min_value"], row["max_value"]) == (
            n,
            values.min(),
            values.max(),
        )
        assert (row["low_fence"], row["high_fence"]) == (
            row["q1"] - iqr_margin,
            row["q3"] + iqr_margin,
        )
        for name, quantile in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert (values < row[name]).sum() <= (quantile + 0.001) * n + 1
            assert (values <= row[name]).sum() >= (quantile - 0.001) * n - 1
    assert not groups


def test_group_medians(spark, data_dir):
    query = """
        SELECT model_info, productiondate, price FROM train_listings
        WHERE model_info IS NOT NULL AND productiondate IS NOT NULL AND isfinite(price)
    """
    groups = values_by_group(query, data_dir)
    for model, year, n, median in pricing.approx_group_medians(
        spark, data_dir
    ).collect():
        values = groups.pop((model, year))
        assert n == len(values) and values.min() <= median <= values.max()
        assert max((values < median).sum(), (values > median).sum()) <= 0.505 * n
    assert not groups


def test_frequent_words(spark, data_dir):
    counts = dict(
        to_sorted_tuples(run_sql(f"SELECT word, n FROM ({VOCABULARY})", data_dir))
    )
    total = sum(counts.values())
    estimates = descriptions.approx_frequent_words(spark, data_dir).collect()
    frequent_words = {word for word, n in counts.items() if n >= 0.001 * total}
    assert frequent_words and frequent_words <= {row["word"] for row in estimates}
    for word, n, reported_total in estimates:
        assert reported_total == total and counts[word] >= 0.0009 * total
        assert abs(n - counts[word]) <= 0.0001 * total


def test_frequent_words_handles_empty_input_and_empty_partitions(
    spark, empty_dir, tiny_dir, as_if_large
):
    assert descriptions.approx_frequent_words(spark, empty_dir).collect() == []
    assert descriptions.approx_frequent_words(spark, tiny_dir).collect()
