"""Tests for block-wise boosting, resuming after a failure, and out-of-fold price predictions."""

import hashlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, cos, exp, sin, when

from forecourt.models.designs import QUICK_BUDGET
from forecourt.models.trees import BoostedTrees, TreeSettings
from forecourt.operators.prices import MapeEvaluator
from forecourt.plans import training
from forecourt.plans.preparation_sql import TRAINING_SETS
from forecourt.plans.pricing_sql import BASELINE_HOLDOUT_MAPE
from forecourt.sources.storage import materialize
from tests.support import read_rows, run_sql, to_sorted_tuples, write_table

SETTINGS = TreeSettings(depth=2, rate=0.1, max_trees=7, block_trees=3)
TEST_BUDGET = replace(QUICK_BUDGET, trees=TreeSettings(depth=3, rate=0.2, max_trees=2))


@pytest.fixture(scope="module")
def examples(spark):
    """Synthetic data where price depends on two features and every 40th price is a 10x outlier."""
    x1 = F.round(sin("id"), 1)
    x2 = F.round(cos(col("id") * 7), 1)
    noise = when(col("id") % 40 == 0, 10).otherwise(1 + sin(col("id") * 13) / 10)
    return materialize(
        spark.range(3000).select(
            when(col("id") % 7 == 0, "holdout").otherwise("train").alias("split"),
            (exp(x1 + x2 / 2) * 1e6 * noise).alias("price"),
            (1 + col("id") % 3).alias("copies"),
            array(x1, *[x2] * 10).alias("numbers"),
            array().cast("array<int>").alias("hot_slots"),
        )
    )


@pytest.fixture(scope="module")
def in_one_block(examples):
    return BoostedTrees(0, replace(SETTINGS, block_trees=7)).fit(examples)


def test_resumed_block_training_matches_single_block_fit(
    examples, in_one_block, tmp_path, monkeypatch
):
    original_fit_block = BoostedTrees._fit_block
    block_offsets = []

    def fail_once_on_third_block(booster, train_df, earlier_trees):
        block_offsets.append(earlier_trees)
        if block_offsets == [0, 3, 6]:
            raise RuntimeError("stopped by the test")
        return original_fit_block(booster, train_df, earlier_trees)

    monkeypatch.setattr(BoostedTrees, "_fit_block", fail_once_on_third_block)
    with pytest.raises(RuntimeError, match="stopped"):
        BoostedTrees(0, SETTINGS, folder=str(tmp_path)).fit(examples)
    model = BoostedTrees(0, SETTINGS, folder=str(tmp_path)).fit(examples.repartition(3))
    assert block_offsets == [0, 3, 6, 6]
    assert model.ensemble.treeWeights == pytest.approx([1] + [0.1] * 6)
    assert np.array(model.curve) == pytest.approx(
        np.array(in_one_block.curve), rel=1e-6
    )
    mape = MapeEvaluator().evaluate(model.transform(examples))
    assert mape == pytest.approx(
        MapeEvaluator().evaluate(in_one_block.transform(examples))
    )
    with pytest.raises(ValueError, match="other settings"):
        BoostedTrees(0, replace(SETTINGS, rate=0.2), folder=str(tmp_path)).fit(examples)


def fold(sell_id, num_folds):
    return int(hashlib.md5(f"42:{sell_id}".encode()).hexdigest()[:8], 16) % num_folds


@pytest.fixture(scope="module")
def audit(spark, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("audit")
    return (
        training.asking_price_audit(
            spark, small_dir, output_dir, TEST_BUDGET, folds=3
        ).collect(),
        output_dir,
    )


def test_audit_scores_all_labelled_listings_and_flags_outliers(small_dir, audit):
    rows, output_dir = audit
    labelled_sql = f"SELECT DISTINCT sell_id, split, price FROM ({TRAINING_SETS}) WHERE split <> 'score'"
    expected = to_sorted_tuples(run_sql(labelled_sql, small_dir))
    assert len(rows) == len(expected) and {(*r[:2], r.price) for r in rows} == set(
        expected
    )
    for row in rows:
        ratio = row.price / row.prediction if (row.price or 0) > 0 else None
        verdict = (
            "no_price" if not ratio else "high" if ratio > 2 else ratio < 0.5 and "low"
        )
        assert (row.fold, *row[5:]) == (
            fold(row.sell_id, 3),
            ratio,
            verdict or "plausible",
        )
    outlier_ids = sorted(row.sell_id for row in rows if row.verdict in ("low", "high"))
    flagged = read_rows(output_dir, "flagged_listings")
    assert sorted(row["sell_id"] for row in flagged) == outlier_ids
    assert {"brand", "prediction"} <= flagged[0].keys()
    baseline_mape = run_sql(BASELINE_HOLDOUT_MAPE, small_dir)["mape"][0].as_py()
    for report in read_rows(output_dir, "fold_errors"):
        errors = [
            abs(1 / r.ratio - 1) for r in rows if r.ratio and r.fold == report["fold"]
        ]
        assert baseline_mape > report["mape"] == pytest.approx(np.mean(errors))


def test_prices_do_not_leak_into_same_fold_predictions(
    spark, small_dir, audit, tmp_path
):
    listings = read_rows(small_dir, "train_listings")
    for row in listings:
        if fold(row["sell_id"], 3) == 0:
            row["price"] = None if row["sell_id"] % 2 else 9e9
    write_table(tmp_path, "train_listings", listings)
    write_table(tmp_path, "test_listings", read_rows(small_dir, "test_listings"))
    original_predictions = {row.sell_id: row.prediction for row in audit[0]}
    rows = training.asking_price_audit(
        spark, tmp_path, budget=TEST_BUDGET, folds=3
    ).collect()
    assert {
        row.fold for row in rows if row.prediction != original_predictions[row.sell_id]
    } == {1, 2}
    assert {row.verdict for row in rows if row.fold == 0} == {"no_price", "high"}
