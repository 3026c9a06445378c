"""Tests that trees built from sparse histograms match Spark ML trees fitted on full vectors."""

import gc
import threading
from contextlib import closing

import pytest
from pyspark import RDD
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, exp, lit, log, sin, xxhash64

from forecourt.models import tree_growth
from forecourt.models.slot_bundles import SlotBundles
from forecourt.models.tree_growth import BinnedRows
from forecourt.models.trees import BoostedTrees, TreeSettings
from forecourt.sources.storage import materialize

SLOT_OFFSETS = [0, 40]


@pytest.fixture(scope="module")
def examples(spark):
    """Return a training set larger than the sample used for binning.

    Price depends on one numeric feature and both categorical attributes.
    """
    first_slot = col("id") % 40
    second_slot = 40 + col("id") % 7
    log_price = sin("id") + sin(first_slot) + cos(second_slot) + sin(col("id") ** 2) / 5
    return materialize(
        spark.range(12_000).select(
            lit("train").alias("split"),
            (exp(log_price) * 1e6).alias("price"),
            (1 + col("id") % 3).alias("copies"),
            F.array(sin("id"), *[F.round(cos("id"), 1)] * 10).alias("numbers"),
            F.array(first_slot, second_slot).cast("array<int>").alias("hot_slots"),
        )
    )


def test_distributed_training_matches_spark_ml(examples, monkeypatch):
    monkeypatch.setattr(tree_growth, "_MOST_TASK_ROWS", 2500)
    settings = TreeSettings(
        depth=3, rate=0.2, max_trees=4, block_trees=3, common_levels=3
    )
    model = BoostedTrees(47, settings, seed=7, first_slots=SLOT_OFFSETS).fit(examples)

    bundles = enumerate(model.bundles.slots, start=11)
    nominal_attrs = [
        {"idx": feature, "num_vals": len(slots) + 1} for feature, slots in bundles
    ]
    metadata = {
        "ml_attr": {
            "attrs": {"nominal": nominal_attrs},
            "num_attrs": model.bundles.width,
        }
    }
    row_hash = xxhash64("price", "copies", "numbers", "hot_slots")
    df = model.bundles.with_features(
        examples.repartition(4, row_hash).sortWithinPartitions(row_hash)
    )
    df = df.withMetadata("features", metadata).withColumn("label", log("price"))
    booster = GBTRegressor(
        lossType="absolute", weightCol="copies", minInstancesPerNode=5, seed=7
    )
    expected = booster.setParams(maxDepth=3, stepSize=0.2, maxIter=4, maxBins=64).fit(
        df
    )

    comparison_df = expected.setPredictionCol("expected").transform(
        model.ensemble.transform(df)
    )
    assert comparison_df.filter("abs(prediction - expected) > 1e-8").isEmpty()
    importances = model.ensemble.featureImportances.toArray()
    assert importances == pytest.approx(expected.featureImportances.toArray())


def test_binned_rows_store_one_value_per_attribute_regardless_of_feature_count(
    examples,
):
    bundles = SlotBundles([[slot] for slot in range(700)])
    df = examples.withColumn("margin", lit(0.0))
    with closing(BinnedRows(df, bundles, SLOT_OFFSETS, seed=1)) as binned:
        cached_bytes = binned._blocks.map(
            lambda block: sum(array.nbytes for array in block)
        ).sum()
    assert cached_bytes == 12_000 * (2 * (11 + 2) + 1 + 8 + 8)
    assert not binned._blocks.is_cached


def test_workers_freeze_gc_to_avoid_rescanning_modules(examples):
    def unfreeze_gc(blocks):
        gc.unfreeze()
        return blocks

    def check_gc_frozen(block):
        if not gc.get_freeze_count():
            raise RuntimeError("The modules are still tracked")
        return block

    df = examples.withColumn("margin", lit(0.0))
    with closing(BinnedRows(df, SlotBundles([[0]]), SLOT_OFFSETS, seed=1)) as binned:
        binned._blocks = binned._blocks.mapPartitions(unfreeze_gc).map(check_gc_frozen)
        node_stats, _ = binned.grow(depth=1, min_leaf_rows=5, on_signs=False)
    assert node_stats[0][:2] == [12_000, 24_000]


def test_histograms_below_root_aggregate_at_most_half_of_rows(examples, monkeypatch):
    original_reduce_by_key = RDD.reduceByKey
    counts_by_depth = []

    def reduce_by_key_spy(histograms, *args, **kwargs):
        counts_by_depth.append(histograms.map(lambda pair: pair[1][0].sum()).sum())
        return original_reduce_by_key(histograms, *args, **kwargs)

    monkeypatch.setattr(RDD, "reduceByKey", reduce_by_key_spy)
    monkeypatch.setattr(tree_growth, "_MOST_TASK_ROWS", 6000)
    df = examples.withColumn("margin", log(lit(1e6)))
    with closing(BinnedRows(df, SlotBundles([[0]]), SLOT_OFFSETS, seed=1)) as binned:
        _, splits = binned.grow(depth=3, min_leaf_rows=5, on_signs=True)
    assert len(splits) == 7 and len(counts_by_depth) == 3
    assert max(counts_by_depth[1:]) <= counts_by_depth[0] / 2


def test_jvm_tree_conversion_overlaps_with_growing_next_tree(examples, monkeypatch):
    original_grow = BinnedRows.grow
    original_member = BinnedRows.member
    barrier = threading.Barrier(2, timeout=60)
    converted_trees = []

    def grow_with_barrier(binned, *args, on_signs):
        if on_signs:
            barrier.wait()
        return original_grow(binned, *args, on_signs=on_signs)

    def convert_with_barrier(binned, tree):
        if not converted_trees:
            barrier.wait()
        converted_trees.append(tree)
        return original_member(binned, tree)

    monkeypatch.setattr(BinnedRows, "grow", grow_with_barrier)
    monkeypatch.setattr(BinnedRows, "member", convert_with_barrier)
    booster = BoostedTrees(
        47, TreeSettings(depth=1, max_trees=2), first_slots=SLOT_OFFSETS
    )
    assert booster.fit(examples).ensemble.getNumTrees == len(converted_trees) == 2
