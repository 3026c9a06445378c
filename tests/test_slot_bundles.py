"""Tests that rare category levels are bundled into few features that trees can still split on."""

import pytest
from pyspark.sql.functions import array, array_repeat, col, exp, lit, sin, when

from forecourt.models.slot_bundles import SlotBundles
from forecourt.models.trees import BoostedTrees, BoostedTreesModel, TreeSettings
from tests.support import physical_plan


def examples(spark, n_rows, slots, price=1e6):
    return spark.range(n_rows, numPartitions=2).select(
        "id",
        lit("train").alias("split"),
        lit(price).alias("price"),
        lit(1).alias("copies"),
        array_repeat(lit(0.0), 11).alias("numbers"),
        array(*slots).cast("array<int>").alias("hot_slots"),
    )


def get_mispriced_rows(model, df):
    return model.transform(df).filter("abs(prediction / price - 1) > 1e-6")


def test_bundles_isolate_common_levels_and_never_mix_attributes(spark):
    first_slot = lit([0] * 2 + [1] * 4 + [2] * 3 + [3])[col("id")]
    second_slot = lit([4] * 5 + [5] * 5)[col("id")]
    df = examples(spark, 10, [first_slot, second_slot, lit(6)])
    bundles = SlotBundles.fit(df, 10, [0, 4, 6], common_levels=1, min_leaf_rows=2)
    assert bundles.slots == [[1], [2, 0], [4], [5]]


def test_feature_value_is_slot_position_in_bundle_or_zero(spark):
    df = SlotBundles([[1], [3, 0]]).with_features(examples(spark, 5, [col("id")]))
    actual = [row.features.toArray()[11:].tolist() for row in df.collect()]
    assert actual == [[0, 2], [1, 0], [0, 0], [0, 1], [0, 0]]
    assert not any(
        operator in physical_plan(df) for operator in ("Python", "Exchange", "split(")
    )


def test_bundling_rare_levels_reduces_features_and_preserves_accuracy(spark, tmp_path):
    level = col("id") % 2000
    df = examples(
        spark, 10_000, [level], when(level.isin(1990, 1995), 9e6).otherwise(1e6)
    )
    settings = TreeSettings(
        depth=1, rate=1e-9, max_trees=2, block_trees=1, common_levels=10
    )
    BoostedTrees(2000, settings, first_slots=[0]).fit(df).save_files(
        spark, str(tmp_path)
    )
    model = BoostedTreesModel.load_files(spark, str(tmp_path))
    assert model.ensemble.numFeatures == 11 + 10 + 32
    assert get_mispriced_rows(model, df).isEmpty()


def test_bundle_splits_are_consistent_across_boosting_blocks(spark):
    level = col("id") % 20
    price = exp(level * 7 % 20 / 10 + sin("id") / 50) * 1e6
    df = examples(spark, 400, [level], price)

    def fit_predict(block_trees):
        settings = TreeSettings(
            1, 0.2, max_trees=2, block_trees=block_trees, common_levels=0
        )
        model = BoostedTrees(20, settings, first_slots=[0]).fit(df)
        return [row.prediction for row in model.transform(df).collect()]

    assert fit_predict(block_trees=1) == pytest.approx(fit_predict(block_trees=2))


def test_trees_split_on_level_too_rare_to_be_sampled(spark):
    is_rare = col("id") < 5
    df = examples(
        spark, 400_000, [is_rare.cast("int")], when(is_rare, 9e6).otherwise(1e6)
    )
    model = BoostedTrees(2, TreeSettings(depth=1, max_trees=1)).fit(df)
    assert get_mispriced_rows(model, df.filter("id < 10")).isEmpty()


@pytest.mark.parametrize("n_rows", [1, 3])
def test_supports_cardinality_equal_to_row_count(spark, n_rows):
    df = examples(spark, n_rows, [col("id")], (col("id") + 1) * 1e6)
    settings = TreeSettings(depth=2, max_trees=1, min_leaf_rows=1, common_levels=0)
    assert get_mispriced_rows(
        BoostedTrees(n_rows, settings, first_slots=[0]).fit(df), df
    ).isEmpty()
