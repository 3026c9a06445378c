"""Test that training reuses first-pass image features instead of recomputing them."""

import numpy as np
from pyspark.sql.functions import col

from forecourt.models.photo_encoders import Backbone
from forecourt.models.photo_views import PhotoFeatureExtractor
from forecourt.models.stages import ImageConfig
from forecourt.operators.augmentation import FULL_POLICY
from forecourt.sources.photo_store import PhotoStore
from forecourt.sources.storage import materialize
from forecourt.sources.tables import create_small_df
from tests.support import physical_plan, to_sorted_tuples, write_table
from tests.test_backbone import CHANNELS_FIRST_MODEL


def test_first_pass_features_are_computed_once(spark, tmp_path):
    rng = np.random.default_rng(0)
    shapes = [
        {"height": height, "width": 20 // height, "channels": 3}
        for height in (4, 5, 4, 5)
    ]
    images = [
        shapes[key] | {"sell_id": key, "pixels": rng.bytes(60)} for key in range(4)
    ]
    write_table(tmp_path, "photos", images)
    keys = [
        *(("train", key) for key in (0, 1, 1, 2, 9, None)),
        ("holdout", 3),
        ("score", 0),
    ]
    listings_df = materialize(
        create_small_df(spark, keys, "split string, sell_id bigint")
    )
    extractor = PhotoFeatureExtractor(
        listings_df,
        PhotoStore.find(spark, tmp_path),
        Backbone(CHANNELS_FIRST_MODEL),
        42,
    )
    config = ImageConfig((6, 9), FULL_POLICY)
    inputs = extractor.inputs(config)
    first_pass_df = extractor.first_pass(config)
    actual_df = inputs.redraw(inputs.examples, 1).select(*listings_df.columns, "photo")
    assert (
        "_draws" not in physical_plan(actual_df)
        and extractor.first_pass(config) is first_pass_df
    )
    scaled_col = extractor.unaltered(config.size)[0].scaled(col("photo"))
    expected_df = listings_df.join(
        first_pass_df.distinct(), listings_df.columns, "left"
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        expected_df.withColumn("photo", scaled_col)
    )
    sorted_df = inputs.examples.coalesce(1).sortWithinPartitions("sell_id", "split")
    passes = [
        inputs.redraw(sorted_df, variant).select(*listings_df.columns)
        for variant in (1, 2)
    ]
    assert (
        "_draws" in physical_plan(passes[1])
        and passes[0].collect() == passes[1].collect()
    )
