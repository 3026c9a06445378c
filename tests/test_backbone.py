"""Tests for photo feature extraction with a pretrained backbone, using synthetic ONNX models."""

import json
import shutil
from contextlib import closing
from dataclasses import replace

import numpy as np
import pytest
from forecourt.models import photo_encoders
from forecourt.models.designs import QUICK_BUDGET, build_multimodal_spec
from forecourt.models.photo_encoders import Backbone
from forecourt.models.photo_views import PhotoFeatureExtractor
from forecourt.models.run import TrainingRun
from forecourt.models.shards import ShardingPolicy, Shards
from forecourt.models.stages import ImageConfig
from forecourt.operators.augmentation import FULL_POLICY
from forecourt.plans import trials
from forecourt.plans.pricing_sql import BASELINE_HOLDOUT_MAPE
from forecourt.sources.photo_store import PhotoStore
from tests.support import physical_plan, run_sql, to_sorted_tuples, write_table

# Five filters, each a linear combination of the BGR channels.
CHANNEL_WEIGHTS = np.random.default_rng(0).normal(0, 0.01, (3, 5)).astype(np.float32)
ONNX_FLOAT = 1
TEST_BUDGET = replace(QUICK_BUDGET, narrower=16, epochs=1, refit_epochs=1)


def encode_protobuf(*fields):
    """Encode (field number, value) pairs as a protobuf message. Values are int, str or bytes."""

    def encode_varint(value):
        high_bits, low_bits = divmod(value, 128)
        return (
            bytes([low_bits + 128]) + encode_varint(high_bits)
            if high_bits
            else bytes([low_bits])
        )

    def encode_field(field_number, value):
        if isinstance(value, int):
            return encode_varint(field_number << 3) + encode_varint(value)
        payload = value.encode() if isinstance(value, str) else value
        return (
            encode_varint(field_number << 3 | 2) + encode_varint(len(payload)) + payload
        )

    return b"".join(encode_field(*field) for field in fields)


def build_onnx_model(op_type, weights, input_shape):
    """Build a serialized ONNX model that computes Relu(op_type(x, weights)) for an input shape."""
    input_dims = [
        (1, encode_protobuf((1 if isinstance(dim, int) else 2, dim)))
        for dim in input_shape
    ]
    weight_dims = [(1, dim) for dim in weights.shape]
    graph = encode_protobuf(
        (1, encode_protobuf((1, "x"), (1, "w"), (2, "sums"), (4, op_type))),
        (1, encode_protobuf((1, "sums"), (2, "y"), (4, "Relu"))),
        (
            5,
            encode_protobuf(
                *weight_dims, (2, ONNX_FLOAT), (8, "w"), (9, weights.tobytes())
            ),
        ),
        (
            11,
            encode_protobuf(
                (1, "x"),
                (
                    2,
                    encode_protobuf(
                        (
                            1,
                            encode_protobuf(
                                (1, ONNX_FLOAT), (2, encode_protobuf(*input_dims))
                            ),
                        )
                    ),
                ),
            ),
        ),
        (
            12,
            encode_protobuf(
                (1, "y"), (2, encode_protobuf((1, encode_protobuf((1, ONNX_FLOAT)))))
            ),
        ),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


CHANNELS_FIRST_MODEL = build_onnx_model(
    "Conv", CHANNEL_WEIGHTS.T.reshape(5, 3, 1, 1), (1, 3, 6, 9)
)
CHANNELS_LAST_MODEL = build_onnx_model(
    "MatMul", CHANNEL_WEIGHTS, ("pictures", "height", "width", 3)
)


@pytest.fixture
def backbone_file(tmp_path):
    model_path = tmp_path / "network.onnx"
    model_path.write_bytes(CHANNELS_FIRST_MODEL)
    return model_path


def test_augmentation_avoids_shuffle_and_is_independent_of_partitioning(
    spark, tiny_dir, tmp_path
):
    run = TrainingRun(spark, tiny_dir, budget=TEST_BUDGET)
    image_config = ImageConfig((6, 9), FULL_POLICY)
    extractor = PhotoFeatureExtractor(
        run.text_examples, run.photos, Backbone(CHANNELS_FIRST_MODEL), seed=42
    )
    first_pass_df = extractor.first_pass(image_config)
    rebucketed_store = PhotoStore.write(run.photos.pictures, 100_000, tmp_path)
    repartitioned_extractor = PhotoFeatureExtractor(
        run.text_examples.repartition(3),
        rebucketed_store,
        Backbone(CHANNELS_FIRST_MODEL),
        42,
    )
    assert rebucketed_store.buckets != run.photos.buckets
    assert to_sorted_tuples(
        repartitioned_extractor.first_pass(image_config)
    ) == to_sorted_tuples(first_pass_df)

    network = build_multimodal_spec(1, 5).network
    with closing(
        Shards(extractor.inputs(image_config), network, ShardingPolicy(), seed=42)
    ) as shards:
        features = [
            to_sorted_tuples(shards.rows([part], epoch).select("photo"))
            for part in (0, -1)
            for epoch in (1, 2)
        ]
        plan_above_cache, _, _ = physical_plan(shards.rows([0], 3)).partition(
            "InMemoryTableScan"
        )
    assert "MapInArrow" in plan_above_cache and "Exchange" not in plan_above_cache
    train_epoch1, train_epoch2, val_epoch1, val_epoch2 = (
        {tuple(row[0]) for row in rows} for rows in features
    )
    scaled_df = first_pass_df.select(
        extractor.unaltered(image_config.size)[0].scaled(first_pass_df["photo"])
    )
    assert train_epoch1 | val_epoch1 <= {
        (0.0,) * 6,
        *(tuple(row[0]) for row in to_sorted_tuples(scaled_df)),
    }
    assert (
        len(train_epoch1 & train_epoch2) < 0.1 * len(train_epoch1)
        and val_epoch1 == val_epoch2
    )


def test_training_on_augmented_photos_beats_the_baseline(
    spark, small_dir, backbone_file
):
    predictions_df = trials.augmented_backbone_submission(
        spark, small_dir, backbone_file=backbone_file
    )
    holdout = predictions_df.where("split = 'holdout' AND price > 0").toPandas()
    baseline_mape = run_sql(BASELINE_HOLDOUT_MAPE, small_dir)["mape"][0].as_py()
    assert (
        abs(holdout["prediction"] / holdout["price"] - 1).mean() < 0.6 * baseline_mape
    )


def test_rejects_backbone_exceeding_size_limit(spark, backbone_file, monkeypatch):
    monkeypatch.setattr(
        photo_encoders, "MAX_BACKBONE_BYTES", len(CHANNELS_FIRST_MODEL) - 1
    )
    with pytest.raises(ValueError, match="larger than"):
        Backbone.read(spark, backbone_file)
