"""Tests that training state for a large table bypasses the driver between rounds of an epoch."""

import pickle
from contextlib import closing
from pathlib import Path

import numpy as np
from pyspark.sql.functions import array, col, exp, lit, sin, when

from forecourt.models import shards
from forecourt.models.adam import initial_state
from forecourt.models.designs import Budget, build_dense_spec
from forecourt.models.relay import write_state, read_state
from forecourt.models.shards import StageInputs, ShardingPolicy, Shards, ShardTrainer
from forecourt.sources.storage import intermediate_folder


def test_relay_collects_state_once_per_epoch_without_changing_result(
    spark, monkeypatch
):
    examples_df = spark.range(600).select(
        col("id").alias("sell_id"),
        when(col("id") % 7 == 0, "holdout").otherwise("train").alias("split"),
        (exp(sin("id")) * 1e6).alias("price"),
        lit(1).cast("bigint").alias("copies"),
        array(*[sin("id")] * 11).alias("numbers"),
        array(col("id") % 290).cast("array<int>").alias("hot_slots"),
    )
    spec = build_dense_spec(300, Budget(narrower=32))
    original_merge = shards.merged_partials
    driver_results = []
    trainer = ShardTrainer(spec.network, spec.adam, 64)
    state = initial_state(spec.network.initial_weights(7e5, seed=1))

    def merge_spy(*args):
        driver_results.append(original_merge(*args))
        return driver_results[-1]

    monkeypatch.setattr(shards, "merged_partials", merge_spy)
    with closing(
        Shards(
            StageInputs(examples_df), spec.network, ShardingPolicy(usual_rounds=15), 1
        )
    ) as sharded:
        relayed_result = sharded.run_pass(trainer, state, 0.01, (1, 1))
        assert len(driver_results) == 4
        assert len(pickle.dumps(driver_results)) < 1.1 * len(pickle.dumps(state))
        monkeypatch.setattr(shards, "_FEW_ROUNDS", sharded.rounds)
        np.testing.assert_equal(
            relayed_result, sharded.run_pass(trainer, state, 0.01, (1, 1))
        )
    assert not list(Path(intermediate_folder(spark)).glob("*/*.npz"))


def test_state_falls_back_to_driver_when_directory_is_not_writable(tmp_path):
    state = {"first.bias": np.arange(6, dtype=np.float32).reshape(3, 2)}
    location = write_state(state, f"file:{tmp_path}/with 100% odd name")
    assert isinstance(location, str)
    np.testing.assert_equal(read_state(location), state)
    assert read_state(write_state(state, "unknown://host/folder")) is state
