"""Tests for gradients, learning rate scheduling, early stopping and sharded training."""

import json
from contextlib import closing
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, array_repeat, col, exp, lit, sin, when

from forecourt.functions.arrays import packed_floats
from forecourt.models import designs
from forecourt.models.adam import STEPS, Adam, initial_state, get_weights
from forecourt.models.designs import FULL_BUDGET, QUICK_BUDGET, NETWORK_VARIANTS, Budget
from forecourt.models.network import OUTPUT_FLOOR_KEY, SLOT_WEIGHTS_KEY
from forecourt.models.shards import (
    StageInputs,
    PassResult,
    ShardingPolicy,
    Shards,
    ShardTrainer,
)
from forecourt.models.stages import (
    NetworkRegressor,
    TrainingStage,
    StageHistory,
    ImageConfig,
    run_stage,
)
from forecourt.operators import partials
from forecourt.operators.prices import MapeEvaluator
from forecourt.sources import storage
from forecourt.sources.storage import materialize

TINY_BUDGET = Budget(narrower=32)
DESIGNS = {
    "dense": designs.build_dense_spec(9, TINY_BUDGET),
    "multimodal": designs.build_multimodal_spec(9, 48, TINY_BUDGET),
    **{
        variant.name: variant.of(designs.build_text_spec(9, TINY_BUDGET))
        for variant in NETWORK_VARIANTS
    },
}


def random_batch(num_rows=7):
    rng = np.random.default_rng(0)
    feature_dims = {"numbers": 11, "vector": 256, "photo": 49}
    return pa.record_batch(
        {
            name: rng.normal(size=(num_rows, dim)).tolist()
            for name, dim in feature_dims.items()
        }
        | {
            "price": rng.uniform(0.5, 2, num_rows),
            "hot_slots": [
                rng.permutation(9)[: i % 4].tolist() for i in range(num_rows)
            ],
            "slice": [0] * num_rows,
        }
    )


def random_weights(network):
    rng = np.random.default_rng(1)
    initial = network.initial_weights(1.0, seed=1)
    perturbed = {
        key: value + rng.normal(0, 0.05, value.shape) for key, value in initial.items()
    }
    return perturbed | {key: initial[key] for key in (OUTPUT_FLOOR_KEY, "output.unit")}


@pytest.mark.parametrize("name", DESIGNS)
def test_mape_gradients_match_finite_differences(name):
    network = DESIGNS[name].network
    batch = random_batch()
    rng = np.random.default_rng(1)
    weights = random_weights(network)
    inputs = network.arrays(batch)
    # Outlier prices must contribute fully to the gradient, as they do to the MAPE.
    labels = batch["price"].to_numpy() * [1, 1, 1, 1, 1, 30, 0.03]

    def forward(overrides):
        return network.forward(weights | overrides, inputs, np.random.default_rng(2))

    def compute_mape(overrides):
        return np.abs(forward(overrides)["prices"] / labels - 1).mean()

    activations = forward({})
    gradients = network.gradients(weights, activations, labels)
    norm_keys = {
        f"{layer}.{stat}"
        for layer in network.normalized
        for stat in ("mean", "variance")
    }
    assert set(weights) - set(gradients) == {
        *norm_keys,
        "output.unit",
        OUTPUT_FLOOR_KEY,
    }
    for key, gradient in gradients.items():
        indices = activations["slots"] if key == SLOT_WEIGHTS_KEY else slice(None)
        step = rng.normal(0, 1e-7, weights[key].shape)
        delta = compute_mape({key: weights[key] + step}) - compute_mape(
            {key: weights[key] - step}
        )
        assert delta / 2 == pytest.approx(
            (gradient * step[indices]).sum(), rel=1e-4, abs=1e-14
        ), key


def test_two_adam_steps_match_hand_computed_values():
    state = initial_state({"second.kernel": np.ones((1024, 1))})
    for gradient, expected in ((2.0, 0.99), (-1.0, 0.9873366)):
        Adam().step(
            state, {"second.kernel": np.full((1024, 1), gradient)}, {}, rate=0.01
        )
        assert get_weights(state)["second.kernel"] == pytest.approx(
            np.full((1024, 1), expected)
        )


@pytest.mark.parametrize("name", DESIGNS)
def test_fused_step_updates_two_arrays_and_matches_per_parameter_updates(
    name, monkeypatch
):
    network = DESIGNS[name].network
    batch = random_batch()
    rng = np.random.default_rng((1,))
    weights = network.initial_weights(1.0, seed=1)
    original_step = Adam.step
    array_counts = []
    expected = initial_state(weights)
    for minibatch in map(batch.take, np.array_split(rng.permutation(7), 2)):
        activations = network.forward(
            get_weights(expected), network.arrays(minibatch), rng
        )
        gradients = network.gradients(
            get_weights(expected), activations, minibatch["price"].to_numpy()
        )
        Adam().step(expected, gradients, activations, 0.01)
        network.constrain(get_weights(expected))
    monkeypatch.setattr(
        Adam,
        "step",
        lambda *args: array_counts.append(len(args[2])) or original_step(*args),
    )
    result = ShardTrainer(network, Adam(), 4)(
        [batch], initial_state(weights), 0.01, (1,)
    )
    expected[SLOT_WEIGHTS_KEY] = expected[SLOT_WEIGHTS_KEY][:, result["slots"]]
    assert array_counts == [2, 2]
    np.testing.assert_equal(result["state"], expected)


def test_packed_vectors_give_the_same_prices():
    network = DESIGNS["multimodal"].network
    batch = random_batch()
    packed = {name: packed_floats(batch[name]) for name in ("vector", "photo")}
    packed_batch = pa.record_batch(
        {name: packed.get(name, batch[name]) for name in network.inputs}
    )
    weights = {
        name: value.astype("f4") for name, value in random_weights(network).items()
    }
    assert (
        network.prices(weights, packed_batch[2:6])
        == network.prices(weights, batch[2:6])
    ).all()


def test_high_cardinality_slots_stay_distinct_and_shard_updates_are_sparse():
    network = designs.build_dense_spec(20_000, TINY_BUDGET).network
    weights = random_weights(network)
    batch = random_batch(1).take([0] * 20_000)
    batch = batch.drop_columns("hot_slots").append_column(
        "hot_slots", [[n] for n in range(20_000)]
    )
    assert len(set(network.prices(weights, batch))) == 20_000
    shard = [batch.take([3, 16_387, 19_999])]
    result = ShardTrainer(network, Adam(), 512)(
        shard, initial_state(weights), 0.01, (1,)
    )
    assert result["slots"].tolist() == [3, 16_387, 19_999]
    assert result["state"][SLOT_WEIGHTS_KEY].shape == (3, 3, 32)


def test_full_dense_network_has_expected_hyperparameters():
    spec = designs.build_dense_spec(100, FULL_BUDGET)
    weights = spec.network.initial_weights(1.0, seed=1)
    shapes = [
        weights[f"{name}.kernel"].shape
        for name in ("first", "second", "joint", "output")
    ]
    assert shapes == [(11, 1024), (1024, 512), (512, 256), (256, 1)]
    assert list(spec.network.dropout.values()) == [0.5, 0.25, 0.5]
    assert spec.stages == (TrainingStage(0.01, 500, 85, 25, 0.5, batch_size=512),)


def get_layer_specs(spec):
    net = spec.network
    return [
        (units, net.dropout[name], name in net.normalized)
        for name, units in net.units.items()
    ]


def test_full_text_variants_and_multimodal_network_have_expected_layers():
    first, second, text, joint = (
        (1024, 0.25, True),
        (512, 0.5, False),
        *[(256, 0.5, False)] * 2,
    )
    actual = {
        variant.name: get_layer_specs(variant.of(designs.build_text_spec(100)))
        for variant in NETWORK_VARIANTS
    }
    assert actual == {
        "standard": (standard := [first, second, text, joint]),
        "no_norm": [(1024, 0.25, False), second, text, joint],
        "half_dropout": [
            (units, dropout / 2, norm) for units, dropout, norm in standard
        ],
        "narrow": [(units // 2, dropout, norm) for units, dropout, norm in standard],
        "deeper": [*standard, joint],
    }
    multimodal = designs.build_multimodal_spec(100, 48)
    assert get_layer_specs(multimodal) == [
        *actual["no_norm"][:3],
        (512, 0.5, False),
        (256, 0.5, True),
    ]
    assert [stage.batch_size for stage in multimodal.stages] == [
        30,
        20,
        20,
        20,
        20,
        20,
        10,
    ]


def test_quick_budget_differs_from_light_only_in_units_and_epochs():
    light_budget = Budget(light=True)
    light, quick = (
        designs.build_multimodal_spec(100, 48, budget)
        for budget in (light_budget, QUICK_BUDGET)
    )
    network = replace(quick.network, units=light.network.units)
    stages = tuple(replace(stage, max_epochs=100) for stage in quick.stages)
    assert replace(quick, network=network, stages=stages) == light
    assert min(stage.max_epochs for stage in quick.stages) > 1


def test_constrained_weights_cannot_predict_below_price_floor():
    network = DESIGNS["dense"].network
    batch = random_batch(500)
    weights = network.initial_weights(1e6, seed=1, floor=5e4)
    weights["output.kernel"][::2] = -100
    assert network.forward(weights, network.arrays(batch))["prices"].min() < 0
    assert network.prices(weights, batch).min() == 5e4
    network.constrain(weights)
    assert network.forward(weights, network.arrays(batch))["prices"].min() > 5e4 - 1


def test_shards_and_rounds_scale_with_row_count():
    sharding = ShardingPolicy()
    row_counts = (200, 2200, 22_000, 2_200_000, 10**9)
    assert [sharding.shards_for(num_rows) for num_rows in row_counts] == [
        2,
        8,
        8,
        66,
        1398,
    ]
    assert [sharding.rounds_for(num_rows) for num_rows in row_counts] == [
        1,
        1,
        2,
        6,
        27,
    ]
    assert [sharding.step_rows(*case) for case in ((512, 2), (512, 66), (20, 8))] == [
        256,
        64,
        20,
    ]


def run_stub_stage(stage, val_mapes, history=StageHistory()):
    """Run a stage with stubbed validation MAPEs, using the learning rates so far as its state."""
    best_states = []

    def run_pass(rates, rate, epoch):
        assert epoch == len(rates) + 1
        return PassResult(val_mapes[len(rates)], 0.0, [*rates, rate])

    def on_epoch(current_history, rates):
        if current_history.best is current_history.epochs[-1]:
            best_states.append(rates)

    rates = [epoch.rate for epoch in history.epochs]
    return run_stage(stage, rates, run_pass, on_epoch, history), best_states


def test_stage_resumed_from_any_epoch_matches_uninterrupted_run():
    stage = TrainingStage(1.0, 99, patience=5, cut_after=2)
    val_mapes = [1, 9, 8, 8, 8, 7, 7, 7, 7, 7, 7, 0]
    history, _ = run_stub_stage(stage, val_mapes)
    for num_epochs in range(1, len(history.epochs) + 1):
        assert (
            run_stub_stage(
                stage, val_mapes, history._replace(epochs=history.epochs[:num_epochs])
            )[0]
            == history
        )


def test_plateau_reduces_learning_rate_then_stops_early():
    stage = TrainingStage(rate=1.0, max_epochs=99, patience=5, cut_after=2, cut_to=0.5)
    history, best_states = run_stub_stage(stage, [1, 9, 8, 8, 8, 7, 7, 7, 7, 7, 7, 0])
    assert [epoch.rate for epoch in history.epochs] == [1] * 4 + [0.5] * 3 + [
        0.25,
        0.25,
        0.125,
    ]
    assert (history.start_val_mape, history.best.epoch) == (1, 5)
    assert best_states == [[1], [1, 1], [1, 1, 1, 1, 0.5]]


def test_stage_respects_min_learning_rate_and_max_epochs():
    stage = TrainingStage(rate=1.0, max_epochs=5, patience=9, cut_after=1, cut_to=0.01)
    history, _ = run_stub_stage(stage, [5] * 6)
    assert [epoch.rate for epoch in history.epochs] == [1, 1, 0.01, 0.001, 0.001]


@pytest.fixture(scope="module")
def examples(spark):
    """Return examples whose price depends on one numeric and one categorical feature.

    One listing accounts for a third of the rows when weighted by ``copies``.
    """
    feature = sin("id")
    is_cheap = col("id") % 6 < 3
    return materialize(
        spark.range(2000).select(
            when(col("id") % 8 == 7, "holdout").otherwise("train").alias("split"),
            col("id").alias("sell_id"),
            (exp(feature / 3) * when(is_cheap, 5e5).otherwise(1e6)).alias("price"),
            when(col("id") == 0, 1000).otherwise(1).cast("bigint").alias("copies"),
            array_repeat(feature, 11).alias("numbers"),
            array((col("id") % 6).cast("int")).alias("hot_slots"),
        )
    )


def test_fit_reduces_learning_rate_and_stops_early(examples, tmp_path):
    stage = TrainingStage(0.01, 500, patience=4, cut_after=2, batch_size=64)
    spec = replace(
        DESIGNS["dense"], stages=[stage], sharding=ShardingPolicy(usual_shards=2)
    )
    model = NetworkRegressor(spec, str(tmp_path)).fit(examples)
    history = model.histories[1]
    assert len(history.epochs) == history.best.epoch + 4 < 500
    assert history.epochs[-1].rate == history.best.rate / 2
    mape = MapeEvaluator().evaluate(
        model.transform(examples.where("split = 'holdout'"))
    )
    assert mape == pytest.approx(history.best.val_mape, rel=1e-4) and mape < 0.15


def test_training_uses_recorded_batch_size(examples, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    spec = replace(DESIGNS["dense"], stages=[TrainingStage(max_epochs=1)])
    NetworkRegressor(spec, str(tmp_path)).fit(examples)
    recorded = json.loads((tmp_path / "stage_1/settings.json").read_text())["stages"]
    (steps,) = np.load(tmp_path / "stage_1/epoch_000001.npz")[STEPS]
    # There are about 2,750 rows in total, and each batch is split across eight shards.
    assert (recorded["batch_size"], round(steps)) == (512, 6)


def test_eight_shards_with_frequent_averaging_are_as_accurate_as_two(
    examples, tmp_path
):
    def fit_and_evaluate(num_shards, **policy_kwargs):
        sharding = ShardingPolicy(usual_shards=num_shards, **policy_kwargs)
        spec = replace(
            designs.build_dense_spec(9, replace(QUICK_BUDGET, epochs=6)),
            sharding=sharding,
        )
        replicated_df = examples.withColumn("copies", lit(16).cast("bigint"))
        return (
            NetworkRegressor(spec, f"{tmp_path}/{num_shards}")
            .fit(replicated_df)
            .histories[1]
            .best.val_mape
        )

    assert fit_and_evaluate(8) < fit_and_evaluate(2, usual_shard_rows=10**6) + 0.02


def test_inputs_are_augmented_each_epoch_with_pass_counter_per_image_config(
    examples, tmp_path
):
    configs, passes = [], set()

    def build_inputs(config):
        configs.append(config)
        return StageInputs(
            examples, (), lambda df, variant: passes.add((config, variant)) or df
        )

    small = ImageConfig((1, 1), ())
    large = ImageConfig((2, 2), ())
    stages = [
        TrainingStage(0.01, 2, view=small),
        TrainingStage(0.01, 1, view=small),
        TrainingStage(9.0, 1, view=large),
    ]
    spec = replace(DESIGNS["dense"], stages=stages)
    model = NetworkRegressor(spec, str(tmp_path), inputs=build_inputs).fit(examples)
    assert configs == [small, large] and model.best_stage == 3
    # The job after a stage's last epoch reads only the holdout set.
    assert passes == {(small, n) for n in (1, 2, 3, 4)} | {(large, 1), (large, 2)}


def test_fit_resumed_mid_stage_skips_checkpointed_epochs(
    examples, tmp_path, monkeypatch
):
    spec = replace(
        DESIGNS["dense"],
        stages=[TrainingStage(0.05, 6, cut_after=1), TrainingStage(0.01, 1)],
    )
    baseline = NetworkRegressor(spec, f"{tmp_path}/undisturbed").fit(examples)
    original_publish = storage.publish
    original_run_pass = Shards.run_pass
    trained_epochs = []

    def fail_on_epoch_4_checkpoint(session, temp_path, target_path):
        if target_path.endswith("4.npz"):
            raise RuntimeError("stopped by the test")
        original_publish(session, temp_path, target_path)

    def spy_run_pass(shards, trainer, state, rate, label, variant):
        trained_epochs.extend([label] if rate else [])
        return original_run_pass(shards, trainer, state, rate, label, variant)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(storage, "publish", fail_on_epoch_4_checkpoint)
        NetworkRegressor(spec, str(tmp_path)).fit(examples)
    assert [file.name for file in tmp_path.glob("stage_1/epoch_*.npz")] == [
        "epoch_000003.npz"
    ]
    monkeypatch.setattr(Shards, "run_pass", spy_run_pass)
    resumed = NetworkRegressor(spec, str(tmp_path)).fit(examples)
    assert set(trained_epochs) == {(1, 4), (1, 5), (1, 6), (2, 1)}
    assert resumed.histories == baseline.histories
    assert all(
        (resumed.weights[name] == value).all()
        for name, value in baseline.weights.items()
    )


def test_tree_aggregation_matches_flat_aggregation(examples, monkeypatch):
    spec = DESIGNS["dense"]
    sharding = ShardingPolicy(min_shard_rows=200, usual_shards=11)
    trainer = ShardTrainer(spec.network, spec.adam, 512)
    state = initial_state(spec.network.initial_weights(7e5, seed=1))
    with closing(
        Shards(StageInputs(examples), spec.network, sharding, seed=1)
    ) as shards:
        assert shards.count == 11
        flat_result = shards.run_pass(trainer, state, 0.01, (1, 1))
        monkeypatch.setattr(partials, "_RESULTS_PER_MERGE", 3)
        monkeypatch.setattr(partials, "_MAX_COLLECTED_BYTES", 0)
        # Simulate losing all executors so that the shards must be recomputed.
        examples.sparkSession.catalog.clearCache()
        tree_result = shards.run_pass(trainer, state, 0.01, (1, 1))
    assert tree_result[:2] == pytest.approx(flat_result[:2])
    for name, expected in flat_result.state.items():
        assert tree_result.state[name] == pytest.approx(expected, rel=1e-5, abs=1e-7)


def test_cached_blocks_avoid_row_conversion_and_match_row_based_training(
    examples, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "150"})
    spec = DESIGNS["dense"]
    results = []
    row_counts = []
    trainer = ShardTrainer(spec.network, spec.adam, 64)
    state = initial_state(spec.network.initial_weights(7e5, seed=1))
    for inputs in (
        StageInputs(examples),
        StageInputs(examples, (), lambda df, variant: df),
    ):
        with closing(
            Shards(inputs, spec.network, ShardingPolicy(usual_rounds=8), seed=1)
        ) as shards:
            results.append(shards.run_pass(trainer, state, 0.001, (1, 1)))
            row_counts.append(shards.rows(range(shards.rounds)).count())
    assert row_counts[0] < 60 and row_counts[1] == 1750 + 999
    np.testing.assert_equal(*results)


def test_shards_sharing_a_task_train_independently(spark, examples, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    spec = DESIGNS["dense"]
    sharding = ShardingPolicy(min_shard_rows=1, usual_shards=32 + num_cores)
    trainer = ShardTrainer(spec.network, spec.adam, 16)
    state = initial_state(spec.network.initial_weights(7e5, seed=1))

    def train_one_epoch():
        with closing(
            Shards(StageInputs(examples), spec.network, sharding, seed=1)
        ) as shards:
            result = shards.run_pass(trainer, state, 0.01, (1, 1))
            return result, shards.rows([0]).rdd.getNumPartitions()

    shared, num_tasks = train_one_epoch()
    assert num_tasks < sharding.usual_shards / 4 + num_cores
    monkeypatch.setattr("forecourt.models.shards._FEW_SHARDS", sharding.usual_shards)
    isolated, num_tasks = train_one_epoch()
    assert num_tasks == sharding.usual_shards and shared[:2] == pytest.approx(
        isolated[:2]
    )
    for name, expected in isolated.state.items():
        assert shared.state[name] == pytest.approx(expected, rel=1e-5, abs=1e-7)


def test_training_weights_rows_by_copies_and_works_without_holdout(examples, tmp_path):
    spec = replace(DESIGNS["dense"], stages=[TrainingStage(max_epochs=1)])
    train_df = examples.where("split = 'train'")
    model = NetworkRegressor(spec, str(tmp_path)).fit(train_df)
    scored = model.transform(train_df).toPandas()
    mape = np.average(
        abs(scored["prediction"] / scored["price"] - 1), weights=scored["copies"]
    )
    assert model.histories[1].best[2:] == (pytest.approx(mape, rel=1e-4), None)


def test_fit_raises_on_empty_training_set(examples, tmp_path):
    with pytest.raises(ValueError, match="no training rows"):
        NetworkRegressor(DESIGNS["dense"], str(tmp_path)).fit(
            examples.where("price < 0")
        )
