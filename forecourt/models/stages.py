"""Multi-stage network training with early stopping, learning rate decay and epoch checkpoints."""

import json
import logging
import threading
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.draws import SEED
from forecourt.models.adam import Adam, State, initial_state, get_weights
from forecourt.models.checkpoints import Checkpoints
from forecourt.models.network import Network, NetworkModel, Weights
from forecourt.models.shards import (
    StageInputs,
    PassResult,
    ShardingPolicy,
    Shards,
    ShardTrainer,
)
from forecourt.operators.augmentation import AugmentationPolicy
from forecourt.operators.pictures import Size
from forecourt.sources.storage import (
    record_or_validate_settings,
    is_done,
    mark_done,
    read_bytes,
    write_bytes,
)
from forecourt.sources.tables import create_small_df

log = logging.getLogger(__name__)


class EpochMetrics(NamedTuple):
    """An epoch's learning rate, MAPE over its training batches and end-of-epoch validation MAPE.

    Without a validation set, ``mape`` is measured at the end of the epoch instead.
    """

    epoch: int
    rate: float
    mape: float
    val_mape: float | None

    @property
    def error(self) -> float:
        """The monitored metric: validation MAPE, or training MAPE without a validation set."""
        return self.mape if self.val_mape is None else self.val_mape


@dataclass(frozen=True)
class ImageConfig:
    """A stage's input image size and the augmentation policy for its training images."""

    size: Size
    recipe: AugmentationPolicy


@dataclass(frozen=True)
class TrainingStage:
    """A training stage with its own initial learning rate, batch size and image config (``view``).

    An epoch is an improvement if its validation MAPE is the stage's lowest so far. The stage stops
    after ``patience`` epochs without improvement. After ``cut_after`` epochs without an improvement
    or a rate reduction, the rate is multiplied by ``cut_to``, down to 1/1000 of the initial rate.
    """

    rate: float = 0.01
    max_epochs: int = 500
    patience: int = 85
    cut_after: int = 25
    cut_to: float = 0.5
    batch_size: int = 512
    view: ImageConfig | None = None

    def next_rate(self, epochs: Sequence[EpochMetrics]) -> float | None:
        """Return the learning rate for the next epoch, or None if the stage should stop."""
        rate = self.rate
        best_error = float("inf")
        best_epoch = 0
        plateau_start = 0
        for metrics in epochs:
            if metrics.error < best_error:
                best_error = metrics.error
                best_epoch = metrics.epoch
                plateau_start = metrics.epoch
            elif metrics.epoch - plateau_start >= self.cut_after:
                rate = max(rate * self.cut_to, self.rate / 1000)
                plateau_start = metrics.epoch
        return (
            rate
            if len(epochs) < min(self.max_epochs, best_epoch + self.patience)
            else None
        )


@dataclass(frozen=True)
class ModelSpec:
    """A network architecture and its training configuration."""

    network: Network
    stages: Sequence[TrainingStage] = (TrainingStage(),)
    adam: Adam = Adam()
    sharding: ShardingPolicy = ShardingPolicy()


class StageHistory(NamedTuple):
    """A stage's validation MAPE before training and its per-epoch metrics."""

    start_val_mape: float | None = None
    epochs: Sequence[EpochMetrics] = ()

    @classmethod
    def restored(cls, start_val_mape: float | None, epochs: list) -> "StageHistory":
        """Rebuild a history from its JSON-decoded lists."""
        return cls(start_val_mape, [EpochMetrics(*values) for values in epochs])

    @property
    def best(self) -> EpochMetrics:
        """The first epoch with the lowest error."""
        return min(self.epochs, key=lambda metrics: metrics.error)


def run_stage(
    stage: TrainingStage,
    state: State,
    run_pass: Callable[[State, float | None, int], PassResult],
    on_epoch: Callable[[StageHistory, State], None],
    history: StageHistory = StageHistory(),
    has_holdout: bool = True,
) -> StageHistory:
    """Train a stage to completion from ``history``. ``run_pass`` takes a state, rate and epoch.

    The pass that evaluates an epoch also trains the next one, which saves a Spark job. The next
    epoch is retrained only if that evaluation reduces the learning rate.
    """
    (start_val_mape, epochs), lookahead = history, None
    while rate := stage.next_rate(epochs):
        epoch = len(epochs) + 1
        result = (
            lookahead
            if lookahead and rate == epochs[-1].rate
            else run_pass(state, rate, epoch)
        )
        if epoch == 1 and has_holdout:
            start_val_mape = result.error
        state = result.state
        lookahead = run_pass(
            state, rate if epoch < stage.max_epochs else None, epoch + 1
        )
        errors = (
            (result.mape, lookahead.error) if has_holdout else (lookahead.error, None)
        )
        epochs = [*epochs, EpochMetrics(epoch, rate, *errors)]
        on_epoch(StageHistory(start_val_mape, epochs), state)
    return StageHistory(start_val_mape, epochs)


class TrainedNetwork(NetworkModel):
    """A model with the weights from ``best_stage`` and the training history of every stage.

    ``best_stage`` has the lowest error among the stages that share the final stage's image config.
    """

    def __init__(
        self,
        model: NetworkModel,
        histories: Mapping[int, StageHistory],
        best_stage: int,
    ):
        super().__init__(model.network, model.weights)
        self.histories = histories
        self.best_stage = best_stage

    def write(self):
        """Return a writer that saves this model as a plain :class:`NetworkModel`."""
        return NetworkModel(self.network, self.weights).write()

    def epochs(self, spark: SparkSession) -> DataFrame:
        """Return one row per stage and epoch; ``is_best`` flags each stage's best epoch."""
        records = [
            (number, *metrics, metrics == history.best)
            for number, history in self.histories.items()
            for metrics in history.epochs
        ]
        schema = "stage int, epoch int, rate double, mape double, val_mape double, is_best boolean"
        return create_small_df(spark, records, schema)

    def stages(self, spark: SparkSession) -> DataFrame:
        """Return one row per stage with its initial rate and MAPE, epoch count and best result."""
        records = []
        for number, history in self.histories.items():
            (start_val_mape, epochs), best = history, history.best
            records.append(
                (
                    number,
                    epochs[0].rate,
                    len(epochs),
                    best.epoch,
                    start_val_mape,
                    best.val_mape,
                )
            )
        return create_small_df(
            spark,
            records,
            "stage int, start_rate double, n_epochs int, best_epoch int,"
            " start_val_mape double, best_val_mape double",
        )


class ShardCache:
    """Lazily builds and caches the shards for one image config, releasing the previous ones.

    Model specs that read the same columns with the same image config can share a cache.
    """

    def __init__(
        self,
        inputs: Callable[[ImageConfig | None], StageInputs],
        spec: ModelSpec,
        seed: int,
    ):
        self._inputs = inputs
        self._settings = (spec.network, spec.sharding, seed)
        self._lock = threading.Lock()
        self._view = None
        self._shards = None

    def of(self, view: ImageConfig | None) -> Shards:
        """Return the shards for an image config, building them on a cache miss."""
        with self._lock:
            if self._shards is None or view != self._view:
                self.close()
                self._view, self._shards = view, Shards(
                    self._inputs(view), *self._settings
                )
            return self._shards

    def close(self) -> None:
        """Release the cached shards."""
        if self._shards:
            self._shards.close()


class NetworkRegressor(Estimator):
    """Fits a model spec to minimize MAPE on examples with ``split``, ``price`` and ``copies``.

    Each stage saves its best weights in ``folder/stage_<n>``, and the next stage starts from them.
    Epochs completed by an earlier run in that folder are skipped. ``initial`` provides the initial
    weights, such as those of a saved model. ``inputs`` builds the examples for stages that have an
    image config.
    """

    def __init__(
        self,
        spec: ModelSpec,
        folder: str,
        seed: int = SEED,
        initial: Weights | None = None,
        inputs: Callable[[ImageConfig], StageInputs] | None = None,
    ):
        super().__init__()
        self.design = spec
        self.folder = folder
        self.seed = seed
        self.initial, self.inputs = initial, inputs

    def stage_folder(self, number: int) -> str:
        """Return the folder that stores a stage's best weights. Stages are numbered from 1."""
        return f"{self.folder}/stage_{number}"

    def fit_shards(self, spark: SparkSession, supply: ShardCache) -> TrainedNetwork:
        """Like ``fit``, but use a shard cache that the caller creates and closes."""
        stages = dict(enumerate(self.design.stages, start=1))
        histories = {}
        fitted_models = {}
        for number, stage in stages.items():
            folder = self.stage_folder(number)
            record_or_validate_settings(
                spark,
                folder,
                asdict(self.design) | {"stages": asdict(stage), "seed": self.seed},
            )
            comparable_stages = [
                prev for prev in histories if stages[prev].view == stage.view
            ]
            if not is_done(spark, folder):
                earlier_passes = sum(
                    len(histories[prev].epochs) for prev in comparable_stages
                )
                fitted_models[number] = self._fit_stage(
                    spark, supply.of(stage.view), number, earlier_passes
                )
            saved_history = json.loads(read_bytes(spark, f"{folder}/history.json"))
            histories[number] = StageHistory.restored(*saved_history)
        best_stage = min(
            [*comparable_stages, number], key=lambda n: histories[n].best.error
        )
        model = fitted_models.get(best_stage) or NetworkModel.load_files(
            spark, self.stage_folder(best_stage)
        )
        return TrainedNetwork(model, histories, best_stage)

    def _fit(self, dataset: DataFrame) -> TrainedNetwork:
        def build_inputs(view: ImageConfig | None) -> StageInputs:
            return self.inputs(view) if view else StageInputs(dataset)

        with closing(ShardCache(build_inputs, self.design, self.seed)) as shard_cache:
            return self.fit_shards(dataset.sparkSession, shard_cache)

    def _fit_stage(
        self, spark: SparkSession, shards: Shards, number: int, earlier_passes: int
    ) -> NetworkModel | None:
        """Train a stage and return its best model, or None if an earlier run produced it."""
        spec, folder, best_model, pending_save = (
            self.design,
            self.stage_folder(number),
            None,
            None,
        )
        stage, checkpoints = spec.stages[number - 1], Checkpoints(spark, folder)
        step_rows = spec.sharding.step_rows(stage.batch_size, shards.count)
        trainer = ShardTrainer(spec.network, spec.adam, step_rows)

        def run_pass(state: State, rate: float | None, epoch: int) -> PassResult:
            return shards.run_pass(
                trainer, state, rate, (number, epoch), earlier_passes + epoch
            )

        def save_checkpoint(history: StageHistory, state: State) -> None:
            nonlocal best_model
            # If interrupted between the two writes, the epoch is retrained and saved as best again.
            if history.best is history.epochs[-1]:
                best_model = NetworkModel(spec.network, get_weights(state)).save_files(
                    spark, folder
                )
            checkpoints.save(len(history.epochs), history, state)

        def save_async(history: StageHistory, state: State) -> None:
            nonlocal pending_save
            log.info("%s: %s", folder, history.epochs[-1])
            if pending_save:
                pending_save.result()
            pending_save = pool.submit(save_checkpoint, history, state)

        saved_history, state = checkpoints.latest() or (
            (None, []),
            self._start(spark, shards, number),
        )
        with ThreadPoolExecutor(1) as pool:
            history = StageHistory.restored(*saved_history)
            history = run_stage(
                stage, state, run_pass, save_async, history, shards.has_holdout
            )
            if pending_save:
                pending_save.result()
        write_bytes(spark, f"{folder}/history.json", json.dumps(history).encode())
        mark_done(spark, folder)
        return best_model

    def _start(self, spark: SparkSession, shards: Shards, number: int) -> State:
        if number > 1:
            weights = NetworkModel.load_files(
                spark, self.stage_folder(number - 1)
            ).weights
        elif not (weights := self.initial):
            network = self.design.network
            weights = network.initial_weights(
                shards.typical_price, self.seed, shards.floor
            )
        return initial_state(weights)
