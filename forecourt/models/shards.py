"""Data-parallel training: each epoch is split into rounds, and each round is one Spark job.

In a round, every shard starts from the same weights and runs Adam over one slice of its rows. The
results are then averaged, weighted by row count (Stich, "Local SGD Converges Fast and Communicates
Little", 2019). The batch size is divided across shards, so an epoch has as many steps on eight
shards as on one. A shard returns only the slots it used, and each slot is averaged over the shards
that used it. Larger tables need more rounds, so their state reaches the driver only once per epoch.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import batched, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    bool_or,
    col,
    explode,
    lit,
    log,
    pmod,
    stddev_pop,
    when,
    xxhash64,
)

from forecourt.functions.arrays import (
    retain_freed_memory,
    packed_floats,
    buffer_batches,
)
from forecourt.models.adam import FUSED, Adam, State, fuse_state, get_weights
from forecourt.models.network import SLOT_WEIGHTS_KEY, Network
from forecourt.models.relay import write_state, read_state
from forecourt.operators.partials import merged_partials
from forecourt.operators.partitions import explode_copies
from forecourt.operators.splits import HOLDOUT, TRAIN
from forecourt.sources.storage import (
    delete_owned_path,
    new_intermediate_path,
    qualify_path,
)

# Every task holds the weights and their Adam moments. Larger models are rejected, never truncated.
MAX_STATE_BYTES = 1 << 30

# Slice ID of the evaluation rows.
_JUDGED = -1
# At or below this learning rate, shards diverge slowly enough to skip every other averaging step.
_CALM_RATE = 0.002
# Log prices more than this many standard deviations below the mean are treated as typos.
_FLOOR_DEVIATIONS = 4
# Each task adds startup cost and a state to shuffle, so shards share tasks at high shard counts.
_FEW_SHARDS, _SHARDS_PER_TASK = 32, 4
# Up to this many rounds per epoch, averaging on the driver is cheaper than an extra Spark stage.
_FEW_ROUNDS = 2


@dataclass(frozen=True)
class ShardingPolicy:
    """Controls how training rows are sharded, based only on row count and never on cluster size.

    A table gets one shard per ``min_shard_rows``, up to ``usual_shards``. Once shards exceed
    ``usual_shard_rows``, shard count and size both grow with the square root of the row count.
    Rounds per epoch scale from ``usual_rounds`` with the square root of the shard size. Because
    normalization needs several rows, the per-shard batch size is at least ``min_step_rows``, unless
    the global batch size is smaller.
    """

    min_shard_rows: int = 256
    usual_shards: int = 8
    usual_shard_rows: int = 4096
    usual_rounds: int = 2
    min_step_rows: int = 64

    def shards_for(self, n_rows: int) -> int:
        """Return the number of shards for ``n_rows`` training rows."""
        scaled_shards = math.ceil(
            math.sqrt(n_rows * self.usual_shards / self.usual_shard_rows)
        )
        return max(
            min(n_rows // self.min_shard_rows, self.usual_shards), scaled_shards, 2
        )

    def rounds_for(self, n_rows: int) -> int:
        """Return the number of weight-averaging rounds per epoch."""
        rows_per_shard = n_rows / self.shards_for(n_rows)
        return math.ceil(
            self.usual_rounds * math.sqrt(rows_per_shard / self.usual_shard_rows)
        )

    def step_rows(self, batch_size: int, shards: int) -> int:
        """Return the per-shard batch size."""
        return max(batch_size // shards, min(batch_size, self.min_step_rows))


class StageInputs(NamedTuple):
    """The examples for a training stage, with optional per-pass augmentation.

    ``redraw`` takes a DataFrame and the 1-based pass number, and computes inputs from the
    ``sources`` columns. It runs within each shard and must preserve partitioning to avoid a shuffle.
    """

    examples: DataFrame
    sources: Sequence[str] = ()
    redraw: Callable[[DataFrame, int], DataFrame] | None = None


class PassResult(NamedTuple):
    """The evaluation ``error`` of a pass's initial weights, and the ``state`` after training.

    ``mape`` is the training error, accumulated batch by batch with dropout enabled.
    """

    error: float
    mape: float | None
    state: State


@dataclass(frozen=True)
class ShardTrainer:
    """Runs one round of evaluation and training on a single shard inside a Spark task."""

    network: Network
    adam: Adam
    step_rows: int

    @cached_property
    def code(self) -> bytes:
        """The trainer pickled with its classes, which a plain broadcast would only reference."""
        return cloudpickle.dumps(self)

    def __call__(
        self,
        shard: Iterable[pa.RecordBatch],
        start: State,
        rate: float | None,
        seed: tuple,
    ) -> dict:
        """Return the training and evaluation row counts and error sums, and the updated state."""
        retain_freed_memory()
        network = self.network
        rng = np.random.default_rng(seed)
        sums = np.zeros(4)
        train_batches = []
        for rows in shard:
            is_eval = np.asarray(rows["slice"]) == _JUDGED
            eval_rows = rows if is_eval.all() else rows.filter(is_eval)
            errors = abs(
                network.prices(get_weights(start), eval_rows)
                / eval_rows["price"].to_numpy()
                - 1
            )
            sums[2:] += len(errors), errors.sum()
            train_batches.append(rows.filter(~is_eval) if len(eval_rows) else rows)

        state = fuse_state(start, network.always_trained)
        weights = get_weights(state)
        used_mask = np.zeros(network.slots, bool)
        if n_train := sum(map(len, train_batches)):
            rows = pa.concat_batches(train_batches)
            columns = network.arrays(rows)
            labels = rows["price"].to_numpy()
            n_steps = math.ceil(n_train / self.step_rows)
            for indices in np.array_split(rng.permutation(n_train), n_steps):
                inputs = {
                    name: column.take(indices, axis=0)
                    for name, column in columns.items()
                }
                activations = network.forward(weights, inputs, rng)
                grads = network.gradients(weights, activations, labels[indices])
                fused_grads = np.concatenate(
                    [grads[name].ravel() for name in network.always_trained]
                )
                self.adam.step(
                    state,
                    {FUSED: fused_grads, SLOT_WEIGHTS_KEY: grads[SLOT_WEIGHTS_KEY]},
                    activations,
                    rate,
                )
                network.constrain(weights)
                sums[:2] += (
                    len(indices),
                    abs(activations["prices"] / labels[indices] - 1).sum(),
                )
                used_mask[activations["slots"]] = True
        return {
            "sums": sums,
            "state": {name: state[name] for name in start}
            | {SLOT_WEIGHTS_KEY: state[SLOT_WEIGHTS_KEY][:, used_mask]},
            "slots": np.flatnonzero(used_mask),
            "votes": np.full(used_mask.sum(), sums[0]),
        }


class Shards:
    """The labelled training and holdout examples, shuffled once and cached until :meth:`close`.

    The examples should derive from stored tables, so Spark can recompute shards after an executor
    failure. All ``copies`` of a listing count and are distributed across shards. Without a holdout
    set, weights are evaluated on the training rows. Any network with the same input columns as
    ``network`` can be trained on the shards, including concurrently.
    """

    def __init__(
        self, inputs: StageInputs, network: Network, sharding: ShardingPolicy, seed: int
    ):
        self._seed = seed
        self._redraw = inputs.redraw
        self._columns = ["price", *network.inputs]
        is_train = col("split") == TRAIN
        is_holdout = col("split") == HOLDOUT
        price = col("price")
        labelled_df = inputs.examples.filter(price > 0)
        log_price = when(is_train, log(price))
        n_train, self.has_holdout, *log_stats = labelled_df.agg(
            F.sum(when(is_train, col("copies"))),
            bool_or(is_holdout),
            *(F.round(agg_fn(log_price), 3) for agg_fn in (avg, stddev_pop, F.min)),
        ).head()
        if not n_train:
            raise ValueError("There are no training rows with a positive price")
        log_mean, log_std, log_min = log_stats
        self.typical_price = math.exp(log_mean)
        self.floor = math.exp(max(log_min, log_mean - _FLOOR_DEVIATIONS * log_std))
        self.count = sharding.shards_for(n_train)
        self.rounds = sharding.rounds_for(n_train)
        self._tasks = self.count
        n_cores = labelled_df.sparkSession.sparkContext.defaultParallelism
        if self.count > max(_FEW_SHARDS, n_cores) and not self._redraw:
            self._tasks = math.ceil(self.count / _SHARDS_PER_TASK / n_cores) * n_cores

        # Every pass sends all rows to Python, and converting them each time would be expensive.
        # Cache serialized blocks, or just pack the long vectors if Spark has to augment each row.
        pack_udf = arrow_udf(packed_floats, "binary")
        unpacked_cols = ("numbers", *inputs.sources)
        packed_cols = {
            name: pack_udf(name) for name in network.widths if name not in unpacked_cols
        }
        sort_key = xxhash64(lit(seed), "sell_id", "copy", when(is_train, price))
        slice_id = when(is_train, pmod(xxhash64(sort_key), lit(self.rounds))).otherwise(
            _JUDGED
        )
        slice_ids = (
            array(slice_id) if self.has_holdout else array(slice_id, lit(_JUDGED))
        )
        sharded_df = (
            explode_copies(labelled_df.filter(is_train | is_holdout))
            .withColumns({"order": sort_key, **(packed_cols if self._redraw else {})})
            .withColumn("slice", explode(slice_ids))
            .withColumn("shard", pmod(F.hash("order"), lit(self.count)))
            .repartitionById(self._tasks, col("shard") % self._tasks)
            .sortWithinPartitions("shard", "slice", "order")
            .select(*dict.fromkeys(["shard", "slice", *self._columns, *inputs.sources]))
        )
        if not self._redraw:
            sharded_df = sharded_df.mapInArrow(
                _serialize_blocks, "shard int, slice bigint, block binary"
            )
        self._rows = sharded_df.persist()
        self._slices = {}

    def close(self) -> None:
        """Unpersist the cached rows."""
        self._rows.unpersist()

    def rows(self, slice_ids: Sequence[int], pass_number: int = 1) -> DataFrame:
        """Return the given slices of every shard, as serialized blocks unless they are augmented.

        Spark prunes cached batches that contain none of the slices.
        """
        if (key := tuple(slice_ids)) not in self._slices:
            self._slices[key] = self._rows.filter(col("slice").isin(*slice_ids))
        if not self._redraw:
            return self._slices[key]
        return self._redraw(self._slices[key], pass_number).select(
            "slice", *self._columns
        )

    def run_pass(
        self,
        trainer: ShardTrainer,
        state: State,
        rate: float | None,
        label: tuple,
        pass_number: int = 1,
    ) -> PassResult:
        """Evaluate the weights in ``state`` and, given a learning ``rate``, train for one epoch.

        The first round does both. ``label`` seeds the slice order, row order and dropout, so task
        retries and resumed runs are deterministic.
        """
        seed, sums = (self._seed, *label), np.zeros(4)
        slice_order = (
            np.random.default_rng(seed).permutation(self.rounds if rate else 0).tolist()
        )
        first_group, *later_groups = (
            batched(slice_order, 1 if rate > _CALM_RATE else 2) if rate else [()]
        )
        if (size := sum(tensor.nbytes for tensor in state.values())) > MAX_STATE_BYTES:
            raise ValueError(
                f"Training takes {size} bytes per task; choose a narrower first layer"
            )
        with self._relay_folder() as folder:
            for round_idx, slice_ids in enumerate(
                [(_JUDGED, *first_group), *later_groups]
            ):
                df, state_dir = self.rows(slice_ids, pass_number), (
                    folder if round_idx < len(later_groups) else None
                )
                round_sums, state = self._run_round(
                    df, trainer, state, rate, (*seed, round_idx), size, state_dir
                )
                sums += round_sums
        n_train, train_error_sum, n_eval, eval_error_sum = sums.tolist()
        mape = train_error_sum / n_train if rate else None
        return PassResult(eval_error_sum / n_eval, mape, state)

    @contextmanager
    def _relay_folder(self) -> Iterator[str | None]:
        """Yield a temporary folder for state between rounds, or None if averaging on the driver."""
        if self.rounds <= _FEW_ROUNDS:
            yield None
            return
        spark = self._rows.sparkSession
        folder = qualify_path(spark, new_intermediate_path(spark))
        try:
            yield folder
        finally:
            delete_owned_path(spark, folder)

    def _run_round(
        self,
        df: DataFrame,
        trainer: ShardTrainer,
        state: State | str,
        rate: float | None,
        seed: tuple,
        size: int,
        state_dir: str | None,
    ) -> tuple[np.ndarray, State | str]:
        """Run a round and return its metric sums and averaged state (or path in ``state_dir``)."""
        broadcast = df.sparkSession.sparkContext.broadcast((trainer.code, state))
        is_serialized = not self._redraw

        def train_shards(batches: Iterable[pa.RecordBatch]) -> dict:
            (pickled_trainer, state_or_path), partition_id = (
                broadcast.value,
                TaskContext.get().partitionId(),
            )
            train = cloudpickle.loads(pickled_trainer)
            start = read_state(state_or_path)
            shards = (
                _group_by_shard(batches) if is_serialized else [(partition_id, batches)]
            )
            results = (
                train(shard, start, rate, (*seed, shard_id))
                for shard_id, shard in shards
            )
            return reduce(
                _average_results,
                results,
                next(results, None) or train([], start, rate, seed),
            )

        def finalize_round(total: dict) -> tuple[np.ndarray, State | str]:
            avg_state = _restore_unused_slots(total, read_state(broadcast.value[1]))
            return total["sums"], (
                write_state(avg_state, state_dir) if state_dir else avg_state
            )

        try:
            if self.rounds > _FEW_ROUNDS:
                return merged_partials(
                    df,
                    self._tasks,
                    train_shards,
                    _average_results,
                    size,
                    finalize_round,
                )
            total = merged_partials(
                df, self._tasks, train_shards, _average_results, size
            )
            return total["sums"], _restore_unused_slots(total, state)
        finally:
            broadcast.destroy()


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each (shard, slice) run in a batch as a compressed Arrow stream, opaque to Spark."""
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    for batch in buffer_batches(batches):
        keys = batch.select(["shard", "slice"])
        boundaries = np.flatnonzero(np.diff(np.array(keys.columns)).any(axis=0)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch[start:end])
            yield keys.slice(start, 1).append_column(
                "block", [sink.getvalue().to_pybytes()]
            )


def _group_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group a task's blocks by shard, yielding each shard's ID and deserialized batches."""
    blocks = (
        pair
        for batch in batches
        for pair in zip(batch["shard"].to_pylist(), batch["block"])
    )
    for shard_id, shard_blocks in groupby(blocks, itemgetter(0)):
        yield shard_id, (_deserialize_block(block) for _, block in shard_blocks)


def _deserialize_block(block: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(block.as_buffer(), options=options).read_next_batch()


def _restore_unused_slots(total: dict, start: State) -> State:
    """Return a round's averaged state, filling in slots that no shard used from ``start``."""
    slot_state = start[SLOT_WEIGHTS_KEY].copy()
    slot_state[:, total["slots"]] = total["state"][SLOT_WEIGHTS_KEY]
    return total["state"] | {SLOT_WEIGHTS_KEY: slot_state}


def _average_results(*pair: dict) -> dict:
    """Merge two partial results, averaging their states weighted by training row count.

    For each slot, ``votes`` holds the total training row count of the shards that used it.
    """
    left, right = pair
    sums = left["sums"] + right["sums"]
    slots = np.union1d(left["slots"], right["slots"])
    right_fraction = float(right["sums"][0] / max(sums[0], 1))
    state = {
        name: tensor + right_fraction * (right["state"][name] - tensor)
        for name, tensor in left["state"].items()
        if name != SLOT_WEIGHTS_KEY
    }
    row_counts = np.zeros(len(slots))
    slot_state = state[SLOT_WEIGHTS_KEY] = np.zeros(
        (3, len(slots), left["state"][SLOT_WEIGHTS_KEY].shape[2]), "f4"
    )
    for result in pair:
        indices = np.searchsorted(slots, result["slots"])
        row_counts[indices] += result["votes"]
        fractions = (result["votes"] / row_counts[indices]).astype("f4")[:, None]
        slot_state[:, indices] += fractions * (
            result["state"][SLOT_WEIGHTS_KEY] - slot_state[:, indices]
        )
    return {"sums": sums, "state": state, "slots": slots, "votes": row_counts}
