"""The price network, and the forward and backward passes that a task runs on each batch.

Spark ML has no neural regressor. This one has a fixed architecture: two layers over the tabular
features, one layer per additional vector, one or more joint layers over those, and a linear output.
"""

import io
import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from forecourt.functions.arrays import as_matrix, as_padded_matrix
from forecourt.sources.persistence import Persistent
from forecourt.sources.storage import read_bytes, write_bytes

FIRST = "first"
SECOND = "second"
JOINT = "joint"
OUTPUT = "output"
# The first layer's weights for the one-hot indicators, with one row per slot.
SLOT_WEIGHTS_KEY = "first.slots"
# The minimum predicted price. It is derived from the training prices and is not trainable.
OUTPUT_FLOOR_KEY = "output.floor"

# Weights are keyed by "<layer>.<parameter>".
Weights = dict[str, np.ndarray]
# Input columns by name, each with one entry per row along its first axis.
Arrays = dict[str, np.ndarray]

_IDENTITY_NORM_PARAMS = {"scale": 1, "shift": 0, "mean": 0, "variance": 1}
_NORM_EPSILON = 1e-3
# Target size of the last hidden activations, large enough that Adam's fixed steps add little noise.
_TYPICAL_ACTIVATION = 10
_SCORING_BATCH_SIZE = 512


@dataclass(frozen=True)
class Network:
    """The architecture of a price network.

    Its inputs are ``hot_slots`` and the columns in ``widths``: ``numbers`` and any additional
    vectors. ``units`` and ``dropout`` are keyed by layer. Each vector's layer is named after the
    vector, and extra joint layers are prefixed with the first one's name. All hidden layers use
    ReLU, followed by batch normalization (Ioffe and Szegedy, 2015) for those in ``normalized``.
    Random initial weights are noise that training must undo, so they are scaled by ``start_gain``.
    """

    slots: int
    widths: Mapping[str, int]
    units: Mapping[str, int]
    dropout: Mapping[str, float]
    normalized: Sequence[str] = (FIRST,)
    start_gain: float = 0.3

    @property
    def inputs(self) -> list[str]:
        """The names of the input columns."""
        return ["hot_slots", *self.widths]

    @cached_property
    def _feeds(self) -> dict[str, list[str]]:
        """Each layer's source layers, in topological order. Layers with none read an input column."""
        vector_layers = {name: [] for name in self.widths if name != "numbers"}
        head = [*(name for name in self.units if name.startswith(JOINT)), OUTPUT]
        branches = {
            FIRST: [],
            SECOND: [FIRST],
            **vector_layers,
            JOINT: [SECOND, *vector_layers],
        }
        return branches | {layer: [previous] for previous, layer in pairwise(head)}

    @cached_property
    def always_trained(self) -> list[str]:
        """The names of the weights that receive a dense update on every batch."""
        dense_params = ("kernel", "bias")
        norm_params = ("scale", "shift")
        layer_params = {
            name: (
                dense_params + norm_params if name in self.normalized else dense_params
            )
            for name in self._feeds
        }
        return [
            f"{name}.{param}"
            for name, params in layer_params.items()
            for param in params
        ]

    def initial_weights(
        self, typical_price: float, seed: int, floor: float = 0.0
    ) -> Weights:
        """Initialize random weights for prices around ``typical_price`` and at least ``floor``."""
        rng = np.random.default_rng(seed)
        units = {**self.units, OUTPUT: 1}
        weights = {SLOT_WEIGHTS_KEY: np.zeros((self.slots, units[FIRST]), np.float32)}
        for name, sources in self._feeds.items():
            fan_in = sum(map(units.get, sources)) or self.widths.get(
                name, self.widths["numbers"]
            )
            shape, stddev = (fan_in, units[name]), np.sqrt(2 / (fan_in + units[name]))
            weights[f"{name}.kernel"] = rng.normal(0, self.start_gain * stddev, shape)
            params = {"bias": 0} | (
                _IDENTITY_NORM_PARAMS if name in self.normalized else {}
            )
            weights |= {
                f"{name}.{param}": np.full(shape[1], value)
                for param, value in params.items()
            }
        output_scale = typical_price / fan_in / _TYPICAL_ACTIVATION
        if sources[0] in self.normalized:
            output_scale, weights[f"{sources[0]}.shift"] = (
                typical_price / fan_in,
                np.ones(fan_in),
            )
        weights |= {
            "output.kernel": np.ones(shape),
            "output.unit": [output_scale],
            OUTPUT_FLOOR_KEY: [floor],
        }
        return {name: np.array(value, np.float32) for name, value in weights.items()}

    def constrain(self, weights: Weights) -> None:
        """Clip the output weights so units only add to the price floor and cannot push it below 0."""
        for name, lower_bound in (
            ("kernel", 0),
            ("bias", weights[OUTPUT_FLOOR_KEY] / weights["output.unit"]),
        ):
            np.maximum(
                weights[f"output.{name}"], lower_bound, out=weights[f"output.{name}"]
            )

    def arrays(self, batch: pa.RecordBatch) -> Arrays:
        """Convert the input columns of a record batch to NumPy arrays."""
        slots = as_padded_matrix(batch["hot_slots"], filler=-1)
        return {"hot_slots": slots} | {
            name: as_matrix(batch[name]) for name in self.widths
        }

    def prices(self, weights: Weights, batch: pa.RecordBatch) -> np.ndarray:
        """Predict each row's price in chunks of bounded size, clipping at the price floor."""
        offsets = range(0, len(batch), _SCORING_BATCH_SIZE)
        chunks = (
            self.arrays(batch.slice(offset, _SCORING_BATCH_SIZE)) for offset in offsets
        )
        outputs = (self.forward(weights, chunk)["prices"] for chunk in chunks)
        return np.maximum(np.concatenate([[], *outputs]), weights[OUTPUT_FLOOR_KEY])

    def forward(
        self, weights: Weights, inputs: Arrays, rng: np.random.Generator | None = None
    ) -> Arrays:
        """Return ``prices`` and the values cached for backpropagation. Pass ``rng`` only to train."""
        dtype, cache = weights[SLOT_WEIGHTS_KEY].dtype, {}
        cache["slots"], cache["indicators"] = _build_indicator_matrix(
            inputs["hot_slots"], dtype
        )
        for name, sources in self._feeds.items():
            parts = [cache[source] for source in sources] or [
                inputs.get(name, inputs["numbers"])
            ]
            layer_input = parts[0] if len(parts) == 1 else np.concatenate(parts, axis=1)
            layer_input = cache[f"{name}.input"] = np.ascontiguousarray(
                layer_input, dtype
            )
            x = layer_input @ weights[f"{name}.kernel"]
            x += weights[f"{name}.bias"]
            if name == FIRST:
                x += cache["indicators"] @ weights[SLOT_WEIGHTS_KEY].take(
                    cache["slots"], axis=0
                )
            cache[f"{name}.active"] = name == OUTPUT or _mask_to_float(x > 0, dtype)
            x *= cache[f"{name}.active"]
            if name in self.normalized:
                mean = x.sum(axis=0) / len(x) if rng else weights[f"{name}.mean"]
                x -= mean
                variance = (
                    (x * x).sum(axis=0) / len(x) if rng else weights[f"{name}.variance"]
                )
                cache[f"{name}.spread"] = np.sqrt(variance + _NORM_EPSILON)
                x /= cache[f"{name}.spread"]
                cache |= {
                    f"{name}.mean": mean,
                    f"{name}.variance": variance,
                    f"{name}.scores": x,
                }
                x = x * weights[f"{name}.scale"]
                x += weights[f"{name}.shift"]
            if rng and (dropout_rate := self.dropout.get(name)):
                samples = rng.random(x.shape, np.float32)
                dropout_mask = cache[f"{name}.kept"] = _mask_to_float(
                    samples >= dropout_rate, dtype
                )
                dropout_mask *= 1 / (1 - dropout_rate)
                x *= dropout_mask
            cache[name] = x
        return cache | {"prices": x[:, 0] * weights["output.unit"]}

    def gradients(self, weights: Weights, cache: Arrays, labels: np.ndarray) -> Weights:
        """Backpropagate a batch's MAPE. The slot gradient has rows only for ``cache["slots"]``."""
        grad = (
            np.sign(cache["prices"] - labels)
            * weights["output.unit"]
            / labels
            / len(labels)
        )
        weight_grads = {}
        output_grads = {OUTPUT: grad.astype(cache["prices"].dtype)[:, None]}
        for name, sources in reversed(self._feeds.items()):
            grad = output_grads[name] * cache.get(f"{name}.kept", 1)
            if name in self.normalized:
                z_scores = cache[f"{name}.scores"]
                scale_grad = (grad * z_scores).sum(axis=0)
                shift_grad = grad.sum(axis=0)
                weight_grads |= {
                    f"{name}.scale": scale_grad,
                    f"{name}.shift": shift_grad,
                }
                grad -= (shift_grad + z_scores * scale_grad) / len(labels)
                grad *= weights[f"{name}.scale"] / cache[f"{name}.spread"]
            grad *= cache[f"{name}.active"]
            weight_grads[f"{name}.kernel"] = cache[f"{name}.input"].T @ grad
            weight_grads[f"{name}.bias"] = grad.sum(axis=0)
            if sources:
                input_grad = grad @ weights[f"{name}.kernel"].T
                bounds = pairwise(accumulate(map(self.units.get, sources), initial=0))
                output_grads |= zip(
                    sources, (input_grad[:, start:end] for start, end in bounds)
                )
        return weight_grads | {SLOT_WEIGHTS_KEY: cache["indicators"].T @ grad}


def _build_indicator_matrix(
    hot_slots: np.ndarray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's active slots and one indicator column each, so unused slots cost nothing."""
    positions = np.flatnonzero(hot_slots >= 0)
    slots = hot_slots.take(positions).astype(np.intp)
    # Only entries for active slots are written or read, so the array can be left uninitialized.
    columns = np.empty(slots.max(initial=0) + 1, np.intp)
    columns[slots] = positions
    active_slots = np.sort(slots[columns[slots] == positions])
    columns[active_slots] = np.arange(len(active_slots))
    indicators = np.zeros((len(hot_slots), len(active_slots)), dtype)
    indicators.ravel()[
        positions // hot_slots.shape[1] * len(active_slots) + columns[slots]
    ] = 1
    return active_slots, indicators


def _mask_to_float(mask: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Cast a boolean mask to floats via uint8, which NumPy converts several times faster."""
    return mask.view(np.uint8).astype(dtype)


class NetworkModel(Model, Persistent):
    """A network with its weights. ``transform`` adds ``prediction`` without a shuffle."""

    def __init__(self, network: Network, weights: Weights):
        super().__init__()
        self.network, self.weights = network, weights

    def save_files(self, spark: SparkSession, folder: str) -> "NetworkModel":
        """Write the architecture and weights to a single file in ``folder``."""
        buffer = io.BytesIO()
        np.savez(buffer, sizes=json.dumps(asdict(self.network)), **self.weights)
        write_bytes(spark, f"{folder}/network.npz", buffer.getvalue())
        return self

    @classmethod
    def load_files(cls, spark: SparkSession, folder: str) -> "NetworkModel":
        """Read a model written by :meth:`save_files`, for inference or further training."""
        arrays = dict(np.load(io.BytesIO(read_bytes(spark, f"{folder}/network.npz"))))
        return cls(Network(**json.loads(arrays.pop("sizes").item())), arrays)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # Rounding error in matrix products depends on a row's position in the batch. Use double
        # precision and round to two decimals so that identical rows get identical predictions.
        float64_weights = {
            name: value.astype(float) for name, value in self.weights.items()
        }
        network = self.network
        broadcast_weights = dataset.sparkSession.sparkContext.broadcast(float64_weights)

        @arrow_udf("double")
        def network_price(*columns: pa.Array) -> pa.Array:
            batch = pa.record_batch(list(columns), network.inputs)
            return pa.array(network.prices(broadcast_weights.value, batch).round(2))

        return dataset.withColumn("prediction", network_price(*network.inputs))
