"""Score listings with a pretrained dense network whose weights are stored as a table.

Each row of the table is a connection: ``layer``, ``from_unit``, ``to_unit`` and ``weight``. Layer 0
holds the ``centre`` and ``spread`` of each numeric input. Layer 1 reads those inputs and indicators
named ``<column>=<value>``. The ``bias`` unit is always 1 and missing connections have weight 0.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    greatest,
    lit,
    map_from_arrays,
)

from forecourt.functions.arrays import as_matrix
from forecourt.functions.numbers import round_price
from forecourt.operators.cleaning import CATEGORY_FEATURES, with_features
from forecourt.operators.encoding import NUMERIC_FEATURES
from forecourt.operators.joins import lookup
from forecourt.sources.storage import materialize

NUMERIC_INPUTS = (*NUMERIC_FEATURES, "has_ownership")
LAYERS = (1, 2, 3)
BIAS, OUTPUT = "bias", "price"
# Networks with at most this many matrix cells (about 32 MB of weights) are broadcast.
MAX_BROADCAST_CELLS = 4_000_000


class StoredNetwork(Model):
    """Scores raw listings, unique by ``sell_id``, producing ``prediction`` and ``rounded``.

    A small network is broadcast and applied to each batch by matrix multiplication, avoiding a
    shuffle. A larger one stays a DataFrame, and each layer is computed with a join and a sum.
    """

    def __init__(
        self,
        weights: DataFrame,
        name: str = "price",
        max_cells: int = MAX_BROADCAST_CELLS,
    ):
        super().__init__()
        model_weights = weights.where(col("model_name") == name).drop("model_name")
        self._numbers = _scale_numeric_inputs(model_weights)
        self._connections = model_weights.where(
            col("layer").isin(*LAYERS) & (col("to_unit") != BIAS)
        )
        self._matrices = None
        if _count_matrix_cells(self._connections) <= max_cells:
            matrices = _collect_weight_matrices(self._connections.toArrow().to_pandas())
            self._matrices = weights.sparkSession.sparkContext.broadcast(matrices)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indicators = [concat(lit(f"{name}="), name) for name in CATEGORY_FEATURES]
        inputs = with_features(dataset).select(
            "sell_id",
            self._numbers.alias("numbers"),
            array(*indicators).alias("indicators"),
        )
        scored = (
            self._by_joins(inputs)
            if self._matrices is None
            else self._by_matrices(inputs)
        )
        return scored.withColumn("rounded", round_price(col("prediction")))

    def _by_matrices(self, inputs: DataFrame) -> DataFrame:
        broadcast_matrices = self._matrices

        @arrow_udf("double")
        def predict_price(numeric_inputs: pa.Array, indicators: pa.Array) -> pa.Array:
            names, indicator_weights, layers = broadcast_matrices.value
            indices = (
                pc.index_in(indicators.flatten(), names)
                .fill_null(len(names))
                .to_numpy()
            )
            weighted_sums = as_matrix(numeric_inputs) @ layers[0][1:] + layers[0][0]
            for feature_indices in indices.reshape(len(numeric_inputs), -1).T:
                weighted_sums += indicator_weights[feature_indices]
            for layer in layers[1:]:
                weighted_sums = np.maximum(weighted_sums, 0) @ layer[1:] + layer[0]
            return pa.array(weighted_sums[:, 0])

        return inputs.select(
            "sell_id", predict_price("numbers", "indicators").alias("prediction")
        )

    def _by_joins(self, inputs: DataFrame) -> DataFrame:
        numeric_inputs = explode(map_from_arrays(lit(list(NUMERIC_INPUTS)), "numbers"))
        bias = inputs.select("sell_id", lit(BIAS), lit(1.0))
        activations = inputs.select(
            "sell_id", numeric_inputs.alias("from_unit", "value")
        ).union(inputs.select("sell_id", explode("indicators"), lit(1.0)))
        for layer in LAYERS:
            total = F.sum(col("value") * col("weight"))
            connections = self._connections.where(col("layer") == layer)
            activations = materialize(
                lookup(activations.union(bias), connections, ["from_unit"])
                .groupBy("sell_id", col("to_unit").alias("from_unit"))
                .agg(
                    (total if layer == LAYERS[-1] else greatest(total, lit(0))).alias(
                        "value"
                    )
                )
            )
        outputs = activations.where(col("from_unit") == OUTPUT)
        return (
            inputs.select("sell_id")
            .join(outputs, "sell_id", "left")
            .select("sell_id", coalesce("value", lit(0.0)).alias("prediction"))
        )


def _scale_numeric_inputs(weights: DataFrame) -> Column:
    """Return an array of scaled numeric inputs, using 0 where a value or its scaling is missing."""
    scaling = weights.where(
        (col("layer") == 0)
        & col("from_unit").isin(*NUMERIC_INPUTS)
        & col("to_unit").isin("centre", "spread")
    )
    params = {
        (row["from_unit"], row["to_unit"]): row["weight"] for row in scaling.collect()
    }

    def scale_column(name: str) -> Column:
        centre = params.get((name, "centre"))
        spread = params.get((name, "spread"))
        if centre is None or not spread:
            return lit(0.0)
        return coalesce((col(name) - centre) / spread, lit(0.0))

    return array(*map(scale_column, NUMERIC_INPUTS))


def _count_matrix_cells(connections: DataFrame) -> int:
    layer_shapes = connections.groupBy("layer").agg(
        count_distinct("from_unit").alias("rows"),
        count_distinct("to_unit").alias("columns"),
    )
    return sum(shape["rows"] * shape["columns"] for shape in layer_shapes.collect())


def _collect_weight_matrices(
    connections: pd.DataFrame,
) -> tuple[pa.Array, np.ndarray, list[np.ndarray]]:
    """Return indicator names, their weights (zero row last) and layer matrices (bias row first)."""

    def build_matrix(layer: int, from_units: list, to_units: list) -> np.ndarray:
        layer_connections = connections[connections["layer"] == layer]
        pivoted = layer_connections.pivot(
            index="from_unit", columns="to_unit", values="weight"
        )
        return (
            pivoted.reindex(index=from_units, columns=to_units)
            .fillna(0.0)
            .to_numpy(float)
        )

    def get_units(layer: int, column: str) -> list[str]:
        return sorted(set(connections.loc[connections["layer"] == layer, column]))

    units = [
        list(NUMERIC_INPUTS),
        *(get_units(layer, "to_unit") for layer in LAYERS[:-1]),
        [OUTPUT],
    ]
    layers = [
        build_matrix(layer, [BIAS, *units[i]], units[i + 1])
        for i, layer in enumerate(LAYERS)
    ]
    names = [unit for unit in get_units(LAYERS[0], "from_unit") if "=" in unit]
    return (
        pa.array(names, pa.string()),
        build_matrix(LAYERS[0], [*names, None], units[1]),
        layers,
    )
