"""Grow boosted trees on cached, binned rows, with one Spark job per tree level.

Spark ML scans every feature of every row at every level, although a row has only one category per
attribute. Tasks here aggregate only that category. Their histograms are shuffled by node, merged
and searched for splits on the executors. Only the smaller child of a split is aggregated; its
sibling is derived by histogram subtraction. All sums that determine splits are exact, so trees do
not depend on partitioning.
"""

import math
import zlib
from bisect import bisect
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaClass, JavaObject
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, log, rint, xxhash64

from forecourt.functions.arrays import as_matrix, retain_freed_memory
from forecourt.models.slot_bundles import SLOTS_PER_BUNDLE, SlotBundles
from forecourt.models.tree_bins import (
    ROWS,
    SUM,
    WEIGHT,
    FeatureBins,
    Split,
    compute_bin_thresholds,
)
from forecourt.operators.partials import freeze_gc
from forecourt.sources import storage

_BINS = SLOTS_PER_BUNDLE + 1
_SAMPLED_ROWS = 10_000
# Sampling is by row position, so the partition count must depend only on the input table.
_CELLS_PER_PART, _LEAST_PARTS = 1 << 25, 4
_LEAST_TASK_ROWS = 1 << 17
_MOST_TASK_ROWS = 1 << 21
_TASKS_PER_SEARCH = 4
_TREES_PER_CHECKPOINT = 10

# Per-node sums, and splits keyed by node index. The root is node 0.
Tree = tuple[list[list[float]], dict[int, Split]]


class BinnedRows:
    """Binned training rows with the ensemble's current ``margin``, cached until :meth:`close`.

    Numeric bin thresholds come from a sample of about 10,000 rows; every tree is grown on all rows.
    """

    def __init__(
        self,
        train_df: DataFrame,
        bundles: SlotBundles,
        first_slots: Sequence[int],
        seed: int,
    ):
        self._spark = spark = train_df.sparkSession
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(storage.get_checkpoint_folder(spark))
        agg_exprs = count("*"), F.sum("copies"), F.max(F.abs(log("price")))
        n_rows, total_weight, max_abs_label = train_df.agg(*agg_exprs).head()
        self._cuts = _compute_numeric_thresholds(
            train_df, n_rows, total_weight, bundles.width, seed
        )
        attributes = [bisect(first_slots, slots[0]) for slots in bundles.slots]
        n_numeric = len(self._cuts)
        attribute_idx = np.unique(attributes, return_inverse=True)[1]
        sizes = [len(values) + 1 for values in (*self._cuts, *bundles.slots)]
        self._bins = FeatureBins(
            sizes, [*range(n_numeric), *(attribute_idx + n_numeric)], n_numeric
        )

        # Quantize log prices to multiples of this step so that they sum without rounding error.
        step = 2.0 ** (math.frexp(total_weight * max_abs_label)[1] - 52)
        label = (rint(log("price") / step) * step).alias("label")
        n_tasks = min(
            math.ceil(n_rows / _LEAST_TASK_ROWS), spark.sparkContext.defaultParallelism
        )
        self._tasks = max(n_tasks, math.ceil(n_rows / _MOST_TASK_ROWS))
        df = train_df.select("numbers", "hot_slots", "copies", label, "margin")
        self._blocks = _bin_rows(
            df.repartition(self._tasks), self._bins, self._cuts, bundles.slots
        )
        self._cached = [self._blocks.persist(StorageLevel.MEMORY_AND_DISK)]
        self._checkpointed = []
        self._added = 0

    def close(self) -> None:
        """Unpersist the cached rows and delete their checkpoints."""
        self._release(kept=0)

    def grow(self, depth: int, min_leaf_rows: int, on_signs: bool) -> Tree:
        """Fit a least-squares tree to ln(price), or to the residual signs if ``on_signs``."""
        sums, splits, nodes, siblings = [[]], {}, [0], {}
        for level in range(max(depth, 1)):
            # Histogram subtraction is exact only for signs, whose statistics are all integers.
            keep_histograms = on_signs and level < depth - 1
            results = self._search(
                splits, level, nodes, siblings, min_leaf_rows, on_signs, keep_histograms
            )
            nodes, siblings = [], {}
            for node, (total, best_split, histogram) in sorted(results):
                sums[node] = total
                if best_split and depth:
                    (*split_fields, left_sums), left_child = best_split, len(sums)
                    splits[node] = Split(*split_fields, child=left_child)
                    sums += left_sums, np.subtract(total, left_sums).tolist()
                    children = sorted(
                        (left_child, left_child + 1),
                        key=lambda child: sums[child][ROWS],
                    )
                    splittable = [
                        child
                        for child in children
                        if sums[child][ROWS] >= 2 * min_leaf_rows
                    ]
                    if splittable and keep_histograms:
                        nodes.append(children[0])
                        siblings[children[0]] = children[1], histogram
                    else:
                        nodes += splittable
            self._release(kept=1)
            if not nodes:
                break
        return sums, splits

    def add(self, tree: Tree, depth: int, weight: float) -> None:
        """Add a tree's weighted predictions to the margins, lazily in the next tree's first job."""
        (sums, splits), bins = tree, self._bins
        deltas = np.array(
            [node_sums[SUM] / node_sums[WEIGHT] * weight for node_sums in sums]
        )

        def update_margins(blocks: Iterable[tuple]) -> Iterator[tuple]:
            routing = bins.children(splits)
            for cells, weights, label, margin in blocks:
                yield cells, weights, label, margin + deltas[
                    _find_node_indices(cells, *routing, depth)
                ]

        self._blocks, self._added = (
            self._blocks.mapPartitions(update_margins),
            self._added + 1,
        )
        self._cached.append(self._blocks.persist(StorageLevel.MEMORY_AND_DISK))
        if self._added % _TREES_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()
            self._checkpointed.append(self._blocks)

    def member(self, tree: Tree) -> JavaObject:
        """Convert a tree to a Spark ML decision tree. This costs several JVM calls per node."""
        ml = self._spark._jvm.org.apache.spark.ml
        double = self._spark._jvm.double
        variance_calculator = (
            self._spark._jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator
        )
        leaf_node = ml.tree.LeafNode
        internal_node = ml.tree.InternalNode
        continuous_split = ml.tree.ContinuousSplit
        categorical_split = ml.tree.CategoricalSplit
        sizes = self._bins.sizes.tolist()
        to_java_array = partial(self._array, double)

        def build_node(sums: list, splits: dict[int, Split], node: int = 0):
            n_rows, weight, total, sum_squares = sums[node]
            moments = total / weight, (sum_squares - total * total / weight) / weight
            impurity_stats = variance_calculator(
                to_java_array([weight, total, sum_squares]), int(n_rows)
            )
            if node not in splits:
                return leaf_node(*moments, impurity_stats)
            gain, feature, left_bins, left_child = splits[node]
            if feature < len(self._cuts):
                split = continuous_split(
                    feature, self._cuts[feature][left_bins[-1]].item()
                )
            else:
                split = categorical_split(
                    feature, to_java_array([*map(float, left_bins)]), sizes[feature]
                )
            children = build_node(sums, splits, left_child), build_node(
                sums, splits, left_child + 1
            )
            return internal_node(*moments, gain, *children, split, impurity_stats)

        return ml.regression.DecisionTreeRegressionModel(build_node(*tree), len(sizes))

    def ensemble(
        self, trees: Sequence[JavaObject], weights: Sequence[float]
    ) -> GBTRegressionModel:
        """Combine trees from :meth:`member` into a model that scores in the JVM and can be saved."""
        regression = self._spark._jvm.org.apache.spark.ml.regression
        n_features = len(self._bins.sizes)
        java_trees = self._array(regression.DecisionTreeRegressionModel, trees)
        java_weights = self._array(self._spark._jvm.double, weights)
        return GBTRegressionModel(
            regression.GBTRegressionModel("trees", java_trees, java_weights, n_features)
        )

    def _array(self, kind: JavaClass, values: Sequence) -> JavaObject:
        java_array = self._spark.sparkContext._gateway.new_array(kind, len(values))
        for i, value in enumerate(values):
            java_array[i] = value
        return java_array

    def _search(
        self,
        splits: dict,
        level: int,
        nodes: list[int],
        siblings: dict[int, tuple[int, bytes]],
        min_leaf_rows: int,
        on_signs: bool,
        keep_histograms: bool,
    ) -> list[tuple]:
        """Return the :meth:`FeatureBins.best_split` result for each node at a tree level.

        Only rows in ``nodes`` are aggregated. ``siblings`` maps a node to its sibling and their
        parent's histogram, from which the sibling's is derived by subtraction. With
        ``keep_histograms``, nodes that have a split also return their compressed histogram.
        """
        bins = self._bins

        def build_histograms(blocks: Iterable[tuple]) -> Iterator[tuple]:
            retain_freed_memory()
            freeze_gc()
            routing = bins.children(splits)
            node_positions = np.full(2 * len(splits) + 1, len(nodes))
            node_positions[nodes] = range(len(nodes))
            # Indexed by statistic, node, residual sign and cell.
            sums = np.zeros((4, len(nodes), 2, bins.spare + 1))
            row_counts, extra_weights, total, sum_squares = sums
            for cells, weights, label, margin in blocks:
                group_ids = 2 * node_positions[
                    _find_node_indices(cells, *routing, level)
                ] + (label >= margin)
                if level:
                    active_rows = np.flatnonzero(group_ids < 2 * len(nodes))
                    cells, weights, label, group_ids = (
                        array.take(active_rows, axis=-1)
                        for array in (cells, weights, label, group_ids)
                    )
                index = cells + group_ids * (bins.spare + 1)
                weighted_rows = np.flatnonzero(weights != 1)
                np.add.at(row_counts.ravel(), index.ravel(), 1.0)
                _scatter_add(
                    extra_weights, index[:, weighted_rows], weights[weighted_rows] - 1.0
                )
                if not on_signs:
                    _scatter_add(total, index, weights * label)
                    _scatter_add(sum_squares, index, weights * label**2)
            sums[WEIGHT] += row_counts
            if on_signs:
                total[:], sum_squares[:] = sums[WEIGHT] * [[-1], [1]], sums[WEIGHT]
            return (
                (position, sums[:, position].sum(axis=1))
                for position in range(len(nodes))
            )

        def find_best_splits(pair: tuple[int, np.ndarray]) -> Iterator[tuple]:
            position, node_histogram = pair
            histograms = {nodes[position]: node_histogram}
            if nodes[position] in siblings:
                sibling, compressed_parent = siblings[nodes[position]]
                histograms[sibling] = (
                    np.frombuffer(zlib.decompress(compressed_parent)).reshape(4, -1)
                    - node_histogram
                )
            for node, histogram in histograms.items():
                total, best_split = bins.best_split(histogram, min_leaf_rows)
                yield node, (
                    total,
                    best_split,
                    keep_histograms
                    and best_split
                    and zlib.compress(histogram.tobytes(), 1),
                )

        histogram_rdd = self._blocks.mapPartitions(build_histograms)
        if self._tasks > 1:
            n_partitions = min(len(nodes), math.ceil(self._tasks / _TASKS_PER_SEARCH))
            histogram_rdd = histogram_rdd.reduceByKey(
                np.add, n_partitions, partitionFunc=int
            )
        return histogram_rdd.flatMap(find_best_splits).collect()

    def _release(self, kept: int) -> None:
        while len(self._cached) > kept:
            self._cached.pop(0).unpersist()
        while len(self._checkpointed) > kept:
            if checkpoint_path := self._checkpointed.pop(0).getCheckpointFile():
                storage.delete_owned_path(self._spark, checkpoint_path)


def _compute_numeric_thresholds(
    train_df: DataFrame, n_rows: int, weight: int, width: int, seed: int
) -> list[np.ndarray]:
    """Compute each numeric feature's thresholds from the sample Spark ML draws for this seed."""
    spark = train_df.sparkSession
    fraction = min(_SAMPLED_ROWS / n_rows, 1.0)
    sort_key = xxhash64("price", "copies", "numbers", "hot_slots").alias("order")
    df = train_df.select("numbers", "copies", sort_key)
    if fraction < 1:
        n_partitions = max(math.ceil(n_rows * width / _CELLS_PER_PART), _LEAST_PARTS)
        sorted_jdf = (
            df.repartition(n_partitions, "order").sortWithinPartitions("order")._jdf
        )
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sampled_rdd = sorted_jdf.javaRDD().sample(False, fraction, sample_seed)
        df = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, sorted_jdf.schema()),
            spark,
        )
    sample = df.toArrow()
    features = as_matrix(sample["numbers"].combine_chunks())
    weights = sample["copies"].to_numpy()
    return [
        compute_bin_thresholds(values, weights, fraction * weight, min(_BINS, n_rows))
        for values in features.T
    ]


def _bin_rows(
    df: DataFrame,
    bins: FeatureBins,
    thresholds: Sequence[np.ndarray],
    bundles: Sequence[Sequence[int]],
) -> RDD:
    """Bin rows into an RDD of array blocks: (cell indices by column, weights, labels, margins)."""
    # Unbundled slots map to column -1. The last entry is a sentinel for all out-of-range slots.
    slot_to_column, slot_to_cell = np.full(
        (2, max(map(max, bundles), default=0) + 2), -1
    )
    for feature, slots in enumerate(map(list, bundles), start=len(thresholds)):
        slot_to_column[slots] = bins.columns[feature]
        slot_to_cell[slots] = np.arange(
            bins.starts[feature] + 1, bins.starts[feature + 1]
        )
    dtype = np.min_scalar_type(bins.spare)
    n_columns = bins.columns.max() + 1

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.full((n_columns, len(batch)), bins.spare, dtype)
            for feature, values in enumerate(as_matrix(batch["numbers"]).T):
                cells[feature] = bins.starts[feature] + np.searchsorted(
                    thresholds[feature], values
                )
            slots = (
                batch["hot_slots"].flatten().to_numpy().clip(-1, len(slot_to_cell) - 1)
            )
            row_indices = batch["hot_slots"].value_parent_indices()
            is_bundled = slot_to_column[slots] >= 0
            cells[
                slot_to_column[slots[is_bundled]], row_indices.to_numpy()[is_bundled]
            ] = slot_to_cell[slots[is_bundled]]
            row_data = np.stack(
                [batch[name].to_numpy() for name in ("copies", "label", "margin")]
            )
            yield pa.record_batch(
                {"cells": [cells.tobytes()], "facts": [row_data.tobytes()]}
            )

    def decode_block(row: tuple) -> tuple:
        weights, label, margin = np.frombuffer(row[1]).reshape(3, -1)
        downcast_weights = weights.astype(np.min_scalar_type(int(weights.max())))
        return (
            np.frombuffer(row[0], dtype).reshape(n_columns, -1),
            downcast_weights,
            label,
            margin,
        )

    return df.mapInArrow(encode_batches, "cells binary, facts binary").rdd.map(
        decode_block
    )


def _find_node_indices(
    cells: np.ndarray, columns: np.ndarray, children: np.ndarray, depth: int
):
    """Return the node index each row reaches after descending ``depth`` levels."""
    row_indices = np.arange(cells.shape[1])
    nodes = np.zeros_like(row_indices)
    offsets = columns * len(row_indices)
    for _ in range(depth):
        nodes = children.take(
            nodes * children.shape[1] + cells.take(offsets.take(nodes) + row_indices)
        )
    return nodes


def _scatter_add(sums: np.ndarray, index: np.ndarray, values: np.ndarray) -> None:
    np.add.at(sums.ravel(), index.ravel(), np.tile(values, len(index)))
