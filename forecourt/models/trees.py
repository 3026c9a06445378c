"""Gradient-boosted trees on ln(price), early-stopped and truncated by holdout MAPE on raw prices.

Trees are trained in blocks and stored as a Spark ML model. Each block continues from the cumulative
prediction of all earlier trees, so no tree is refitted, regardless of run length or interruptions.
"""

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import asdict, dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, posexplode, sqrt, struct

from forecourt.functions.draws import SEED
from forecourt.models.slot_bundles import SlotBundles
from forecourt.models.tree_growth import BinnedRows
from forecourt.operators.splits import HOLDOUT, TRAIN
from forecourt.operators.training_sets import NUMBER_COLUMNS
from forecourt.sources import storage
from forecourt.sources.persistence import Persistent
from forecourt.sources.storage import read_bytes, save_table, write_bytes
from forecourt.sources.tables import create_small_df


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for gradient boosting.

    Training stops at ``max_trees``, or ``patience`` trees after the lowest holdout MAPE. An
    interruption loses at most one block of ``block_trees`` trees. Each attribute's
    ``common_levels`` most frequent levels get their own indicators; the rest share features.
    """

    depth: int = 8
    rate: float = 0.019
    max_trees: int = 100_000
    patience: int = 500
    min_leaf_rows: int = 5
    block_trees: int = 50
    common_levels: int = 256


class LearningCurvePoint(NamedTuple):
    """Holdout metrics for the first ``n_trees`` trees."""

    n_trees: int
    mape: float | None = None
    rmse: float | None = None
    mae: float | None = None


class BoostedTreesModel(Model, Persistent):
    """An ensemble truncated at the lowest holdout MAPE, with the full learning ``curve``.

    ``transform`` adds a ``prediction`` column. It runs in the JVM and requires no shuffle.
    """

    def __init__(
        self,
        ensemble: GBTRegressionModel,
        curve: Sequence[LearningCurvePoint],
        bundles: SlotBundles,
    ):
        super().__init__()
        self.ensemble = ensemble
        self.curve = curve
        self.bundles = bundles

    def curve_table(self, spark: SparkSession) -> DataFrame:
        """Return the learning curve, with ``is_best`` marking the selected number of trees."""
        best_n_trees = self.ensemble.getNumTrees
        return create_small_df(
            spark,
            [(*point, point.n_trees == best_n_trees) for point in self.curve],
            "n_trees int, mape double, rmse double, mae double, is_best boolean",
        )

    def importances(self, layout: DataFrame) -> DataFrame:
        """Return each ``attribute``'s share of the total gain, summed over its feature bundles."""
        spark = layout.sparkSession
        importances = self.ensemble.featureImportances
        shares = zip(
            importances.indices.tolist(), importances.values.tolist(), strict=True
        )
        gains_df = create_small_df(spark, shares, "feature int, share double")
        numeric_features = enumerate(name.removeprefix("z_") for name in NUMBER_COLUMNS)
        bundle_slots = enumerate(
            (slots[0] for slots in self.bundles.slots), start=len(NUMBER_COLUMNS)
        )
        bundles_df = layout.join(
            create_small_df(spark, bundle_slots, "feature int, slot int"),
            "slot",
            "left",
        )
        features_df = create_small_df(
            spark, numeric_features, "feature int, attribute string"
        ).union(bundles_df.select("feature", "column_name"))
        feature_gains_df = features_df.join(gains_df, "feature", "left").fillna(
            {"share": 0.0}
        )
        return feature_gains_df.groupBy("attribute").agg(
            F.sum("share").alias("importance")
        )

    def save_files(self, spark: SparkSession, folder: str) -> "BoostedTreesModel":
        """Save the ensemble, learning curve and feature bundles to ``folder``."""
        self.ensemble.write().overwrite().save(f"{folder}/ensemble")
        write_bytes(spark, f"{folder}/curve.json", json.dumps(self.curve).encode())
        write_bytes(
            spark, f"{folder}/bundles.json", json.dumps(self.bundles.slots).encode()
        )
        return self

    @classmethod
    def load_files(cls, spark: SparkSession, folder: str) -> "BoostedTreesModel":
        """Load a model saved by :meth:`save_files`."""
        points = json.loads(read_bytes(spark, f"{folder}/curve.json"))
        curve = [LearningCurvePoint(*point) for point in points]
        bundles = SlotBundles(json.loads(read_bytes(spark, f"{folder}/bundles.json")))
        return cls(GBTRegressionModel.load(f"{folder}/ensemble"), curve, bundles)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features_df = self.bundles.with_features(dataset)
        price = exp("prediction").alias("prediction")
        return self.ensemble.transform(features_df).select(*dataset.columns, price)


class BoostedTrees(Estimator):
    """Gradient boosting estimator for examples with ``split``, ``price`` and ``copies`` columns.

    ``first_slots`` gives the start of each attribute's one-hot slot range, in which a row has at
    most one active slot. If omitted, slots are not bundled. Levels with too few rows to fill a leaf
    are treated as unseen.

    If ``folder`` is set, blocks are checkpointed there and training resumes from any saved blocks.
    The fitted trees do not depend on row order or partitioning.
    """

    def __init__(
        self,
        slots: int,
        settings: TreeSettings = TreeSettings(),
        seed: int = SEED,
        folder: str | None = None,
        first_slots: Sequence[int] | None = None,
    ):
        super().__init__()
        self.slots = slots
        self.settings = settings
        self.seed = seed
        self.folder = folder
        self.first_slots = first_slots

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        settings = self.settings
        spark = dataset.sparkSession
        priced_df = dataset.filter("price > 0")
        is_training = col("split") == TRAIN
        if not (n_rows := priced_df.filter(is_training).count()):
            raise ValueError("There are no training rows with a positive price")
        first_slots = self.first_slots or range(self.slots)
        bundles = SlotBundles.fit(
            priced_df.filter(is_training),
            n_rows,
            first_slots,
            settings.common_levels,
            settings.min_leaf_rows,
        )
        columns = ["split", "price", "copies", "numbers", "hot_slots", "features"]
        df = bundles.with_features(priced_df).select(*columns, lit(0.0).alias("margin"))

        blocks = self._saved_blocks(spark)
        holdout_path = None
        curve = [point for block in blocks for point in block.curve]
        if blocks:
            df = _update_margins(
                df, _merge_ensembles(spark, [block.ensemble for block in blocks])
            )
        holdout_df = df.filter(col("split") == HOLDOUT).drop("numbers", "hot_slots")
        train_data = BinnedRows(df.filter(is_training), bundles, first_slots, self.seed)
        with closing(train_data):
            while self._goes_on(curve):
                previous_path, holdout_path = (
                    holdout_path,
                    storage.new_intermediate_path(spark),
                )
                holdout_df = save_table(holdout_df, holdout_path, "margins")
                if previous_path:
                    storage.delete_owned_path(spark, previous_path)
                ensemble = self._fit_block(train_data, len(curve))
                points = _compute_learning_curve(ensemble, holdout_df, len(curve))
                blocks.append(BoostedTreesModel(ensemble, points, bundles))
                if self.folder and self._goes_on([*curve, *points]):
                    blocks[-1].save_files(spark, self._block_folder(len(blocks)))
                    storage.mark_done(spark, self._block_folder(len(blocks)))
                holdout_df, curve = _update_margins(holdout_df, ensemble), [
                    *curve,
                    *points,
                ]

        curve = curve[: find_early_stopping_point(curve, settings.patience)]
        evaluated_points = [point for point in curve if point.mape is not None]
        best = min(evaluated_points, key=lambda point: point.mape, default=curve[-1])
        ensembles = [block.ensemble for block in blocks]
        return BoostedTreesModel(
            _merge_ensembles(spark, ensembles, slice(best.n_trees)), curve, bundles
        )

    def _goes_on(self, curve: Sequence[LearningCurvePoint]) -> bool:
        settings = self.settings
        return len(curve) < settings.max_trees and not find_early_stopping_point(
            curve, settings.patience
        )

    def _fit_block(
        self, train_data: BinnedRows, n_prior_trees: int
    ) -> GBTRegressionModel:
        """Fit the next block of trees, continuing from the current training margins.

        The model's first tree minimizes squared error and has weight 1. Later trees minimize
        absolute error, so they are fitted to the signs of the residuals.
        """
        settings, trees, weights = self.settings, [], []
        end = min(n_prior_trees + settings.block_trees, settings.max_trees)
        # Send each tree to the JVM in the background while the executors grow the next one.
        with ThreadPoolExecutor(1) as pool:
            for tree_idx in range(n_prior_trees, end):
                tree = train_data.grow(
                    settings.depth, settings.min_leaf_rows, on_signs=tree_idx > 0
                )
                trees.append(pool.submit(train_data.member, tree))
                weights.append(float(settings.rate) if tree_idx else 1.0)
                train_data.add(tree, settings.depth, weights[-1])
        return train_data.ensemble([future.result() for future in trees], weights)

    def _saved_blocks(self, spark: SparkSession) -> list[BoostedTreesModel]:
        blocks = []
        if self.folder:
            layout = {"slots": self.slots, "first_slots": self.first_slots}
            storage.record_or_validate_settings(
                spark, self.folder, asdict(self.settings) | layout | {"seed": self.seed}
            )
            while storage.is_done(spark, folder := self._block_folder(len(blocks) + 1)):
                blocks.append(BoostedTreesModel.load_files(spark, folder))
        return blocks

    def _block_folder(self, block_number: int) -> str:
        return f"{self.folder}/block_{block_number}"


def find_early_stopping_point(
    curve: Sequence[LearningCurvePoint], patience: int
) -> int | None:
    """Return the tree count at which MAPE has not improved for ``patience`` trees, or None."""
    best_mape, best_n_trees = float("inf"), 0
    for point in curve:
        if point.mape is not None and point.mape < best_mape:
            best_mape = point.mape
            best_n_trees = point.n_trees
        elif point.n_trees - best_n_trees >= patience:
            return point.n_trees
    return None


def _merge_ensembles(
    spark: SparkSession,
    ensembles: Sequence[GBTRegressionModel],
    tree_slice: slice = slice(None),
) -> GBTRegressionModel:
    """Concatenate ensembles into one model, keeping only the trees in ``tree_slice``.

    Calls the JVM constructor directly because PySpark does not expose it.
    """
    regression = spark._jvm.org.apache.spark.ml.regression
    gateway = spark.sparkContext._gateway
    weighted_trees = [
        pair
        for model in ensembles
        for pair in zip(model._java_obj.trees(), model.treeWeights)
    ]
    trees = gateway.new_array(
        regression.DecisionTreeRegressionModel, len(weighted_trees[tree_slice])
    )
    weights = gateway.new_array(spark._jvm.double, len(trees))
    for i, (tree, weight) in enumerate(weighted_trees[tree_slice]):
        trees[i], weights[i] = tree, weight
    uid = ensembles[0].uid
    n_features = ensembles[0].numFeatures
    return GBTRegressionModel(
        regression.GBTRegressionModel(uid, trees, weights, n_features)
    )


def _update_margins(df: DataFrame, ensemble: GBTRegressionModel) -> DataFrame:
    """Add the ensemble's prediction to each row's ``margin``."""
    margin = col("margin") + col("prediction")
    return ensemble.transform(df).withColumn("margin", margin).select(*df.columns)


def _compute_learning_curve(
    block: GBTRegressionModel, holdout_df: DataFrame, n_prior_trees: int
) -> list[LearningCurvePoint]:
    """Compute holdout metrics after each tree of a block in one pass, starting from ``margin``."""
    terms = [col("margin")]
    for tree_idx, (tree, weight) in enumerate(
        zip(block.trees, block.treeWeights, strict=True)
    ):
        holdout_df = tree.setPredictionCol(f"tree_{tree_idx}").transform(holdout_df)
        terms.append(col(f"tree_{tree_idx}") * weight)
    margins = list(accumulate(terms))[1:]
    staged_df = holdout_df.select("price", "copies", posexplode(array(*margins)))
    abs_error = F.abs(exp("col") - col("price"))
    copies = col("copies")
    errors = abs_error / col("price"), abs_error**2, abs_error
    mape, mse, mae = (F.sum(copies * error) / F.sum(copies) for error in errors)
    metrics = dict(staged_df.groupBy("pos").agg(struct(mape, sqrt(mse), mae)).collect())
    return [
        LearningCurvePoint(n_prior_trees + i + 1, *metrics.get(i, ()))
        for i in range(len(margins))
    ]
