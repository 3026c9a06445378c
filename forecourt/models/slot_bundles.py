"""Feature vectors for tree models: numeric features followed by bundled categorical levels.

Spark ML stores four bytes per feature per row, however sparse the vector. The levels of an attribute
are mutually exclusive, so many can share one categorical feature losslessly (exclusive feature
bundling; Ke et al., "LightGBM", 2017). Only long-tail levels are combined, since frequent levels
give better predictions with their own indicator features.
"""

from bisect import bisect
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    flatten,
    get,
    lit,
    split,
    transform,
    zeroifnull,
)

from forecourt.operators.training_sets import NUMBER_COLUMNS

SLOTS_PER_BUNDLE = 63


@dataclass(frozen=True)
class SlotBundles:
    """Groups of mutually exclusive one-hot ``slots``, each encoded as a single feature.

    The feature value is the 1-based position of the row's active slot in the bundle, or 0 if none.
    """

    slots: Sequence[Sequence[int]]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        n_rows: int,
        attribute_offsets: Sequence[int],
        common_levels: int,
        min_leaf_rows: int,
    ) -> "SlotBundles":
        """Keep each attribute's ``common_levels`` most frequent slots separate and bundle the rest.

        ``attribute_offsets`` holds each attribute's first slot, in ascending order. Slots that cannot
        split the ``n_rows`` of ``train_df`` into two leaves of at least ``min_leaf_rows`` are
        dropped, since a tree cannot use them.
        """
        counts_df = (
            train_df.select(explode("hot_slots").alias("slot")).groupBy("slot").count()
        )
        usable_df = counts_df.filter(
            col("count").between(min_leaf_rows, n_rows - min_leaf_rows)
        )
        slots_by_attribute = defaultdict(list)
        bundles = []
        for slot, _ in sorted(
            usable_df.collect(), key=lambda row: (-row["count"], row["slot"])
        ):
            slots_by_attribute[bisect(attribute_offsets, slot)].append(slot)
        for slots in slots_by_attribute.values():
            bundles += batched(slots[:common_levels], 1)
            # Spark rejects a categorical feature with more categories than there are rows.
            bundles += batched(slots[common_levels:], min(SLOTS_PER_BUNDLE, n_rows - 1))
        return cls(sorted(map(list, bundles)))

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return len(NUMBER_COLUMNS) + len(self.slots)

    def with_features(self, examples_df: DataFrame) -> DataFrame:
        """Add a ``features`` vector assembled from the ``numbers`` and ``hot_slots`` columns."""
        numeric_cols = {
            name: col("numbers")[i] for i, name in enumerate(NUMBER_COLUMNS)
        }
        df = examples_df.withColumns(numeric_cols)
        input_cols = list(numeric_cols)
        if self.slots:
            vocabulary = list(map(str, range(len(self.slots))))
            vectorizer = CountVectorizerModel.from_vocabulary(
                vocabulary, "_tallies", "_places"
            )
            df = vectorizer.transform(df.withColumn("_tallies", self._tallies()))
            input_cols.append("_places")
        return VectorAssembler(inputCols=input_cols, outputCol="features").transform(df)

    def _tallies(self) -> Column:
        """Build a token array that repeats each bundle ID as many times as its feature value.

        Counting tokens is the only way to build a sparse vector in Spark without a Python UDF.
        """
        bundle_ids, positions = (
            [0] * (max(map(max, self.slots)) + 1) for _ in range(2)
        )
        for bundle_id, slots in enumerate(self.slots):
            for position, slot in enumerate(slots, start=1):
                bundle_ids[slot], positions[slot] = bundle_id, position

        def lookup(table: list[int], slot: Column) -> Column:
            return get(split(lit(" ".join(map(str, table))), " "), slot)

        def repeat_bundle_id(slot: Column) -> Column:
            position = zeroifnull(lookup(positions, slot).cast("int"))
            return array_repeat(lookup(bundle_ids, slot), position)

        return flatten(transform("hot_slots", repeat_bundle_id))
