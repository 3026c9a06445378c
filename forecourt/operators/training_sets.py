"""Encoded training, holdout and scoring datasets shared by all trained models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from forecourt.functions.draws import SEED
from forecourt.operators.cleaning import clean_listings
from forecourt.operators.encoding import (
    Z_SCORE_COLUMNS,
    FeatureEncoder,
    FeatureEncoding,
)
from forecourt.operators.partitions import deduplicate_with_counts
from forecourt.operators.splits import TRAIN, with_model_split
from forecourt.sources.storage import is_done, load_table, save_table, table_path

NUMBER_COLUMNS = (*Z_SCORE_COLUMNS, "has_ownership")
EXAMPLE_KEY = ["split", "sell_id"]
_TABLE = "training_sets"


@dataclass(frozen=True)
class TrainingSets:
    """Encoded listings, partitioned by ``split``, and the fitted encoding that produced them."""

    rows: DataFrame
    encoding: FeatureEncoding

    @classmethod
    def build(
        cls,
        train: DataFrame,
        test: DataFrame,
        folder: str,
        seed: int = SEED,
        fit_on_training_only: bool = False,
    ) -> "TrainingSets":
        """Clean, split and encode raw listings, and write the datasets and encoding to ``folder``.

        By default the encoding is fitted on all rows, so every category has a one-hot index.
        Fitting it on the training split only prevents data leakage from the other splits.
        """
        listings = with_model_split(clean_listings(train, test), seed=seed)
        fit_df = (
            listings.filter(col("split") == TRAIN) if fit_on_training_only else listings
        )
        encoding = FeatureEncoder().fit(fit_df).save_files(train.sparkSession, folder)
        encoded = encoding.transform(listings).select(
            *EXAMPLE_KEY, "price", *NUMBER_COLUMNS, "hot_slots"
        )
        return cls(
            save_table(encoded, folder, _TABLE, partition_by=["split"]), encoding
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TrainingSets":
        """Load the datasets and encoding written by :meth:`build`."""
        return cls(
            load_table(spark, folder, _TABLE), FeatureEncoding.load_files(spark, folder)
        )

    @staticmethod
    def exist(spark: SparkSession, folder: str) -> bool:
        """Return whether :meth:`build` has finished writing to ``folder``."""
        return is_done(spark, table_path(folder, _TABLE))

    def examples(self) -> DataFrame:
        """Return ``price``, ``numbers``, ``hot_slots`` and ``copies`` per split and listing."""
        return with_numbers(deduplicate_with_counts(self.rows))


def with_numbers(encoded: DataFrame) -> DataFrame:
    """Assemble the numeric features of encoded listings into the array column ``numbers``."""
    numeric_features = array(*(col(name).cast("double") for name in NUMBER_COLUMNS))
    return encoded.withColumn("numbers", numeric_features).drop(*NUMBER_COLUMNS)
