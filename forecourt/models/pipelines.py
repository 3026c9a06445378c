"""Stateless transformers that connect the fitted stages of a Spark ML ``PipelineModel``."""

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt.functions.text import tokenize
from forecourt.operators.cleaning import with_features
from forecourt.operators.training_sets import with_numbers
from forecourt.sources.persistence import Persistent


class ListingParser(Transformer, Persistent):
    """Adds the parsed and derived features to raw listings."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_features(dataset)


class NumberAssembler(Transformer, Persistent):
    """Assembles the numeric features of encoded listings into the ``numbers`` array column."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_numbers(dataset)


class DescriptionTokenizer(Transformer, Persistent):
    """Tokenizes ``description`` into a ``words`` column."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("words", tokenize(col("description")))
