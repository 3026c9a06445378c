"""Build model examples by combining each listing's features with its description.

Listings are deduplicated before any join and expanded afterwards, so a heavily duplicated listing
contributes only one row to each join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, when

from forecourt.functions.draws import SEED
from forecourt.operators.cleaning import (
    combine_listings,
    with_features,
    filter_known_owners,
)
from forecourt.operators.corpus import TEXT_KEY, tokenize_texts
from forecourt.operators.encoding import (
    FeatureEncoding,
    compute_scaler_statistics,
    z_score_columns,
)
from forecourt.operators.partitions import deduplicate_with_counts, spread
from forecourt.operators.splits import TRAIN, with_model_split
from forecourt.operators.text_vectors import TextVectorModel
from forecourt.operators.training_sets import EXAMPLE_KEY, NUMBER_COLUMNS, with_numbers
from forecourt.sources.storage import materialize


def split_listings(train: DataFrame, test: DataFrame, seed: int = SEED) -> DataFrame:
    """Combine both tables and add ``split`` and derived features, keeping all input columns."""
    return with_model_split(with_features(combine_listings(train, test)), seed=seed)


def build_text_listings(
    train: DataFrame, test: DataFrame, seed: int = SEED
) -> DataFrame:
    """Build ``words`` and ``numbers`` per distinct listing. Only training rows have a ``price``."""
    listings = split_listings(train, test, seed)
    is_training_row = (col("split") == TRAIN) & col("vladelzy").isNotNull()
    features_df = listings.select(
        *TEXT_KEY,
        when(is_training_row, col("price")).alias("price"),
        array(*z_score_columns(compute_scaler_statistics(listings)).values()).alias(
            "numbers"
        ),
        "description",
    )
    return tokenize_texts(materialize(spread(features_df.dropDuplicates(TEXT_KEY))))


def build_text_examples(
    listings: DataFrame, encoding: FeatureEncoding, text_col: str = "description"
) -> DataFrame:
    """Materialize examples from :func:`split_listings`, keeping the text column to avoid a join."""
    encoded_df = encoding.transform(filter_known_owners(listings))
    examples = encoded_df.select(
        *EXAMPLE_KEY, "price", *NUMBER_COLUMNS, "hot_slots", text_col
    )
    return materialize(spread(with_numbers(deduplicate_with_counts(examples))))


def with_text_vectors(
    examples: DataFrame, vector_model: TextVectorModel, text_col: str = "description"
) -> DataFrame:
    """Add the ``vector`` of a text column, packed as neural network input."""
    return vector_model.with_packed_vectors(examples, text_col)
