"""Deterministic sampling and holdout splits based on a hash of each listing's key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from forecourt.functions.draws import (
    HOLDOUT_PERCENT,
    SEED,
    hash_fraction,
    is_held_out,
    hash_sort_key,
)
from forecourt.operators.cleaning import SCORING
from forecourt.operators.ordering import ranked
from forecourt.sources.tables import create_small_df

TRAIN = "train"
HOLDOUT = "holdout"
SCORE = "score"
_CANDIDATES_PER_DRAW = 100


def with_holdout(
    df: DataFrame,
    key_col: str = "sell_id",
    percent: int = HOLDOUT_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``, holding out about ``percent`` of the keys. New data never reassigns a key."""
    is_holdout = is_held_out(col(key_col), percent, seed)
    return df.withColumn("split", when(is_holdout, HOLDOUT).otherwise(TRAIN))


def with_model_split(
    listings: DataFrame, percent: int = HOLDOUT_PERCENT, seed: int = SEED
) -> DataFrame:
    """Split tagged listings into train, holdout and scoring rows. Scoring rows get a null price."""
    is_scoring = col("sample") == SCORING
    return with_holdout(listings, "sell_id", percent, seed).withColumns(
        {
            "split": when(is_scoring, SCORE).otherwise(col("split")),
            "price": when(~is_scoring, col("price")),
        }
    )


def exact_holdout(
    df: DataFrame,
    key_col: str = "sell_id",
    percent: int = HOLDOUT_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Rank distinct keys by hash into ``place`` and hold out the first ``percent`` of them."""
    keys = _with_shuffle_key(df.select(key_col), key_col, seed)
    is_holdout = (col("rank") - 1) * 100 < col("total") * percent
    return ranked(keys, [], ["shuffle_key", key_col]).select(
        key_col,
        col("rank").alias("place"),
        when(is_holdout, HOLDOUT).otherwise(TRAIN).alias("split"),
    )


def sample_rows(
    df: DataFrame, sample_size: int, key_col: str = "sell_id", seed: int = SEED
) -> DataFrame:
    """Take a small sample of up to ``sample_size`` distinct rows, numbered from 1 in ``draw``.

    The sample consists of the rows with the lowest hashes, so only rows below a hash threshold are
    shuffled. If too few remain after deduplication, the threshold is raised until there are enough.
    """
    n_rows = df.count()
    n_candidates = _CANDIDATES_PER_DRAW * sample_size
    while True:
        is_candidate = hash_fraction(col(key_col), seed) * n_rows < n_candidates
        sampled_rows = (
            _with_shuffle_key(df.filter(is_candidate), key_col, seed)
            .orderBy("shuffle_key", key_col)
            .head(sample_size)
        )
        if len(sampled_rows) == sample_size or n_candidates >= n_rows:
            break
        n_candidates *= _CANDIDATES_PER_DRAW
    numbered_rows = [
        (*row[:-1], row_number) for row_number, row in enumerate(sampled_rows, start=1)
    ]
    return create_small_df(
        df.sparkSession, numbered_rows, f"{df.schema.toDDL()}, draw int"
    )


def _with_shuffle_key(df: DataFrame, key_col: str, seed: int) -> DataFrame:
    return df.distinct().withColumn("shuffle_key", hash_sort_key(col(key_col), seed))
