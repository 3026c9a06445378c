"""Skew-aware joins between large DataFrames and lookup tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    struct,
    xxhash64,
)

from forecourt.sources.storage import materialize, get_input_bytes, count_input_rows

# Session config key for the maximum on-disk size, in bytes, of a broadcast table.
BROADCAST_LIMIT_SETTING = "spark.forecourt.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 << 20
# Minimum bytes per row counted against the broadcast limit, regardless of compression.
_LEAST_ROW_BYTES = 32
# Fraction of rows sampled to detect skewed keys. Affects only partitioning, never the join result.
_KEY_SAMPLE_FRACTION = 0.02
# Bloom filter size in 64-bit words. Gives a 1% false positive rate at 5 million keys.
_BLOOM_FILTER_WORDS = 1 << 20


def fits_broadcast(df: DataFrame) -> bool:
    """Check if a materialized table, or a subset or aggregate of one, fits the broadcast limit."""
    limit = _get_broadcast_limit(df.sparkSession)
    return (
        get_input_bytes(df) <= limit
        and count_input_rows(df) * _LEAST_ROW_BYTES <= limit
    )


def select_broadcast_subset(
    df: DataFrame, frequency: Column, row_bytes: Column
) -> DataFrame:
    """Select the most frequently used rows of a materialized table that fit the broadcast limit.

    Rows are bucketed by floor(log2(frequency)), and only complete buckets are included.
    """
    bucket = floor(log2(frequency))
    size = greatest(row_bytes, lit(_LEAST_ROW_BYTES))
    remaining_bytes = _get_broadcast_limit(df.sparkSession)
    for bucket_id, num_bytes in sorted(
        df.groupBy(bucket).agg(F.sum(size)).collect(), reverse=True
    ):
        if (remaining_bytes := remaining_bytes - num_bytes) < 0:
            return df.filter(bucket > bucket_id)
    return df


def ensure_size_estimate(summary: DataFrame) -> DataFrame:
    """Materialize an aggregate so :func:`lookup` knows its size, unless its sources are small."""
    return summary if fits_broadcast(summary) else materialize(summary)


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized lookup table using an inner join or any left join type.

    ``lookup_df`` must not be skewed itself. It is broadcast if it fits the broadcast limit.
    Otherwise both sides are shuffled by key, except for skewed keys: their rows are repartitioned
    round-robin, and only the few matching lookup rows are broadcast. If each partition of
    ``lookup_df`` fits the limit, a shuffle hash join is used to avoid sorting.
    """
    spark, keys = df.sparkSession, list(keys)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    strategy = (
        "shuffle_hash"
        if get_input_bytes(lookup_df) <= num_partitions * _get_broadcast_limit(spark)
        else "merge"
    )
    # Wrap the join key in a struct so that null keys can also be detected as skewed.
    join_key = struct(*keys)
    skewed_keys = materialize(
        _find_skewed_keys(df.select(join_key.alias("_probe")), num_partitions)
    )
    if skewed_keys.isEmpty():
        return df.join(lookup_df.hint(strategy), keys, how)

    def filter_by_skew(input_df: DataFrame, join_type: str) -> DataFrame:
        return input_df.join(
            broadcast(skewed_keys), join_key == skewed_keys["_probe"], join_type
        )

    non_skewed_result = filter_by_skew(df, "left_anti").join(
        lookup_df.hint(strategy), keys, how
    )
    # Unlike salting by row number, round-robin repartitioning is deterministic across task retries.
    skewed_df = filter_by_skew(df, "left_semi").repartition(num_partitions)
    return non_skewed_result.union(
        skewed_df.join(broadcast(filter_by_skew(lookup_df, "left_semi")), keys, how)
    )


def sparse_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left :func:`lookup` optimized for large rows with a low match rate.

    If ``lookup_df`` is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
    only the rows that pass it are shuffled. In that case ``df`` is scanned twice.
    """
    if fits_broadcast(lookup_df):
        return lookup(df, lookup_df, keys, "left")
    word_index = pmod(xxhash64(*keys), lit(_BLOOM_FILTER_WORDS)).alias("_word")
    one = lit(1).cast("bigint")
    hashes = (F.hash(lit(seed), *keys) for seed in range(3))
    bit1, bit2, bit3 = (
        call_function("shiftleft", one, key_hash) for key_hash in hashes
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = materialize(
        lookup_df.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    )
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    probed_df = df.select("*", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    candidate_df, unmatched_df = (
        probed_df.filter(cond).select(*df.columns) for cond in (may_match, ~may_match)
    )
    return lookup(candidate_df, lookup_df, keys, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def _find_skewed_keys(keys_df: DataFrame, num_partitions: int) -> DataFrame:
    """Find keys that exceed one partition's share of the sampled rows.

    There are always fewer than ``num_partitions`` such keys.
    """
    counts = keys_df.sample(_KEY_SAMPLE_FRACTION, seed=0).groupBy("_probe").count()
    total = counts.select(F.sum("count")).scalar()
    return counts.filter(col("count") > total / num_partitions).select("_probe")
