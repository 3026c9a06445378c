"""Deterministic hash-based sampling, independent of row order, partitioning and task retries."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

SEED = 42
HOLDOUT_PERCENT = 13


def hash_sort_key(key: Column, seed: int = SEED) -> Column:
    """Return the hex MD5 of ``<seed>:<key>``, for sorting keys in pseudorandom order."""
    return md5(concat(lit(f"{seed}:"), key.cast("string")))


def is_held_out(
    key: Column, percent: int = HOLDOUT_PERCENT, seed: int = SEED
) -> Column:
    """Flag about ``percent`` percent of keys as holdout, each independently of other keys."""
    return _hash_prefix(key, seed) % 100 < percent


def assign_fold(key: Column, num_folds: int, seed: int = SEED) -> Column:
    """Assign the key a zero-based fold index, independently of other keys."""
    return (_hash_prefix(key, seed) % num_folds).cast("int")


def hash_fraction(key: Column, seed: int = SEED) -> Column:
    """Return the key's approximate percent rank in :func:`hash_sort_key` order, in [0, 1)."""
    return _hash_prefix(key, seed) / 16**8


def uniform(*keys: Column) -> Column:
    """Return a uniform value in [0, 1) determined only by the keys."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def _hash_prefix(key: Column, seed: int) -> Column:
    return conv(substring(hash_sort_key(key, seed), 1, 8), 16, 10).cast("bigint")
