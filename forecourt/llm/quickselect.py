"""Find a DataFrame's k-th smallest key without sorting or shuffling rows (Hoare, "Find", 1961)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    lit,
    size,
    struct,
    xxhash64,
)

PIVOTS_PER_ROUND = 63


def kth_smallest_key(
    df: DataFrame, key: Column, k: int, n_pivots: int = PIVOTS_PER_ROUND
) -> Column:
    """Return the ``k``-th smallest value (1-based) of the struct ``key`` as a literal.

    ``df`` must be materialized. Each round samples random pivots from the remaining keys and
    counts exactly how many keys are below, equal to and above each pivot. If the target key is not
    a pivot, the search continues between the two pivots around it. Duplicate keys are allowed.
    Tasks emit only pivots and counts.
    """
    keys_df, key = df.select(key.alias("key")), col("key")
    key_type = keys_df.schema["key"].dataType.simpleString()
    for seed in count():
        rows = (
            keys_df.orderBy(xxhash64(lit(seed), key))
            .limit(n_pivots)
            .orderBy(key)
            .collect()
        )
        pivots = [struct(*map(lit, row["key"])).cast(key_type) for row in rows]
        pivot_array = array(*pivots).cast(f"array<{key_type}>")
        bucket = size(F.filter(pivot_array, lambda pivot: pivot < key))
        counts = (
            keys_df.groupBy(bucket, array_contains(pivot_array, key)).count().collect()
        )
        for bucket_index, is_pivot, n_rows in sorted(counts):
            if 1 <= k <= n_rows:
                break
            k -= n_rows
        else:
            raise ValueError("k must lie between 1 and the number of rows")
        if is_pivot:
            return pivots[bucket_index]
        if bucket_index > 0:
            keys_df = keys_df.filter(key > pivots[bucket_index - 1])
        if bucket_index < len(pivots):
            keys_df = keys_df.filter(key < pivots[bucket_index])
