"""Partitioning helpers that balance work across tasks for small or skewed inputs."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    sqrt,
)

from forecourt.sources.storage import materialize, get_input_bytes

# Session config key for the maximum on-disk size, in bytes, of an aggregate processed by one task.
SINGLE_TASK_LIMIT_SETTING = "spark.forecourt.maxSingleTaskBytes"
DEFAULT_SINGLE_TASK_LIMIT = 2 << 20

_SMALL_BYTES_PER_CORE = 16 << 20
_UNPROBED_BYTES_PER_CORE = 4 << 20
_BYTES_PER_SPLIT = 128 << 20
# A shuffle is worth its cost once an input split exceeds this multiple of the mean rows per core.
_MAX_SKEW_FACTOR = 1.5
_COPIES_SKEW_THRESHOLD = 1000


def spread(df: DataFrame, min_tasks: int = 0) -> DataFrame:
    """Repartition across all cores, and at least ``min_tasks`` tasks, before costly per-row work.

    An input large enough to already have that many splits is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if get_input_bytes(df) > max(
        _SMALL_BYTES_PER_CORE * cores, _BYTES_PER_SPLIT * min_tasks
    ):
        return df
    return df.repartition(max(math.ceil(min_tasks / cores), 1) * cores)


def rebalance_scan(df: DataFrame) -> DataFrame:
    """Like :func:`spread`, but for a file scan that may contain many duplicate rows.

    Duplicates compress to almost nothing, so one split can hold a third of a large table's rows.
    A row count per split, which reads no columns, determines whether the skew warrants a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if get_input_bytes(df) <= _UNPROBED_BYTES_PER_CORE * cores:
        return df.repartition(cores)
    split_counts = df.groupBy(spark_partition_id()).count()
    num_splits, max_rows, total_rows = split_counts.agg(
        count("*"), F.max("count"), F.sum("count")
    ).head()
    if num_splits and max_rows > _MAX_SKEW_FACTOR * total_rows / cores:
        return df.repartition(math.ceil(num_splits / cores) * cores)
    return df


def fits_one_task(df: DataFrame) -> bool:
    """Check if a materialized table is too small to benefit from parallel processing."""
    limit = df.sparkSession.conf.get(
        SINGLE_TASK_LIMIT_SETTING, str(DEFAULT_SINGLE_TASK_LIMIT)
    )
    return get_input_bytes(df) <= int(limit)


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Materialize an aggregate. If small, coalesce it to one partition to avoid later shuffles."""
    df = materialize(summary)
    return df.coalesce(1) if fits_one_task(df) else df


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and count them in ``copies``. Duplicates are combined before the shuffle."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index.

    Heavily duplicated rows are split into chunks and distributed across tasks; other rows are not
    shuffled. ``df`` is scanned twice, so it should be materialized.
    """
    copies, start = col("copies"), col("_start")
    # The square root keeps both the chunk count and the chunk size small for any number of copies.
    chunk_size = greatest(ceil(sqrt(copies)), lit(_COPIES_SKEW_THRESHOLD))
    non_skewed_df = df.filter(copies <= _COPIES_SKEW_THRESHOLD).withColumn(
        "_start", lit(0).cast("bigint")
    )
    skewed_df = (
        df.filter(copies > _COPIES_SKEW_THRESHOLD)
        .withColumn("_start", explode(sequence(lit(0), copies - 1, chunk_size)))
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    copy_indices = sequence(start, least(start + chunk_size, copies) - 1)
    return (
        non_skewed_df.unionByName(skewed_df)
        .withColumn("copy", explode(copy_indices))
        .drop("_start", "copies")
    )
