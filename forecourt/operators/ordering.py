"""Ranks and running totals over groups of any size.

A plain window sorts each group in a single task, so it is used only for materialized tables known
to be small. Larger tables are range-partitioned by sort order into partitions of similar size. Each
partition is processed by its own task, and its offset is computed from just one subtotal per
partition and group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from forecourt.operators.partitions import fits_one_task
from forecourt.sources.storage import materialize

SortOrder = Sequence[str | Column]

# Identifies the rows of one group within one range partition.
_RANGE_KEY = ["_group", "_range"]


def ranked(
    rows: DataFrame, groups: Sequence[str], order: SortOrder, limit: int | None = None
) -> DataFrame:
    """Add a consecutive 1-based ``rank`` and the group's row count, ``total``.

    If ``limit`` is set, only ranks up to it are kept. ``order`` must have no ties within a group.
    """
    df = materialize(rows)
    if fits_one_task(df):
        counts = _running_totals_single_partition(df, groups, order, lit(1))
    else:
        counts = _running_counts_by_range(df, groups, order)
    ranked_df = counts.select(
        *rows.columns, (col("preceding") + 1).alias("rank"), "total"
    )
    return ranked_df if limit is None else ranked_df.filter(col("rank") <= limit)


def running_totals(
    df: DataFrame, groups: Sequence[str], order: SortOrder, weight: str
) -> DataFrame:
    """Add the sum of ``weight`` over the group's prior rows (``preceding``) and all (``total``).

    ``df`` should be materialized, and ``order`` must have no ties within a group.
    """
    if fits_one_task(df):
        return _running_totals_single_partition(df, groups, order, col(weight))
    partitioned_df = _materialize_ranges(df.repartitionByRange(*groups, *order), groups)
    subtotals = partitioned_df.groupBy(*_RANGE_KEY).agg(F.sum(weight).alias("subtotal"))
    preceding = col("_offset") + _sum_preceding(
        col(weight), Window.partitionBy(*_RANGE_KEY), order
    )
    joined_df = partitioned_df.join(_placed(subtotals), _RANGE_KEY)
    return joined_df.select(*df.columns, preceding.alias("preceding"), "total")


def _running_totals_single_partition(
    df: DataFrame, groups: Sequence[str], order: SortOrder, weight: Column
) -> DataFrame:
    """Compute running totals in a single partition, where no offsets are needed."""
    window = Window.partitionBy("_range", *groups)
    totals = {
        "preceding": _sum_preceding(weight, window, order),
        "total": F.sum(weight).over(window),
    }
    coalesced_df = df.coalesce(1).withColumn("_range", spark_partition_id())
    return coalesced_df.withColumns(totals).drop("_range")


def _running_counts_by_range(
    df: DataFrame, groups: Sequence[str], order: SortOrder
) -> DataFrame:
    """Compute running row counts. Assigning row IDs after the sort avoids a second shuffle."""
    sorted_df = df.repartitionByRange(*groups, *order).sortWithinPartitions(
        *groups, *order
    )
    partitioned_df = _materialize_ranges(
        sorted_df.withColumn("_place", monotonically_increasing_id()), groups
    )
    subtotals = partitioned_df.groupBy(*_RANGE_KEY).agg(
        count("*").alias("subtotal"), F.min("_place").alias("_first_place")
    )
    preceding = col("_offset") + col("_place") - col("_first_place")
    return partitioned_df.join(_placed(subtotals), _RANGE_KEY).withColumn(
        "preceding", preceding
    )


def _materialize_ranges(partitioned_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add ``_range`` and ``_group``, materializing to keep the sampled range boundaries stable."""
    materialized_df = materialize(
        partitioned_df.withColumn("_range", spark_partition_id())
    )
    # A struct join key makes the join null-safe.
    return materialized_df.withColumn("_group", struct(*groups) if groups else lit(0))


def _placed(subtotals: DataFrame) -> DataFrame:
    """Add each range partition's ``_offset`` within its group, and the group's ``total``."""
    window = Window.partitionBy("_group")
    offset = _sum_preceding(col("subtotal"), window, ["_range"])
    return subtotals.withColumns(
        {"_offset": offset, "total": F.sum("subtotal").over(window)}
    )


def _sum_preceding(weight: Column, window: WindowSpec, order: SortOrder) -> Column:
    running_window = window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum(weight).over(running_window) - weight
