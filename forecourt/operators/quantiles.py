"""Exact and approximate quantiles, and summary statistics based on them.

Spark's exact ``percentile`` keeps all of a group's distinct values in one task's memory. The exact
operators here derive quantiles from cumulative value counts instead, so a single group can be as
large as the whole table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    first,
    floor,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from forecourt.functions.numbers import finite, sum_columns
from forecourt.operators.joins import lookup, ensure_size_estimate
from forecourt.operators.ordering import running_totals
from forecourt.operators.partitions import materialize_summary
from forecourt.operators.reshape import unpivot_measures

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Materialize the ``count`` of each distinct finite ``value`` per group."""
    return materialize_summary(
        _finite_values(df, group_cols, value_col).groupBy(*group_cols, "value").count()
    )


def medians(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return the count ``n`` and exact ``median`` of each group's finite values."""
    return _summarize_counts(
        value_counts(df, group_cols, value_col), group_cols
    ).select(*group_cols, "n", "median")


def describe(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute count, mean, sample stddev, range, quartiles, fences and outlier flags per group."""
    values, summary_aggs = _values_with_summary(df, group_cols, value_col)
    sum_sq = F.sum(col("count") * (col("value") - col("mean")) ** 2)
    summary = values.groupBy(*group_cols).agg(*summary_aggs, sum_sq.alias("squares"))
    return summary.select(
        *group_cols,
        "n",
        "mean",
        sqrt(try_divide("squares", col("n") - 1)).alias("stddev"),
        "min_value",
        *QUARTILES,
        "max_value",
        "low_fence",
        "high_fence",
        (col("min_value") < col("low_fence")).alias("low_outliers"),
        (col("max_value") > col("high_fence")).alias("high_outliers"),
    )


def box_stats(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute box plot statistics per group: quartiles, whiskers and outlier count."""
    values, summary_aggs = _values_with_summary(df, group_cols, value_col)
    is_inlier = col("value").between(col("low_fence"), col("high_fence"))
    stats = values.groupBy(*group_cols).agg(
        *summary_aggs,
        F.min(when(is_inlier, col("value"))).alias("low_whisker"),
        F.max(when(is_inlier, col("value"))).alias("high_whisker"),
        F.sum(when(is_inlier, 0).otherwise(col("count"))).alias("n_outliers"),
    )
    return stats.select(
        *group_cols, "n", *QUARTILES, "low_whisker", "high_whisker", "n_outliers"
    )


def box_outliers(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return rows strictly outside their group's IQR fences, with the fences and their ``side``."""
    summary = _summarize_counts(value_counts(df, group_cols, value_col), group_cols)
    fences = ensure_size_estimate(
        summary.select(*group_cols, "low_fence", "high_fence")
    )
    value = finite(col(value_col))
    side = when(value < col("low_fence"), "low").when(value > col("high_fence"), "high")
    return (
        lookup(df, fences, group_cols)
        .withColumn("side", side)
        .filter(col("side").isNotNull())
    )


def fill_with_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute null and non-finite values with the column median and count them in ``n_missing``."""
    medians_df = medians(unpivot_measures(df, columns), ["measure"], "value")
    median_by_column = {row["measure"]: row["median"] for row in medians_df.collect()}
    values = {name: finite(col(name)) for name in columns}
    n_missing = sum_columns(*(value.isNull().cast("int") for value in values.values()))
    imputed = {
        name: coalesce(value, lit(median_by_column.get(name)))
        for name, value in values.items()
    }
    return df.withColumn("n_missing", n_missing).withColumns(imputed)


def approx_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rank_error: float = 0.005
) -> DataFrame:
    """Approximate :func:`medians` in one pass, with a rank error of at most ``rank_error * n``."""
    estimate = percentile_approx("value", 0.5, _sketch_accuracy(rank_error))
    values = _finite_values(df, group_cols, value_col)
    return values.groupBy(*group_cols).agg(
        count("*").alias("n"), estimate.alias("median")
    )


def approx_describe(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute the exact count and range plus approximate quartiles and IQR fences in one pass."""
    estimates = percentile_approx(
        "value", list(QUARTILES.values()), _sketch_accuracy(rank_error)
    )
    summary = (
        _finite_values(df, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n"), *_min_max_aggregates(), estimates.alias("estimates")
        )
    )
    quartiles = [
        col("estimates")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return _with_fences(
        summary.select(*group_cols, "n", "min_value", *quartiles, "max_value")
    )


def _sketch_accuracy(rank_error: float) -> int:
    # Merging many partial sketches loses precision, so request extra accuracy.
    return round(5 / rank_error)


def _finite_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    values = df.select(*group_cols, finite(col(value_col)).alias("value"))
    return values.filter(col("value").isNotNull())


def _min_max_aggregates() -> list[Column]:
    return [F.min("value").alias("min_value"), F.max("value").alias("max_value")]


def _with_fences(quartiles: DataFrame) -> DataFrame:
    iqr_margin = (col("q3") - col("q1")) * IQR_MULTIPLIER
    return quartiles.withColumns(
        {"low_fence": col("q1") - iqr_margin, "high_fence": col("q3") + iqr_margin}
    )


def _quantile(probability: float) -> Column:
    """Build an aggregate over running totals that interpolates at ``probability * (n - 1)``."""
    position = (col("total") - 1) * probability
    lower, upper = (
        F.max(when(col("preceding") <= index, col("value")))
        for index in (floor(position), ceil(position))
    )
    weight = F.max(position % 1)
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)


def _summarize_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    quartiles = [
        _quantile(probability).alias(name) for name, probability in QUARTILES.items()
    ]
    mean = F.sum(col("value") * (col("count") / col("total")))
    return _with_fences(
        running_totals(counts, group_cols, ["value"], "count")
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("n"),
            mean.alias("mean"),
            *_min_max_aggregates(),
            *quartiles,
        )
    )


def _values_with_summary(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> tuple[DataFrame, list[Column]]:
    """Return value counts joined to group summaries, and aggregates that retain the summaries."""
    counts = value_counts(df, group_cols, value_col)
    # A struct join key makes the join null-safe.
    join_key = struct(lit(0), *group_cols)
    summary = ensure_size_estimate(
        _summarize_counts(counts, group_cols)
        .withColumn("_key", join_key)
        .drop(*group_cols)
    )
    summary_aggs = [
        first(name).alias(name) for name in summary.columns if name != "_key"
    ]
    return lookup(counts.withColumn("_key", join_key), summary, ["_key"]), summary_aggs
