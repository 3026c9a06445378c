"""Compute histograms of multiple measures in a single pass.

:func:`count_values` scans the input once. Every histogram type is derived from those counts, so
bins are assigned once per distinct value and several histogram types can share the scan.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    stack,
    when,
)

from forecourt.functions.numbers import shifted_log
from forecourt.operators.joins import lookup, ensure_size_estimate
from forecourt.operators.quantiles import value_counts
from forecourt.operators.reshape import Columns, unpivot_measures

_EXACT_DECIMAL_TYPE = "decimal(36,16)"


def count_values(df: DataFrame, groups: Sequence[str], measures: Columns) -> DataFrame:
    """Materialize the ``count`` of each finite ``value`` per group and ``measure``."""
    return value_counts(
        unpivot_measures(df, measures, groups), [*groups, "measure"], "value"
    )


def fixed_width_histograms(
    counts: DataFrame, groups: Sequence[str], steps: Mapping[str, float | None]
) -> DataFrame:
    """Aggregate each measure's counts into fixed-width bins using exact decimal arithmetic.

    Bin edges lie in [min, max + 1), starting at the minimum, and the last bin includes its right
    edge. Larger values are counted in an overflow row rather than dropped. ``steps`` gives each
    measure's bin width; None means 1% of the range, rounded down to an integer and at least 1.
    """
    keys = [*groups, "measure"]
    values = _filter_measures(counts, list(steps)).withColumn(
        "value", col("value").cast(_EXACT_DECIMAL_TYPE)
    )
    low, high, step, last_edge = (
        col(name) for name in ("low", "high", "step", "last_edge")
    )
    default_step = greatest(_integer_divide(high - low, lit(100)), lit(1))
    span = high - low + 1
    bounds = ensure_size_estimate(
        _compute_bounds(values, keys, col("value"))
        .withColumn(
            "step",
            coalesce(
                _setting_by_measure(steps).cast(_EXACT_DECIMAL_TYPE),
                default_step.cast(_EXACT_DECIMAL_TYPE),
            ),
        )
        .withColumn(
            "last_edge", _integer_divide(span, step) - (span % step == 0).cast("int")
        )
    )
    distance = col("value") - low
    edge_index = _integer_divide(distance, step)
    is_on_last_edge = (
        (edge_index == last_edge) & (distance % step == 0) & (last_edge > 0)
    )
    bin_index = when(is_on_last_edge, last_edge - 1).otherwise(
        least(edge_index, last_edge)
    )
    bins = (
        lookup(values, bounds, keys)
        .groupBy(*keys, low, step, last_edge, bin_index.alias("bin"))
        .agg(F.sum("count").alias("n"))
    )
    return bins.select(
        *keys,
        "bin",
        (low + (col("bin") * step).cast(_EXACT_DECIMAL_TYPE))
        .cast("double")
        .alias("left_edge"),
        (col("bin") == last_edge).alias("is_overflow"),
        "n",
    )


def log_histograms(
    counts: DataFrame,
    groups: Sequence[str],
    scales: Mapping[str, tuple[float | Column, float]],
) -> DataFrame:
    """Count ln(x) in bins whose edges span ln(offset + x); ``scales`` gives offset and step.

    The offset applies only to the edges, so some values fall outside the bin range. They are
    counted with ``kind`` "under" or "over" rather than dropped.
    """
    keys = [*groups, "measure"]
    offset = _setting_by_measure({name: scale[0] for name, scale in scales.items()})
    values = (
        _filter_measures(counts, list(scales))
        .withColumns(
            {"shifted": shifted_log(col("value"), offset), "log": log("value")}
        )
        .filter(col("shifted").isNotNull())
    )
    low, high, step, last_edge, log_value = (
        col(name) for name in ("low", "high", "step", "last_edge", "log")
    )

    def get_edge(index: Column) -> Column:
        return low + index * step

    def find_left_edge_index(value: Column) -> Column:
        # Floating-point division can be off by one relative to the edges from get_edge.
        index = floor((value - low) / step)
        correction = (
            when(get_edge(index) > value, -1)
            .when(get_edge(index + 1) <= value, 1)
            .otherwise(0)
        )
        return index + correction

    bounds = ensure_size_estimate(
        _compute_bounds(values, keys, col("shifted"))
        .withColumn(
            "step",
            _setting_by_measure({name: scale[1] for name, scale in scales.items()}),
        )
        .withColumn("last_edge", find_left_edge_index(high))
        .withColumn(
            "last_edge",
            greatest(last_edge - (get_edge(last_edge) == high).cast("int"), lit(0)),
        )
    )
    bin_index = (
        when(log_value.isNull() | (log_value < low), -1)
        .when((log_value == get_edge(last_edge)) & (last_edge > 0), last_edge - 1)
        .otherwise(least(find_left_edge_index(log_value), last_edge))
    )
    bins = (
        lookup(values, bounds, keys)
        .groupBy(*keys, low, step, last_edge, bin_index.alias("bin"))
        .agg(F.sum("count").alias("n"))
    )
    bin_col = col("bin")
    return bins.select(
        *keys,
        "bin",
        when(bin_col < 0, "under")
        .when(bin_col == last_edge, "over")
        .otherwise("bin")
        .alias("kind"),
        when(bin_col >= 0, get_edge(bin_col)).alias("left_edge"),
        "n",
    )


def raw_and_log_histograms(
    counts: DataFrame, measures: Sequence[str], bins: int = 25
) -> DataFrame:
    """Compute equal-width histograms of x and ln(1 + x) for each measure, including empty bins."""
    keys = ["measure", "form"]
    value = col("value")
    low = col("low")
    high = col("high")
    forms = stack(lit(2), lit("raw"), value, lit("log"), shifted_log(value))
    values = _filter_measures(counts, measures).select(
        "measure", "count", forms.alias("form", "value")
    )
    values = values.filter(value.isNotNull())
    margin = when(low == high, 0.5).otherwise(0.0)
    bounds = ensure_size_estimate(
        _compute_bounds(values, keys, value).withColumns(
            {"low": low - margin, "high": high + margin}
        )
    )
    bin_index = least(floor(bins * (value - low) / (high - low)), lit(bins - 1)).cast(
        "int"
    )
    binned_df = lookup(values, bounds, keys).withColumn("bin", bin_index).drop("value")
    all_bins = explode(sequence(lit(0), lit(bins - 1))).alias("bin")
    left_edge = low + col("bin") * (high - low) / bins
    return (
        binned_df.unionByName(bounds.select("*", all_bins, lit(0).alias("count")))
        .groupBy(*keys, "bin", left_edge.alias("left_edge"))
        .agg(F.sum("count").alias("n"))
    )


def _filter_measures(counts: DataFrame, measures: Sequence[str]) -> DataFrame:
    return counts.filter(col("measure").isin(*measures))


def _compute_bounds(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    return df.groupBy(*keys).agg(F.min(value).alias("low"), F.max(value).alias("high"))


def _setting_by_measure(settings: Mapping[str, float | Column | None]) -> Column:
    cases = [
        when(col("measure") == name, setting) for name, setting in settings.items()
    ]
    return coalesce(*cases).cast("double")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
