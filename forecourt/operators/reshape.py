"""Unpivot columns into rows so that a single aggregation can cover any number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, inline, lit, posexplode

Columns = Sequence[str] | Mapping[str, Column]


def to_column_map(columns: Columns) -> dict[str, Column]:
    """Normalize column names or named expressions to a dict of name to expression."""
    if isinstance(columns, Mapping):
        return dict(columns)
    return {name: col(name) for name in columns}


def unpivot_categories(
    df: DataFrame, columns: Columns, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns into ``column_name`` and ``category`` rows, including nulls."""
    return _unpivot(df, columns, passthrough_cols, "column_name", "category", "string")


def unpivot_measures(
    df: DataFrame, columns: Columns, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns into ``measure`` and ``value`` rows, keeping only finite values."""
    unpivoted = _unpivot(df, columns, passthrough_cols, "measure", "value", "double")
    return unpivoted.filter(F.abs("value") < float("inf"))


def aggregate_to_rows(df: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Aggregate in one pass and return one row per struct of aggregates, even for empty input."""
    return df.agg(array(*agg_structs).alias("summaries")).select(inline("summaries"))


def _unpivot(
    df: DataFrame,
    columns: Columns,
    passthrough_cols: Sequence[str],
    variable_col: str,
    value_col: str,
    dtype: str,
) -> DataFrame:
    exprs = {name: expr.cast(dtype) for name, expr in to_column_map(columns).items()}
    exploded = df.select(
        *passthrough_cols, posexplode(array(*exprs.values())).alias("_place", value_col)
    )
    return exploded.select(
        *passthrough_cols,
        get(lit(list(exprs)), "_place").alias(variable_col),
        value_col
    )
