"""Standard scaling and one-hot encoding of listing features for model input."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    asc_nulls_first,
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from forecourt.operators.categories import CATEGORY_KEY, count_categories
from forecourt.operators.cleaning import CATEGORY_FEATURES
from forecourt.operators.dictionary import WordLookup
from forecourt.operators.joins import fits_broadcast, lookup
from forecourt.operators.ordering import ranked
from forecourt.operators.reshape import unpivot_categories, aggregate_to_rows
from forecourt.session import run_concurrently
from forecourt.sources.persistence import Persistent
from forecourt.sources.storage import load_table, materialize, save_table

NUMERIC_FEATURES = (
    "power",
    "litres",
    "mileage",
    "numberofdoors",
    "productiondate",
    "months",
    "sqrt_modeldate",
    "log_mileage",
    "log_modeldate",
    "log_productiondate",
)
Z_SCORE_COLUMNS = tuple(f"z_{name}" for name in NUMERIC_FEATURES)


def compute_scaler_statistics(
    df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute the non-null count, mean and population standard deviation of each feature."""
    feature_stats = [
        struct(
            lit(name).alias("feature"),
            F.count(name).alias("n"),
            avg(name).alias("mean"),
            when(F.min(name) == F.max(name), 0.0)
            .otherwise(stddev_pop(name))
            .alias("stddev"),
        )
        for name in features
    ]
    return aggregate_to_rows(df, feature_stats)


def z_score_columns(statistics: DataFrame) -> dict[str, Column]:
    """Build a ``z_<feature>`` expression for each feature. Nulls and constant features map to 0."""

    def standardize(feature: str, mean: float | None, stddev: float | None) -> Column:
        return (
            coalesce((col(feature) - mean) / stddev, lit(0.0)) if stddev else lit(0.0)
        )

    feature_stats = statistics.select("feature", "mean", "stddev").collect()
    return {f"z_{row['feature']}": standardize(*row) for row in feature_stats}


def build_one_hot_layout(
    df: DataFrame, columns: Sequence[str] = CATEGORY_FEATURES
) -> DataFrame:
    """Assign each category level a zero-based slot, by column order then value, nulls first."""
    position = array_position(lit(list(columns)), col("column_name"))
    levels = count_categories(df, columns).withColumn("position", position)
    return ranked(levels, [], ["position", asc_nulls_first("category")]).select(
        (col("rank") - 1).cast("int").alias("slot"), *CATEGORY_KEY, "n"
    )


def level_name(column_name: Column, category: Column) -> Column:
    """Format a category level as ``<column>=<value>``, or just the column name if it is null."""
    return concat_ws("=", column_name, category)


def label_encode(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Return the label ``code`` and its z-score for each input row and categorical column.

    Codes follow the sort order of the values, and null is encoded as -1.
    """
    counts = count_categories(df, columns)
    code = when(col("category").isNull(), -1).otherwise(col("rank") - 1).cast("int")
    codes = ranked(counts, ["column_name"], [asc_nulls_last("category")]).withColumn(
        "code", code
    )
    # Integer sums over the level counts give exact moments without rescanning the input.
    weight = col("n").cast("decimal(18,0)")
    code = col("code")
    count = F.sum(weight)
    code_sum = F.sum(weight * code)
    square_sum = F.sum(weight * code * code)
    mean = code_sum.cast("double") / count
    moments = codes.groupBy("column_name").agg(
        mean.alias("mean"),
        sqrt(square_sum.cast("double") / count - mean * mean).alias("stddev"),
    )
    scaled = when(col("stddev") > 0, (code - col("mean")) / col("stddev")).otherwise(
        0.0
    )
    level = level_name(col("column_name"), col("category")).alias("level")
    lookup_df = materialize(
        codes.join(broadcast(moments), "column_name").select(
            level, code, scaled.alias("scaled")
        )
    )
    long_df = unpivot_categories(df, columns, id_columns).select(
        *id_columns, "column_name", level
    )
    return lookup(long_df, lookup_df, ["level"]).drop("level")


class FeatureEncoding(Model, Persistent):
    """Fitted scaler statistics and one-hot layout.

    ``transform`` adds a ``z_`` column per numeric feature and ``hot_slots``, the row's active
    one-hot indices in ascending order. Null numeric values map to 0, and unseen levels are skipped.
    """

    def __init__(
        self, statistics: DataFrame, layout: DataFrame, columns: Sequence[str]
    ):
        super().__init__()
        self.statistics = statistics
        self.layout = layout
        self.columns = columns

    def save_files(self, spark: SparkSession, folder: str) -> "FeatureEncoding":
        """Save the statistics and layout, and return an encoding backed by the saved tables."""
        statistics, layout = run_concurrently(
            spark,
            lambda: save_table(self.statistics, folder, "scaler_statistics"),
            lambda: save_table(self.layout, folder, "one_hot_layout"),
        )
        return FeatureEncoding(statistics, layout, self.columns)

    @classmethod
    def load_files(cls, spark: SparkSession, folder: str) -> "FeatureEncoding":
        """Read an encoding written by :meth:`save_files`."""
        layout = load_table(spark, folder, "one_hot_layout")
        first_slots = dict(layout.groupBy("column_name").min("slot").collect())
        columns = sorted(first_slots, key=first_slots.get)
        return cls(load_table(spark, folder, "scaler_statistics"), layout, columns)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._with_hot_slots(dataset).withColumns(
            z_score_columns(self.statistics)
        )

    def _with_hot_slots(self, df: DataFrame) -> DataFrame:
        slots = self.layout.select(
            level_name(col("column_name"), col("category")), "slot"
        )
        levels = {name: level_name(lit(name), col(name)) for name in self.columns}
        if not fits_broadcast(self.layout):
            level_names = array(*levels.values()).cast("array<string>")
            slot_lookup = WordLookup(slots.toDF("word", "value"))
            return slot_lookup.translate(df, level_names, "hot_slots", unknown="drop")
        # Spark broadcasts the layout once and reuses it across these joins.
        joined_df = df
        for name, level in levels.items():
            lookup_df = broadcast(slots.toDF(f"_{name}_level", f"_{name}_slot"))
            joined_df = joined_df.join(
                lookup_df, level == col(f"_{name}_level"), "left"
            )
        slot_indices = array(*(coalesce(f"_{name}_slot", lit(-1)) for name in levels))
        return joined_df.select(
            *df.columns, array_remove(slot_indices, -1).alias("hot_slots")
        )


class FeatureEncoder(Estimator):
    """Fits a :class:`FeatureEncoding` on the given numeric and categorical columns."""

    def __init__(
        self,
        numeric: Sequence[str] = NUMERIC_FEATURES,
        categorical: Sequence[str] = CATEGORY_FEATURES,
    ):
        super().__init__()
        self.numeric = numeric
        self.categorical = categorical

    def _fit(self, dataset: DataFrame) -> FeatureEncoding:
        statistics, layout = run_concurrently(
            dataset.sparkSession,
            lambda: materialize(compute_scaler_statistics(dataset, self.numeric)),
            lambda: build_one_hot_layout(dataset, self.categorical),
        )
        return FeatureEncoding(statistics, layout, self.categorical)
