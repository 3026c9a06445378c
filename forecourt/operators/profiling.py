"""Column profiles of whole tables. The number of jobs does not grow with the number of columns."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnan,
    isnull,
    lit,
    median,
    octet_length,
    posexplode,
    sha2,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from forecourt.functions.numbers import finite, shifted_log
from forecourt.operators.reshape import unpivot_categories, aggregate_to_rows
from forecourt.sources.tables import create_small_df

# The greatest number of distinct values in each class; anything above is "other".
CARDINALITY_CLASSES = {"binary": 2, "categorical": 20, "large_categorical": 50}
_DIGEST_LENGTH = 64


def profile_columns(rows: DataFrame) -> DataFrame:
    """Per column: type, filled and null counts, exact distinct count and cardinality class."""
    identities = {name: _distinct_key(name, kind) for name, kind in rows.dtypes}
    values = (
        unpivot_categories(rows, identities).groupBy("column_name", "category").count()
    )
    columns = create_small_df(
        rows.sparkSession, rows.dtypes, "column_name string, data_type string"
    )
    filled = col("category").isNotNull()
    count = col("count")
    # The listed columns count for nothing, but keep their rows when the table is empty.
    profile = (
        values.unionByName(
            columns.withColumn("count", lit(0)), allowMissingColumns=True
        )
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(when(filled, count).otherwise(0)).alias("n_filled"),
            count_if(filled).alias("n_distinct"),
        )
    )
    return profile.join(broadcast(columns), "column_name").select(
        "column_name",
        "data_type",
        "n_rows",
        "n_filled",
        (col("n_rows") - col("n_filled")).alias("n_null"),
        "n_distinct",
        cardinality_class(col("n_distinct")).alias("cardinality_class"),
    )


def cardinality_class(n_distinct: Column) -> Column:
    """The class of a column with so many distinct values; null if it has none."""
    verdict = when(n_distinct == 0, lit(None))
    for name, most in CARDINALITY_CLASSES.items():
        verdict = verdict.when(n_distinct <= most, name)
    return verdict.otherwise("other")


def compare_profiles(train_profile: DataFrame, test_profile: DataFrame) -> DataFrame:
    """Per column of either profile: which tables have it, and whether test has more values."""
    train = train_profile.select(
        "column_name", col("n_distinct").alias("train_distinct")
    )
    test = test_profile.select("column_name", col("n_distinct").alias("test_distinct"))
    return train.join(test, "column_name", "full").select(
        "column_name",
        col("train_distinct").isNotNull().alias("in_train"),
        col("test_distinct").isNotNull().alias("in_test"),
        "train_distinct",
        "test_distinct",
        (col("test_distinct") > col("train_distinct")).alias("test_has_more"),
    )


def null_counts(rows: DataFrame) -> DataFrame:
    """The columns that have any null or NaN, with ``n_null``. Nothing but counts is shuffled."""
    counts = {
        name: [count_if(_normalize_nan_and_zero(name, kind).isNull()).alias("n_null")]
        for name, kind in rows.dtypes
    }
    return _aggregate_per_column(rows, counts).filter(col("n_null") > 0)


def approx_distinct_counts(rows: DataFrame, precision: int = 14) -> DataFrame:
    """Per column: the exact ``n_filled`` and a HyperLogLog estimate of ``n_distinct``.

    The sketches have ``2 ** precision`` registers; 14 gives a standard error under 1%.
    """
    counts = {}
    for name, kind in rows.dtypes:
        value = _normalize_nan_and_zero(name, kind)
        # The sketch would skip empty strings and refuse doubles, so it is fed hashes.
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), precision)
        counts[name] = [
            F.count(value).alias("n_filled"),
            hll_sketch_estimate(sketch).alias("n_distinct"),
        ]
    return _aggregate_per_column(rows, counts)


def compute_correlations(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Pearson's ``r`` of every two measures, raw and after ln(1 + x), over rows that have both.

    One wide aggregate sums the co-moments for each pattern of missing measures. A pair then adds up
    the few patterns that have both of its measures.
    """
    forms = {"raw": finite, "log": lambda value: shifted_log(finite(value))}
    series = [(form, name) for form in forms for name in measures]
    cells = [
        (i, j)
        for i, j in combinations_with_replacement(range(len(series)), 2)
        if series[i][0] == series[j][0]
    ]
    names = [f"v{i}" for i in range(len(series))]
    numbers = rows.select(*(forms[form](col(name)) for form, name in series)).toDF(
        *names
    )
    # Any origin gives the same r. One near the values keeps the sums of squares from cancelling.
    origins = numbers.limit(1000).agg(*map(median, names)).head()
    centred = numbers.select(
        *((col(v) - (o or 0.0)).alias(v) for v, o in zip(names, origins))
    )
    totals = centred.groupBy(concat(*(isnull(v).cast("int") for v in names))).agg(
        F.count("*").alias("n"),
        array(*(F.sum(col(names[i]) * col(names[j])) for i, j in cells)).alias(
            "products"
        ),
        *(
            array(*map(kind, names)).alias(kind.__name__)
            for kind in (F.sum, F.min, F.max)
        ),
    )

    def side(places: Sequence[int]) -> tuple[Column, Column, Column]:
        """One measure of each cell: its sum, its squared deviations, and whether it varies."""
        own = lit(list(places))[col("cell")]
        square = lit([cells.index((i, i)) for i in places])[col("cell")]
        total = F.sum(col("sum")[own])
        squares = F.sum(col("products")[square])
        varies = F.min(col("min")[own]) < F.max(col("max")[own])
        return total, squares - total * total / F.sum("n"), varies

    (sum_a, squares_a, varies_a), (sum_b, squares_b, varies_b) = map(side, zip(*cells))
    r = try_divide(
        F.sum("product") - sum_a * sum_b / F.sum("n"), sqrt(squares_a * squares_b)
    )
    found = (
        totals.select("*", posexplode("products").alias("cell", "product"))
        .filter(col("product").isNotNull())
        .groupBy("cell")
        .agg(F.sum("n").alias("n"), when(varies_a & varies_b, r).alias("r"))
    )
    matrix = create_small_df(
        rows.sparkSession,
        [
            (cell, *series[first], series[second][1])
            for cell, (i, j) in enumerate(cells)
            for first, second in {(i, j), (j, i)}
        ],
        "cell int, form string, measure_a string, measure_b string",
    )
    return matrix.join(broadcast(found), "cell", "left").fillna({"n": 0}).drop("cell")


def _normalize_nan_and_zero(name: str, kind: str) -> Column:
    """The column with NaN as null and negative zero as zero."""
    value = col(name)
    return when(~isnan(value), value + 0.0) if kind in ("double", "float") else value


def _distinct_key(name: str, kind: str) -> Column:
    """Text that is equal for equal values. Long texts are shuffled as their SHA-256 digest."""
    value = _normalize_nan_and_zero(name, kind).cast("string")
    if kind != "string":
        return value
    return when(octet_length(value) < _DIGEST_LENGTH, value).otherwise(sha2(value, 256))


def _aggregate_per_column(
    rows: DataFrame, aggregates: dict[str, list[Column]]
) -> DataFrame:
    results = [
        struct(lit(name).alias("column_name"), *values)
        for name, values in aggregates.items()
    ]
    return aggregate_to_rows(rows, results)
