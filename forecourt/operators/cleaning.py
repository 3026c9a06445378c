"""Combine, clean and validate the raw listing tables."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    lit,
    log,
    when,
)
from pyspark.sql.types import DataType, StringType

from forecourt.functions import listing_fields as fields
from forecourt.functions.numbers import finite, shifted_log, square_root
from forecourt.operators.joins import lookup
from forecourt.sources.storage import materialize
from forecourt.sources.tables import LISTING_COLUMNS

# Values of the ``sample`` column: listings with a known price, and listings to score.
LABELLED, SCORING = 1, 0
# Replacement for each table's maximum mileage, which is a data entry error.
MILEAGE_REPLACEMENTS = {LABELLED: 99_999, SCORING: 100_000}
# Reference year for computing a car model's age.
CURRENT_YEAR = 2020

CATEGORY_FEATURES = (
    "bodytype",
    "brand",
    "color",
    "fueltype",
    "model_info",
    "privod",
    "pts",
    "short_name",
    "vehicletransmission",
    "vladelzy",
)
CLEAN_COLUMNS = (
    "sample",
    "sell_id",
    "price",
    "power",
    "litres",
    "mileage",
    "numberofdoors",
    "modeldate",
    "productiondate",
    "months",
    "has_ownership",
    "sqrt_modeldate",
    "log_mileage",
    "log_modeldate",
    "log_productiondate",
    *CATEGORY_FEATURES,
)


def union_with_sample_tag(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union both tables by name, tagging the source in ``sample``. Missing columns become null."""
    return train_df.select(lit(LABELLED).alias("sample"), "*").unionByName(
        test_df.select(lit(SCORING).alias("sample"), "*"), allowMissingColumns=True
    )


def replace_maximum(
    rows: DataFrame, column: str, replacement: int | float, above: float | None = None
) -> DataFrame:
    """Replace every occurrence of the column's maximum, provided it exceeds ``above`` if set."""
    value = col(column)
    should_replace = value == rows.select(F.max(column)).scalar()
    if above is not None:
        should_replace &= value > above
    return rows.withColumn(column, when(should_replace, replacement).otherwise(value))


def combine_listings(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Correct each table's maximum mileage, then tag and union them. Scoring rows get price 0."""
    train_df = replace_maximum(train_df, "mileage", MILEAGE_REPLACEMENTS[LABELLED])
    test_df = replace_maximum(test_df, "mileage", MILEAGE_REPLACEMENTS[SCORING])
    combined_df = union_with_sample_tag(
        train_df.withColumn("price", finite(col("price"))),
        test_df.withColumn("price", lit(0.0)),
    )
    return combined_df.select("sample", *LISTING_COLUMNS)


def filter_known_owners(listings_df: DataFrame) -> DataFrame:
    """Keep listings with a non-null owner count."""
    return listings_df.filter(col("vladelzy").isNotNull())


def with_parsed_fields(listings_df: DataFrame) -> DataFrame:
    """Add ``power``, ``litres``, ``months``, ``has_ownership`` and ``short_name``."""
    return listings_df.withColumns(
        {
            "power": fields.engine_power(col("enginepower")),
            "litres": fields.engine_litres(col("enginedisplacement")),
            "months": fields.ownership_months(col("vladenie")),
            "has_ownership": fields.presence_flag(col("vladenie")),
            "short_name": fields.shorten_trim_name(col("name")),
        }
    )


def with_features(listings_df: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """Add the parsed fields, plus square root and log transforms of skewed numeric columns."""
    return with_parsed_fields(listings_df).withColumns(
        {
            "sqrt_modeldate": square_root(col("modeldate")),
            "log_mileage": shifted_log(col("mileage")),
            "log_modeldate": log(year - col("modeldate").cast("double")),
            "log_productiondate": shifted_log(col("productiondate")),
        }
    )


def clean_listings(
    train_df: DataFrame, test_df: DataFrame, year: int = CURRENT_YEAR
) -> DataFrame:
    """Combine listings with a known owner count, add features and select the model inputs."""
    filtered_df = filter_known_owners(combine_listings(train_df, test_df))
    return with_features(filtered_df, year).select(*CLEAN_COLUMNS)


def columns_of_type(
    rows: DataFrame, data_type: type[DataType], exclude: Sequence[str] = ()
) -> list[str]:
    """Return the names of columns of ``data_type``, which may be a base like ``NumericType``."""
    return [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, data_type) and field.name not in exclude
    ]


def get_categorical_columns(listings_df: DataFrame) -> list[str]:
    """Return the names of a raw listing table's string columns, excluding ``description``."""
    return columns_of_type(listings_df, StringType, exclude=["description"])


def extreme_rows(
    rows: DataFrame, highest: Sequence[str] = (), lowest: Sequence[str] = ()
) -> DataFrame:
    """Return all rows tied at a column's maximum or minimum, once per matching ``extreme``."""
    labels = [*(f"max_{name}" for name in highest), *(f"min_{name}" for name in lowest)]
    bounds = rows.agg(*map(F.max, highest), *map(F.min, lowest)).head()
    labelled_bounds = zip(labels, (*highest, *lowest), bounds, strict=True)
    rules = {label: col(name) == lit(bound) for label, name, bound in labelled_bounds}
    # Predicate pushdown lets the scan skip row groups that contain no extreme value.
    extremes_df = rows.filter(reduce(or_, rules.values()))
    return extremes_df.withColumn("extreme", explode(_matching_rule_names(rules)))


def with_validation_errors(
    listings_df: DataFrame, photo_ids_df: DataFrame, year: int = CURRENT_YEAR
) -> DataFrame:
    """Add ``problems``, an array of validation errors that would break or distort training.

    ``listings_df`` must have a ``sample`` column. ``photo_ids_df`` holds the ``sell_id`` of every
    readable picture.
    """
    photo_counts_df = materialize(
        photo_ids_df.groupBy("sell_id").agg(count("*").alias("n_photos"))
    )
    parsed_df = with_parsed_fields(
        lookup(listings_df, photo_counts_df, ["sell_id"], "left")
    )
    error_rules = {
        "no_owners": col("vladelzy").isNull(),
        "no_name": col("name").isNull(),
        "no_description": col("description").isNull(),
        "bad_power": col("power").isNull(),
        "bad_litres": col("litres").isNull(),
        "bad_ownership": col("months").isNull(),
        "bad_mileage": _is_false_or_null(col("mileage") >= 0),
        "bad_productiondate": _is_false_or_null(col("productiondate") >= 0),
        "bad_modeldate": _is_false_or_null(col("modeldate").between(0, year - 1)),
        "bad_price": (col("sample") == LABELLED)
        & _is_false_or_null(finite(col("price")) > 0),
        "no_photo": col("n_photos").isNull(),
    }
    return parsed_df.select(
        *listings_df.columns, _matching_rule_names(error_rules).alias("problems")
    )


def _is_false_or_null(condition: Column) -> Column:
    return ~coalesce(condition, lit(False))


def _matching_rule_names(rules: Mapping[str, Column]) -> Column:
    names = [when(rule, name).otherwise("") for name, rule in rules.items()]
    return array_remove(array(*names), "")
