"""Jobs that validate, clean, split and encode the listings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, when
from pyspark.sql.types import DataType, NumericType

from forecourt.functions import listing_fields
from forecourt.functions.draws import HOLDOUT_PERCENT, SEED
from forecourt.functions.text import transliterate
from forecourt.operators import cleaning, encoding, quantiles, splits
from forecourt.operators.partitions import rebalance_scan
from forecourt.operators.training_sets import TrainingSets
from forecourt.sources.photos import is_readable
from forecourt.sources.storage import resolve_output_folder, save_table
from forecourt.sources.tables import read_listings, read_table


class InvalidListingsError(ValueError):
    """Raised when strict validation finds invalid listings."""


def listing_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return the validation errors for listings that would fail or distort a training run.

    All input rows are written to ``checked_listings``, under ``verdict=sound`` or
    ``verdict=quarantined``. With ``strict``, any error then raises :class:`InvalidListingsError`.
    """
    listings = cleaning.union_with_sample_tag(*read_listings(spark, data_dir))
    readable_photos = read_table(spark, data_dir, "photos").filter(is_readable())
    status = when(F.size("problems") == 0, "sound").otherwise("quarantined")
    folder = resolve_output_folder(spark, output_dir, "listing_validation")
    validated = save_table(
        cleaning.with_validation_errors(listings, readable_photos).withColumn(
            "verdict", status
        ),
        folder,
        "checked_listings",
        partition_by=["verdict"],
    )
    quarantined = validated.filter(col("verdict") == "quarantined")
    errors = quarantined.select(
        "sample", "sell_id", explode("problems").alias("problem")
    )
    if strict and (
        counts := dict(errors.distinct().groupBy("problem").count().collect())
    ):
        raise InvalidListingsError(
            f"Listings set aside in {folder}, by problem: {counts}"
        )
    return errors.distinct()


def union_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the train and test listings, correcting the mistyped maximum mileage in each."""
    return cleaning.combine_listings(*read_listings(spark, data_dir))


def clean_listings(
    spark: SparkSession, data_dir: str, year: int = cleaning.CURRENT_YEAR
) -> DataFrame:
    """Combine and clean the raw listings, adding parsed and derived numeric columns."""
    return cleaning.clean_listings(*read_listings(spark, data_dir), year)


def ownership_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ownership duration into months and flag whether it was provided."""
    return _read_parsed_fields(spark, data_dir, "months", "has_ownership")


def engine_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse engine power and displacement from text with units."""
    return _read_parsed_fields(spark, data_dir, "power", "litres")


def short_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shorten trim names by removing engine and gearbox details already in other columns."""
    return _read_parsed_fields(spark, data_dir, "short_name")


def transliterate_text(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("bodytype", "color", "pts", "description"),
) -> DataFrame:
    """Transliterate the labelled listings' text columns from Cyrillic to lower-case Latin."""
    texts = rebalance_scan(
        read_table(spark, data_dir, "train_listings").select("sell_id", *columns)
    )
    return texts.withColumns({name: transliterate(col(name)) for name in columns})


def median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in the labelled listings with each column's exact median."""
    columns = ["mileage", "modeldate", "numberofdoors", "productiondate", "price"]
    listings = read_table(spark, data_dir, "train_listings").select("sell_id", *columns)
    return quantiles.fill_with_medians(listings, columns)


def owned_listing_numbers(
    spark: SparkSession,
    data_dir: str,
    condition: str | Column = "vladelzy IS NOT NULL AND months > 0",
    column_type: type[DataType] = NumericType,
    exclude: Sequence[str] = ("sell_id", "price", "numberofdoors"),
) -> DataFrame:
    """Add ``months`` to the labelled listings, filter them, and select columns by data type."""
    months = listing_fields.ownership_months(col("vladenie"))
    listings = read_table(spark, data_dir, "train_listings").withColumn(
        "months", months
    )
    columns = cleaning.columns_of_type(listings, column_type, exclude)
    return listings.filter(condition).select(columns)


def first_listings(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """Preview the raw and parsed ownership duration of the listings with the lowest ids."""
    preview = (
        read_table(spark, data_dir, "train_listings").orderBy("sell_id").limit(size)
    )
    months = listing_fields.ownership_months(col("vladenie"))
    return preview.select("sell_id", "vladenie", months.alias("months"))


def sample_listings(
    spark: SparkSession, data_dir: str, size: int = 9, seed: int = SEED
) -> DataFrame:
    """Return a small deterministic sample of listings with their prices and photo dimensions."""
    listings = read_table(spark, data_dir, "train_listings").select("sell_id", "price")
    sampled = splits.sample_rows(listings, size, seed=seed)
    # Filter on literal ids so Parquet predicate pushdown skips most other listings' pixel data.
    is_sampled = col("sell_id").isin([row["sell_id"] for row in sampled.head(size)])
    photos = read_table(spark, data_dir, "photos").filter(is_sampled & is_readable())
    sizes = photos.select("sell_id", "height", "width").distinct()
    return sampled.join(broadcast(sizes), "sell_id", "left").select(
        "sell_id", "draw", "price", "height", "width"
    )


def holdout_split(
    spark: SparkSession, data_dir: str, percent: int = HOLDOUT_PERCENT, seed: int = SEED
) -> DataFrame:
    """Hold out about ``percent`` of labelled listings; assignments stay stable as data is added."""
    listings = read_table(spark, data_dir, "train_listings").select("sell_id", "price")
    return splits.with_holdout(listings, percent=percent, seed=seed)


def holdout_split_exact(
    spark: SparkSession, data_dir: str, percent: int = HOLDOUT_PERCENT, seed: int = SEED
) -> DataFrame:
    """Shuffle the labelled listings deterministically and hold out exactly ``percent`` of them."""
    listings = read_table(spark, data_dir, "train_listings")
    return splits.exact_holdout(listings, percent=percent, seed=seed)


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means and standard deviations used to standardize the numeric features."""
    return encoding.compute_scaler_statistics(clean_listings(spark, data_dir))


def one_hot_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a one-hot index to every level of the categorical features, in a stable order."""
    return encoding.build_one_hot_layout(clean_listings(spark, data_dir))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode categories as integers in sorted order, and standardize the codes."""
    listings = clean_listings(spark, data_dir)
    return encoding.label_encode(
        listings, cleaning.CATEGORY_FEATURES, ["sample", "sell_id"]
    )


def training_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write the encoded training, holdout and scoring sets, and the encoding, for all models."""
    folder = resolve_output_folder(spark, output_dir, "training_sets")
    return TrainingSets.build(*read_listings(spark, data_dir), folder, seed).rows


def training_sets_train_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write the encoded sets, fitting the encoding on training rows only to avoid data leakage."""
    train, test = read_listings(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "training_sets_train_fit")
    return TrainingSets.build(train, test, folder, seed, fit_on_training_only=True).rows


def _read_parsed_fields(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    listings = cleaning.union_with_sample_tag(*read_listings(spark, data_dir))
    return cleaning.with_parsed_fields(listings).select("sample", "sell_id", *fields)
