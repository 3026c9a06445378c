"""Exploratory data analysis jobs for the listing tables."""

from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from forecourt.functions.listing_fields import normalize_displacement, shorten_trim_name
from forecourt.operators import (
    categories,
    cleaning,
    histograms,
    profiling,
    quantiles,
    significance,
)
from forecourt.operators.cleaning import (
    LABELLED,
    SCORING,
    union_with_sample_tag,
    filter_known_owners,
)
from forecourt.operators.partitions import materialize_summary
from forecourt.operators.reshape import unpivot_measures, to_column_map
from forecourt.session import run_concurrently
from forecourt.sources.storage import resolve_output_folder
from forecourt.sources.tables import read_listings, read_table, save_and_count

STORED_MEASURES = ("mileage", "modeldate", "numberofdoors", "productiondate", "price")
# Bin width for each measure. None means 1% of the measure's range.
HISTOGRAM_STEPS = {
    "mileage": None,
    "modeldate": 1,
    "productiondate": 1,
    "months": 1,
    "numberofdoors": 0.5,
    "litres": 0.1,
    "power": 10,
}
# Measures whose raw and log-transformed distributions are compared.
PAIRED_MEASURES = (
    "mileage",
    "modeldate",
    "productiondate",
    "months",
    "litres",
    "power",
)
# Attributes with low enough cardinality for pairwise category comparisons.
COMPARED_CATEGORIES = (
    "bodytype",
    "brand",
    "color",
    "fueltype",
    "model_info",
    "vehicletransmission",
    "vladelzy",
    "pts",
    "privod",
    "rul",
)
# Box plots show the top 15 categories for these attributes and the top 10 for the others.
WIDER_BOX_PLOTS = ("enginedisplacement", "privod", "rul", "short_name")
NEGLIGIBLE_P_VALUE = 1e-9


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of both listing tables: type, nulls, distinct values and their class."""
    return _profile_listings(*read_listings(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns with nulls in each listing table, without the cost of a full profile."""
    return union_with_sample_tag(
        *map(profiling.null_counts, read_listings(spark, data_dir))
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count, for tables too large for exact counts."""
    return union_with_sample_tag(
        *map(profiling.approx_distinct_counts, read_listings(spark, data_dir))
    )


def compare_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that are missing or have higher cardinality in the scoring table."""
    return _compare_sample_profiles(table_profile(spark, data_dir))


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the category values that appear in scoring listings but not in labelled listings."""
    return _find_unseen_categories(*read_listings(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each numeric attribute before cleaning, with exact quartiles and outlier checks."""
    return _described(*read_listings(spark, data_dir))


def approx_quartiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each numeric attribute's quartiles and outlier fences in one pass."""
    measures = _unpivot_raw_measures(*read_listings(spark, data_dir))
    return quantiles.approx_describe(
        measures, ["sample", "measure"], "value", rank_error
    )


def extreme_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's listings with the highest mileage or the oldest model year."""
    return _find_extreme_listings(*read_listings(spark, data_dir))


def step_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fixed-width histogram of each cleaned numeric attribute, per table."""
    return _build_fixed_width_histograms(
        _count_measure_values(*read_listings(spark, data_dir), HISTOGRAM_STEPS)
    )


def log_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log-scale histograms of the skewed attributes, per table."""
    counts = _count_measure_values(*read_listings(spark, data_dir), _log_scales())
    return histograms.log_histograms(counts, ["sample"], _log_scales())


def paired_histograms(spark: SparkSession, data_dir: str, bins: int = 25) -> DataFrame:
    """Compute histograms of raw and log-transformed attribute values for labelled listings."""
    listings = _filter_labelled(
        cleaning.clean_listings(*read_listings(spark, data_dir))
    )
    counts = histograms.count_values(listings, [], PAIRED_MEASURES)
    return histograms.raw_and_log_histograms(counts, PAIRED_MEASURES, bins)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of price and numeric attributes, raw and log-transformed."""
    return _compute_correlations(*read_listings(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of every categorical attribute by frequency."""
    counts = categories.count_categories(
        _read_listings_with_known_owners(spark, data_dir), _category_columns()
    )
    return categories.rank_categories(counts).drop("total")


def top_categories(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return the most frequent values of every categorical attribute, without ranking the rest."""
    return categories.top_categories(
        _read_listings_with_known_owners(spark, data_dir), _category_columns(), size
    )


def top_category_listings(
    spark: SparkSession, data_dir: str, models: int = 10
) -> DataFrame:
    """Filter listings to the most frequent car models."""
    return categories.filter_to_top_categories(
        _read_listings_with_known_owners(spark, data_dir), "model_info", models
    ).select(
        "sell_id",
        "model_info",
        col("rank").alias("model_rank"),
        col("n").alias("model_rows"),
        "productiondate",
        "price",
    )


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price per frequent category with quartiles, whiskers and outlier counts."""
    return _compute_price_box_stats(_read_listings_with_known_owners(spark, data_dir))


def price_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings priced outside the box-plot fences of their car model."""
    return quantiles.box_outliers(
        _read_listings_with_known_owners(spark, data_dir), ["model_info"], "price"
    ).select("sell_id", "model_info", "price", "low_fence", "high_fence", "side")


def pairwise_ttests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pairwise t-tests on mean price between the categories of each attribute."""
    results = significance.pairwise_ttests(
        _read_listings_with_known_owners(spark, data_dir), COMPARED_CATEGORIES, "price"
    )
    p_value = col("p_value")
    return results.withColumn(
        "p_value", when(p_value < NEGLIGIBLE_P_VALUE, 0.0).otherwise(p_value)
    )


def significance_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each categorical attribute's effect on price at 1%, 5% and 10% significance levels."""
    return _run_significance_screen(_read_listings_with_known_owners(spark, data_dir))


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full exploratory analysis, write one table per section and return their row counts.

    Sections that need the same counts share one pass, and the passes run concurrently. Nothing is
    written unless both inputs have the expected columns. A rerun overwrites the tables.
    """
    train, test = read_listings(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "exploration_report")

    def build_profile_sections() -> dict[str, DataFrame]:
        profile = materialize_summary(_profile_listings(train, test))
        return {
            "table_profile": profile,
            "compare_profiles": _compare_sample_profiles(profile),
        }

    def build_histogram_sections() -> dict[str, DataFrame]:
        counts = _count_measure_values(
            train, test, {*HISTOGRAM_STEPS, *_log_scales(), *PAIRED_MEASURES}
        )
        return {
            "step_histograms": _build_fixed_width_histograms(counts),
            "log_histograms": histograms.log_histograms(
                counts, ["sample"], _log_scales()
            ),
            "paired_histograms": histograms.raw_and_log_histograms(
                _filter_labelled(counts), PAIRED_MEASURES
            ),
        }

    def write_sections(builder: Callable[[], dict[str, DataFrame]]) -> DataFrame:
        return save_and_count(spark, builder(), folder)

    builders = (
        build_profile_sections,
        build_histogram_sections,
        lambda: {"unseen_categories": _find_unseen_categories(train, test)},
        lambda: {"numeric_profile": _described(train, test)},
        lambda: {"extreme_listings": _find_extreme_listings(train, test)},
        lambda: {"correlation_matrix": _compute_correlations(train, test)},
        lambda: {
            "price_box_stats": _compute_price_box_stats(filter_known_owners(train))
        },
        lambda: {
            "significance_screen": _run_significance_screen(filter_known_owners(train))
        },
    )
    row_counts = run_concurrently(
        spark, *(partial(write_sections, builder) for builder in builders)
    )
    return reduce(DataFrame.union, row_counts).withColumnRenamed(
        "table_name", "section"
    )


def _profile_listings(train: DataFrame, test: DataFrame) -> DataFrame:
    return union_with_sample_tag(
        profiling.profile_columns(train), profiling.profile_columns(test)
    )


def _compare_sample_profiles(profile: DataFrame) -> DataFrame:
    return profiling.compare_profiles(
        _filter_labelled(profile), profile.filter(col("sample") == SCORING)
    )


def _find_unseen_categories(train: DataFrame, test: DataFrame) -> DataFrame:
    return categories.find_unseen_categories(
        train, test, cleaning.get_categorical_columns(test)
    )


def _described(train: DataFrame, test: DataFrame) -> DataFrame:
    return quantiles.describe(
        _unpivot_raw_measures(train, test), ["sample", "measure"], "value"
    )


def _unpivot_raw_measures(train: DataFrame, test: DataFrame) -> DataFrame:
    months_or_null = when(col("months") > 0, col("months"))
    measures = to_column_map([*STORED_MEASURES, "power", "litres"]) | {
        "months": months_or_null
    }
    listings = cleaning.with_parsed_fields(union_with_sample_tag(train, test))
    return unpivot_measures(listings, measures, ["sample"])


def _find_extreme_listings(train: DataFrame, test: DataFrame) -> DataFrame:
    find_extremes = partial(
        cleaning.extreme_rows, highest=["mileage"], lowest=["modeldate"]
    )
    return union_with_sample_tag(find_extremes(train), find_extremes(test)).select(
        "sample",
        "extreme",
        "sell_id",
        "mileage",
        "modeldate",
        "productiondate",
        "model_info",
        "description",
    )


def _count_measure_values(
    train: DataFrame, test: DataFrame, measures: Iterable[str]
) -> DataFrame:
    listings = cleaning.clean_listings(train, test)
    return histograms.count_values(listings, ["sample"], sorted(measures))


def _build_fixed_width_histograms(counts: DataFrame) -> DataFrame:
    """Build fixed-width histograms, treating zero months of ownership as missing."""
    valid_counts = counts.filter((col("measure") != "months") | (col("value") > 0))
    return histograms.fixed_width_histograms(valid_counts, ["sample"], HISTOGRAM_STEPS)


def _log_scales() -> dict[str, tuple[float | Column, float]]:
    """Return the offset and bin width for each log-scale histogram."""
    return {
        "mileage": (1.0, 0.1),
        "modeldate": (0.0, 0.0005),
        "power": (1.0, 0.05),
        "litres": (when(col("sample") == SCORING, 1.3).otherwise(1.4), 0.05),
    }


def _compute_correlations(train: DataFrame, test: DataFrame) -> DataFrame:
    measures = [*STORED_MEASURES, "months", "litres", "power"]
    return profiling.compute_correlations(
        _filter_labelled(cleaning.clean_listings(train, test)), measures
    )


def _compute_price_box_stats(listings: DataFrame) -> DataFrame:
    columns = {
        name: expr
        for name, expr in _category_columns().items()
        if name != "enginepower"
    }
    category_limits = {name: 15 if name in WIDER_BOX_PLOTS else 10 for name in columns}
    return categories.top_category_box_stats(
        listings, columns, category_limits, "price"
    )


def _run_significance_screen(listings: DataFrame) -> DataFrame:
    return significance.significance_screen(listings, _category_columns(), "price")


def _filter_labelled(df: DataFrame) -> DataFrame:
    return df.filter(col("sample") == LABELLED)


def _read_listings_with_known_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_known_owners(read_table(spark, data_dir, "train_listings"))


def _category_columns() -> dict[str, Column]:
    return to_column_map(
        [*COMPARED_CATEGORIES, "enginepower", "vehicleconfiguration"]
    ) | {
        "enginedisplacement": normalize_displacement(col("enginedisplacement")),
        "short_name": shorten_trim_name(col("name")),
    }
