"""Baseline that predicts the median price of cars with the same model and production year."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from forecourt.functions.numbers import floor_price
from forecourt.operators.joins import lookup
from forecourt.operators.quantiles import approx_medians, medians
from forecourt.sources.storage import load_table, materialize, save_table

MEDIAN_PRICE_KEY = ["model_info", "productiondate"]


def compute_median_prices(
    listings: DataFrame, rank_error: float | None = None
) -> DataFrame:
    """Compute ``n`` and ``median_price`` per model and year, exactly or within ``rank_error``."""
    valid_listings = listings.filter(
        col("model_info").isNotNull() & col("productiondate").isNotNull()
    )
    if rank_error is None:
        median_prices = medians(valid_listings, MEDIAN_PRICE_KEY, "price")
    else:
        median_prices = approx_medians(
            valid_listings, MEDIAN_PRICE_KEY, "price", rank_error
        )
    return median_prices.withColumnRenamed("median", "median_price")


class MedianBaselineModel(Model):
    """Predicts listing prices from a lookup table of median prices.

    ``transform`` adds ``matched`` and ``prediction``, floored to a multiple of 1,000. An unmatched
    listing falls back to the median of the prices looked up for the matched listings, so its
    prediction depends on which listings are scored with it.
    """

    def __init__(self, median_prices: DataFrame):
        super().__init__()
        self.guide = median_prices

    def save(self, folder: str) -> "MedianBaselineModel":
        """Write the lookup table and return a model backed by the saved copy."""
        return MedianBaselineModel(save_table(self.guide, folder, "price_guide"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "MedianBaselineModel":
        """Read a model written by :meth:`save`."""
        return cls(load_table(spark, folder, "price_guide"))

    def quote(self, listings: DataFrame) -> DataFrame:
        """Look up each listing's median price, if any, and its number of comparable listings."""
        return lookup(listings, self.guide, MEDIAN_PRICE_KEY, "left").select(
            "sell_id",
            floor_price(col("median_price")).alias("price"),
            coalesce("n", lit(0)).alias("n_comparable"),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        joined = lookup(dataset, self.guide.drop("n"), MEDIAN_PRICE_KEY, "left")
        fallback = medians(joined, [], "median_price").select("median").scalar()
        return joined.select(
            *dataset.columns,
            col("median_price").isNotNull().alias("matched"),
            floor_price(coalesce("median_price", fallback)).alias("prediction"),
        )


class MedianBaseline(Estimator):
    """Fits a :class:`MedianBaselineModel` on raw listings."""

    def _fit(self, dataset: DataFrame) -> MedianBaselineModel:
        return MedianBaselineModel(materialize(compute_median_prices(dataset)))
