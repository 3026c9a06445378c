"""Jobs that evaluate the models' backtest predictions against actual prices."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import prices
from forecourt.sources.tables import read_table

SEGMENTS = ("brand", "model_info", "productiondate")


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAPE, MAE and RMSE for each model, before and after rounding its predictions."""
    return prices.error_metrics(*_read_backtest_tables(spark, data_dir))


def blend_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four blends with their base models on listings scored by every base model."""
    predictions, listings = _read_backtest_tables(spark, data_dir)
    complete_predictions = prices.pivot_latest_prices(predictions).dropna()
    scored = prices.with_blends(complete_predictions).join(
        prices.extract_labels(listings), "sell_id"
    )
    return prices.compare_candidates(scored, [*prices.MODELS, *prices.BLEND_COLUMNS])


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's MAPE and overprediction count by brand, car model and year."""
    return prices.errors_by_segment(*_read_backtest_tables(spark, data_dir), SEGMENTS)


def _read_backtest_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    predictions = read_table(spark, data_dir, "backtest_prices")
    return predictions, read_table(spark, data_dir, "train_listings")
