"""Latest prices from versioned price records, model blends, and error metrics against labels."""

from collections.abc import Sequence

from pyspark.ml.evaluation import Evaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    sqrt,
    stack,
    struct,
    try_divide,
    when,
)

from forecourt.functions.numbers import finite, average_columns, round_price
from forecourt.operators.reshape import unpivot_categories, aggregate_to_rows

MODELS = ("trees", "dense", "text", "multimodal")
BLENDS = {"blend_all": MODELS, "blend_nets": ("dense", "text", "multimodal")}
BLEND_COLUMNS = (*BLENDS, *(f"{blend}_rounded" for blend in BLENDS))


def get_latest_prices(predictions: DataFrame) -> DataFrame:
    """Return the latest ``price`` per listing and model, breaking ties by the highest price."""
    return predictions.groupBy("sell_id", "model_name").agg(
        F.max(_price_version_key())["price"].alias("price")
    )


def pivot_latest_prices(
    predictions: DataFrame, models: Sequence[str] = MODELS
) -> DataFrame:
    """Pivot latest prices to one row per listing and one column per model. Supports streaming."""
    model_name = col("model_name")
    latest_prices = [
        F.max(when(model_name == model, _price_version_key()))["price"].alias(model)
        for model in models
    ]
    return (
        predictions.filter(model_name.isin(*models))
        .groupBy("sell_id")
        .agg(*latest_prices)
    )


def rounded_prices(models: Sequence[str] = MODELS) -> dict[str, Column]:
    """Build a ``<model>_rounded`` expression for each model's price column."""
    return {f"{model}_rounded": round_price(col(model)) for model in models}


def blended_prices(suffix: str = "") -> dict[str, Column]:
    """Average each blend's ``<model><suffix>`` columns, returning null if any is missing."""
    return {
        blend + suffix: average_columns(*(col(model + suffix) for model in models))
        for blend, models in BLENDS.items()
    }


def with_blends(prices: DataFrame) -> DataFrame:
    """Add the rounded prices and the four blends to a DataFrame with one column per model."""
    blends = blended_prices() | blended_prices("_rounded")
    return prices.withColumns(rounded_prices()).withColumns(blends)


def join_to_template(template: DataFrame, prices: DataFrame) -> DataFrame:
    """Left join prices onto the template's listings, leaving nulls for unmatched listings."""
    return template.select("sell_id").join(prices, "sell_id", "left")


def valid_label(price: Column) -> Column:
    """Return the price if it is finite and non-zero, as relative error requires, else null."""
    return when(price != 0, finite(price))


def extract_labels(
    listings: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the listings with a valid ``label``, deduplicated by ``sell_id``."""
    labelled = listings.select(
        "sell_id", valid_label(col("price")).alias("label"), *passthrough_cols
    )
    return labelled.filter(col("label").isNotNull()).dropDuplicates(["sell_id"])


def relative_error(price: Column, label: Column) -> Column:
    """Return |price - label| as a fraction of the label, or null if either is invalid."""
    return F.abs((finite(price) - label) / valid_label(label))


def error_aggregates(price: Column, label: Column) -> list[Column]:
    """Build the ``n_scored``, ``n_skipped``, ``mape``, ``mae`` and ``rmse`` aggregates."""
    error = finite(price) - valid_label(label)
    return [
        count(error).alias("n_scored"),
        count_if(error.isNull()).alias("n_skipped"),
        avg(relative_error(price, label)).alias("mape"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
    ]


def merged_error_aggregates() -> list[Column]:
    """Build aggregates that merge partial :func:`error_aggregates` results."""
    n_scored = col("n_scored")

    def weighted_mean(metric: Column) -> Column:
        return try_divide(F.sum(n_scored * metric), F.sum(n_scored))

    return [
        F.sum(n_scored).alias("n_scored"),
        F.sum("n_skipped").alias("n_skipped"),
        weighted_mean(col("mape")).alias("mape"),
        weighted_mean(col("mae")).alias("mae"),
        sqrt(weighted_mean(col("rmse") ** 2)).alias("rmse"),
    ]


def error_metrics(predictions: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute error metrics for each model's latest prices, both raw and rounded."""
    price = col("price")
    price_variants = stack(
        lit(2), lit("raw"), price, lit("rounded"), round_price(price)
    )
    return (
        get_latest_prices(predictions)
        .join(extract_labels(listings), "sell_id", "left")
        .select("model_name", "label", price_variants.alias("form", "price"))
        .groupBy("model_name", "form")
        .agg(*error_aggregates(price, col("label")))
    )


def errors_by_segment(
    predictions: DataFrame, listings: DataFrame, segment_cols: Sequence[str]
) -> DataFrame:
    """Compute each model's MAPE and overpriced listing count per value of each segment column."""
    price, label = col("price"), col("label")
    latest_prices = get_latest_prices(predictions).filter(price.isNotNull())
    scored = latest_prices.join(extract_labels(listings, segment_cols), "sell_id")
    return (
        unpivot_categories(scored, segment_cols, ["model_name", "price", "label"])
        .filter(col("category").isNotNull())
        .groupBy("model_name", "column_name", col("category").alias("segment"))
        .agg(
            count("*").alias("n_scored"),
            count_if(price > label).alias("n_over"),
            avg(relative_error(price, label)).alias("mape"),
        )
    )


def compare_candidates(scored: DataFrame, candidate_cols: Sequence[str]) -> DataFrame:
    """Return the row count and MAPE against ``label`` for each candidate price column."""
    metric_structs = [
        struct(
            lit(name).alias("candidate"),
            count("*").alias("n_scored"),
            avg(relative_error(col(name), col("label"))).alias("mape"),
        )
        for name in candidate_cols
    ]
    return aggregate_to_rows(scored, metric_structs)


class MapeEvaluator(Evaluator):
    """Mean absolute percentage error as a fraction, which Spark's regression evaluator lacks."""

    def __init__(self, prediction: str = "prediction", label: str = "price"):
        super().__init__()
        self.prediction, self.label = prediction, label

    def _evaluate(self, dataset: DataFrame) -> float | None:
        error = relative_error(col(self.prediction), col(self.label))
        return dataset.agg(avg(error)).head()[0]

    def isLargerBetter(self) -> bool:
        return False


def _price_version_key() -> Column:
    """Build a sort key that orders records by write time, then by price with nulls first."""
    return struct("written_at", finite(col("price")).alias("price"))
