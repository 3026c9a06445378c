"""Jobs that predict listing prices without training, and export and blend model predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from forecourt.functions.draws import SEED
from forecourt.models.baseline import MedianBaseline, compute_median_prices
from forecourt.models.stored_network import StoredNetwork
from forecourt.operators import prices
from forecourt.operators.prices import BLEND_COLUMNS, MODELS
from forecourt.operators.splits import HOLDOUT, TRAIN, with_holdout
from forecourt.session import run_concurrently
from forecourt.sources.price_files import (
    read_price_files,
    read_single_files,
    write_price_files,
    write_single_files,
)
from forecourt.sources.storage import materialize, resolve_output_folder, save_table
from forecourt.sources.tables import read_listings, read_table


def group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median price per car model and production year."""
    return compute_median_prices(read_table(spark, data_dir, "train_listings"))


def approx_group_medians(
    spark: SparkSession, data_dir: str, rank_error: float = 0.005
) -> DataFrame:
    """Approximate the median price per car model and year in one pass, within ``rank_error``."""
    return compute_median_prices(
        read_table(spark, data_dir, "train_listings"), rank_error
    )


def baseline_holdout_mape(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Compute the median baseline's MAPE on the holdout set as a benchmark for other models."""
    listings = with_holdout(read_table(spark, data_dir, "train_listings"), seed=seed)
    model = MedianBaseline().fit(listings.filter(col("split") == TRAIN))
    error = prices.relative_error(col("prediction"), col("price"))
    return model.transform(listings.filter(col("split") == HOLDOUT)).agg(
        count("*").alias("n_holdout"),
        count_if(~col("matched")).alias("n_fallback"),
        count(error).alias("n_scored"),
        avg(error).alias("mape"),
    )


def baseline_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all test listings with the median baseline, and write the price file."""
    train, test = read_listings(spark, data_dir)
    template = read_table(spark, data_dir, "submission_template")
    predictions = MedianBaseline().fit(train).transform(test)
    submission = materialize(
        prices.join_to_template(template, predictions).select(
            "sell_id",
            col("prediction").alias("baseline"),
            coalesce("matched", lit(False)).alias("matched"),
        )
    )
    folder = resolve_output_folder(spark, output_dir, "baseline_submission")
    write_price_files(submission, folder, ["baseline"])
    return submission.withColumnRenamed("baseline", "price")


def stored_network_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all test listings with the stored network weights, without training."""
    network = StoredNetwork(read_table(spark, data_dir, "model_weights"))
    return network.transform(read_table(spark, data_dir, "test_listings"))


def export_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each model's latest prices for the template, raw and rounded, and read them back."""
    rounded = prices.rounded_prices()
    columns = [*MODELS, *rounded]
    folder = resolve_output_folder(spark, output_dir, "export_submissions")
    write_price_files(
        _read_submission_prices(spark, data_dir).withColumns(rounded), folder, columns
    )
    model_structs = [
        struct(
            lit(model).alias("model_name"),
            col(model).alias("price"),
            col(f"{model}_rounded").alias("rounded"),
        )
        for model in MODELS
    ]
    exported = read_price_files(spark, [folder], columns)
    unpivoted = exported.select("sell_id", inline(array(*model_structs)))
    return unpivoted.select("model_name", "sell_id", "price", "rounded")


def blend_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average the models' latest prices into four blends and write each as a price file.

    The ``missing_prices`` table records which model predictions each unblended listing is missing.
    """
    blended = materialize(prices.with_blends(_read_submission_prices(spark, data_dir)))
    unpivoted = blended.unpivot("sell_id", list(MODELS), "model_name", "price")
    missing = unpivoted.filter(col("price").isNull()).drop("price")
    folder = resolve_output_folder(spark, output_dir, "blend_submissions")
    run_concurrently(
        spark,
        lambda: write_price_files(blended, folder, BLEND_COLUMNS),
        lambda: save_table(missing, folder, "missing_prices"),
    )
    return blended.select("sell_id", *BLEND_COLUMNS)


def submission_package(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Export every model's and blend's prices as one CSV file each, and read the rows back.

    All twelve files have the same row order. Prices come from the training run's price files in
    ``run_dir`` if given, otherwise from the latest submissions.
    """
    if run_dir:
        predictions = read_price_files(
            spark, [f"{run_dir}/{model}" for model in MODELS], MODELS
        )
        submission = prices.join_to_template(
            read_table(spark, data_dir, "submission_template"), predictions
        )
    else:
        submission = _read_submission_prices(spark, data_dir)
    columns = [*MODELS, *prices.rounded_prices(), *BLEND_COLUMNS]
    folder = resolve_output_folder(spark, output_dir, "submission_package")
    write_single_files(prices.with_blends(submission), folder, columns)
    return read_single_files(spark, folder, columns)


def _read_submission_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = prices.pivot_latest_prices(read_table(spark, data_dir, "submitted_prices"))
    return prices.join_to_template(
        read_table(spark, data_dir, "submission_template"), latest
    )
