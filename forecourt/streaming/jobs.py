"""Streaming jobs that incrementally update tables as listing and price files arrive.

Each call processes the files added since the last call with the same ``output_dir`` and returns the
table, so the jobs can run on a schedule. Results are independent of arrival order and batch
boundaries. Late data is always accepted, so there are no watermarks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    floor,
    lit,
    size,
    unix_micros,
)

from forecourt.functions.numbers import finite, sum_columns
from forecourt.models.baseline import MEDIAN_PRICE_KEY, MedianBaseline
from forecourt.models.stored_network import StoredNetwork
from forecourt.operators import cleaning, prices
from forecourt.operators.categories import CATEGORY_KEY
from forecourt.operators.corpus import tokenize_texts
from forecourt.operators.encoding import level_name
from forecourt.operators.joins import fits_broadcast, lookup
from forecourt.operators.partitions import spread, rebalance_scan
from forecourt.operators.reshape import unpivot_categories
from forecourt.operators.vocabulary import SequenceEncoder, SequenceEncoding
from forecourt.sources.storage import materialize, resolve_output_folder
from forecourt.sources.tables import read_table, stream_table
from forecourt.streaming.sinks import StreamTable

_MICROSECONDS_PER_DAY = 86_400_000_000


def stream_listing_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse labelled listings and upsert them into a table with one row per listing."""
    stream_df = cleaning.filter_known_owners(
        stream_table(spark, data_dir, "train_listings")
    )
    parsed_df = cleaning.with_parsed_fields(stream_df).select(
        *("sell_id", "model_info", "productiondate", "mileage"),
        finite(col("price")).alias("price"),
        *("power", "litres", "months", "has_ownership", "short_name"),
    )
    # The upsert deduplicates across batches, which avoids unbounded streaming state.
    table = _create_stream_table(
        spark, output_dir, "stream_listing_store", keys=["sell_id"]
    )
    return table.catch_up(parsed_df, DataFrame.distinct)


def stream_baseline_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a baseline price for each new listing from the median prices of labelled listings."""
    model = MedianBaseline().fit(read_table(spark, data_dir, "train_listings"))
    table = _create_stream_table(spark, output_dir, "stream_baseline_scoring")
    stream_df = stream_table(spark, data_dir, "test_listings").select(
        "sell_id", *MEDIAN_PRICE_KEY
    )
    return table.catch_up(stream_df, model.quote)


def stream_network_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a price for each new listing with the stored network."""
    network = StoredNetwork(read_table(spark, data_dir, "model_weights"))
    table = _create_stream_table(spark, output_dir, "stream_network_scoring")
    stream_df = stream_table(spark, data_dir, "test_listings").drop("description")
    return table.catch_up(stream_df, network.transform)


def stream_description_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode new descriptions with a vocabulary fitted once on the labelled listings."""
    table = _create_stream_table(spark, output_dir, "stream_description_sequences")
    if not SequenceEncoding.exists(spark, table.folder):
        train_df = read_table(spark, data_dir, "train_listings").select(
            lit(cleaning.LABELLED).alias("sample"), "sell_id", "description"
        )
        SequenceEncoder().fit(tokenize_texts(rebalance_scan(train_df))).save(
            table.folder
        )
    encoding = SequenceEncoding.load(spark, table.folder)

    def encode_batch(batch_df: DataFrame) -> DataFrame:
        n_dropped = (size("words") - col("n_ids")).alias("n_dropped")
        return encoding.transform(tokenize_texts(spread(batch_df))).select(
            "sell_id", n_dropped, "ids"
        )

    stream_df = stream_table(spark, data_dir, "test_listings").select(
        "sell_id", "description"
    )
    return table.catch_up(stream_df, encode_batch)


def stream_unseen_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the category values in new listings that do not occur in the labelled listings."""
    stream_df = stream_table(spark, data_dir, "test_listings")
    columns = cleaning.get_categorical_columns(stream_df)
    level = level_name(col("column_name"), col("category")).alias("level")
    train_categories = unpivot_categories(
        read_table(spark, data_dir, "train_listings"), columns
    )
    known_levels = materialize(train_categories.distinct().select(level))
    # Aggregate first so that each frequent value is reduced to one row before the join.
    counts = (
        unpivot_categories(stream_df, columns, ["sell_id"])
        .groupBy(*CATEGORY_KEY)
        .agg(count("*").alias("n_rows"), F.min("sell_id").alias("least_sell_id"))
    )

    def filter_unseen(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.select("*", level)
            .join(known_levels, "level", "left_anti")
            .drop("level")
        )

    table = _create_stream_table(
        spark, output_dir, "stream_unseen_categories", keys=CATEGORY_KEY
    )
    return table.catch_up(counts, filter_unseen)


def stream_blend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each listing's blended prices as late or revised model predictions arrive."""
    latest_prices = prices.pivot_latest_prices(
        stream_table(spark, data_dir, "submitted_prices")
    )
    n_models = sum_columns(
        *(col(model).isNotNull().cast("int") for model in prices.MODELS)
    )
    blends = latest_prices.withColumns(
        {"n_models": n_models, **prices.blended_prices()}
    )
    table = _create_stream_table(spark, output_dir, "stream_blend", keys=["sell_id"])
    return table.catch_up(blends.drop(*prices.MODELS))


def stream_error_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update error metrics per model and UTC day as backtest predictions arrive."""
    all_labels = materialize(
        prices.extract_labels(read_table(spark, data_dir, "train_listings"))
    )
    epoch_days = floor(unix_micros("written_at") / _MICROSECONDS_PER_DAY).cast("int")
    stream_df = stream_table(spark, data_dir, "backtest_prices")
    group_keys = ["model_name", "day"]

    def compute_metrics(batch_df: DataFrame) -> DataFrame:
        labels = all_labels
        if not fits_broadcast(all_labels):
            # Filter the labels to this batch's IDs first, so a small batch needs no shuffle.
            sell_ids = materialize(batch_df.select("sell_id").distinct())
            labels = materialize(lookup(all_labels, sell_ids, ["sell_id"], "left_semi"))
        joined_df = lookup(batch_df, labels, ["sell_id"], "left")
        return joined_df.groupBy(*group_keys).agg(
            *prices.error_aggregates(col("price"), col("label"))
        )

    def merge_metrics(metrics: DataFrame) -> DataFrame:
        return metrics.groupBy(*group_keys).agg(*prices.merged_error_aggregates())

    table = _create_stream_table(
        spark, output_dir, "stream_error_metrics", combine=merge_metrics
    )
    return table.catch_up(
        stream_df.withColumn("day", date_from_unix_date(epoch_days)), compute_metrics
    )


def _create_stream_table(
    spark: SparkSession, output_dir: str | None, job: str, **options
) -> StreamTable:
    return StreamTable(
        spark, f"{resolve_output_folder(spark, output_dir, job)}/{job}", **options
    )
