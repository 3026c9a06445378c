"""Price files: CSV outputs headed ``sell_id,price``.

For other jobs, each is a folder of parts, ``prices/name=<name>``. To be handed in, it is one file.
"""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from forecourt.operators.ordering import ranked
from forecourt.sources import storage
from forecourt.sources.storage import overwrite_writer
from forecourt.sources.tables import create_small_df

LINES_PER_BLOCK = 50_000


def write_price_files(
    prices: DataFrame,
    folder: str,
    names: Sequence[str],
    partition_by: Sequence[str] = (),
) -> None:
    """Write each named column as a price file in a single pass, overwriting existing output.

    Null prices are written as empty fields, and every part file has a header. Each combination of
    ``partition_by`` values gets its own folder of price files.
    """
    long_df = prices.unpivot([*partition_by, "sell_id"], list(names), "name", "price")
    long_df = long_df.withColumn("price", _format_plain_decimal(col("price")))
    overwrite_writer(long_df).partitionBy(*partition_by, "name").csv(
        f"{folder}/prices", header=True
    )


def read_price_files(
    spark: SparkSession, folders: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Read price files from the given folders into one row per listing and one column per name."""
    reader = spark.read.schema("sell_id bigint, price double, name string")
    reader = reader.options(header=True, enforceSchema=False, mode="FAILFAST")
    long_df = reduce(
        DataFrame.unionByName, (reader.csv(f"{folder}/prices") for folder in folders)
    )
    columns = [
        F.max(when(col("name") == name, col("price"))).alias(name) for name in names
    ]
    return long_df.groupBy("sell_id").agg(*columns)


def write_single_files(
    prices: DataFrame,
    folder: str,
    names: Sequence[str],
    lines_per_block: int = LINES_PER_BLOCK,
) -> None:
    """Write each named column to a single ``<name>.csv``, sorted by the unique key ``sell_id``.

    Sorting and formatting run in parallel and produce blocks of CSV lines, so the one task writing
    each file only has to append its blocks in order. Files are staged and then renamed once
    complete, overwriting any existing file.
    """

    def format_block(name: str) -> Column:
        def format_line(row: Column) -> Column:
            price = coalesce(_format_plain_decimal(row[name]), lit(""))
            return concat_ws(",", row["sell_id"], price)

        return array_join(transform("rows", format_line), "\n").alias(name)

    spark = prices.sparkSession
    staging_dir = f"{folder}/_draft-{uuid.uuid4().hex}"
    ranked_df = ranked(prices.select("sell_id", *names), [], ["sell_id"])
    block_id = floor((col("rank") - 1) / lines_per_block).alias("block")
    sorted_rows = sort_array(collect_list(struct("sell_id", *names))).alias("rows")
    blocks = (
        ranked_df.groupBy(block_id)
        .agg(sorted_rows)
        .select("block", *map(format_block, names))
    )
    headers = [(-1, name, "sell_id,price") for name in names]
    text_df = create_small_df(
        spark, headers, "block bigint, name string, text string"
    ).union(blocks.unpivot("block", list(names), "name", "text"))
    partition_id = (array_position(lit(list(names)), col("name")) - 1).cast("int")
    sorted_df = text_df.repartitionById(len(names), partition_id).sortWithinPartitions(
        "name", "block"
    )
    try:
        sorted_df.drop("block").write.option("maxRecordsPerFile", 0).partitionBy(
            "name"
        ).text(staging_dir)
        for name in names:
            (part_file,) = storage.glob_files(
                spark, f"{staging_dir}/name={name}", "part-*"
            )
            storage.publish(spark, part_file, f"{folder}/{name}.csv")
    finally:
        storage.delete_owned_path(spark, staging_dir)


def read_single_files(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> DataFrame:
    """Read ``sell_id`` and ``price`` from each CSV, adding ``file_name`` and ``line_number``."""
    reader = spark.read.schema("sell_id bigint, price double")
    reader = reader.options(header=True, enforceSchema=False, mode="FAILFAST")
    lines = reader.csv([f"{folder}/{name}.csv" for name in names]).select(
        "*",
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
    )
    ranked_df = ranked(lines, ["file_name"], ["file_block_start", "place"])
    line_number = (col("rank") + 1).alias("line_number")
    return ranked_df.select("file_name", line_number, "sell_id", "price")


def _format_plain_decimal(price: Column) -> Column:
    """Format a double losslessly, avoiding Spark's scientific notation at 10 million and above."""
    decimal_str = regexp_replace(
        price.cast("decimal(38,10)").cast("string"), r"(\.\d+?)0+$", "$1"
    )
    return when(F.abs(price).between(1e7, 1e20), decimal_str).otherwise(
        price.cast("string")
    )
