"""Read and write the decoded photos table, which may contain duplicate rows per listing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, xxhash64

from forecourt.operators.joins import sparse_lookup
from forecourt.operators.partitions import spread
from forecourt.sources.storage import materialize, save_table
from forecourt.sources.tables import TABLE_SCHEMAS, read_table

PHOTO_COLUMNS = tuple(TABLE_SCHEMAS["photos"])

# A preprocessed image takes hundreds of kilobytes. Use small row groups and check their size after
# every row to limit memory use in both the writer and downstream readers.
PHOTO_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary#pixels": "false",
}


def is_readable() -> Column:
    """Return whether a photo's dimensions are valid and match its byte length. Never null."""
    height = col("height")
    width = col("width")
    channels = col("channels")
    has_valid_shape = (height >= 1) & (width >= 1) & channels.isin(1, 3)
    has_expected_length = length("pixels") == height.cast("double") * width * channels
    return coalesce(has_valid_shape & has_expected_length, lit(False))


def read_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per listing with a valid image, partitioned for parallel image processing."""
    photos = read_table(spark, data_dir, "photos")
    return spread(
        deduplicate_photos(photos).filter(is_readable()).select(*PHOTO_COLUMNS)
    )


def save_photos(photos: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table of large images as plain, compressed Parquet and read it back."""
    return save_table(photos, folder, name, **PHOTO_WRITE_OPTIONS)


def deduplicate_photos(photos: DataFrame) -> DataFrame:
    """Deduplicate a Parquet scan by ``sell_id`` without shuffling photos that are already unique.

    An ID-only pass selects which row to keep, by file position, for each duplicated listing.
    """
    with_row_id = photos.withColumn(
        "place", xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    duplicate_keys = materialize(
        with_row_id.groupBy("sell_id")
        .agg(F.min("place").alias("chosen"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    should_keep = col("chosen").isNull() | (col("chosen") == col("place"))
    return (
        sparse_lookup(with_row_id, duplicate_keys, ["sell_id"])
        .filter(should_keep)
        .select(*photos.columns)
    )
