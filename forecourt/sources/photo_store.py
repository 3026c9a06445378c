"""The ``photos`` table, bucketed by ``sell_id`` so that joins shuffle listings instead of photos.

Joins read each bucket in place, so pixel data is never shuffled, sorted or broadcast.
The files are plain Parquet, which other jobs read as a regular photos table.
"""

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, least, lit, zeroifnull

from forecourt.sources import storage
from forecourt.sources.photos import (
    PHOTO_COLUMNS,
    PHOTO_WRITE_OPTIONS,
    deduplicate_photos,
    is_readable,
)
from forecourt.sources.tables import TABLE_SCHEMAS, to_ddl, read_table

# Size each bucket for one task: about a minute of augmentation, or one default file split.
_PICTURES_PER_BUCKET = 5000
_BYTES_PER_BUCKET = 128 << 20
# A task that shuffles photos into many buckets buffers them all, regardless of file compression.
_PIXEL_BYTES_PER_SPLIT = 128 << 20
# Spark skips files whose names start with an underscore.
_LAYOUT_FILE = "_buckets.json"


@dataclass(frozen=True)
class PhotoStore:
    """A bucketed table at ``path`` with one readable photo per listing."""

    spark: SparkSession
    path: str
    buckets: int

    @classmethod
    def write(cls, photos: DataFrame, count: int, folder: str) -> "PhotoStore":
        """Overwrite the folder's ``photos`` table with about ``count`` photos, one per listing.

        This is the only time the photos are shuffled. It produces one file per bucket.
        """
        spark = photos.sparkSession
        path = storage.table_path(folder, "photos")
        input_bytes = storage.get_input_bytes(photos)
        cores = spark.sparkContext.defaultParallelism
        target_buckets = max(
            count / _PICTURES_PER_BUCKET, input_bytes / _BYTES_PER_BUCKET
        )
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        num_buckets = min(
            max(math.ceil(target_buckets / cores), 1) * cores, max_buckets
        )
        partitioned = photos.select(*PHOTO_COLUMNS).repartition(num_buckets, "sell_id")
        writer = (
            storage.overwrite_writer(partitioned)
            .bucketBy(num_buckets, "sell_id")
            .format("parquet")
        )
        with _temp_table_name(spark) as name:
            writer.saveAsTable(
                name, path=storage.qualify_path(spark, path), **PHOTO_WRITE_OPTIONS
            )
        storage.write_bytes(
            spark, f"{path}/{_LAYOUT_FILE}", json.dumps(num_buckets).encode()
        )
        return cls(spark, path, num_buckets)

    @classmethod
    def copy_of(cls, spark: SparkSession, data_dir: str, folder: str) -> "PhotoStore":
        """Copy the readable photos from any ``photos`` table into a store in another folder."""
        photos = read_table(spark, data_dir, "photos")
        declared_bytes = F.abs(
            col("height").cast("double") * col("width") * col("channels")
        )
        split_fraction = least(
            zeroifnull(declared_bytes) / _PIXEL_BYTES_PER_SPLIT, lit(1.0)
        )
        count, min_splits = photos.agg(F.count("*"), ceil(F.sum(split_fraction))).head()
        photos = read_table(
            storage.get_session_with_min_splits(photos, min_splits or 0),
            data_dir,
            "photos",
        )
        store = cls.write(
            deduplicate_photos(photos).filter(is_readable()), count, folder
        )
        return replace(store, spark=spark)

    @classmethod
    def find(cls, spark: SparkSession, data_dir: str) -> "PhotoStore":
        """Open ``photos`` in place if it is already a store, or create an intermediate copy."""
        path = storage.table_path(data_dir, "photos")
        if storage.file_size(spark, layout_path := f"{path}/{_LAYOUT_FILE}"):
            return cls(spark, path, json.loads(storage.read_bytes(spark, layout_path)))
        return cls.copy_of(spark, data_dir, storage.new_intermediate_path(spark))

    @property
    def pictures(self) -> DataFrame:
        """All photos, read through the catalog so that Spark can use the bucketing metadata."""
        with _temp_table_name(self.spark) as name:
            location = storage.qualify_path(self.spark, self.path)
            escaped_path = location.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE {name} ({to_ddl(TABLE_SCHEMAS['photos'])}) USING parquet"
                f" CLUSTERED BY (sell_id) INTO {self.buckets} BUCKETS LOCATION '{escaped_path}'"
            )
            return self.spark.table(name)

    def join(self, listings: DataFrame) -> DataFrame:
        """Inner join listings to their photos. The listings should already be deduplicated.

        Each task builds a hash table of its bucket's listings and streams the photos against it.
        Listings without a photo are dropped first, so each bucket's build side is bounded by its
        photo count.
        """
        partitioned = listings.join(self._ids, "sell_id", "semi").repartition(
            self.buckets, "sell_id"
        )
        return partitioned.hint("shuffle_hash").join(self.pictures, "sell_id")

    def left_join(self, listings: DataFrame) -> DataFrame:
        """Apply :meth:`join` to materialized listings, keeping unmatched ones with null photos."""
        unmatched = listings.join(self._ids, "sell_id", "left_anti")
        return self.join(listings).unionByName(unmatched, allowMissingColumns=True)

    @property
    def _ids(self) -> DataFrame:
        return self.spark.read.schema("sell_id bigint").parquet(self.path)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark tracks bucketing only in its catalog. Dropping an external table leaves its files intact.
    """
    name = f"forecourt_photos_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
