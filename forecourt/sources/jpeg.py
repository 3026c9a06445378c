"""Decode JPEG files and upsert them into the photo store.

Spark's image data source can only read standalone files. To decode a binary column in the executor
JVMs without an imaging library, a small Java UDF calls the same reader.
"""

import io
import threading
import zipfile
from collections.abc import Mapping, Sequence
from importlib import resources
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    when,
)

from forecourt.operators.joins import lookup
from forecourt.operators.partitions import spread
from forecourt.sources.photos import PHOTO_COLUMNS
from forecourt.sources.storage import materialize

# Session config for the maximum pixel count to decode. Decoding takes ten bytes per pixel, and a
# forged header can declare any size. Larger images are rejected as "too large".
MAX_PIXELS_CONF_KEY = "spark.forecourt.maxPicturePixels"
DEFAULT_MAX_PIXELS = 200_000_000

_FUNCTION = "forecourt_decode_jpeg"
_CLASS = "forecourt.JpegDecoder"
_DECODED_SCHEMA = (
    "height int, width int, pixels binary, mean_b double, mean_g double, mean_r double"
)
_registration_lock = threading.Lock()
_registered_sessions = WeakSet()


def read_photo_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all files in a folder, using the ``photo_files`` table schema."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(folder))
    )
    return files.select(
        col("path").alias("file_path"),
        col("modificationTime").alias("written_at"),
        "content",
    )


def parse_listing_id(file_path: Column) -> Column:
    """Extract the listing ID from a file name like ``1134955.jpg``, or null for any other name."""
    return regexp_extract(file_path, r"(?:\A|/)([0-9]{1,18})\.jpg\z", 1).try_cast(
        "bigint"
    )


def decode(files: DataFrame) -> DataFrame:
    """Replace ``content`` with the decoded image and its channel means.

    Also adds ``sell_id`` and the ``readable`` and ``too_large`` flags.
    """
    _register_decoder(files.sparkSession)
    max_pixels = lit(
        files.sparkSession.conf.get(MAX_PIXELS_CONF_KEY, str(DEFAULT_MAX_PIXELS))
    )
    decoded = call_function(_FUNCTION, "content", max_pixels.cast("bigint"))
    is_readable = col("picture.height").isNotNull()
    return files.withColumn("picture", decoded).select(
        *(name for name in files.columns if name != "content"),
        parse_listing_id(col("file_path")).alias("sell_id"),
        is_readable.alias("readable"),
        (col("picture").isNotNull() & ~is_readable).alias("too_large"),
        lit(3).alias("channels"),
        "picture.*",
    )


def inspect_files(files: DataFrame) -> DataFrame:
    """Return the image metadata from :func:`decode`, without the pixel data."""
    return decode(spread(files)).drop("channels", "pixels")


def get_invalid_files(
    metadata: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the inspected files that cannot be stored, with their rejection ``reason``."""
    return metadata.select(
        *extra_columns, "file_path", _rejection_reason().alias("reason")
    ).dropna()


def get_latest_photo_files(metadata: DataFrame) -> DataFrame:
    """Return the latest valid file for each listing, breaking ties by the greatest path."""
    latest = F.max(struct("written_at", "file_path", "height", "width")).alias("latest")
    valid_files = metadata.filter(_rejection_reason().isNull())
    return (
        valid_files.groupBy("sell_id")
        .agg(latest)
        .select("sell_id", "latest.*")
        .drop("written_at")
    )


def decode_photo_files(files: DataFrame, latest_files: DataFrame) -> DataFrame:
    """Decode the files listed in ``latest_files`` into photo store rows.

    Decoding them again is cheaper than storing and shuffling raw pixels during deduplication. Most
    files are selected, so the filter is an anti join against the few excluded ones.
    """
    excluded = materialize(
        files.select("file_path").join(latest_files, "file_path", "left_anti")
    )
    selected = lookup(files, excluded, ["file_path"], "left_anti")
    return decode(spread(selected)).select(*PHOTO_COLUMNS)


def get_merge_actions(photos: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the upsert action for each listing's photo: "kept", "replaced" or "added"."""
    stored = photos.select("sell_id", struct("height", "width").alias("stored"))
    is_unchanged = col("file_path").isNull()
    action = (
        when(is_unchanged, "kept")
        .when(col("stored").isNull(), "added")
        .otherwise("replaced")
    )
    return stored.join(updates, "sell_id", "full").select(
        "sell_id",
        action.alias("action"),
        "file_path",
        *(coalesce(name, f"stored.{name}").alias(name) for name in ("height", "width")),
    )


def _rejection_reason() -> Column:
    return (
        when(col("too_large"), "too large")
        .when(~col("readable"), "unreadable")
        .when(col("sell_id").isNull(), "misnamed")
    )


def _register_decoder(spark: SparkSession) -> None:
    """Compile the Java UDF with Spark's bundled Janino, ship it to executors and register it."""
    with _registration_lock:
        if spark in _registered_sessions:
            return
        compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
        compiler.cook(
            resources.files(__package__).joinpath("JpegDecoder.java").read_text("utf-8")
        )
        java_udf = compiler.getClassLoader().loadClass(_CLASS).newInstance()
        return_type = spark._jvm.org.apache.spark.sql.types.StructType.fromDDL(
            _DECODED_SCHEMA
        )
        spark._jsparkSession.addArtifact(
            _build_jar(compiler.getBytecodes()), "forecourt-jpeg.jar"
        )
        spark._jsparkSession.udf().register(_FUNCTION, java_udf, return_type)
        _registered_sessions.add(spark)


def _build_jar(classes: Mapping[str, bytes]) -> bytes:
    """Build a JAR without timestamps, since a session only allows re-adding identical artifacts."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as jar:
        for name in sorted(classes):
            jar.writestr(
                zipfile.ZipInfo(f"{name.replace('.', '/')}.class"), bytes(classes[name])
            )
    return buffer.getvalue()
