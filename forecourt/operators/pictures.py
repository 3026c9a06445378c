"""Transformations for DataFrames of decoded pictures. Pixel data stays on the executors."""

import hashlib
import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    floor,
    get,
    length,
    lit,
    map_from_entries,
    posexplode,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.functions import pixels
from forecourt.functions.arrays import (
    as_binary,
    as_bytes,
    as_lists,
    retain_freed_memory,
    buffer_batches,
)
from forecourt.functions.packing import pack, unpack
from forecourt.operators.partitions import spread
from forecourt.sources.photos import is_readable, read_photos
from forecourt.sources.tables import to_ddl, read_table

# Picture sizes are (height, width).
Size = tuple[int, int]
INPUT_SIZE: Size = (240, 320)
LARGE_SIZE: Size = (336, 448)

CHANNEL_MEANS = ("mean_b", "mean_g", "mean_r")
PICTURE_COLUMNS = {
    "height": "int",
    "width": "int",
    "channels": "int",
    "pixels": "binary",
}
PACKED_COLUMNS = {
    "height": "int",
    "width": "int",
    "channels": "int",
    "packed_pixels": "binary",
}
# Input names of a 3x3 filter in the weights table, formatted as "row,column,channel".
FILTER_INPUTS = tuple(",".join(position) for position in product("012", repeat=3))
MAX_FILTERS = 4096

# About one minute of augmentation work per task.
_PIXELS_PER_TASK = 400_000_000
_PIXELS_PER_STACK = 250_000
_PICTURES_PER_STACK = 128
_BYTES_PER_BATCH = 16 << 20

PictureBatchFn = Callable[[np.ndarray, pa.RecordBatch], dict]


def repartition_by_pixels(pictures: DataFrame, count: int, size: Size) -> DataFrame:
    """Repartition about ``count`` pictures based on their total pixel count at ``size``.

    Spark sizes partitions by on-disk bytes, which would give one task a million thumbnails to
    upscale. Pictures that are large on disk already have enough splits and are not shuffled.
    """
    return spread(pictures, math.ceil(count * math.prod(size) / _PIXELS_PER_TASK))


def read_partitioned_pictures(
    spark: SparkSession, data_dir: str, size: Size
) -> DataFrame:
    """Load the readable pictures from ``data_dir``, partitioned for processing at ``size``."""
    count = read_table(spark, data_dir, "photos").count()
    return repartition_by_pixels(read_photos(spark, data_dir), count, size)


def map_pictures(
    pictures: DataFrame,
    batch_fn: PictureBatchFn,
    columns: dict[str, str],
    size: Size = (1, 1),
    consumed: Sequence[str] = (),
) -> DataFrame:
    """Replace each row's readable picture with the ``columns`` computed by ``batch_fn``.

    ``batch_fn`` takes a stack of equally sized three-channel pictures and their rows, and returns
    one value per picture for each column. ``size`` is the largest picture size it may produce, and
    limits how many pictures are in memory at once. Other columns are passed through unless listed
    in ``consumed``. Rows with null ``pixels`` get null outputs.
    """
    excluded_cols = {*PICTURE_COLUMNS, *columns, *consumed}
    passthrough_cols = [name for name in pictures.columns if name not in excluded_cols]
    new_fields = StructType.fromDDL(to_ddl(columns)) if columns else ()
    schema = StructType([*pictures.select(*passthrough_cols).schema, *new_fields])
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        retain_freed_memory()
        results, buffered_bytes = [], 0
        for batch in buffer_batches(batches):
            if batch["pixels"].null_count:
                null_rows = batch.filter(batch["pixels"].is_null())
                values = [
                    *(null_rows[name] for name in passthrough_cols),
                    *[[None] * len(null_rows)] * len(columns),
                ]
                yield pa.record_batch(values, schema=arrow_schema)
                batch = batch.filter(batch["pixels"].is_valid())
            for stack, rows in _batch_by_shape(batch, size):
                outputs = batch_fn(stack, rows)
                values = [
                    *(rows[name] for name in passthrough_cols),
                    *(outputs[name] for name in columns),
                ]
                results.append(pa.record_batch(values, schema=arrow_schema))
                buffered_bytes += results[-1].get_total_buffer_size()
                if buffered_bytes > _BYTES_PER_BATCH or len(results) > 1000:
                    yield pa.concat_batches(results)
                    results, buffered_bytes = [], 0
        if results:
            yield pa.concat_batches(results)

    return pictures.mapInArrow(process_partition, schema)


def as_picture_columns(stack: np.ndarray) -> dict:
    """Convert a stack of pictures to column values for :data:`PICTURE_COLUMNS`."""
    count, height, width, channels = stack.shape
    sizes = {
        "height": [height] * count,
        "width": [width] * count,
        "channels": [channels] * count,
    }
    return sizes | {"pixels": as_binary(stack)}


def compute_md5_digests(stack: np.ndarray) -> list[str]:
    """Return the MD5 hex digest of each picture's bytes."""
    return [hashlib.md5(picture).hexdigest() for picture in np.ascontiguousarray(stack)]


def downscale(pictures: DataFrame, size: Size) -> DataFrame:
    """Resize each picture to ``size`` only if that reduces its pixel count."""

    def downscale_batch(stack: np.ndarray, rows: pa.RecordBatch) -> dict:
        is_oversized = math.prod(stack.shape[1:3]) > math.prod(size)
        return as_picture_columns(
            pixels.resize(stack, *size) if is_oversized else stack
        )

    return map_pictures(pictures, downscale_batch, PICTURE_COLUMNS)


def resize(
    pictures: DataFrame, size: Size = INPUT_SIZE, packed: bool = False
) -> DataFrame:
    """Resize each picture to ``size`` and add its ``pixels_md5`` and channel means.

    If ``packed`` is set, ``packed_pixels`` replaces ``pixels``; see :func:`unpack_pictures`.
    """

    def resize_batch(stack: np.ndarray, rows: pa.RecordBatch) -> dict:
        resized = pixels.resize(stack, *size)
        means = dict(
            zip(CHANNEL_MEANS, pixels.grid_means(resized, 1)[1][:, 0, 0].T, strict=True)
        )
        outputs = (
            means
            | {"pixels_md5": compute_md5_digests(resized)}
            | as_picture_columns(resized)
        )
        return outputs | {"packed_pixels": pack(resized)} if packed else outputs

    columns = {"pixels_md5": "string"} | dict.fromkeys(CHANNEL_MEANS, "double")
    columns |= PACKED_COLUMNS if packed else PICTURE_COLUMNS
    return map_pictures(pictures, resize_batch, columns, size)


def unpack_pictures(pictures: DataFrame) -> DataFrame:
    """Decode ``packed_pixels`` to raw ``pixels``, or return the input unchanged if not packed."""
    if "packed_pixels" not in pictures.columns:
        return pictures
    column_index = pictures.columns.index("packed_pixels")

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffer_batches(batches):
            areas = batch["height"].to_numpy().astype(int) * batch["width"].to_numpy()
            max_rows = max(_BYTES_PER_BATCH // (3 * areas.max(initial=1).item()), 1)
            for start in range(0, len(batch), max_rows):
                rows = batch.slice(start, max_rows)
                values = (
                    rows[name].to_pylist()
                    for name in ("packed_pixels", "height", "width")
                )
                raw_pixels = [
                    unpack(*picture).tobytes() for picture in zip(*values, strict=True)
                ]
                yield rows.set_column(
                    column_index, "pixels", pa.array(raw_pixels, pa.binary())
                )

    schema = pictures.withColumnRenamed("packed_pixels", "pixels").schema
    return pictures.mapInArrow(unpack_partition, schema)


def grid_features(pictures: DataFrame, cells: int = 4) -> DataFrame:
    """Divide each picture into a square grid and compute the mean colour of each non-empty cell."""

    def compute_grid_means(stack: np.ndarray, rows: pa.RecordBatch) -> dict:
        sizes, means = pixels.grid_means(stack, cells)
        return {
            "sizes": as_lists(np.tile(sizes.astype(np.int32).ravel(), (len(stack), 1))),
            "means": as_lists(means.reshape(len(stack), -1)),
        }

    grids = map_pictures(
        pictures, compute_grid_means, {"sizes": "array<int>", "means": "array<double>"}
    )
    cell = col("cell")
    return (
        grids.select("sell_id", "means", posexplode("sizes").alias("cell", "n_pixels"))
        .where(col("n_pixels") > 0)
        .select(
            "sell_id",
            floor(cell / cells).cast("int").alias("cell_row"),
            (cell % cells).alias("cell_col"),
            "n_pixels",
            *(
                get("means", cell * 3 + i).alias(name)
                for i, name in enumerate(CHANNEL_MEANS)
            ),
        )
    )


def load_conv_filters(
    weights: DataFrame, model_name: str = "photo"
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Load the names, weights (inputs x filters) and biases of a saved model's 3x3 filters."""
    layer = weights.where((col("model_name") == model_name) & (col("layer") == 1))
    entry = when(
        col("from_unit").isin(*FILTER_INPUTS, "bias"), struct("from_unit", "weight")
    )
    weights_by_filter = layer.groupBy("to_unit").agg(
        map_from_entries(collect_list(entry))
    )
    filters = dict(weights_by_filter.orderBy("to_unit").head(MAX_FILTERS + 1))
    if len(filters) > MAX_FILTERS:
        raise ValueError(
            f"Model {model_name!r} has more than {MAX_FILTERS} filters in one layer"
        )
    units = (*FILTER_INPUTS, "bias")
    matrix = np.array(
        [[inputs.get(unit, 0.0) for inputs in filters.values()] for unit in units]
    )
    return list(filters), matrix[:-1], matrix[-1]


def compute_filter_activations(
    pictures: DataFrame, weights: DataFrame, model_name: str = "photo"
) -> DataFrame:
    """Compute each saved filter's mean ``activation`` for each picture of at least 3x3 pixels."""
    filter_names, filters, bias = load_conv_filters(weights, model_name)

    def compute_activations(stack: np.ndarray, rows: pa.RecordBatch) -> dict:
        return {"activations": as_lists(pixels.pooled_responses(stack, filters, bias))}

    eligible_df = pictures.where((col("height") >= 3) & (col("width") >= 3))
    pooled_df = map_pictures(
        eligible_df, compute_activations, {"activations": "array<double>"}
    )
    feature = get(lit(filter_names).cast("array<string>"), "place").alias("feature")
    exploded_df = pooled_df.select(
        "sell_id", posexplode("activations").alias("place", "activation")
    )
    return exploded_df.select("sell_id", feature, "activation")


def unreadable_photos(photos: DataFrame) -> DataFrame:
    """Return the declared dimensions and actual ``n_bytes`` of each listing's unreadable photo."""
    columns = [
        "sell_id",
        "height",
        "width",
        "channels",
        length("pixels").alias("n_bytes"),
    ]
    return photos.where(~is_readable()).select(*columns).distinct()


def missing_photos(
    listings: DataFrame, photos: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct ``keys`` of listings whose photo is "absent" or "unreadable"."""
    photo_status = photos.groupBy("sell_id").agg(
        bool_or(is_readable()).alias("readable")
    )
    readable = col("readable")
    reason = (
        when(readable.isNull(), "absent").when(~readable, "unreadable").alias("reason")
    )
    joined_df = listings.select(*keys).distinct().join(photo_status, "sell_id", "left")
    return joined_df.select(*keys, reason).where(col("reason").isNotNull())


def _batch_by_shape(
    batch: pa.RecordBatch, size: Size
) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    indices_by_shape = defaultdict(list)
    dimensions = (batch[name].to_pylist() for name in ("height", "width", "channels"))
    for index, shape in enumerate(zip(*dimensions, strict=True)):
        indices_by_shape[shape].append(index)
    for (height, width, channels), indices in indices_by_shape.items():
        max_rows = _PIXELS_PER_STACK // max(height * width, math.prod(size))
        for batch_indices in batched(
            indices, min(max(max_rows, 1), _PICTURES_PER_STACK)
        ):
            rows = batch.take(pa.array(batch_indices))
            stack = as_bytes(rows["pixels"]).reshape(-1, height, width, channels)
            yield (stack if channels == 3 else stack.repeat(3, axis=3)), rows
