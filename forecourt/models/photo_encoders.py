"""Encoders that convert each image to the ``photo`` feature vector for the multimodal network.

Encoders need no fitting. ``transform`` replaces the image columns with a vector of length ``width``
in the task that reads the images, so only vectors go through the join with the listings.
"""

import hashlib
import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml import Model, Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    length,
    lit,
    posexplode,
    rint,
    stddev_pop,
    when,
    zip_with,
)

from forecourt.functions.arrays import as_lists
from forecourt.functions.pixels import grid_means, resize
from forecourt.operators.joins import lookup
from forecourt.operators.pictures import INPUT_SIZE, Size, PictureBatchFn, map_pictures
from forecourt.sources.persistence import Persistent
from forecourt.sources.photos import is_readable
from forecourt.sources.storage import file_size, materialize, read_bytes, write_bytes
from forecourt.sources.tables import read_table

# Every Python worker holds a copy of the backbone.
MAX_BACKBONE_BYTES = 256 << 20
_BACKBONE_FILE, _SETTINGS_FILE = "backbone.onnx", "photo_input.json"


class ColourGridEncoder(Transformer):
    """Encodes brightness and red and blue colour casts per cell of a square grid. Needs no model."""

    digest = None

    def __init__(self, cells: int = 4):
        super().__init__()
        self.cells = cells
        self.size = (cells, cells)
        self.width = 3 * cells**2

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cells = self.cells

        def encode_batch(images: np.ndarray, batch: pa.RecordBatch) -> dict:
            resized = resize(images, *np.maximum(images.shape[1:3], cells).tolist())
            blue, green, red = np.moveaxis(grid_means(resized, cells)[1], 3, 0) / 32
            features = np.stack(
                [(blue + green + red) / 3 - 4, red - green, blue - green], axis=1
            )
            return {
                "photo": as_lists(features.reshape(len(images), -1).astype(np.float32))
            }

        return map_pictures(dataset, encode_batch, {"photo": "array<float>"})


class Backbone(Transformer):
    """A pretrained ONNX image model with global average pooling applied to its output.

    The model receives BGR values from 0 to 255, channels-first or channels-last as its input
    declares, so it must do any scaling itself. Images are resized to its input size, or to ``size``
    if that is dynamic. Requires ``onnxruntime`` on the driver and the executors.
    """

    columns = {"photo": "array<double>"}

    def __init__(self, content: bytes, size: Size = INPUT_SIZE):
        super().__init__()
        self.content = content
        self.digest = hashlib.sha256(content).hexdigest()
        declared_size, embed_images = _open(content)
        self.size = declared_size or tuple(size)
        self.width = embed_images(np.zeros((1, *self.size, 3), np.uint8)).shape[1]

    @classmethod
    def read(
        cls, spark: SparkSession, location: str, size: Size = INPUT_SIZE
    ) -> "Backbone":
        """Read an ONNX file from any file system that Spark can access."""
        if (file_size(spark, location) or 0) > MAX_BACKBONE_BYTES:
            raise ValueError(f"{location} is larger than {MAX_BACKBONE_BYTES} bytes")
        return cls(read_bytes(spark, location), size)

    def work(self, spark: SparkSession) -> PictureBatchFn:
        """Return a function that encodes a batch of images. Each task loads the model once."""
        broadcast_model, size, embed_images = (
            spark.sparkContext.broadcast(self.content),
            self.size,
            None,
        )

        def encode_batch(images: np.ndarray, batch: pa.RecordBatch) -> dict:
            nonlocal embed_images
            embed_images = embed_images or _open(broadcast_model.value)[1]
            return {"photo": as_lists(embed_images(resize(images, *size)))}

        return encode_batch

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return map_pictures(
            dataset, self.work(dataset.sparkSession), self.columns, self.size
        )


PhotoEncoder = ColourGridEncoder | Backbone


class PhotoInput(Model, Persistent):
    """An encoder with the ``means`` and ``scales`` that standardize its vectors for a network.

    ``transform`` replaces each row's nullable image columns with ``has_photo`` and ``photo``. The
    latter holds the standardized vector (zeros if there is no image), followed by that flag.
    """

    def __init__(self, encoder: PhotoEncoder, means: list[float], scales: list[float]):
        super().__init__()
        self.encoder = encoder
        self.means = means
        self.scales = scales

    @classmethod
    def fit(
        cls, encoder: PhotoEncoder, images: DataFrame
    ) -> tuple["PhotoInput", DataFrame]:
        """Fit the scaler on ``images`` and return it with their materialized, unscaled vectors."""
        vectors = materialize(encoder.transform(images))
        by_dimension = vectors.select(posexplode("photo")).groupBy("pos")
        means = [0.0] * encoder.width
        scales = [0.0] * encoder.width
        for index, mean, stddev in by_dimension.agg(
            avg("col"), stddev_pop("col")
        ).collect():
            # Scale so that the vector's total variance matches that of one tabular feature.
            means[index], scales[index] = (
                mean,
                1 / max(stddev, 1e-6) / encoder.width**0.5,
            )
        return cls(encoder, means, scales), vectors

    def scaled(self, vector: Column) -> Column:
        """Standardize a vector column, using zeros for nulls, and append the presence flag."""
        means = lit(np.array(self.means))
        scales = lit(np.array(self.scales))
        centred = zip_with(coalesce(vector, means), means, lambda x, mean: x - mean)
        standardized = zip_with(
            centred, scales, lambda x, scale: rint(x * scale * 1e5) / 1e5
        )
        return array_append(standardized, vector.isNotNull().cast("double")).cast(
            "array<float>"
        )

    def attach(self, examples: DataFrame, vectors: DataFrame) -> DataFrame:
        """Like ``transform``, but left-join precomputed ``photo`` vectors on their key columns."""
        return self._with_inputs(
            lookup(examples, vectors, vectors.drop("photo").columns, "left")
        )

    def save_files(self, spark: SparkSession, folder: str) -> "PhotoInput":
        """Write the scaling parameters, the image size and a copy of the backbone, if any."""
        if self.encoder.digest:
            write_bytes(spark, f"{folder}/{_BACKBONE_FILE}", self.encoder.content)
        encoder_settings = {
            "backbone_sha256": self.encoder.digest,
            "size": self.encoder.size,
        }
        settings = encoder_settings | {"means": self.means, "scales": self.scales}
        write_bytes(spark, f"{folder}/{_SETTINGS_FILE}", json.dumps(settings).encode())
        return self

    @classmethod
    def load_files(cls, spark: SparkSession, folder: str) -> "PhotoInput":
        """Read a model written by :meth:`save_files`."""
        settings = json.loads(read_bytes(spark, f"{folder}/{_SETTINGS_FILE}"))
        if settings["backbone_sha256"]:
            encoder = Backbone.read(
                spark, f"{folder}/{_BACKBONE_FILE}", settings["size"]
            )
        else:
            encoder = ColourGridEncoder(settings["size"][0])
        return cls(encoder, settings["means"], settings["scales"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        sanitized = dataset.withColumn("pixels", when(is_readable(), col("pixels")))
        return self._with_inputs(self.encoder.transform(sanitized))

    def _with_inputs(self, df: DataFrame) -> DataFrame:
        vector = col("photo")
        return df.withColumns(
            {"has_photo": vector.isNotNull(), "photo": self.scaled(vector)}
        )


def load_backbone(
    spark: SparkSession,
    data_dir: str,
    file: str | None = None,
    name: str = "backbone",
    size: Size = INPUT_SIZE,
) -> Backbone:
    """Load a backbone from an ONNX ``file`` if given, else by name from ``image_networks``."""
    if file:
        return Backbone.read(spark, file, size)
    matches = read_table(spark, data_dir, "image_networks").filter(
        col("model_name") == name
    )
    row = (
        matches.filter(length("content") <= MAX_BACKBONE_BYTES).select("content").head()
    )
    if row is None:
        raise ValueError(
            f"There is no image network {name!r} of up to {MAX_BACKBONE_BYTES} bytes"
        )
    return Backbone(bytes(row["content"]), size)


def _open(content: bytes) -> tuple[Size | None, Callable[[np.ndarray], np.ndarray]]:
    """Load an ONNX model and return its fixed input size, if any, and an embedding function."""
    import onnxruntime

    # Use a single thread, since Spark already runs one task per core.
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        content, options, providers=["CPUExecutionProvider"]
    )
    (model_input,) = session.get_inputs()
    channel_axis = 1 if model_input.shape[1] == 3 else 3
    spatial_axes = (2, 3) if channel_axis == 1 else (1, 2)
    declared_size = tuple(model_input.shape[axis] for axis in spatial_axes)

    def embed_images(images: np.ndarray) -> np.ndarray:
        # Run one image at a time to stay in the CPU cache and support a fixed batch size of 1.
        inputs = (
            image.astype(np.float32, order="C")
            for image in np.moveaxis(images, 3, channel_axis)
        )
        outputs = np.concatenate(
            [session.run(None, {model_input.name: image[None]})[0] for image in inputs]
        )
        return outputs.mean(axis=spatial_axes if outputs.ndim == 4 else (), dtype=float)

    return (
        declared_size if all(isinstance(dim, int) for dim in declared_size) else None
    ), embed_images
