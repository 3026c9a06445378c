"""Multimodal examples for each training stage, at its image size and re-augmented every epoch.

The first epoch's vectors are computed once and shared by training and reports. Each training image
is then co-located with its example's shard. In later epochs, the task that trains on the example
also augments and encodes its image, so those epochs need no joins, shuffles or writes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from forecourt.models.photo_encoders import Backbone, PhotoInput
from forecourt.models.shards import StageInputs
from forecourt.models.stages import ImageConfig
from forecourt.operators.augmentation import map_augmented
from forecourt.operators.pictures import PICTURE_COLUMNS, Size, map_pictures, downscale
from forecourt.operators.splits import TRAIN
from forecourt.operators.training_sets import EXAMPLE_KEY
from forecourt.sources.photo_store import PhotoStore
from forecourt.sources.storage import materialize


class PhotoFeatureExtractor:
    """Adds a frozen ``backbone``'s features for the images in ``store`` to materialized examples."""

    def __init__(
        self, text_examples: DataFrame, store: PhotoStore, backbone: Backbone, seed: int
    ):
        self._described = text_examples
        self._store = store
        self._backbone = backbone
        self._seed = seed
        self._by_size, self._first_passes = {}, []

    def unaltered(self, size: Size) -> tuple[PhotoInput, DataFrame]:
        """Return the scaler for ``size`` and each unaugmented image's unscaled ``photo`` vector."""
        if (size := tuple(size)) not in self._by_size:
            backbone = Backbone(self._backbone.content, size)
            self._by_size[size] = PhotoInput.fit(backbone, self._store.pictures)
        return self._by_size[size]

    def examples(self, size: Size) -> DataFrame:
        """Return all examples with ``has_photo`` and the scaled vector of the unaugmented image."""
        scaler, vectors = self.unaltered(size)
        return scaler.attach(self._described, vectors)

    def inputs(self, config: ImageConfig) -> StageInputs:
        """Build a stage's inputs. Training examples include their image, capped at the stage's size."""
        scaler = self.unaltered(config.size)[0]
        augment_and_encode = self._altered(config)
        first_epoch_vectors = materialize(
            self.first_pass(config).dropDuplicates(EXAMPLE_KEY)
        )
        examples = materialize(scaler.attach(self._described, first_epoch_vectors))
        should_augment = (col("split") == TRAIN) & col("has_photo")
        with_images = materialize(
            downscale(self._store.join(examples.filter(should_augment)), config.size)
        )
        scaled = scaler.scaled(col("photo"))
        photo_vector = when(col("photo").isNotNull(), scaled).otherwise(
            col("unaltered")
        )

        def refresh_vectors(df: DataFrame, variant: int) -> DataFrame:
            if variant == 1:
                # Batches are sampled by position, so match the row order that augmentation gives.
                return map_pictures(df, lambda images, batch: {}, {}, config.size)
            augmented = augment_and_encode(
                df.withColumnRenamed("photo", "unaltered"), variant
            )
            return augmented.withColumn("photo", photo_vector)

        stage_examples = with_images.unionByName(
            examples.filter(~should_augment), allowMissingColumns=True
        )
        return StageInputs(
            stage_examples, ["sell_id", "photo", *PICTURE_COLUMNS], refresh_vectors
        )

    def first_pass(self, config: ImageConfig) -> DataFrame:
        """Return the first epoch's unscaled ``photo`` vector for each example that has an image."""
        for cached_config, vectors in self._first_passes:
            if cached_config == config:
                return vectors
        keys = self._described.select(EXAMPLE_KEY)
        is_train = col("split") == TRAIN
        augmented = self._altered(config)(self._store.join(keys.filter(is_train)), 1)
        unaugmented = keys.filter(~is_train).join(
            self.unaltered(config.size)[1], "sell_id"
        )
        vectors = materialize(
            augmented.select(*EXAMPLE_KEY, "photo").unionByName(unaugmented)
        )
        self._first_passes.append((config, vectors))
        return vectors

    def _altered(self, config: ImageConfig) -> Callable[[DataFrame, int], DataFrame]:
        backbone = Backbone(self._backbone.content, config.size)
        augment_args = (
            backbone.work(self._store.spark),
            backbone.columns,
            config.recipe,
            self._seed,
        )

        def augment_and_encode(df: DataFrame, variant: int) -> DataFrame:
            return map_augmented(
                df.withColumn("variant", lit(variant)), *augment_args, config.size
            )

        return augment_and_encode
