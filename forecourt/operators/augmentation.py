"""Random image augmentation.

All random draws are computed as Spark columns by hashing the seed, listing ID, variant and step.
The pixel transforms are then pure functions of each row, so results are deterministic regardless
of partitioning or task retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    flatten,
    get,
    lit,
    sequence,
    transform,
    when,
    xxhash64,
)

from forecourt.functions import pixels
from forecourt.functions.arrays import as_binary, as_matrix
from forecourt.functions.draws import SEED, uniform
from forecourt.operators.pictures import (
    PICTURE_COLUMNS,
    Size,
    PictureBatchFn,
    as_picture_columns,
    compute_md5_digests,
    map_pictures,
)

# Kernels by step name. Each takes a batch of pictures and one array per parameter.
KERNELS = {
    "clahe": pixels.clahe,
    "channel_shuffle": pixels.reorder_channels,
    "equalize": pixels.equalize,
    "noise": pixels.add_noise,
    "flip": pixels.flip,
    "hsv_shift": pixels.shift_hsv,
    "motion_blur": pixels.motion_blur,
    "rgb_shift": pixels.shift_channels,
    "brightness_contrast": pixels.brightness_contrast,
    "gamma": pixels.gamma,
    "rotate": pixels.rotate,
}
_MAX_KERNEL_PARAMS = 3
# One draw decides whether the step applies, one picks its strength, the rest set its parameters.
_DRAWS_PER_STEP = 2 + _MAX_KERNEL_PARAMS
# Larger pictures are processed one at a time to keep them in the CPU cache and avoid copies.
_UNBATCHED_THRESHOLD_BYTES = 1 << 17


@dataclass(frozen=True)
class AugmentationStep:
    """One step of an augmentation policy. ``name`` is a key of :data:`KERNELS`.

    Each kernel parameter is sampled uniformly from its range and scaled by a randomly chosen
    value from ``strengths``.
    """

    name: str
    probability: float
    ranges: Sequence[tuple[float, float]] = ()
    strengths: Sequence[float] = (1.0,)

    def alter(self, images: np.ndarray, *params: np.ndarray) -> np.ndarray:
        """Run the kernel on every picture in a batch, with per-picture parameters."""
        return KERNELS[self.name](images, *params)

    def apply(self, images: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Apply this step to the pictures selected by their random draws."""
        mask = draws[:, 0] < self.probability
        if not mask.any():
            return images
        strength_draw, *param_draws = draws[mask, 1:].T
        strength = np.take(
            self.strengths, (strength_draw * len(self.strengths)).astype(int)
        )
        draws_and_ranges = zip(param_draws, self.ranges)
        params = [
            (low + draw * (high - low)) * strength
            for draw, (low, high) in draws_and_ranges
        ]
        if mask.all():
            return self.alter(images, *params)
        result = pixels.interleave_channels(images).copy()
        result[mask] = pixels.interleave_channels(self.alter(result[mask], *params))
        return result


AugmentationPolicy = Sequence[AugmentationStep]

# The training policy: ordered steps with their probabilities and parameter ranges.
FULL_POLICY: AugmentationPolicy = (
    AugmentationStep("clahe", 0.25, [(1, 10)]),
    AugmentationStep("channel_shuffle", 0.25, [(0, 1)] * 3),
    AugmentationStep("equalize", 0.25),
    AugmentationStep("noise", 0.25, [(-10, -10), (10, 500), (0, 2**53)]),
    AugmentationStep("flip", 0.5),
    AugmentationStep("hsv_shift", 0.5, [(-20, 20)] * 3),
    AugmentationStep("motion_blur", 0.25, [(3, 7), (0, 180)]),
    AugmentationStep("rgb_shift", 0.5, [(-20, 20)] * 3),
    AugmentationStep("brightness_contrast", 0.5, [(-1, 1)] * 2, (0.2, 0.1)),
    AugmentationStep("gamma", 0.25, [(1.0, 1.3)]),
    AugmentationStep("rotate", 0.5, [(-5, 5)]),
)


def select_steps(*names: str) -> AugmentationPolicy:
    """Return the named steps in the order they appear in :data:`FULL_POLICY`."""
    return tuple(step for step in FULL_POLICY if step.name in names)


# A cheaper policy for the upscaled pictures in the final training stage.
LIGHT_POLICY = select_steps(
    "clahe",
    "channel_shuffle",
    "equalize",
    "flip",
    "rgb_shift",
    "brightness_contrast",
    "rotate",
)


def with_variants(pictures_df: DataFrame, n_variants: int) -> DataFrame:
    """Repeat each picture ``n_variants`` times, adding a 1-based ``variant`` column."""
    return pictures_df.withColumn("variant", explode(sequence(lit(1), lit(n_variants))))


def augment(
    pictures_df: DataFrame,
    policy: AugmentationPolicy = FULL_POLICY,
    seed: int = SEED,
    size: Size | None = None,
) -> DataFrame:
    """Apply an augmentation policy once to each picture, after resizing to ``size`` if given.

    Adds ``applied``, the names of the selected steps. Draws are keyed by ``sell_id`` and, if
    present, ``variant``. If there is an ``augmented`` column, rows where it is false skip all steps.
    """

    def to_columns(images: np.ndarray, batch: pa.RecordBatch) -> dict:
        return as_picture_columns(images)

    return map_augmented(pictures_df, to_columns, PICTURE_COLUMNS, policy, seed, size)


def map_augmented(
    pictures_df: DataFrame,
    batch_fn: PictureBatchFn,
    columns: dict,
    policy: AugmentationPolicy,
    seed: int,
    size: Size | None,
) -> DataFrame:
    """Fuse :func:`augment` and :func:`map_pictures` so augmented pixels stay within the task."""

    def augment_and_map(images: np.ndarray, batch: pa.RecordBatch) -> dict:
        resized = pixels.resize(images, *size) if size else images
        return batch_fn(_apply_policy(policy, resized, batch), batch)

    draws_df = _with_random_draws(pictures_df, policy, seed)
    return map_pictures(
        draws_df, augment_and_map, columns, size or (1, 1), consumed=["_draws"]
    )


def augment_with_digests(
    pictures_df: DataFrame, policy: AugmentationPolicy, seed: int, size: Size
) -> DataFrame:
    """Like :func:`augment`, adding ``resized_md5`` (before the steps) and ``pixels_md5`` (after)."""

    def augment_and_hash(images: np.ndarray, batch: pa.RecordBatch) -> dict:
        resized = pixels.resize(images, *size)
        result = _apply_policy(policy, resized, batch)
        resized_md5 = compute_md5_digests(resized)
        pixels_md5 = resized_md5 if result is resized else compute_md5_digests(result)
        return {
            "resized_md5": resized_md5,
            "pixels_md5": pixels_md5,
        } | as_picture_columns(result)

    draws_df = _with_random_draws(pictures_df, policy, seed)
    columns = {"resized_md5": "string", "pixels_md5": "string"} | PICTURE_COLUMNS
    return map_pictures(draws_df, augment_and_hash, columns, size, consumed=["_draws"])


def apply_steps_individually(
    pictures_df: DataFrame, step_params: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Apply each step separately with fixed parameters, returning a row per picture and ``step``."""

    def apply_kernels(images: np.ndarray, batch: pa.RecordBatch) -> dict:
        results = {"height": batch["height"], "width": batch["width"]}
        for name, values in step_params.items():
            result = KERNELS[name](
                images, *(np.full(len(images), value) for value in values)
            )
            results[name] = as_binary(pixels.interleave_channels(result))
        return results

    columns = {"height": "int", "width": "int"} | dict.fromkeys(step_params, "binary")
    wide_df = map_pictures(pictures_df, apply_kernels, columns)
    long_df = wide_df.unpivot(
        ["sell_id", "height", "width"], list(step_params), "step", "pixels"
    )
    return long_df.select("sell_id", "step", "height", "width", "pixels")


def _apply_policy(
    policy: AugmentationPolicy, images: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    draws = as_matrix(batch["_draws"]).reshape(
        len(images), len(policy), _DRAWS_PER_STEP
    )
    if len(images) > 1 and images[0].size > _UNBATCHED_THRESHOLD_BYTES:
        pairs = zip(images[:, None], draws[:, None], strict=True)
        return np.concatenate([_apply_steps(policy, *pair) for pair in pairs])
    return _apply_steps(policy, images, draws)


def _apply_steps(
    policy: AugmentationPolicy, images: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    for step_idx, step in enumerate(policy):
        images = step.apply(images, draws[:, step_idx])
    return pixels.interleave_channels(images)


def _with_random_draws(
    pictures_df: DataFrame, policy: AugmentationPolicy, seed: int
) -> DataFrame:
    is_augmented = col("augmented") if "augmented" in pictures_df.columns else lit(True)
    variant = col("variant") if "variant" in pictures_df.columns else lit(1)
    step_names = lit([step.name for step in policy]).cast("array<string>")
    probabilities = lit([float(step.probability) for step in policy]).cast(
        "array<double>"
    )

    def generate_step_draws(name: Column) -> Column:
        def draw(draw_number: Column) -> Column:
            return when(
                is_augmented, uniform(col("_key"), name, draw_number)
            ).otherwise(1.0)

        return transform(sequence(lit(1), lit(_DRAWS_PER_STEP)), draw)

    def is_step_selected(name: Column, step_idx: Column) -> Column:
        return get("_draws", step_idx * _DRAWS_PER_STEP) < get(probabilities, step_idx)

    return (
        pictures_df.withColumn("_key", xxhash64(lit(seed), "sell_id", variant))
        .withColumn("_draws", flatten(transform(step_names, generate_step_draws)))
        .withColumn("applied", F.filter(step_names, is_step_selected))
        .drop("_key")
    )
