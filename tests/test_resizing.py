"""Compare resizing by matrix multiplication with integer bilinear interpolation."""

import tracemalloc

import numpy as np
import pytest

from forecourt.functions import pixels


def reference_integer_resize(image, height, width):
    def interpolate(values, size):
        last_index = len(values) - 1
        position = ((2 * np.arange(size) + 1) * len(values) - size).clip(
            0, 2 * size * last_index
        )
        low, weight = np.divmod(position, 2 * size)
        weight = weight[:, None, None]
        return (
            values[low] * (2 * size - weight)
            + values[np.minimum(low + 1, last_index)] * weight
        )

    sums = interpolate(
        interpolate(image.astype(int), height).swapaxes(0, 1), width
    ).swapaxes(0, 1)
    return (sums + 2 * height * width) // (4 * height * width)


@pytest.mark.parametrize(
    "source", [(24, 32), (18, 24), (27, 48), (25, 33), (480, 640), (333, 517)]
)
@pytest.mark.parametrize("darkest", [0, 250])
def test_resize_matches_integer_reference_exactly(source, darkest):
    images = np.random.default_rng(0).integers(darkest, 256, (1, *source, 3), np.uint8)
    for size in ((240, 320), (336, 448)):
        assert (
            pixels.resize(images, *size)[0]
            == reference_integer_resize(images[0], *size)
        ).all()


def test_resize_skips_unsampled_rows():
    images = np.zeros((1, 4000, 320, 3), np.uint8)
    tracemalloc.start()
    try:
        pixels.resize(images, 24, 320)
        assert tracemalloc.get_traced_memory()[1] < images.nbytes
    finally:
        tracemalloc.stop()
