"""Naive per-pixel reference implementations of the image operations."""

import hashlib
import math
from collections import Counter
from fractions import Fraction

import numpy as np

from tests.support import read_rows


def read_stored_images(folder):
    """Return the valid images as three-channel arrays, keyed by ``sell_id``."""
    images = {}
    for row in read_rows(folder, "photos"):
        height, width, channels, pixels = (
            row[name] for name in ("height", "width", "channels", "pixels")
        )
        if None in (height, width, channels, pixels) or min(height, width) < 1:
            continue
        if channels in (1, 3) and len(pixels) == height * width * channels:
            image = np.frombuffer(pixels, np.uint8).reshape(height, width, channels)
            images[row["sell_id"]] = image.repeat(3 // channels, axis=2)
    return images


def row_to_image(row):
    return np.frombuffer(row["pixels"], np.uint8).reshape(
        row["height"], row["width"], 3
    )


def digest(picture):
    return hashlib.md5(picture.tobytes()).hexdigest()


def resize(picture, height, width):
    def get_linear_taps(index, source_size, target_size):
        position = Fraction(2 * index + 1, 2) * source_size / target_size - Fraction(
            1, 2
        )
        position = min(max(position, 0), source_size - 1)
        low = math.floor(position)
        return [
            (low, 1 - (position - low)),
            (min(low + 1, source_size - 1), position - low),
        ]

    result = np.empty((height, width, 3), np.uint8)
    for y, x, channel in np.ndindex(result.shape):
        interpolated = sum(
            int(picture[row, column, channel]) * weight_y * weight_x
            for row, weight_y in get_linear_taps(y, picture.shape[0], height)
            for column, weight_x in get_linear_taps(x, picture.shape[1], width)
        )
        result[y, x, channel] = math.floor(interpolated + Fraction(1, 2))
    return result


def rotate(picture, degrees):
    def cubic_kernel(distance, a=-0.75):
        d = abs(distance)
        return (
            (a + 2) * d**3 - (a + 3) * d**2 + 1
            if d <= 1
            else a * (d**3 - 5 * d**2 + 8 * d - 4)
        )

    def get_cubic_taps(position, size):
        for index in range(math.floor(position) - 1, math.floor(position) + 3):
            wrapped_index = index % (2 * size)
            yield min(wrapped_index, 2 * size - 1 - wrapped_index), cubic_kernel(
                position - index
            )

    height, width, _ = picture.shape
    cx, cy = (width - 1) / 2, (height - 1) / 2
    cos = math.cos(math.radians(degrees))
    sin = math.sin(math.radians(degrees))
    result = np.zeros(picture.shape)
    for y, x in np.ndindex(height, width):
        dx, dy = x - cx, y - cy
        for row, weight_y in get_cubic_taps(cy + dx * sin + dy * cos, height):
            for column, weight_x in get_cubic_taps(cx + dx * cos - dy * sin, width):
                result[y, x] += picture[row, column] * weight_y * weight_x
    return np.rint(result).clip(0, 255).astype(np.uint8)


def equalize(picture):
    result = picture.copy()
    for channel in range(3):
        histogram = Counter(picture[..., channel].ravel().tolist())
        cdf_min = histogram[min(histogram)]
        for value in histogram if len(histogram) > 1 else ():
            cdf = sum(
                count for intensity, count in histogram.items() if intensity <= value
            )
            level = round(Fraction(255 * (cdf - cdf_min), histogram.total() - cdf_min))
            result[picture[..., channel] == value, channel] = level
    return result


def map_pixel_values(picture, transform):
    return np.vectorize(
        lambda value: min(max(math.floor(transform(int(value))), 0), 255)
    )(picture)


REFERENCE_TRANSFORMS = {
    "flip": lambda picture: picture[:, ::-1],
    "channel_shuffle": lambda picture: picture[..., [2, 0, 1]],
    "rgb_shift": lambda picture: (picture + np.array([20, 0, -20])).clip(0, 255),
    "brightness_contrast": lambda picture: map_pixel_values(
        picture, lambda value: 1.2 * value - 25.5
    ),
    "gamma": lambda picture: map_pixel_values(
        picture, lambda value: 255 * (value / 255) ** 1.3
    ),
    "equalize": equalize,
}
