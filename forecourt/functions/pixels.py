"""Vectorized pixel operations on stacks of equally sized images.

A stack is a uint8 array of shape (images, height, width, 3) in BGR order. Each augmentation
parameter is an array with one entry per image, and each image is processed independently.

Per-channel operations leave their output in planar layout, so each channel is contiguous for the
next operation. :func:`interleave_channels` restores the interleaved layout used for storage.
"""

import math
from collections.abc import Iterable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_CUBIC = -0.75
# Rotation uses fixed-point sample coordinates with a precision of 1/1024 pixel.
_SUBPIXEL_BITS = 10
# Rounding tolerance, well above the float32 error from reordering the sum of a block's 16 terms.
_DOUBT = 1 / 1024
_BAND_CORNERS = 12_000
_CLAHE_TILES = 10
# Luma weights for blue, green and red, scaled by 256.
_LUMA = (29, 150, 77)
# Values processed per band, so that temporary arrays fit in the CPU cache.
_BAND_VALUES = 1 << 16
# Up to this denominator, float32 error is under half the step between exact interpolated values.
_SINGLE_SCALE = 8192
_WEIGHTS_PER_BAND, _KEPT_PLANS = 160, 32
_resize_plans = {}


def interleave_channels(stack: np.ndarray) -> np.ndarray:
    """Return the stack in interleaved layout, with each pixel's three bytes adjacent in memory."""
    if stack.flags.c_contiguous:
        return stack
    result = np.empty(stack.shape, stack.dtype)
    for channel in range(3):
        result[..., channel] = stack[..., channel]
    return result


def resize(stack: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize using bilinear interpolation between pixel centres, with exact half-up rounding.

    Every interpolated value is an integer multiple of 1 / scale. Adding half that step keeps it far
    enough from any integer that rounding error in the matrix product cannot change the result.
    """
    if stack.shape[1:3] == (height, width):
        return stack
    source_rows, (left, right, left_weight, right_weight), offset, bands = _resize_plan(
        *stack.shape[1:3], height, width
    )
    rows = stack.reshape(*stack.shape[:2], -1).take(source_rows, axis=1)
    resized_rows = rows.take(left, axis=2) * left_weight
    resized_rows += rows.take(right, axis=2) * right_weight
    resized = np.empty((len(stack), height, 3 * width), np.uint8)
    for band, source_slice, y_weights in bands:
        resized[:, band] = y_weights @ (resized_rows[:, source_slice] + offset)
    return resized.reshape(-1, height, width, 3)


def rotate(stack: np.ndarray, degrees: np.ndarray) -> np.ndarray:
    """Rotate anticlockwise about the centre, with bicubic interpolation and symmetric padding.

    Rotation preserves area, so few 4x4 source blocks map to two output pixels. Each block is
    interpolated at its source position using its output pixel's subpixel offsets. Only the
    remaining pixels need their blocks gathered.
    """
    num_images, height, width, _ = stack.shape
    angle = np.radians(degrees)[:, None, None]
    margin = int(np.hypot(height, width) * np.abs(np.sin(angle / 2)).max()) + 3
    padded_h = height + 2 * margin
    padded_w = width + 2 * margin
    planes = _pad_symmetric(
        np.moveaxis(stack, 3, 0).reshape(-1, height, width), margin
    ).reshape(3, -1)
    dtype = (
        np.int32
        if max(planes.size, (padded_h + padded_w) << _SUBPIXEL_BITS) < 1 << 31
        else np.intp
    )

    # The origin of an output pixel's source block is the sum of a column term and a row term.
    def to_fixed_point(position: np.ndarray) -> np.ndarray:
        return np.rint(position * (1 << _SUBPIXEL_BITS)).astype(dtype)

    dx = np.arange(width) - (width - 1) / 2
    dy = np.arange(height)[:, None] - (height - 1) / 2
    x = to_fixed_point(dx * np.cos(angle)) + to_fixed_point(
        (width - 1) / 2 - dy * np.sin(angle)
    )
    y = to_fixed_point(dx * np.sin(angle)) + to_fixed_point(
        (height - 1) / 2 + dy * np.cos(angle)
    )
    origin = (
        (np.arange(num_images, dtype=dtype)[:, None, None] * padded_h + margin - 1)
        * padded_w
        + margin
        - 1
    )
    corners = (y >> _SUBPIXEL_BITS) * padded_w + (x >> _SUBPIXEL_BITS) + origin
    corners = corners.ravel().astype(np.intp)
    subpixel_mask = (1 << _SUBPIXEL_BITS) - 1
    offsets = ((y & subpixel_mask) << _SUBPIXEL_BITS | x & subpixel_mask).ravel()

    block_offsets = np.zeros(planes.shape[1], dtype)
    block_offsets[corners] = offsets
    rotated = _interpolate_cubic(
        planes, padded_w, block_offsets, corners.min(), corners.max() + 1
    )
    rotated = rotated.take(corners, axis=1)
    remaining = np.flatnonzero(block_offsets.take(corners) != offsets)
    for band in _row_slices(len(remaining), 16):
        indices = remaining[band]
        rotated[:, indices] = _mixed_blocks(
            planes, padded_w, corners[indices], offsets[indices]
        )
    return _merge_channels(rotated.reshape(3, num_images, height, width))


def flip(stack: np.ndarray) -> np.ndarray:
    """Flip each image horizontally."""
    return _merge_channels(stack[:, :, ::-1, channel] for channel in range(3))


def reorder_channels(stack: np.ndarray, *places: np.ndarray) -> np.ndarray:
    """Permute each image's channels in ascending order of the three sort keys in ``places``."""
    permutations = np.argsort(np.stack(places, axis=1))
    return _merge_channels(
        stack[np.arange(len(stack)), :, :, source] for source in permutations.T
    )


def shift_channels(stack: np.ndarray, *shifts: np.ndarray) -> np.ndarray:
    """Add a separate offset to each of the blue, green and red channels."""
    deltas = np.rint(shifts).clip(-255, 255).astype(np.int16)
    return _shift_channels(_split_channels(stack, np.int16), deltas[..., None, None])


def brightness_contrast(
    stack: np.ndarray, brightness: np.ndarray, contrast: np.ndarray
) -> np.ndarray:
    """Multiply pixel values by (1 + contrast) and add 255 * brightness."""
    return _apply_lookup_tables(
        stack, (1 + contrast[:, None]) * np.arange(256) + 255 * brightness[:, None]
    )


def gamma(stack: np.ndarray, exponent: np.ndarray) -> np.ndarray:
    """Apply gamma correction: raise each value, normalized to [0, 1], to ``exponent``."""
    return _apply_lookup_tables(
        stack, 255 * (np.arange(256) / 255) ** exponent[:, None]
    )


def equalize(stack: np.ndarray) -> np.ndarray:
    """Apply histogram equalization to each channel. Constant channels are unchanged."""

    def equalize_channel(planes: np.ndarray) -> np.ndarray:
        cdf = np.cumsum(
            [np.bincount(plane.ravel(), minlength=256) for plane in planes], axis=1
        )
        cdf_min = np.where(cdf > 0, cdf, planes[0].size).min(axis=1, keepdims=True)
        cdf_range = planes[0].size - cdf_min
        levels = np.rint(255 * (cdf - cdf_min) / np.maximum(cdf_range, 1))
        return _apply_lookup_tables(
            planes, np.where(cdf_range > 0, levels, np.arange(256))
        )

    return _merge_channels(map(equalize_channel, _split_channels(stack, np.uint8)))


def clahe(stack: np.ndarray, clip: np.ndarray) -> np.ndarray:
    """Apply contrast-limited adaptive histogram equalization to the luma (Zuiderveld, 1994)."""
    num_images, height, width, _ = stack.shape
    planes = _split_channels(stack, np.uint16)
    luma = sum(plane * weight for plane, weight in zip(planes, _LUMA, strict=True)) >> 8
    rows = min(_CLAHE_TILES, height)
    columns = min(_CLAHE_TILES, width)
    num_tiles = num_images * rows * columns
    lut_indices = luma.astype(np.intp)
    image_offsets = np.arange(0, num_tiles, rows * columns)[:, None, None]
    lut_indices *= num_tiles

    bin_indices = lut_indices + np.arange(width) * columns // width
    bin_indices += image_offsets + np.arange(height)[:, None] * rows // height * columns
    counts = np.zeros((256, num_tiles), np.float32)
    np.add.at(counts.ravel(), bin_indices.ravel(), np.float32(1))
    luts = _equalize_clipped_histograms(
        counts, clip.astype(np.float32).repeat(rows * columns)
    ).ravel()

    # Past the last tile's centre the next tile has zero weight, so any lookup table works for it.
    left, _, x_weight, x_scale = _neighbours(columns, width)
    top, _, y_weight, y_scale = _neighbours(rows, height)
    lut_indices += left
    lut_indices += image_offsets + top[:, None] * columns
    luma_delta = np.empty(luma.shape, np.int16)
    for band in _row_slices(height, 4 * num_images * width):
        indices = np.ascontiguousarray(lut_indices[:, band])
        upper_left, upper_right, lower_left, lower_right = (
            luts[start:].take(indices, mode="clip")
            for start in (0, 1, columns, columns + 1)
        )
        upper = _lerp(upper_left, upper_right, x_weight / x_scale)
        lower = _lerp(lower_left, lower_right, x_weight / x_scale)
        interpolated = _lerp(upper, lower, y_weight[band, None] / y_scale)
        luma_delta[:, band] = np.rint(interpolated - luma[:, band])
    return _shift_channels(planes.view(np.int16), luma_delta)


def add_noise(
    stack: np.ndarray, mean: np.ndarray, variance: np.ndarray, seed: np.ndarray
) -> np.ndarray:
    """Add Gaussian noise to every value."""
    noise = np.empty(stack.shape, np.float32)
    for image_noise, image_seed in zip(noise, seed, strict=True):
        np.random.default_rng(int(image_seed)).standard_normal(
            dtype=np.float32, out=image_noise
        )
    noise *= _broadcast_per_image(np.sqrt(variance), 4)
    noise += interleave_channels(stack) + _broadcast_per_image(mean, 4)
    return _to_uint8(noise)


def shift_hsv(
    stack: np.ndarray, hue: np.ndarray, saturation: np.ndarray, value: np.ndarray
):
    """Shift hue (modulo 180), saturation and value (both on a 0-255 scale)."""
    blue, green, red = (stack[..., channel].astype(np.float32) for channel in range(3))
    val = np.maximum(np.maximum(blue, green), red)
    chroma = val - np.minimum(np.minimum(blue, green), red)
    divisor = np.maximum(chroma, 1)
    hue_sector = np.where(
        val == green, 2 + (blue - red) / divisor, 4 + (red - green) / divisor
    )
    hue_sector = np.where(
        val == red, (green - blue) / divisor, hue_sector
    ) + _broadcast_per_image(hue / 30, 3)
    sat = (
        chroma / np.maximum(val, 1) + _broadcast_per_image(saturation / 255, 3)
    ).clip(0, 1)
    val = (val + _broadcast_per_image(value, 3)).clip(0, 255)

    def compute_channel(sector_offset: int) -> np.ndarray:
        sector = hue_sector + sector_offset
        sector -= 6 * np.floor(sector / 6)
        return _to_uint8(val * (1 - sat * np.minimum(sector, 4 - sector).clip(0, 1)))

    return _merge_channels(map(compute_channel, (1, 3, 5)))


def motion_blur(
    stack: np.ndarray, length: np.ndarray, degrees: np.ndarray
) -> np.ndarray:
    """Blur by averaging along a line of ``length`` pixels (rounded) at the given angle."""
    height, width = stack.shape[1:3]
    taps = np.rint(length).astype(int)
    margin = int(length.max()) // 2 + 1
    tap_offsets = np.arange(taps.max()) - (taps[:, None] - 1) / 2
    rows, columns = (
        np.floor(tap_offsets * trig_fn(np.radians(degrees))[:, None] + 0.5).astype(int)
        + margin
        for trig_fn in (np.sin, np.cos)
    )
    padded = _pad_symmetric(interleave_channels(stack), margin)
    sums = np.zeros(stack.shape, np.uint16)
    for image_idx, num_taps in enumerate(taps):
        for y, x in zip(
            rows[image_idx, :num_taps], columns[image_idx, :num_taps], strict=True
        ):
            sums[image_idx] += padded[image_idx, y : y + height, x : x + width]
    return _to_uint8(sums / _broadcast_per_image(taps, 4))


def grid_means(stack: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return pixel counts and per-image channel means (0 if empty) per cell of a square grid."""
    num_images, height, width, _ = stack.shape
    y_edges, x_edges = (
        -(-np.arange(cells + 1) * size // cells) for size in (height, width)
    )
    rows = stack.reshape(num_images, height, -1)
    strips = [
        strip.sum(axis=1, dtype=np.uint32)
        for strip in np.split(rows, y_edges[1:-1], axis=1)
    ]
    strips = np.stack(strips, axis=1).reshape(num_images, cells, width, 3)
    sums = np.stack(
        [part.sum(axis=2) for part in np.split(strips, x_edges[1:-1], axis=2)], axis=2
    )
    sizes = np.outer(np.diff(y_edges), np.diff(x_edges))
    return sizes, sums / np.maximum(sizes, 1)[..., None]


def pooled_responses(
    stack: np.ndarray, filters: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    """Apply a 3x3 convolution, ReLU and global average pooling to images normalized to [0, 1]."""
    num_images = len(stack)
    height = stack.shape[1] - 2
    width = stack.shape[2] - 2
    planes = np.moveaxis(stack, 3, 1)
    total = np.zeros((num_images, len(bias)))
    for band in _row_slices(height, len(filters) * width):
        rows = planes[:, :, band.start : band.stop + 2].astype(float, order="C")
        windows = sliding_window_view(rows, (3, 3), axis=(2, 3)).transpose(
            0, 4, 5, 1, 2, 3
        )
        for image_idx, patches in enumerate(windows):
            responses = (filters.T / 255) @ patches.reshape(len(filters), -1) + bias[
                :, None
            ]
            total[image_idx] += np.maximum(responses, 0).sum(axis=1)
    return total / (height * width)


def _neighbours(
    src_size: int, dst_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return each target's two source indices and the upper one's weight as numerator and scale."""
    position = ((2 * np.arange(dst_size) + 1) * src_size - dst_size).clip(
        0, 2 * dst_size * (src_size - 1)
    )
    low, weight = np.divmod(position, 2 * dst_size)
    return low, np.minimum(low + 1, src_size - 1), weight, 2 * dst_size


def _resize_plan(*sizes: int) -> tuple:
    """Return source rows, column indices and weights, rounding offset and per-band row weights."""
    if plan := _resize_plans.get(sizes):
        return plan
    source_height, source_width, height, width = sizes
    left, right, right_weight, x_scale = _neighbours(source_width, width)
    top, bottom, bottom_weight, y_scale = _neighbours(source_height, height)
    scale = (
        x_scale
        // math.gcd(source_width, width)
        * y_scale
        // math.gcd(source_height, height)
    )
    y_dtype = np.float32 if scale <= _SINGLE_SCALE else np.float64
    x_dtype = np.float32 if x_scale < 1 << 16 else np.float64
    x_indices = [
        (columns[:, None] * 3 + np.arange(3)).ravel() for columns in (left, right)
    ]
    x_weights = [
        weight.repeat(3).astype(x_dtype)
        for weight in (x_scale - right_weight, right_weight)
    ]
    source_rows, bands = np.union1d(top, bottom), []
    top_indices = np.searchsorted(source_rows, top)
    step = math.isqrt(_WEIGHTS_PER_BAND * height // len(source_rows))
    for start in range(0, height, step):
        band = slice(start, start + step)
        first = top_indices[start]
        end = min(top_indices[band][-1] + 2, len(source_rows))
        distances = (
            top_indices[band, None] - np.arange(first, end)
        ) * y_scale + bottom_weight[band, None]
        y_weights = np.maximum(y_scale - abs(distances), 0) / (x_scale * y_scale)
        bands.append((band, slice(first, end), y_weights.astype(y_dtype)))
    if len(_resize_plans) >= _KEPT_PLANS:
        _resize_plans.clear()
    plan = _resize_plans[sizes] = (
        source_rows,
        x_indices + x_weights,
        y_dtype(x_scale * (1 + 1 / scale) / 2),
        bands,
    )
    return plan


def _cubic_weights(offsets: np.ndarray) -> np.ndarray:
    """Return a 4x4 block's column and row weights for packed subpixel offsets (Keys, 1981)."""
    t = np.empty((2, len(offsets)), np.float32)
    t[0], t[1] = offsets & (1 << _SUBPIXEL_BITS) - 1, offsets >> _SUBPIXEL_BITS
    t *= 1 / (1 << _SUBPIXEL_BITS)
    weights = np.empty((4, *t.shape), np.float32)
    one_minus_t = 1 - t
    scaled_t = _CUBIC * t
    w0, w1, w2, w3 = weights
    np.multiply(scaled_t, one_minus_t * one_minus_t, out=w0)
    np.multiply(scaled_t * t, one_minus_t, out=w3)
    smoothstep = t * t * (3 - 2 * t)
    np.subtract(1 - smoothstep, w3, out=w1)
    np.subtract(smoothstep, w0, out=w2)
    return weights.swapaxes(0, 1)


def _interpolate_cubic(
    planes: np.ndarray, wide: int, offsets: np.ndarray, first: int, end: int
) -> np.ndarray:
    """Interpolate the 4x4 block at each flat index in [first, end) using that index's offsets.

    Sets ``offsets`` to -1 in place wherever summation order could affect the rounded result.
    """
    interpolated = np.empty_like(planes)
    for start in range(first, end, _BAND_CORNERS):
        band = slice(start, min(start + _BAND_CORNERS, end))
        x_weights, y_weights = _cubic_weights(offsets[band])
        values = planes[:, start : band.stop + 3 * wide + 3].astype(
            np.float32, order="C"
        )
        sums, buffer, term = np.empty((3, band.stop - start), np.float32)
        for plane, result in zip(values, interpolated, strict=True):
            for y, y_weight in enumerate(y_weights):
                total = buffer if y else sums
                np.multiply(plane[y * wide :][: len(term)], x_weights[0], out=total)
                for x in range(1, 4):
                    total += np.multiply(
                        plane[y * wide + x :][: len(term)], x_weights[x], out=term
                    )
                total *= y_weight
                if y:
                    sums += buffer
            sums -= np.rint(sums, out=buffer)
            offsets[band][np.abs(sums, out=sums) > 0.5 - _DOUBT] = -1
            result[band] = buffer.clip(0, 255, out=buffer)
    return interpolated


def _mixed_blocks(
    planes: np.ndarray, wide: int, corners: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Apply bicubic interpolation to the 4x4 blocks starting at the flat indices in ``corners``."""
    # Pad with dummy rows, because a matrix product sums its last few rows in a different order.
    padded = np.arange(len(corners) + -len(corners) % 16) % len(corners)
    x_weights, y_weights = _cubic_weights(offsets[padded])
    indices = (
        corners[padded, None] + (np.arange(4)[:, None] + wide * np.arange(4)).ravel()
    )
    terms = planes.take(indices, axis=1).astype(np.float32)
    terms *= (x_weights[:, None] * y_weights).reshape(16, -1).T.copy()
    return (terms @ np.ones(16, np.float32) + 0.5).clip(0, 255)[:, : len(corners)]


def _equalize_clipped_histograms(counts: np.ndarray, clip: np.ndarray) -> np.ndarray:
    """Convert tile histograms to lookup tables in place, redistributing clipped counts evenly."""
    area = counts.sum(axis=0)
    np.minimum(counts, np.maximum(np.floor(clip * area / 256), 1), out=counts)
    counts += (area - counts.sum(axis=0)) / 256
    if counts.size <= _BAND_VALUES:
        np.cumsum(counts, axis=0, out=counts)
    else:
        for level in range(1, 256):
            counts[level] += counts[level - 1]
    counts *= 255 / area
    return counts


def _row_slices(num_rows: int, values_per_row: int) -> list[slice]:
    step = max(_BAND_VALUES // values_per_row, 1)
    return [
        slice(start, min(start + step, num_rows)) for start in range(0, num_rows, step)
    ]


def _pad_symmetric(stack: np.ndarray, margin: int) -> np.ndarray:
    pad_width = [(0, 0), (margin, margin), (margin, margin), (0, 0)]
    return np.pad(stack, pad_width[: stack.ndim], mode="symmetric")


def _apply_lookup_tables(values: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Apply a 256-entry lookup table per image, with entries clipped to [0, 255] and floored."""
    if values.ndim == 4 and not values.flags.c_contiguous:
        return _merge_channels(
            _apply_lookup_tables(plane, tables) for plane in np.moveaxis(values, 3, 0)
        )
    pairs = zip(
        np.ascontiguousarray(values), tables.clip(0, 255).astype(np.uint8), strict=True
    )
    mapped = b"".join(
        image.tobytes().translate(table.tobytes()) for image, table in pairs
    )
    return np.frombuffer(mapped, np.uint8).reshape(values.shape)


def _lerp(first: np.ndarray, second: np.ndarray, share: np.ndarray) -> np.ndarray:
    return first + (second - first) * share.astype(np.float32)


def _broadcast_per_image(param: np.ndarray, ndim: int) -> np.ndarray:
    return param.astype(np.float32).reshape(-1, *[1] * (ndim - 1))


def _to_uint8(values: np.ndarray) -> np.ndarray:
    return np.rint(values, out=values).clip(0, 255, out=values).astype(np.uint8)


def _split_channels(stack: np.ndarray, kind: type) -> np.ndarray:
    return np.moveaxis(stack, 3, 0).astype(kind, order="C")


def _shift_channels(planes: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    planes += deltas
    return np.moveaxis(planes.clip(np.int16(0), np.int16(255)).astype(np.uint8), 0, 3)


def _merge_channels(planes: Iterable[np.ndarray]) -> np.ndarray:
    return np.moveaxis(np.stack(list(planes), dtype=np.uint8, casting="unsafe"), 0, 3)
