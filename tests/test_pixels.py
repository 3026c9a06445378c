"""Compare pixel kernels with reference implementations on random images of edge-case sizes."""

import colorsys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.functions import pixels
from forecourt.operators.augmentation import FULL_POLICY
from tests import by_hand

side_lengths = st.integers(1, 12)


def random_image_batch(height, width, count=1, seed=0):
    return np.random.default_rng(seed).integers(
        0, 256, (count, height, width, 3), np.uint8
    )


def apply(kernel, images, *values):
    return kernel(images, *(np.full(len(images), float(value)) for value in values))


@settings(deadline=None, max_examples=40)
@given(side_lengths, side_lengths, side_lengths, side_lengths)
def test_resize_matches_exact_bilinear_interpolation(
    source_height, source_width, height, width
):
    images = random_image_batch(source_height, source_width)
    assert (
        pixels.resize(images, height, width)[0]
        == by_hand.resize(images[0], height, width)
    ).all()


def test_large_resize_avoids_32_bit_overflow():
    images = np.array([[[[255, 0, 7]]]], np.uint8)
    assert (pixels.resize(images, 2100, 2100) == [255, 0, 7]).all()


@settings(deadline=None, max_examples=40)
@given(side_lengths, side_lengths, st.floats(-180, 180))
def test_rotation_is_bicubic_with_reflected_borders(height, width, degrees):
    images = random_image_batch(height, width)
    rotated = apply(pixels.rotate, images, degrees)[0].astype(int)
    assert np.abs(rotated - by_hand.rotate(images[0], degrees)).max() <= 1


def test_90_degree_rotation_is_anticlockwise():
    images = random_image_batch(9, 9)
    assert (apply(pixels.rotate, images, 90)[0] == np.rot90(images[0])).all()


@pytest.mark.parametrize("step", FULL_POLICY, ids=lambda step: step.name)
def test_results_are_independent_of_batch_and_chunk_size(step, monkeypatch):
    images = random_image_batch(21, 34, count=5)
    rng = np.random.default_rng(1)
    params = [rng.uniform(low, high, len(images)) for low, high in step.ranges]
    batch_result = step.alter(images, *params)
    monkeypatch.setattr(pixels, "_BAND_VALUES", 300)
    for i in range(len(images)):
        single_result = step.alter(images[[i]], *(param[[i]] for param in params))
        assert (
            single_result.dtype == np.uint8
            and (single_result[0] == batch_result[i]).all()
        )


@pytest.mark.parametrize(
    ("kernel", "values"),
    [
        (pixels.rotate, [0]),
        (pixels.shift_hsv, [0, 0, 0]),
        (pixels.shift_hsv, [180, 0, 0]),
        (pixels.shift_channels, [0, 0, 0]),
        (pixels.brightness_contrast, [0, 0]),
        (pixels.motion_blur, [1, 30]),
        (pixels.add_noise, [0, 0, 5]),
        (pixels.reorder_channels, [0, 1, 2]),
    ],
)
def test_identity_parameters_leave_images_unchanged(kernel, values):
    images = random_image_batch(7, 10)
    assert (apply(kernel, images, *values) == images).all()


def test_hsv_shift_matches_colorsys():
    images = random_image_batch(8, 8)
    shifted = apply(pixels.shift_hsv, images, -17, 12, 20)
    for before, after in zip(
        images.reshape(-1, 3) / 255, shifted.reshape(-1, 3), strict=True
    ):
        hue, saturation, value = colorsys.rgb_to_hsv(*before[::-1])
        expected_hsv = (
            (hue - 17 / 180) % 1,
            min(saturation + 12 / 255, 1),
            min(value + 20 / 255, 1),
        )
        assert after[::-1] == pytest.approx(
            np.array(colorsys.hsv_to_rgb(*expected_hsv)) * 255, abs=0.51
        )


def test_motion_blur_spreads_a_point_along_a_line():
    images = np.zeros((1, 9, 9, 3), np.uint8)
    images[0, 4, 4] = 250
    expected = np.zeros((9, 9))
    expected[4, 2:7] = 50
    assert (apply(pixels.motion_blur, images, 5, 0)[0, ..., 1] == expected).all()
    assert (apply(pixels.motion_blur, images, 5, 90)[0, ..., 1] == expected.T).all()


def test_noise_has_expected_mean_and_variance():
    noisy = apply(
        pixels.add_noise, np.full((1, 200, 200, 3), 128, np.uint8), -10, 100, 3
    )
    assert (noisy.mean(), noisy.var()) == pytest.approx((118, 100), rel=0.02)


def test_clahe_contrast_increases_with_clip_limit():
    low_contrast = (random_image_batch(200, 200)[..., :1] // 16 + 120).repeat(3, axis=3)
    low_std, high_std, unclipped_std = (
        apply(pixels.clahe, low_contrast, clip).std() for clip in (2, 8, 256)
    )
    assert low_contrast.std() < low_std < high_std < unclipped_std
    assert unclipped_std == pytest.approx(256 / 12**0.5, rel=0.03)


@pytest.mark.parametrize("step", FULL_POLICY, ids=lambda step: step.name)
def test_results_are_independent_of_channel_memory_layout(step):
    planar = pixels.flip(random_image_batch(21, 34, count=3))
    rng = np.random.default_rng(1)
    params = [rng.uniform(low, high, len(planar)) for low, high in step.ranges]
    interleaved = pixels.interleave_channels(planar)
    assert planar[..., 0].flags.c_contiguous and interleaved.flags.c_contiguous
    assert (step.alter(planar, *params) == step.alter(interleaved, *params)).all()
