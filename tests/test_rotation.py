"""Test that rotation's fast path handles most blocks and exactly matches the gather fallback."""

import numpy as np
import pytest

from forecourt.functions import pixels


@pytest.mark.parametrize("degrees", [-5.0, 0.3, 4.0])
def test_gather_fallback_is_rare_and_matches_fast_path(degrees, monkeypatch):
    images = np.random.default_rng(0).integers(0, 256, (1, 336, 448, 3), np.uint8)
    original_mixed_blocks = pixels._mixed_blocks
    gather_counts = []

    def spy_mixed_blocks(planes, row_stride, corners, offsets):
        gather_counts.append(len(corners))
        return original_mixed_blocks(planes, row_stride, corners, offsets)

    monkeypatch.setattr(pixels, "_mixed_blocks", spy_mixed_blocks)
    rotated = pixels.rotate(images, np.array([degrees]))
    assert sum(gather_counts) < 0.02 * 336 * 448
    gather_counts.clear()
    monkeypatch.setattr(pixels, "_DOUBT", 1)
    assert (pixels.rotate(images, np.array([degrees])) == rotated).all()
    assert sum(gather_counts) == 336 * 448
