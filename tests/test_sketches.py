"""Sizes of samples for approximate statistics."""

from __future__ import annotations

from tastemap.operators.sketches import SAMPLE_ROWS, sample_fraction


def test_sample_grows_as_the_bandwidth_shrinks():
    assert sample_fraction(SAMPLE_ROWS) == 1.0
    for rows in (10**6, 10**8, 10**10, 10**12):
        assert rows * sample_fraction(rows) >= SAMPLE_ROWS * (rows / SAMPLE_ROWS) ** 0.2
