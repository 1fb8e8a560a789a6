"""Hashes of word shingles for whole batches of texts, as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: An odd number and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Texts are hashed together up to so many bytes; a longer text goes alone.
AT_ONCE = 1 << 19

#: Bytes of words without case and punctuation; all others separate words.
PLAIN = bytes(
    b if b >= 128 or chr(b).isalnum() and not chr(b).isupper()
    else b + 32 if chr(b).isupper() else 32
    for b in range(256)
)


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scatter 64-bit values; each salt is a function of its own."""
    x = (x ^ np.uint64(salt * BASE % (1 << 64))) * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """Hashes words by their bytes; equal words have equal hashes everywhere."""

    def __init__(self, letters: bytes | None = None):
        self.letters = letters
        self.up = self.down = np.ones(0, np.uint64)

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, and where each text's words start (and end)."""
        parts = [t.encode("utf-8", "replace") for t in texts]
        joined = b" ".join(parts) + b" "
        if self.letters:
            joined = joined.translate(self.letters)
        data = np.frombuffer(joined, np.uint8)
        if len(self.up) <= len(data):
            n = max(len(data) + 1, AT_ONCE)
            self.up, self.down = _powers(BASE, n), _powers(INVERSE, n)
        inside = np.concatenate([[False], data > 32])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        upto = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)], out=upto[1:])
        hashes = mix((upto[ends] - upto[starts]) * self.down[starts])
        sizes = np.fromiter((len(p) + 1 for p in parts), np.int64, len(parts))
        bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]))
        return hashes, bounds


def portions(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that are hashed together."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > AT_ONCE:
            yield start, i
            start, held = i, 0
        held += len(text) + 1
    if texts:
        yield start, len(texts)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words, and each text's range of them.

    A text of fewer words has one shingle of all its words; one without words has none.
    """
    counts = np.diff(bounds)
    many = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    limits = np.concatenate([[0], np.cumsum(many)])
    owner = np.repeat(np.arange(len(many)), many)
    first = np.arange(limits[-1]) - limits[owner] + bounds[owner]
    out = np.zeros(len(first), np.uint64)
    padded = np.append(words, np.zeros(size, np.uint64))
    end = bounds[owner + 1]
    for i in range(size):
        here = np.where(first + i < end, padded[first + i], np.uint64(0))
        out = out * np.uint64(BASE) + here
    return mix(out, size), limits


def label_repeats(values: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Make the second, third, ... occurrence of a shingle in its text differ."""
    if not len(values):
        return values
    owner = np.repeat(np.arange(len(limits) - 1, dtype=np.uint64), np.diff(limits))
    key = values ^ mix(owner, 7)
    order = np.argsort(key, kind="stable")
    again = key[order][1:] == key[order][:-1]
    if not again.any():
        return values
    places = np.arange(len(values))
    run = np.maximum.accumulate(np.where(np.append(False, again), 0, places))
    out = values.copy()
    out[order] += (places - run).astype(np.uint64) * np.uint64(INVERSE)
    return out
