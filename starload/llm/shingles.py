"""Word shingles of a text as sorted 64-bit hashes, computed with whole-array operations.

Words are runs of bytes other than space and the control characters tab to carriage return,
with A-Z lower-cased. Equal shingles always get equal hashes; two different shingles share one
with a chance of about 2**-64.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 2**64)
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
IS_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
BYTE_CODE = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of the hash base and of its inverse, extended when a longer text arrives."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 16)
            steps = np.ones(size, dtype=np.uint64)
            steps[1:] = BASE
            self.up = np.cumprod(steps)
            steps[1:] = INVERSE
            self.down = np.cumprod(steps)
        return self.up[:n], self.down[:n]


_powers = Powers()


def word_hashes(text: str) -> np.ndarray:
    """One hash for each word of ``text``, in order."""
    data = np.frombuffer(text.encode("utf-8", "replace").translate(LOWER), dtype=np.uint8)
    if not len(data):
        return np.empty(0, dtype=np.uint64)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers.upto(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODE[data] * up, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles; fewer words make one shingle, none make no shingle."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    span = min(width, len(words))
    total = np.full(len(words) - span + 1, span, dtype=np.uint64)
    for k in range(span):
        total = total * np.uint64(BASE) + words[k:len(words) - span + 1 + k]
    return np.unique(mix(total))
