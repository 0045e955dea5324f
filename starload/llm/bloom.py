"""Bloom filters over 64-bit key hashes, built where the keys are and small enough for every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHES = 6
#: A filter is a row of parts of this many bytes. All bits of a key lie in one part, so each part is built by one task.
PART_BYTES = 4096


def bit_positions(hashes: np.ndarray, bits: int, salt: int) -> np.ndarray:
    """``HASHES`` bit numbers for each key hash; another ``salt`` gives unrelated ones."""
    first = hashes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * salt)
    first ^= first >> np.uint64(32)
    second = (first * np.uint64(0xBF58476D1CE4E5B9)) | np.uint64(1)
    steps = np.arange(HASHES, dtype=np.uint64)
    return ((first[:, None] + steps * (second >> np.uint64(7))[:, None]) >> np.uint64(5)) % np.uint64(bits)


@dataclass
class KeyFilter:
    """Accepts every key it was built from, and few others."""

    parts: np.ndarray
    salt: int = 0

    @staticmethod
    def of(keys: DataFrame, bits_per_key: int = 10, max_bytes: int = 32 << 20, salt: int = 0, count: int | None = None) -> KeyFilter:
        """Filter over ``keys`` (h long). Beyond ``max_bytes`` it stays that large and accepts more."""
        count = keys.count() if count is None else count
        width = min(PART_BYTES, max_bytes, max(8, -(-count * bits_per_key // 8)))
        parts = max(1, min(-(-count * bits_per_key // (8 * width)), max_bytes // width))

        def set_bits(batches):
            held = {}
            for batch in batches:
                for part, hashes in batch.groupby("part")["h"]:
                    spots = bit_positions(hashes.to_numpy(), 8 * width, salt).ravel()
                    bits = held.setdefault(part, np.zeros(width, dtype=np.uint8))
                    np.bitwise_or.at(bits, spots >> np.uint64(3), np.uint8(1) << (spots & np.uint64(7)).astype(np.uint8))
            yield pd.DataFrame({"part": list(held), "bits": [bits.tobytes() for bits in held.values()]})

        dealt = keys.select("h", F.pmod("h", F.lit(parts)).alias("part")).repartition("part")
        out = np.zeros((parts, width), dtype=np.uint8)
        for part, bits in dealt.mapInPandas(set_bits, "part long, bits binary").collect():
            out[part] = np.frombuffer(bits, dtype=np.uint8)
        return KeyFilter(out, salt)

    def accepts(self, hashes: np.ndarray) -> np.ndarray:
        parts, width = self.parts.shape
        spots = bit_positions(hashes, 8 * width, self.salt)
        held = self.parts[(hashes % parts)[:, None], spots >> np.uint64(3)]
        return ((held >> (spots & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)

    def may_contain(self, key_hash: Column) -> Column:
        @F.pandas_udf("boolean")
        def accepts(hashes: pd.Series) -> pd.Series:
            return pd.Series(self.accepts(hashes.to_numpy()))

        return accepts(key_hash)
