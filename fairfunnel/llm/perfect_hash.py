"""A minimal perfect hash over strings, built as a cascade of bit arrays.

Each level hashes the remaining keys into about twice as many bits. A key with no collision sets its bit; colliding
keys move on to the next level. A key's slot is the rank of its bit: the number of set bits before it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from fairfunnel.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    pack_counts,
    to_binary,
    unpack_counts,
)
from fairfunnel.llm.words import mix64

STORAGE_SCHEMA = (
    "bits binary, level_sizes array<long>, key_bytes binary, key_lengths binary"
)

_BITS_PER_KEY, _MAX_LEVELS = 2, 24


def _hash_to_slots(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(hashes + np.uint64(level + 1)) % np.uint64(size)).view(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Maps each key to its slot. ``keys`` are stored in slot order so that lookups can reject unknown strings."""

    bits: np.ndarray
    level_sizes: list[int]
    keys: pa.BinaryArray

    @classmethod
    def build(cls, keys: pa.BinaryArray, hashes: np.ndarray) -> PerfectHash:
        """Build from distinct keys. Keys that collide at every level (e.g. with equal hashes) get the last slots."""
        remaining = np.arange(len(keys))
        levels = []
        slot_order = []
        while len(remaining) and len(levels) < _MAX_LEVELS:
            size = -(-_BITS_PER_KEY * len(remaining) // 64) * 64
            positions = _hash_to_slots(hashes[remaining], len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            is_unique = levels[-1][positions]
            slot_order.append(remaining[is_unique][np.argsort(positions[is_unique])])
            remaining = remaining[~is_unique]
        bits = np.packbits(
            np.concatenate([np.empty(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        return cls(
            bits,
            [len(level) for level in levels],
            keys.take(np.concatenate([*slot_order, remaining])),
        )

    @cached_property
    def _set_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.bits))

    def slots(self, strings: pa.BinaryArray, hashes: np.ndarray) -> np.ndarray:
        """Return the slot of each string, or -1 if it is not a key."""
        slots = np.full(len(strings), -1)
        remaining = np.arange(len(strings))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = level_offset + _hash_to_slots(hashes[remaining], level, size)
            prefix_bits = self.bits[positions >> 6] << (63 - (positions & 63)).view(
                np.uint64
            )
            is_set = prefix_bits.view(np.int64) < 0
            slots[remaining[is_set]] = (
                self._set_before[positions[is_set] >> 6]
                + np.bitwise_count(prefix_bits[is_set])
                - 1
            )
            remaining = remaining[~is_set]
            level_offset = level_offset + size
        n_placed = int(self._set_before[-1])
        if n_placed < len(self.keys):
            overflow_indices = pc.index_in(
                strings.take(remaining), self.keys[n_placed:]
            )
            slots[remaining] = (
                pc.add(overflow_indices, n_placed).fill_null(-1).to_numpy()
            )
        candidates = np.flatnonzero(slots >= 0)
        is_false_positive = pc.not_equal(
            strings.take(candidates), self.keys.take(slots[candidates])
        )
        slots[candidates[is_false_positive.to_numpy(zero_copy_only=False)]] = -1
        return slots

    def to_row(self) -> dict:
        """Serialize to a row matching ``STORAGE_SCHEMA``."""
        data, offsets = from_binary(self.keys)
        return {
            "bits": self.bits.tobytes(),
            "level_sizes": self.level_sizes,
            "key_bytes": zstandard.compress(data.tobytes()),
            "key_lengths": pack_counts(np.diff(offsets)),
        }

    @classmethod
    def from_row(cls, row: dict) -> PerfectHash:
        """Deserialize a row produced by :meth:`to_row`."""
        data = np.frombuffer(zstandard.decompress(row["key_bytes"]), np.uint8)
        keys = to_binary(data, lengths_to_offsets(unpack_counts(row["key_lengths"])))
        return cls(np.frombuffer(row["bits"], "<u8"), row["level_sizes"], keys)
