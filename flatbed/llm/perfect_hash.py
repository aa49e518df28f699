"""A minimal perfect hash over byte strings.

The hash is built in levels (Limasset et al., "Fast and scalable minimal perfect hashing for massive
key sets", 2017). At each level, collision-free keys set their bit and colliding keys fall through
to the next level. A key's slot is the rank of its bit (the number of set bits before it). Each key
is hashed once, and its position at every level is derived from that hash.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import count

import numpy as np

from flatbed.llm.hashing import hash_bytes, mix_bits
from flatbed.llm.ragged import lengths_to_offsets

_BITS_PER_KEY = 4


class PerfectHash:
    """Maps n distinct keys to slots 0 to n - 1. ``keys`` holds the keys in slot order."""

    def __init__(self, keys: Collection[bytes]):
        pending = np.array(sorted(set(keys)), object)
        # Pick a seed that gives unique hashes, since equal hashes would collide at every level.
        self._seed = next(
            seed
            for seed in count()
            if len(set(hash_bytes(pending, seed))) == len(pending)
        )
        hashes = hash_bytes(pending, self._seed)
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.keys = np.empty(0, object)
        while len(pending):
            num_bits = 8 * (len(pending) * _BITS_PER_KEY // 8 + 1)
            positions = _hash_positions(hashes, len(self._levels), num_bits)
            has_single_key = np.bincount(positions, minlength=num_bits) == 1
            bits = np.packbits(has_single_key, bitorder="little")
            self._levels.append(
                (bits, len(self.keys) + lengths_to_offsets(np.bitwise_count(bits)))
            )
            is_unique = has_single_key[positions]
            self.keys = np.concatenate(
                [self.keys, pending[is_unique][np.argsort(positions[is_unique])]]
            )
            pending, hashes = pending[~is_unique], hashes[~is_unique]

    def find(self, queries: Sequence[bytes]) -> np.ndarray:
        """Return the slot of each query, or -1 if it is not a key."""
        queries, hashes = np.asarray(queries, object), hash_bytes(queries, self._seed)
        slots = np.full(len(queries), -1)
        pending = np.arange(len(queries))
        for level, (bits, rank_offsets) in enumerate(self._levels):
            byte, bit = np.divmod(
                _hash_positions(hashes[pending], level, 8 * len(bits)), 8
            )
            is_set = bits[byte] >> bit & 1 == 1
            ranks = rank_offsets[byte] + np.bitwise_count(bits[byte] & (1 << bit) - 1)
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
        candidates = np.flatnonzero(slots >= 0)
        slots[candidates[self.keys[slots[candidates]] != queries[candidates]]] = -1
        return slots


def _hash_positions(hashes: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (mix_bits(hashes + np.uint64(level)) % np.uint64(num_bits)).astype(np.int64)
