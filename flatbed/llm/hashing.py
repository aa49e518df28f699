"""64-bit hashing utilities for arrays."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest


def hash_bytes(keys: Sequence[bytes], seed: int = 0) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys, repeat(seed)), np.uint64, len(keys))


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    return hash_bytes(
        strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False), seed
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values using the SplitMix64 finalizer."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def top_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the high bits of each hash as an index into a table of size ``2 ** num_bits``."""
    return (hashes >> np.uint64(64 - num_bits)).view(np.int64)
