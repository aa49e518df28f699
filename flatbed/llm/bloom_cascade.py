"""Exact set membership using a Bloom filter cascade (Larisch et al., "CRLite", 2017).

The first level stores the member keys. The second stores the non-members that match the first, the
third the members that match the second, and so on until no false positives remain. A key is a
member if it passes an odd number of levels. The result is exact for every key in the universe used
to build the cascade, and storage is two to three bytes per member.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil, log, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatbed import storage
from flatbed.llm.hashing import hash_strings, mix_bits
from flatbed.llm.kernels import with_results

#: A Bloom filter: its bit array, packed into 64-bit words, and its number of hash functions.
Level = tuple[np.ndarray, int]


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int
) -> list[Level] | None:
    """Build a cascade that separates the ``key`` values in ``members`` from others in ``universe``.

    The universe may contain duplicates and be of any size: it is only scanned, and the number of
    its keys that are shuffled is roughly bounded by the member count. Returns None if the cascade
    would exceed ``max_bytes``.
    """
    included = storage.stage(members.distinct(), "listed-keys")
    excluded = universe
    levels = []
    while num_keys := included.count():
        error_rate = (
            0.5 if levels else num_keys / max(sqrt(2) * universe.count(), 2 * num_keys)
        )
        num_hashes = round(-log2(error_rate))
        num_words = ceil(num_keys * num_hashes / log(2) / 64)
        if (max_bytes := max_bytes - 8 * num_words) < 0:
            return None
        depth = len(levels)
        levels.append(
            (_build_bloom_filter(included, depth, num_words, num_hashes), num_hashes)
        )

        probe = partial(_probe_bloom_filter, levels[depth], depth)
        matched = with_results(excluded, F.col("key"), probe, "passes boolean").filter(
            "passes"
        )
        false_positives = (
            matched.select("key").distinct().join(included, "key", "left_anti")
        )
        included, excluded = storage.stage(false_positives, "false-positives"), included
    return levels


def contains(levels: Sequence[Level], keys: pa.Array) -> np.ndarray:
    """Test each key for membership. The result is undefined for keys outside the universe."""
    encoded = keys.dictionary_encode()
    is_member = np.zeros(len(encoded.dictionary), bool)
    pending = np.arange(len(is_member))
    for depth, level in enumerate(levels):
        pending = pending[
            _probe_bloom_filter(level, depth, encoded.dictionary.take(pending))[0]
        ]
        is_member[pending] = depth % 2 == 0
    return is_member[encoded.indices.to_numpy()]


def _build_bloom_filter(
    keys: DataFrame, depth: int, num_words: int, num_hashes: int
) -> np.ndarray:
    """Compute the filter's bits on the executors, collecting at most one row per 64-bit word."""

    def emit_bit_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word_index, bit_mask in _bit_positions(
                batch["key"], depth, num_words, num_hashes
            ):
                yield pa.record_batch({"word": word_index, "bits": bit_mask})

    merged = (
        keys.mapInArrow(emit_bit_masks, "word bigint, bits bigint")
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    bits = np.zeros(num_words, np.int64)
    bits[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return bits


def _probe_bloom_filter(level: Level, depth: int, keys: pa.Array) -> list[np.ndarray]:
    (bits, num_hashes), might_contain = level, np.ones(len(keys), bool)
    for word_index, bit_mask in _bit_positions(keys, depth, len(bits), num_hashes):
        might_contain &= bits[word_index] & bit_mask != 0
    return [might_contain]


def _bit_positions(
    keys: pa.Array, depth: int, num_words: int, num_hashes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word index and bit mask of every key for each of a level's hash functions."""
    state = hash_strings(keys, seed=depth)
    for _ in range(num_hashes):
        state = mix_bits(state + np.uint64(1))
        word_index, bit_offset = np.divmod(
            (state % np.uint64(64 * num_words)).view(np.int64), 64
        )
        yield word_index, 1 << bit_offset
