"""Dictionary-encoded words for batches of texts, so each distinct word is processed only once."""

from __future__ import annotations

import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flatbed.llm.hashing import mix_bits
from flatbed.llm.ragged import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    batch_slices,
    ranges,
    raw_bytes,
)

_BATCH_CHARACTERS = 1 << 14


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts: text ``i`` is ``vocabulary[ids[bounds[i] : bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> Words:
        """Dictionary-encode lists of strings, dropping empty strings."""
        strings = lists.flatten()
        non_empty = pc.binary_length(strings).to_numpy() > 0
        encoded = strings.filter(non_empty).dictionary_encode()
        offsets = lengths_to_offsets(non_empty)[
            lengths_to_offsets(pc.list_value_length(lists).to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return lengths_to_segment_ids(self.counts)

    def take(self, text_ids: np.ndarray) -> Words:
        counts = self.counts[text_ids]
        ids = self.ids[ranges(self.bounds[text_ids], counts)]
        return Words(self.vocabulary, ids, lengths_to_offsets(counts))

    def refined(self, parts: Words) -> Words:
        """Replace each word with its parts. ``parts`` has one text per vocabulary entry."""
        counts = parts.counts[self.ids]
        ids = parts.ids[ranges(parts.bounds[self.ids], counts)]
        return Words(parts.vocabulary, ids, lengths_to_offsets(counts)[self.bounds])


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    return Words.from_lists(pc.ascii_split_whitespace(texts))


def split_terms(texts: pa.Array, separators: str) -> Words:
    """Like :func:`split_words`, but also lowercase and split on the ``separators`` regex."""
    words = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), separators, " "
    )
    return words.refined(split_words(normalized))


def subword_hashes(vocabulary: pa.Array, sizes: range) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's character n-grams, with boundary markers. Return hashes and offsets."""
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    offsets = lengths_to_offsets(
        sum(np.maximum(lengths - size + 1, 0) for size in sizes)
    )
    hashes = np.empty(offsets[-1], np.uint64)
    for batch in batch_slices(lengths, _BATCH_CHARACTERS):
        joined = "<" + "><".join(vocabulary[batch].to_numpy(zero_copy_only=False)) + ">"
        hashes[offsets[batch.start] : offsets[batch.stop]] = _hash_ngrams(
            joined, lengths[batch], sizes
        )
    return hashes, offsets


def _hash_ngrams(joined: str, lengths: np.ndarray, sizes: range) -> np.ndarray:
    """Hash all n-grams of the given sizes that don't cross a boundary between joined strings."""
    num_chars = len(joined)
    code_points = np.frombuffer((joined + " " * sizes[-1]).encode("utf-32-le"), "<u4")
    hashes = np.empty((num_chars, len(sizes)), np.uint64)
    running_hash = np.zeros(num_chars, np.uint64)
    for size in range(1, sizes[-1] + 1):
        running_hash = mix_bits(
            running_hash + code_points[size - 1 : size - 1 + num_chars]
        )
        if size in sizes:
            hashes[:, sizes.index(size)] = running_hash
    remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(num_chars)
    return hashes[remaining_chars[:, None] >= np.array(sizes)]


class TokenCache:
    """Cache of token ids by word, cleared once it exceeds ``capacity`` entries.

    ``encode`` maps a list of words to each word's token ids, in :func:`pack_ids` format.
    """

    def __init__(
        self, encode: Callable[[list], Sequence[bytes]], capacity: int = 500_000
    ):
        self._encode, self._capacity = encode, capacity
        self._known: dict = {}

    def get(self, words: Sequence) -> list[bytes]:
        cache = self._known
        if len(cache) > self._capacity:
            cache.clear()
        results = list(map(cache.get, words))
        miss_indices = [index for index, ids in enumerate(results) if ids is None]
        misses = [words[index] for index in miss_indices]
        for index, word, ids in zip(
            miss_indices, misses, self._encode(misses), strict=True
        ):
            results[index] = cache[word] = ids
        return results


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)


def join_token_ids(
    words: Words, encoded: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat token ids and per-text offsets, given the packed ids of each distinct word."""
    data, offsets = raw_bytes(pa.array(encoded, pa.large_binary()).take(words.ids))
    return data.view("<i4"), offsets[words.bounds] // 4
