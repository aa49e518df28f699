"""Byte-level BPE encoding and decoding. Token ids match tiktoken's for the same ranks.

Text is split into pre-tokens by a regex. Pre-tokens that exactly match a vocabulary entry are
looked up with a minimal perfect hash. The rest are merged pairwise using a heap over a linked list
of their bytes, which takes O(n log n) time for a pre-token of any length.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping, Sequence
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatbed.functions.sql_text import column
from flatbed.llm.kernels import sanitize_text, with_results
from flatbed.llm.perfect_hash import PerfectHash
from flatbed.llm.pre_tokens import SPLIT_PATTERN, PreTokenizer
from flatbed.llm.ragged import binary_array, lengths_to_offsets, list_array, raw_bytes
from flatbed.llm.words import TokenCache, join_token_ids, pack_ids

Ranks = Mapping[bytes, int]

_UNKNOWN_TOKEN = "\ufffd".encode()


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a file with one Base64-encoded token and its rank per line. The rank is the token id."""
    with open(path, "rb") as ranks_file:
        entries = [line.split() for line in ranks_file if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(
    docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column, empty for null text. Special tokens are encoded as plain text."""
    return with_results(
        docs, sanitize_text(text_col), Encoder(ranks, pattern), "token_ids array<int>"
    )


def decode(df: DataFrame, ranks: Ranks, token_ids_col: str = "token_ids") -> DataFrame:
    """Add a ``decoded`` column with the tokens' bytes, which may include partial characters.

    A null array decodes to empty bytes. A null or unknown id decodes to the bytes of U+FFFD.
    """
    ids = F.coalesce(column(token_ids_col), F.array().cast("array<int>"))
    return with_results(df, ids, Decoder(ranks), "decoded binary")


def round_trip(
    docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN, text_col: str = "text"
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one Python worker per task instead of two."""
    encoder = Encoder(ranks, pattern)
    decoder = Decoder(ranks)

    def encode_decode(texts: pa.Array) -> list[pa.Array]:
        (ids,) = encoder(texts)
        return [ids, *decoder(ids)]

    return with_results(
        docs,
        sanitize_text(text_col),
        encode_decode,
        "token_ids array<int>, decoded binary",
    )


class Encoder:
    """Encodes an array of texts into arrays of token ids."""

    def __init__(self, ranks: Ranks, pattern: str):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self._split = PreTokenizer(pattern)
        self._tokens = PerfectHash(ranks)
        self._id_by_slot = np.array(
            [pack_ids([ranks[key]]) for key in self._tokens.keys], object
        )
        self._merged = TokenCache(partial(_encode_pieces, dict(ranks)))

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        pre_tokens = self._split(texts)
        unique_pieces = pre_tokens.vocabulary.to_numpy(zero_copy_only=False)
        slots = self._tokens.find(unique_pieces)
        encoded = self._id_by_slot[slots]
        needs_merge = slots < 0
        encoded[needs_merge] = np.array(
            self._merged.get(unique_pieces[needs_merge]), object
        )
        return [list_array(*join_token_ids(pre_tokens, encoded))]


class Decoder:
    """Decodes arrays of token ids into bytes."""

    def __init__(self, ranks: Ranks):
        tokens = [_UNKNOWN_TOKEN] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.large_binary())

    def __call__(self, id_lists: pa.ListArray) -> list[pa.Array]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        lookup_ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, offsets = raw_bytes(self._tokens.take(lookup_ids))
        return [
            binary_array(
                data,
                offsets[lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())],
            )
        ]


def merge_bytes(piece: bytes, ranks: Ranks) -> list[int]:
    """Merge the lowest-ranked adjacent pair, leftmost on ties, until no ranked pair remains.

    Each segment is identified by its start offset. Heap entries store a pair's rank and its start,
    middle and end offsets. An entry is stale once those offsets no longer match the linked list.
    """
    size, get_rank = len(piece), ranks.get
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if next_start[start] != middle or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], start, end))
        if (
            end < size
            and (rank := get_rank(piece[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, end, next_start[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(next_start) if end]


def _encode_pieces(ranks: Ranks, pieces: Sequence[bytes]) -> list[bytes]:
    return [pack_ids(merge_bytes(piece, ranks)) for piece in pieces]
