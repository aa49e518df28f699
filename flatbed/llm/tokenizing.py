"""Batch tokenization with ``tokenizers``, returning flat token ids and per-text offsets."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from flatbed.llm.ragged import binary_array, lengths_to_offsets, list_array, raw_bytes
from flatbed.llm.words import TokenCache, Words, join_token_ids, pack_ids, split_words

Tokenize = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_WORDS_PER_CALL = 250
_PROBE_TEXT = "It's  a\tLine,\n\nof 12 words - OR\r\nso?! "


class FullTextTokenizer:
    """Passes each text to the tokenizer unchanged. Compatible with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [_encode(self._tokenizer, text) for text in texts.to_pylist()]
        return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))


class CachedWordTokenizer:
    """Produces the same ids as :class:`FullTextTokenizer`, but tokenizes each distinct word once.

    The tokenizer must use an end-of-word suffix, ignore whitespace and case, and split trailing
    punctuation from words. This is checked on a probe text; a mismatch raises ``ValueError``.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer, self._cache = tokenizer, TokenCache(self._encode_words)
        vocabulary = tokenizer.get_vocab()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        word_end_ids = [
            token_id
            for token, token_id in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
        self._ends_word = np.isin(np.arange(max(vocabulary.values()) + 1), word_end_ids)
        if not word_end_ids or not np.array_equal(
            self(pa.array([_PROBE_TEXT]))[0], _encode(tokenizer, _PROBE_TEXT)
        ):
            raise ValueError("this tokenizer's ids can't be put together word by word")

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        words = words.refined(_split_trailing_punctuation(words.vocabulary))
        distinct_words = words.vocabulary.to_numpy(zero_copy_only=False)
        return join_token_ids(words, self._cache.get(distinct_words))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode each word by the fastest path, since call overhead far exceeds BPE merge cost.

        Lowercase ASCII words need no preprocessing and go directly to the model. Other alphabetic
        words are encoded in batches and split at end-of-word tokens. The rest are encoded singly.
        """
        alpha_words = list(filter(str.isalpha, words))
        tokenize = self._tokenizer.model.tokenize
        ascii_words = filter(str.isascii, alpha_words)
        encoded = {
            word: pack_ids([token.id for token in tokenize(word)])
            for word in ascii_words
        }
        non_ascii_words = [word for word in alpha_words if word not in encoded]
        for start in range(0, len(non_ascii_words), _WORDS_PER_CALL):
            batch = non_ascii_words[start : start + _WORDS_PER_CALL]
            ids = _encode(self._tokenizer, " ".join(batch))
            if len(end_offsets := 4 + 4 * np.flatnonzero(self._ends_word[ids])) == len(
                batch
            ):
                encoded.update(
                    zip(batch, _split_at_offsets(ids.tobytes(), end_offsets.tolist()))
                )
        return [
            encoded.get(word) or _encode(self._tokenizer, word).tobytes()
            for word in words
        ]


def _split_trailing_punctuation(vocabulary: pa.Array) -> Words:
    """Split trailing punctuation from alphabetic words and lowercase their ASCII letters.

    A word is split only if its stem ends in an ASCII letter: normalizing any other letter may
    produce a mark that merges with the following characters.
    """
    stems = pc.ascii_rtrim(vocabulary, punctuation)
    is_alpha = pc.utf8_is_alpha(stems)
    can_split = pc.and_(
        is_alpha, pc.string_is_ascii(pc.utf8_slice_codeunits(stems, -1))
    )
    prefixes = pc.if_else(can_split, stems, vocabulary)
    data, offsets = raw_bytes(
        pc.if_else(is_alpha, pc.ascii_lower(vocabulary), vocabulary)
    )
    split_offsets = np.repeat(offsets, 2)[:-1]
    split_offsets[1::2] += pc.binary_length(prefixes).to_numpy()
    parts = binary_array(data, split_offsets).cast(pa.large_string())
    return Words.from_lists(list_array(parts, 2 * np.arange(len(vocabulary) + 1)))


def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<i4"
    )


def _split_at_offsets(data: bytes, end_offsets: Sequence[int]) -> list[bytes]:
    return [data[start:end] for start, end in pairwise([0, *end_offsets])]
