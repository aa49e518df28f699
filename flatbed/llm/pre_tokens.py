"""Pre-tokenize texts using a tokenizer's split pattern.

Letter and number classes follow Unicode 16 to match tiktoken, though ``regex`` supports later versions.
"""

from __future__ import annotations

from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from flatbed.llm.ragged import binary_array, list_array, raw_bytes
from flatbed.llm.words import Words

#: The pre-tokenization pattern used by GPT-2 and the vocabularies derived from it.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Letters and numbers added after Unicode 16.
_RECENT_UNICODE_CHARS = regex.compile(
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd"
    "\ua7e2\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1"
    "\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    "\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
    "\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    "\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)
_NONCHARACTER = "\uffff"

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(ascii_letters.encode()))
_IS_SPACE = np.isin(_BYTES, list(whitespace.encode()))
_IS_KNOWN_NON_SPACE = (_BYTES > 0x20) & ~np.isin(_BYTES, _UNICODE_SPACE_LEAD_BYTES)


class PreTokenizer:
    """Splits each text into the non-empty matches of ``pattern``, as bytes.

    For :data:`SPLIT_PATTERN`, most match boundaries can be detected from two adjacent bytes. Texts
    are split there first, and the regex runs only on distinct segments that are not a single word.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")

    def __call__(self, texts: pa.Array) -> Words:
        if self._pattern.pattern != SPLIT_PATTERN:
            return Words.from_lists(self._matches(texts))
        segments = _split_at_safe_boundaries(texts)
        distinct_segments = segments.vocabulary.cast(pa.large_string())
        is_word = np.asarray(
            pc.match_substring_regex(distinct_segments, r"\A ?\pL+\z"), bool
        )
        words = list_array(
            segments.vocabulary.filter(is_word), np.arange(is_word.sum() + 1)
        )
        pre_tokens = pa.concat_arrays(
            [self._matches(distinct_segments.filter(~is_word)), words]
        )
        inverse_order = np.argsort(np.argsort(is_word, kind="stable"))
        return segments.refined(Words.from_lists(pre_tokens.take(inverse_order)))

    def _matches(self, texts: pa.Array) -> pa.ListArray:
        matches = [
            self._pattern.findall(text, concurrent=False) for text in texts.to_pylist()
        ]
        for index in np.flatnonzero(
            pc.match_substring_regex(texts, _RECENT_UNICODE_CHARS.pattern)
        ):
            matches[index] = self._matches_with_recent(texts[index].as_py())
        return pa.array(matches, pa.list_(pa.large_binary()))

    def _matches_with_recent(self, text: str) -> list[str]:
        """Find matches, treating letters and numbers added after Unicode 16 as unassigned."""
        matches = self._pattern.finditer(_RECENT_UNICODE_CHARS.sub(_NONCHARACTER, text))
        return [text[match.start() : match.end()] for match in matches]


def _split_at_safe_boundaries(texts: pa.Array) -> Words:
    """Split at unambiguous ends of letter runs and before the last character of whitespace runs.

    No match of :data:`SPLIT_PATTERN` crosses either boundary, and its lookahead treats that last
    whitespace character the same as the end of the text.
    """
    data, offsets = raw_bytes(texts)
    is_letter = _IS_LETTER[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = _IS_SPACE[data[:-1]] & _IS_KNOWN_NON_SPACE[data[1:]]
    # Ignore the lookahead from each text's last byte, since it reads into the next text.
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return Words.from_lists(
        list_array(binary_array(data, starts), np.searchsorted(starts, offsets))
    )
