"""Detect and redact personally identifiable information (PII) by parsing around anchor strings.

A single Aho-Corasick pass finds the anchors: at-signs, URL schemes, digits and keywords. A small
parser runs only at those positions to find the span boundaries and validate the match. Runtime is
linear in the text length, and text without anchors needs only the single pass.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatbed.functions.sql_text import column, make_unique_name
from flatbed.llm.kernels import sanitize_text, with_results
from flatbed.llm.pii_parsers import DETECTORS, Detector

Span = tuple[str, int, int]


def with_pii_spans(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, text: str = "text"
) -> DataFrame:
    """Add ``spans``, an array of (``kind``, ``start``, ``end``) structs, empty for null text.

    Positions are zero-based code point offsets with an exclusive end. Spans are sorted by detector
    order, then by start. Spans of the same kind never overlap, but those of different kinds may.
    """
    schema = "spans array<struct<kind: string, start: bigint, end: bigint>>"
    return with_results(
        docs, sanitize_text(text), PiiScanner(detectors).find_all, schema
    )


def redact_pii(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, text: str = "text"
) -> DataFrame:
    """Replace each PII span with its kind, such as ``[EMAIL]``, preserving other text and nulls.

    Overlapping spans are merged and labeled by the earliest span, with ties going to the longest.
    """
    redacted_col = make_unique_name("_masked", docs.columns)
    redacted_df = with_results(
        docs,
        sanitize_text(text),
        PiiScanner(detectors).mask_all,
        f"{redacted_col} string",
    )
    return redacted_df.withColumn(text, F.coalesce(redacted_col, column(text))).drop(
        redacted_col
    )


class PiiScanner:
    """Scans text for PII using one Aho-Corasick automaton built from all detectors' anchors."""

    def __init__(self, detectors: Sequence[Detector]):
        self._detectors = tuple(detectors)
        detectors_by_anchor = defaultdict(list)
        for index, detector in enumerate(detectors):
            for anchor in detector.anchors:
                detectors_by_anchor[anchor].append(index)
        self._automaton = ahocorasick.Automaton()
        for anchor, detector_indices in detectors_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), detector_indices))
        self._automaton.make_automaton()

    def find_all(self, texts: pa.Array) -> list[list[list[Span]]]:
        return [
            list(map(self._find, texts.to_pylist(), pc.ascii_lower(texts).to_pylist()))
        ]

    def mask_all(self, texts: pa.Array) -> list[list[str | None]]:
        """Return the redacted texts, with None for texts that are unchanged."""
        texts_with_spans = zip(texts, *self.find_all(texts))
        return [
            [
                _redact_spans(text.as_py(), spans) if spans else None
                for text, spans in texts_with_spans
            ]
        ]

    def _find(self, text: str, lowercase_text: str) -> list[Span]:
        last_match_ends = [0] * len(self._detectors)
        spans = []
        for last_index, (length, detector_indices) in self._automaton.iter(
            lowercase_text
        ):
            start = last_index + 1 - length
            for index in detector_indices:
                if start < last_match_ends[index]:
                    continue
                if match := self._detectors[index].parse(
                    text, start, last_index + 1, last_match_ends[index]
                ):
                    last_match_ends[index] = match.end
                    if match.valid:
                        spans.append((index, match.start, match.end))
        return [
            (self._detectors[index].kind, start, end)
            for index, start, end in sorted(spans)
        ]


def _redact_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
