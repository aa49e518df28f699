"""Strict parsing of JSON lines, with type classification and serialization of their values.

This uses Python's ``json`` because Spark's parsers discard information the loader needs. They
accept the first of two concatenated objects on a line, ``from_json`` can't distinguish ``"7"``
from ``7`` without a schema, and ``parse_json`` loses precision on long numbers.

Records may nest to any depth, and numbers may have any number of digits and any exponent.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from decimal import Decimal
from json.encoder import encode_basestring as quote

from flatbed.functions.value_types import (
    ARRAY,
    BOOLEAN,
    INT,
    LONG,
    MAX_DECIMAL_DIGITS,
    MAX_TEXT_BYTES,
    NUMBER,
    OBJECT,
    SHORT,
    STRING,
    WIDE_INTEGER,
)
from flatbed.session import ship_module_to_executors

ship_module_to_executors(__name__)


class Number(str):
    """The source text of a number that can't or shouldn't be stored as an ``int``."""


class _RawJson(str):
    """An already serialized JSON fragment, written verbatim."""


_KINDS = {str: STRING, bool: BOOLEAN, Number: NUMBER, list: ARRAY, dict: OBJECT}
_BOOLEAN_TEXTS = {True: "true", False: "false"}
_DECIMAL_LIMIT = 10**MAX_DECIMAL_DIGITS
_NUMBER_PARTS = re.compile(r"(-?)([0-9]+)\.?([0-9]*)[eE]([-+]?[0-9]+)")
_STRING_OR_BRACKET = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"?|([\[{])|([\]}])')

# Rows are copied several times during processing and must stay well below the JVM's 2 GB limit.
_MAX_TEXT_LENGTH = 1 << 28

_MAX_RECURSION = 32


def make_record_parser() -> Callable[[bytes | None], dict | None]:
    """Create a parser for lines containing exactly one JSON object with no duplicate keys.

    Keys are checked at every depth. The parser returns None for any other line or invalid UTF-8.
    """
    raw_decode = _make_decoder().raw_decode

    def parse_record(raw_line: bytes | None) -> dict | None:
        try:
            line = (raw_line or b"").decode().strip(" \t\r\n")
            try:
                value, end = raw_decode(line)
            except (ValueError, RecursionError) as error:
                if isinstance(error, json.JSONDecodeError):
                    raise
                value, end = _parse_json_iterative(line), len(line)
        except (ValueError, LookupError):
            return None
        return value if type(value) is dict and end == len(line) else None

    return parse_record


def kind_of(value) -> int:
    """Return the kind flag for a non-null JSON value."""
    if type(value) is not int:
        return _KINDS[type(value)]
    if -(2**31) <= value < 2**31:
        return SHORT if -(2**15) <= value < 2**15 else INT
    if -(2**63) <= value < 2**63:
        return LONG
    return WIDE_INTEGER if abs(value) < _DECIMAL_LIMIT else NUMBER


def text_of(value, in_full: bool = False) -> str:
    """Serialize a leaf value to a string. Arrays become JSON arrays of strings.

    Scientific notation can expand to a billion zeros, so expansion stops once a number exceeds
    the warehouse's width limit. The rest stays in an exponent, keeping the result exact and unique.
    ``in_full`` forces full expansion, raising :class:`OverflowError` if it can't fit in a row.
    """
    value_type = type(value)
    if value_type is int or value_type is str:
        return str(value)
    if value_type is list:
        texts = [
            item if type(item) is str else _to_compact_json(item, in_full)
            for item in value
        ]
        return f"[{','.join(map(quote, texts))}]"
    if value_type is bool:
        return _BOOLEAN_TEXTS[value]
    if "e" in value or "E" in value:
        return _expand_exponent(value, in_full)
    normalized = value.rstrip("0").rstrip(".") if "." in value else str(value)
    return "0" if normalized == "-0" else normalized


def texts_and_kinds(
    values: list, types: set[type], in_full: bool
) -> tuple[list, list[int]]:
    """Apply :func:`text_of` and :func:`kind_of` to a column of leaf values of the given ``types``.

    Single-type columns skip most or all per-value calls. Nulls get None and an arbitrary kind.
    """
    if types == {str}:
        return values, [STRING] * len(values)
    if types == {bool}:
        return list(map(_BOOLEAN_TEXTS.get, values)), [BOOLEAN] * len(values)
    if types == {int}:
        texts = [None if value is None else str(value) for value in values]
        non_null = [value for value in values if value is not None]
        min_val, max_val = min(non_null), max(non_null)
        # Integer kinds widen with magnitude, so a range spanning zero may include narrower kinds.
        kinds = {
            kind_of(min_val),
            kind_of(max_val),
            kind_of(max(min_val, min(max_val, 0))),
        }
    else:
        texts = [None if value is None else text_of(value, in_full) for value in values]
        kinds = set() if int in types else set(map(_KINDS.get, types))
    if len(kinds) == 1:
        return texts, [*kinds] * len(values)
    return texts, [0 if value is None else kind_of(value) for value in values]


def _expand_exponent(number: Number, in_full: bool) -> str:
    sign, int_part, fraction, exponent = _NUMBER_PARTS.fullmatch(number).groups()
    if not (digits := (int_part + fraction).lstrip("0")):
        return "0"
    point = len(digits) - len(fraction) + int(Decimal(exponent))
    digits = digits.rstrip("0")
    if in_full and abs(point) > _MAX_TEXT_LENGTH:
        raise OverflowError(f"{number[:80]} is too long to be written out")
    clamped = (
        point
        if in_full
        else min(max(point, -MAX_TEXT_BYTES), len(digits) + MAX_TEXT_BYTES)
    )
    padded = "0" * (1 - clamped) + digits + "0" * (clamped - len(digits))
    split_at = max(clamped, 1)
    expanded = f"{sign}{padded[:split_at]}.{padded[split_at:]}".rstrip(".")
    return expanded if clamped == point else f"{expanded}E{Decimal(point - clamped)}"


def _to_compact_json(value, in_full: bool, depth: int = 0) -> str:
    """Serialize a value as compact JSON, sorting keys and omitting null fields."""
    value_type = type(value)
    if value_type is str:
        return quote(value)
    if value_type is not dict and value_type is not list:
        return "null" if value is None else text_of(value, in_full)
    if depth == _MAX_RECURSION:
        return _to_compact_json_iterative(value, in_full)
    if value_type is list:
        return f"[{','.join([_to_compact_json(item, in_full, depth + 1) for item in value])}]"
    members = [
        f"{quote(key)}:{_to_compact_json(value[key], in_full, depth + 1)}"
        for key in sorted(value)
        if value[key] is not None
    ]
    return f"{{{','.join(members)}}}"


def _to_compact_json_iterative(value, in_full: bool) -> str:
    """Serialize like :func:`_to_compact_json` without recursion. Slower, but handles any depth."""
    parts, stack = [], [value]
    while stack:
        value_type = type(value := stack.pop())
        if value_type is list:
            tokens = [part for item in value for part in (_RawJson(","), item)]
            stack += [_RawJson("]"), *tokens[:0:-1], _RawJson("[")]
        elif value_type is dict:
            keys = [key for key in sorted(value) if value[key] is not None]
            members = [(_RawJson(","), key, _RawJson(":"), value[key]) for key in keys]
            tokens = [part for member in members for part in member]
            stack += [_RawJson("}"), *tokens[:0:-1], _RawJson("{")]
        elif isinstance(value, str) and value_type is not Number:
            parts.append(quote(value) if value_type is str else value)
        else:
            parts.append("null" if value is None else text_of(value, in_full))
    return "".join(parts)


def _make_decoder(
    constants: list | None = None, parse_int: Callable = int
) -> json.JSONDecoder:
    """Create a strict decoder. Each ``NaN`` pops a value from ``constants``, failing if empty."""
    return json.JSONDecoder(
        object_pairs_hook=_reject_duplicate_keys,
        parse_float=Number,
        parse_int=parse_int,
        parse_constant=lambda _: (constants or []).pop(),
    )


def _parse_json_iterative(line: str):
    """Parse a value that exceeds the nesting depth or integer length that ``json`` supports.

    Each object or array is decoded at its closing bracket, with ``NaN`` placeholders for the
    objects and arrays nested in it.
    """

    def decode(parts: list[str], children: list):
        return _make_decoder(children[::-1], _parse_integer).decode("".join(parts))

    stack, offset = [([], [])], 0
    for token in _STRING_OR_BRACKET.finditer(line):
        if token[1]:
            stack[-1][0].append(line[offset : token.start()] + " NaN ")
            stack.append(([], []))
            offset = token.start()
        elif token[2]:
            parts, children = stack.pop()
            stack[-1][1].append(decode([*parts, line[offset : token.end()]], children))
            offset = token.end()
    ((parts, children),) = stack
    return decode([*parts, line[offset:]], children)


def _parse_integer(text: str) -> int | Number:
    return int(text) if len(text.lstrip("-")) <= MAX_DECIMAL_DIGITS else Number(text)


def _reject_duplicate_keys(pairs: list[tuple]) -> dict:
    members = dict(pairs)
    if len(members) != len(pairs):
        raise KeyError("repeated key")
    return members
