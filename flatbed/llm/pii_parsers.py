"""Anchor strings and parsers for each kind of PII.

A parser takes the text, the start and end offsets of an anchor, and ``floor``, the end of its
previous match. A new match must not start before ``floor``. A match consumes its text even if it
fails validation, which avoids repeatedly parsing the same span.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable
from string import ascii_letters, digits, hexdigits
from typing import NamedTuple


class Match(NamedTuple):
    start: int
    end: int
    valid: bool = True


class Detector(NamedTuple):
    """Detector for one kind of PII. ``anchors`` are lowercase and match ignoring ASCII case."""

    kind: str
    anchors: tuple[str, ...]
    parse: Callable[[str, int, int, int], Match | None]


_EMAIL_LOCAL_CHARS = frozenset(ascii_letters + digits + "._%+-")
_IPV6_CHARS = frozenset(hexdigits + ":")

# Patterns for the text following an anchor. Each is matched at a single position only.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_THREE_OCTETS = re.compile(r"(?:\.[0-9]+){3}")
_DIGIT_GROUPS = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE_DIGITS = re.compile(r"[ ().0-9-]+[0-9]")
_IPV6_GROUPS = re.compile(r"[0-9A-Fa-f:]*(?:(?:\.[0-9]{1,3}){3})?")
_URL_CREDENTIALS = re.compile(r"([^\s:/?#@]{1,256}:[^\s/?#@]{1,256})@")
_KEYWORD_SUFFIX = r"\.?(?i: ?(?:number|no\.?|#))?(?: is)?[ \t:=]{1,4}"
_NATIONAL_NUMBER = re.compile(_KEYWORD_SUFFIX + r"([(0-9][ ().0-9-]{5,20}[0-9])(?!\w)")
_ACCOUNT_NUMBER = re.compile(_KEYWORD_SUFFIX + r"([0-9](?:[ -]?[0-9]){5,16})(?!\w)")
_SOCIAL_SECURITY = re.compile(
    _KEYWORD_SUFFIX + r"([0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4})(?!\w)"
)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{1,4}){3,8})(?!\w)")
_ASSIGNED_SECRET = re.compile(r"""["']?[ \t]{0,4}[:=][ \t]{0,4}["']?([^\s"',;&]{8,})""")

_HOUSE_AND_STREET = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[A-Za-z]?(?: [A-Z0-9][\w'.-]*){1,4}\Z"
)
_MAX_STREET_LENGTH = 64


def _parse_email(text: str, start: int, end: int, floor: int) -> Match | None:
    span_start = _find_run_start(text, start, floor, _EMAIL_LOCAL_CHARS)
    domain = _DOMAIN.match(text, end)
    return Match(span_start, domain.end()) if domain and span_start < start else None


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> Match | None:
    if not (match := _THREE_OCTETS.match(text, end - 1)):
        return None
    span_start = _find_run_start(text, start, floor, digits)
    octets = [octet.lstrip("0") for octet in text[span_start : match.end()].split(".")]
    return Match(
        span_start,
        match.end(),
        all(len(octet) < 4 and int(octet or 0) < 256 for octet in octets),
    )


def _parse_card(text: str, start: int, end: int, floor: int) -> Match:
    match = _DIGIT_GROUPS.match(text, start)
    number = match[0].replace(" ", "").replace("-", "")
    return Match(start, match.end(), 13 <= len(number) <= 19 and _passes_luhn(number))


def _parse_phone(text: str, start: int, end: int, floor: int) -> Match | None:
    if not (match := _PHONE_DIGITS.match(text, end)):
        return None
    return Match(
        start, match.end(), 9 <= len(_extract_digits(text[start : match.end()])) <= 15
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> Match:
    span_start = _find_run_start(text, start, floor, _IPV6_CHARS)
    span_end = _IPV6_GROUPS.match(text, end).end()
    address = text[span_start:span_end]
    is_delimited = not (
        text[span_start - 1 : span_start].isalnum()
        or text[span_end : span_end + 1].isalnum()
    )
    groups = [group for group in address.split(":") if group]
    return Match(
        span_start, span_end, is_delimited and len(groups) > 2 and _is_ipv6(address)
    )


def _parse_url_credentials(text: str, start: int, end: int, floor: int) -> Match | None:
    match = _URL_CREDENTIALS.match(text, end)
    return Match(*match.span(1)) if match else None


def _parse_iban(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse an IBAN anchored at its first check digit, excluding any trailing uppercase word."""
    span_start = start - 2
    if span_start < floor or text[span_start - 1 : span_start].isalnum():
        return None
    if not (match := _IBAN.match(text, span_start)):
        return None
    groups = match[0].split(" ")
    while len(iban := "".join(groups)) >= 15:
        numeric_iban = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
        if int(numeric_iban) % 97 == 1:
            return Match(span_start, span_start + len(" ".join(groups)))
        groups.pop()
    return None


def _parse_street_address(text: str, start: int, end: int, floor: int) -> Match | None:
    if text[end : end + 1].isalnum() or not text[start + 1].isupper():
        return None
    match = _HOUSE_AND_STREET.search(
        text, max(start - _MAX_STREET_LENGTH, floor), start
    )
    return Match(match.start(), end) if match else None


def _make_keyword_parser(
    value: re.Pattern, is_valid: Callable[[str], bool]
) -> Callable:
    """Build a parser for a value that follows a whole-word keyword."""

    def parse(text: str, start: int, end: int, floor: int) -> Match | None:
        inside_word = (
            text[start - 1 : start].isalnum() and not text[start:end].istitle()
        )
        match = None if inside_word else value.match(text, end)
        return Match(*match.span(1), is_valid(match[1])) if match else None

    return parse


def _find_run_start(
    text: str, position: int, floor: int, allowed_chars: frozenset | str
) -> int:
    while position > floor and text[position - 1] in allowed_chars:
        position -= 1
    return position


def _extract_digits(text: str) -> str:
    return "".join(char for char in text if char in digits)


def _passes_luhn(number: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (doubled_sum + sum(map(int, number[::-2]))) % 10 == 0


def _is_ipv6(address: str) -> bool:
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return False
    return True


def _is_national_number(value: str) -> bool:
    return 7 <= len(_extract_digits(value)) <= 12


def _is_social_security_number(value: str) -> bool:
    number = _extract_digits(value)
    area = int(number[:3])
    group = int(number[3:5])
    serial = int(number[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_secret(value: str) -> bool:
    """Return whether the value looks like a secret rather than a word, placeholder or code."""
    has_digits_and_letters = any(map(str.isdigit, value)) and any(
        map(str.isalpha, value)
    )
    return has_digits_and_letters and not any(char in value for char in "(){}[]<>")


_SECRET_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "api-key",
    "apikey",
)
_STREET_SUFFIXES = (
    " street",
    " avenue",
    " road",
    " boulevard",
    " lane",
    " drive",
    " st.",
    " ave.",
)

DETECTORS = (
    Detector("email", ("@",), _parse_email),
    Detector("ip", tuple(f"{digit}." for digit in digits), _parse_ipv4),
    Detector("card", tuple(digits), _parse_card),
    Detector("phone", tuple(f"+{digit}" for digit in digits), _parse_phone),
    Detector(
        "national_phone",
        ("phone", "telephone", "tel", "mobile", "fax"),
        _make_keyword_parser(_NATIONAL_NUMBER, _is_national_number),
    ),
    Detector("ipv6", (":",), _parse_ipv6),
    Detector("login", ("://",), _parse_url_credentials),
    Detector("iban", tuple(digits), _parse_iban),
    Detector(
        "account",
        ("account", "acct", "routing"),
        _make_keyword_parser(_ACCOUNT_NUMBER, bool),
    ),
    Detector(
        "ssn",
        ("ssn", "social security"),
        _make_keyword_parser(_SOCIAL_SECURITY, _is_social_security_number),
    ),
    Detector(
        "secret", _SECRET_KEYWORDS, _make_keyword_parser(_ASSIGNED_SECRET, _is_secret)
    ),
    Detector("street_address", _STREET_SUFFIXES, _parse_street_address),
)
