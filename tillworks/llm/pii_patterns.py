"""Regex-based detection of PII with a fixed format: email and IP addresses, card and phone numbers."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A text span with zero-based code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_pii_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind and position.

    IP addresses need octets up to 255, card numbers 16 to 19 digits that pass the Luhn check, and phone
    numbers 8 to 15 digits. Invalid matches are discarded entirely. All patterns run in linear time.
    """
    return [
        *_find_email_spans(text),
        *(
            Span("ip", *match.span())
            for match in _IP_PATTERN.finditer(text)
            if is_ipv4(match[0])
        ),
        *(
            Span("card", *match.span())
            for match in _CARD_PATTERN.finditer(text)
            if _is_card_number(extract_digits(match[0]))
        ),
        *(
            Span("phone", *match.span())
            for match in _PHONE_PATTERN.finditer(text)
            if 8 <= len(extract_digits(match[0])) <= 15
        ),
    ]


def extract_digits(text: str) -> str:
    """Remove all characters except ASCII digits."""
    return re.sub("[^0-9]+", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def is_ipv4(text: str) -> bool:
    """Return whether the text consists of four dot-separated numbers from 0 to 255."""
    return bool(_IP_PATTERN.fullmatch(text)) and all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split(".")
    )


def _is_card_number(digits: str) -> bool:
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _find_email_spans(text: str) -> Iterator[Span]:
    """Find emails by scanning outwards from each @; matching a local part at every offset is quadratic on long words."""
    prev_end = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = domain.start()
        while start > prev_end and text[start - 1] in _LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            prev_end = domain.end()
            yield Span("email", start, prev_end)
