"""Rule-based detection of emails, IP addresses, card numbers and phone numbers in standard formats.

Each kind uses leftmost non-overlapping matches. A match that fails validation is dropped, and no part of it is searched
again. All searches run in linear time.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")

# Matches every text that contains a base span. Arrow evaluates this far faster than Python can run the full search.
BASE_PREFILTER = r"@|[0-9]\.[0-9]+\.[0-9]|[0-9]([ -]?[0-9]){11}|\+[0-9]"

_MAILBOX_CHARACTERS = f"{ascii_letters}{digits}._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A text span with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int

    def overlap(self, other: "Span") -> int:
        return max(min(self.end, other.end) - max(self.start, other.start), 0)


def extract_digits(value: str) -> str:
    return _NOT_DIGITS.sub("", value)


def luhn_remainder(number: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid number."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(number))
        )
        % 10
    )


def find_base_spans(text: str) -> list[Span]:
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by matching the domain and extending left; matching the local part first is quadratic on long words."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield Span("email", start, domain.end())


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    number = extract_digits(value)
    return 12 <= len(number) <= 19 and luhn_remainder(number) == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15
