"""Detect direct identifiers (PII) in text: email and IP addresses, card and phone numbers."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")

# Every numeric identifier lies within one run of these characters. The shortest is a seven-character IP address.
_NUMERIC_RUN_PATTERN = re.compile(r"[+0-9][+ ().0-9-]{6,}")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A range of code points in a text, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Find identifiers in time linear in the text length, sorted by start and then by ``IDENTIFIER_KINDS`` order.

    Each kind is matched independently, leftmost first, so spans of different kinds may overlap. A number
    that fails validation is discarded entirely, and its substrings are not retried.
    """
    spans = list(_find_emails(text))
    for run in _NUMERIC_RUN_PATTERN.finditer(text):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text, *run.span())
                if is_valid(match[0])
            ]
    return sorted(
        spans, key=lambda span: (span.start, IDENTIFIER_KINDS.index(span.kind))
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, scanning backwards from each domain to avoid trying every letter as the start of an address."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _extract_digits(number: str) -> list[int]:
    return [int(character) for character in number if character.isdigit()]


def _is_ip(number: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in number.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(number: str) -> bool:
    """Return whether the number has 12 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(number)[::-1]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_phone(number: str) -> bool:
    return 9 <= len(_extract_digits(number)) <= 15
