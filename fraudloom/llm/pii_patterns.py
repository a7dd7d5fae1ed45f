"""Detect fixed-format PII: email addresses, IP addresses, card numbers and international phone numbers.

Each kind is matched independently, left to right and without overlaps, in time linear in the text length. A match that
fails validation is discarded, and its substrings are not retried.
"""

import re
import string
from collections.abc import Iterator

from fraudloom.llm.spans import Span

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@(?:[A-Za-z0-9-]++((?:\.[A-Za-z0-9-]++)++))?")
_NUMERIC_RUN = re.compile(r"[+0-9][ ().0-9-]{5,}+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_pattern_matches(text: str) -> Iterator[Span]:
    """Yield validated matches for all ``PATTERN_KINDS``. Matches of different kinds may overlap."""
    yield from _find_emails(text)
    matchers = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for numeric_run in _NUMERIC_RUN.finditer(text):
        for kind, pattern, is_valid in matchers:
            matches = pattern.finditer(text, *numeric_run.span())
            yield from (
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            )


def extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _find_emails(text: str) -> Iterator[Span]:
    """Find email addresses by scanning backwards from each "@", to avoid testing every word as a local part."""
    min_start = 0
    for match in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : match.start()].rstrip(_LOCAL_PART))
        if match[1] and start < match.start():
            yield Span("email", start, match.end())
            min_start = match.end()
        else:
            min_start = match.start() + 1


def _is_ip(address: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def _is_card(number: str) -> bool:
    """Return whether the number has 12 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(extract_digits(number))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(number: str) -> bool:
    return 9 <= len(extract_digits(number)) <= 15
