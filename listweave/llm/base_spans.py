"""Detect the PII that is always reported: email and IP addresses, card and phone numbers."""

import re
import string
from collections.abc import Callable, Iterator

Bounds = tuple[int, int]

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def extract_digits(span: str) -> str:
    """Remove all characters except ASCII digits."""
    return re.sub("[^0-9]", "", span)


def is_card(span: str) -> bool:
    """Check whether the span has 13 to 19 digits and passes the Luhn check."""
    digits = extract_digits(span)
    if not 13 <= len(digits) <= 19:
        return False
    return (
        sum(map(int, digits[::-2]))
        + sum(_LUHN_DOUBLED_DIGITS[int(d)] for d in digits[-2::-2])
    ) % 10 == 0


def is_phone(span: str) -> bool:
    """Check whether the span has 9 to 15 digits."""
    return 9 <= len(extract_digits(span)) <= 15


def _is_ip(span: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in span.split("."))


def _matches(
    pattern: re.Pattern[str], is_valid: Callable[[str], bool], text: str
) -> Iterator[Bounds]:
    return (match.span() for match in pattern.finditer(text) if is_valid(match[0]))


def _find_emails(text: str) -> Iterator[Bounds]:
    """Yield email spans, anchoring on ``@`` to avoid quadratic scans of long runs of letters."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start() + 1


def find_base_spans(text: str, has_digit: bool = True) -> dict[str, list[Bounds]]:
    """Find the leftmost non-overlapping matches per PII type, dropping any that fail validation."""
    numeric_text = text if has_digit else ""
    return {
        "email": list(_find_emails(text)),
        "ip": list(_matches(_IP, _is_ip, numeric_text)),
        "card": list(_matches(_CARD, is_card, numeric_text)),
        "phone": list(_matches(_PHONE, is_phone, numeric_text)),
    }
