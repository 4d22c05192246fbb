"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A text span with code point offsets. The end is exclusive."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_ip(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(match: re.Match) -> bool:
    return 13 <= len(digits := _extract_digits(match)) <= 19 and passes_luhn(digits)


def _is_phone(match: re.Match) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# These two patterns never retry inside a failed run of characters, which keeps matching linear.
_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]++(?P<domain>@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
_IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"

# PII kind -> (prefilter regex that every valid match contains, full pattern, match validator).
_PATTERNS = {
    "email": ("@", _EMAIL_PATTERN, lambda match: match["domain"]),
    "ip": (r"\.[0-9]", _IP_PATTERN, _is_ip),
    "card": ("[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (r"\+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}

PII_KINDS = tuple(_PATTERNS)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches that pass validation, grouped by PII kind."""
    return [
        Span(kind, *match.span())
        for kind, (prefilter, pattern, validator) in _PATTERNS.items()
        if re.search(prefilter, text)
        for match in filter(validator, re.finditer(pattern, text))
    ]
