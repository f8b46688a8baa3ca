"""Regex patterns for PII spans: fixed rules whose valid matches are always accepted, and looser candidate rules."""

import re
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A range of code points in a text, end exclusive. ``certain`` marks a validated fixed-rule match."""

    kind: str
    start: int
    end: int
    certain: bool = False


# Fixed rules. Alternatives without a capture group consume non-matching runs, keeping the search linear in time.
_BASE_RULES = {
    "email": r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+",
    "ip": r"([0-9]++(?:\.[0-9]++){3})|[0-9]+",
    "card": r"([0-9](?:[ -]?[0-9])++)",
    "phone": r"(\+[0-9][ ().0-9-]+[0-9])",
}
_NAME = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}"
# Looser rules as (kind, prefilter marker, regex). A text without the marker cannot match the regex.
_LOOSE_RULES = [
    (
        "email",
        "at",
        r"(?i)\b([\w.-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?: ?[\[(]dot[\])] ?|\.)[a-z]{2,24})+)",
    ),
    ("phone", "digit", r"((?:\+\d{1,3} ?)?\(\d{2,4}\) ?\d{3,4}[ .-]\d{3,4})\b"),
    ("phone", "digit", r"\b(?<!\d[ .-])(\d{2,4}[ .-]\d{3,4}[ .-]\d{4})\b(?![ .-]\d)"),
    ("phone", "digit", r"(\+\d{1,3}(?:[ .-]\d{2,4}){2,3})\b"),
    ("card", "digit", r"\b([0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3})\b"),
    ("national_id", "digit", r"(?<![\w-])(\d{3}-\d{2}-\d{4})(?![\w-])"),
    ("iban", "digit", r"\b([A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?)\b"),
    ("address", "digit", rf"\b(\d{{1,5}}(?: {_NAME}){{2,4}})\b"),
    (
        "secret",
        "digit",
        r"(?<![\w-])(?=[A-Za-z_-]{0,99}\d)(?=[\d_-]{0,99}[A-Za-z])([A-Za-z0-9_-]{20,})",
    ),
    (
        "secret",
        "assignment",
        r"(?i)(?:password|passwd|secret|token|api[_-]?key)[\"']? ?[=:] ?[\"']?([\w+/@.!-]{5,}\w)",
    ),
    ("name", "", rf"({_NAME}(?: {_NAME})+)\b"),
    ("name", "title", rf"\b(?:Mr|Mrs|Ms|Mx|Dr|Prof)\.? ({_NAME})\b"),
]
_PREFILTER_MARKERS = {
    "digit": "0123456789",
    "@": "@",
    "at": "[(",
    "assignment": "=:",
    "title": ("Mr", "Ms", "Mx", "Dr", "Prof"),
}
_BASE_PATTERNS = [
    (kind, "@" if kind == "email" else "digit", re.compile(rule))
    for kind, rule in _BASE_RULES.items()
]
_LOOSE_PATTERNS = [
    (kind, marker, re.compile(rule)) for kind, marker, rule in _LOOSE_RULES
]


def find_candidate_spans(text: str) -> list[Span]:
    """Return the spans matched by any pattern. Fixed-rule matches that pass validation are marked ``certain``."""
    markers = {""} | {
        marker
        for marker, substrings in _PREFILTER_MARKERS.items()
        if any(s in text for s in substrings)
    }

    def iter_matches(patterns: list) -> Iterator[tuple[str, re.Match]]:
        for kind, marker, pattern in patterns:
            if marker in markers:
                yield from (
                    (kind, match) for match in pattern.finditer(text) if match.lastindex
                )

    base_spans = [
        Span(kind, *match.span(1), is_valid_match(kind, match[1]))
        for kind, match in iter_matches(_BASE_PATTERNS)
    ]
    loose_matches = {
        (kind, *match.span(1)) for kind, match in iter_matches(_LOOSE_PATTERNS)
    } - {span[:3] for span in base_spans}
    return base_spans + [Span(*fields) for fields in sorted(loose_matches)]


def is_valid_match(kind: str, value: str) -> bool:
    """Check the constraints that a fixed rule's regex does not cover: octet range, digit count and Luhn checksum."""
    if kind == "ip":
        return all(
            len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
            for octet in value.split(".")
        )
    if kind == "card":
        return 14 <= len(digits := extract_digits(value)) <= 19 and _passes_luhn(digits)
    if kind == "phone":
        return 10 <= len(extract_digits(value)) <= 15
    return True


def extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
