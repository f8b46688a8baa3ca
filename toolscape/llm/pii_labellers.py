"""Regex, gazetteer and context labelling functions that vote on whether a candidate span is PII."""

import re
from collections.abc import Callable
from typing import NamedTuple

from toolscape.llm.label_model import ABSTAIN, NO, YES
from toolscape.llm.pii_patterns import BASE_KINDS, Span, extract_digits, is_valid_match

_CONTEXT_CHARS = 48
_CONTEXT_WORDS = 3
_LETTERS = re.compile(r"[^\W\d_]+")

# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = frozenset(
    """alice ana andreas andrew anna antonio barbara bob carlos carmen charles claire daniel david elena elizabeth
    emily emma francisco hans isabel jacques james jane javier jean jennifer jessica john josé joseph juan julia
    karen klaus laura linda lisa luis manuel maria marie mark mary michael michel monika nathalie nicolas patricia
    paul peter philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang""".split()
)
SURNAMES = frozenset(
    """anderson becker bernard brown clark davis doe dubois durand fernández fischer garcia garcía gómez gonzález
    harris hoffmann jackson johnson jones laurent lee lefebvre leroy lópez martin martínez meyer miller moore moreau
    müller pérez petit rodríguez sánchez schmidt schneider schulz smith taylor thompson wagner walker weber white
    williams wilson""".split()
)
# Capitalised words that indicate organisations, places or other non-person entities.
NON_PERSON_WORDS = frozenset(
    """association bank city commons company corporation court department foundation general institute
    international kingdom licence license national new public reserved rights school software states united
    university version""".split()
)
STREET_WORDS = frozenset(
    "allee avenida avenue boulevard calle drive lane platz road rue straße street way".split()
)
# Access key prefixes of well-known services, and card number prefixes of the major card networks.
KEY_PREFIXES = ("AIza", "AKIA", "ASIA", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")
CARD_PREFIXES = ("34", "35", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
# Context words that typically precede each kind of PII, and those that precede non-PII numbers or names.
PII_CUES = {
    "address": frozenset(
        "address adresse deliver dirección live lives resides ship".split()
    ),
    "card": frozenset("amex card carte karte mastercard tarjeta visa".split()),
    "email": frozenset("contact correo courriel email mail write".split()),
    "iban": frozenset("account compte cuenta iban konto transfer".split()),
    "ip": frozenset("address client host ip login server".split()),
    "name": frozenset(
        "dear dr frau herr madame monsieur mr mrs ms mx name prof señor señora signed".split()
    ),
    "national_id": frozenset("security social ssn taxpayer".split()),
    "phone": frozenset(
        "call cell fax mobile phone tel telefon teléfono téléphone".split()
    ),
    "secret": frozenset("apikey bearer key passwd password secret token".split()),
}
NON_PII_CUES = frozenset(
    "build checksum commit hash invoice isbn order release serial sha sku version".split()
)

# A hex digest is as likely to be a commit hash or checksum as a key, so its format is uninformative.
_DIGEST = re.compile("[0-9a-fA-F]{32,64}")
_STRICT_FORMATS = {
    "national_id": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}"),
    "secret": re.compile(
        r"(?=.*\d)(?=.*[A-Za-z])(?!.*[a-z]{3}[_-][a-z]{3,20}[_-]).{8,}"
    ),
}


class Mention(NamedTuple):
    """A candidate span's kind and text, with the lower-cased context words on each side."""

    kind: str
    value: str
    before: list[str]
    after: list[str]


def extract_mention(text: str, span: Span) -> Mention:
    before = _LETTERS.findall(
        text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    )
    after = _LETTERS.findall(text[span.end : span.end + _CONTEXT_CHARS].lower())
    return Mention(
        span.kind,
        text[span.start : span.end],
        before[-_CONTEXT_WORDS:],
        after[:_CONTEXT_WORDS],
    )


def apply_labellers(mention: Mention) -> list[int]:
    return [labeller(mention) for labeller in LABELLERS.values()]


def _label_strict_format(mention: Mention) -> int:
    if mention.kind in BASE_KINDS:
        return YES if is_valid_match(mention.kind, mention.value) else NO
    if mention.kind in _STRICT_FORMATS and not _DIGEST.fullmatch(mention.value):
        return YES if _STRICT_FORMATS[mention.kind].fullmatch(mention.value) else NO
    if mention.kind == "iban":
        iban = mention.value.replace(" ", "")
        return (
            YES
            if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
            == 1
            else NO
        )
    return ABSTAIN


def _label_invalid_number(mention: Mention) -> int:
    """Vote ``NO`` on numbers that fail validation or are placeholders made of one repeated digit."""
    if mention.kind not in ("card", "ip", "national_id", "phone"):
        return ABSTAIN
    return (
        NO
        if len(set(extract_digits(mention.value))) == 1
        or not is_valid_match(mention.kind, mention.value)
        else ABSTAIN
    )


def _label_known_name(mention: Mention) -> int:
    if mention.kind != "name" or len(words := mention.value.lower().split()) == 1:
        return ABSTAIN
    return (
        YES
        if GIVEN_NAMES.intersection(words[:-1]) or SURNAMES.intersection(words[1:])
        else NO
    )


def _label_non_person(mention: Mention) -> int:
    words = mention.value.lower().split()
    if mention.kind == "address":
        return YES if STREET_WORDS.intersection(words) else NO
    return (
        NO
        if mention.kind == "name" and NON_PERSON_WORDS.intersection(words)
        else ABSTAIN
    )


def _label_known_issuer(mention: Mention) -> int:
    if mention.kind == "card" and is_valid_match("card", mention.value):
        return YES if mention.value.startswith(CARD_PREFIXES) else ABSTAIN
    return (
        YES
        if mention.kind == "secret" and mention.value.startswith(KEY_PREFIXES)
        else ABSTAIN
    )


def _label_pii_cue(mention: Mention) -> int:
    return YES if PII_CUES[mention.kind].intersection(mention.before) else ABSTAIN


def _label_non_pii_cue(mention: Mention) -> int:
    return NO if NON_PII_CUES.intersection(mention.before[-2:]) else ABSTAIN


LABELLERS: dict[str, Callable[[Mention], int]] = {
    "regex_strict_format": _label_strict_format,
    "regex_impossible_number": _label_invalid_number,
    "gazetteer_names": _label_known_name,
    "gazetteer_things": _label_non_person,
    "gazetteer_issuers": _label_known_issuer,
    "context_cue": _label_pii_cue,
    "context_other_cue": _label_non_pii_cue,
}
