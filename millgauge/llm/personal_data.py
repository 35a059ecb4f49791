"""Pattern-based detection of personal data (PII): e-mail addresses, IPv4 addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple


class Detector(NamedTuple):
    """A regex detector for one kind of personal data.

    ``entity`` normalises a match, or returns None if it is invalid. ``hint`` is a prefilter regex that occurs in every
    valid match.
    """

    kind: str
    hint: str
    pattern: re.Pattern
    entity: Callable[[str], str | None]

    def mentions(self, text: str) -> Iterator[tuple[int, int, str]]:
        """Yield (start, end, entity) for each leftmost non-overlapping match that passes validation."""
        for match in self.pattern.finditer(text):
            if entity := self.entity(match[0]):
                yield match.start(), match.end(), f"{self.kind} {entity}"


def _normalise_email(match: str) -> str | None:
    return match.lower() if "@" in match else None


def _normalise_ip_address(match: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return (
        ".".join(octets)
        if len(octets) == 4
        and all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalise_card_number(match: str) -> str | None:
    digits = re.sub("[^0-9]", "", match)
    if not 12 <= len(digits) <= 19:
        return None
    luhn_sum = sum(
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
    return digits if luhn_sum % 10 == 0 else None


def _normalise_phone_number(match: str) -> str | None:
    digits = re.sub("[^0-9]", "", match)
    return digits if 9 <= len(digits) <= 15 else None


# The email and IP patterns also match their leading run of characters on its own, so that a long run is scanned once
# instead of once per character.
DETECTORS = (
    Detector(
        "email",
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        _normalise_email,
    ),
    Detector(
        "ip",
        r"[0-9]\.[0-9]",
        re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?"),
        _normalise_ip_address,
    ),
    Detector(
        "card",
        "[0-9][ -]?[0-9]",
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        _normalise_card_number,
    ),
    Detector(
        "phone",
        r"\+[0-9]",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        _normalise_phone_number,
    ),
)


def make_phrase_detector(phrases: Sequence[str]) -> Detector:
    """Build a case-insensitive, whole-word detector of kind ``protected`` for the given names or phrases."""
    alternatives = "|".join(map(re.escape, sorted(phrases, key=len, reverse=True)))
    return Detector(
        "protected",
        "",
        re.compile(rf"(?<!\w)(?:{alternatives})(?!\w)", re.IGNORECASE),
        str.lower,
    )
