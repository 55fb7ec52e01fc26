"""High-confidence PII detection using regular expressions and validators."""

import ipaddress
import re
from collections.abc import Iterator

from clickrank.llm.spans import Span

_NOT_DIGIT = re.compile(r"[^0-9]+")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")


def extract_digits(text: str) -> str:
    return _NOT_DIGIT.sub("", text)


def luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(compact_iban: str) -> int:
    return (
        int("".join(str(int(char, 36)) for char in compact_iban[4:] + compact_iban[:4]))
        % 97
    )


def _has_domain(text: str) -> bool:
    return "@" in text


def _has_valid_octets(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = extract_digits(text)
    return 13 <= len(digits) <= 19 and luhn_remainder(digits) == 0


def _has_phone_length(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


# Maps each base kind to a regex and a validator for its matches. The optional domain and the lookbehind do not affect
# which matches are accepted; they keep the search linear on long runs of letters or digits.
_BASE_RULES = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        _has_domain,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _has_valid_octets),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _has_phone_length),
}
BASE_KINDS = tuple(_BASE_RULES)

# Kinds for which ``matching_formats`` recognises every valid value.
CHECKED_KINDS = ("ip", "card", "iban")


def find_base_matches(text: str, start: int, end: int) -> Iterator[Span]:
    """For each base kind, yield the leftmost non-overlapping matches in ``text[start:end]`` that pass validation."""
    for kind, (pattern, is_valid) in _BASE_RULES.items():
        for match in pattern.finditer(text, start, end):
            if is_valid(match[0]):
                yield Span(kind, *match.span(), True)


def matching_formats(text: str) -> list[str]:
    """Return the kinds for which the entire ``text`` is a valid value."""
    kinds = [
        kind
        for kind, (pattern, is_valid) in _BASE_RULES.items()
        if pattern.fullmatch(text) and is_valid(text)
    ]
    compact = text.replace(" ", "")
    if _IBAN.fullmatch(compact) and iban_remainder(compact) == 1:
        kinds.append("iban")
    if text.count(":") > 2 and _is_ipv6(text):
        kinds.append("ip")
    return kinds


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True
