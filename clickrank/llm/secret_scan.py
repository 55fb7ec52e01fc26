"""Detect credentials in three stages, each examining less text than the previous one.

An Aho-Corasick automaton searches for all keywords at once. Each rule's regex runs only where one of its keywords
starts. Matches must then pass the rule's validator, which verifies the embedded checksum for formats that have one.
"""

import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from clickrank.llm.spans import PLACEHOLDER, SPANS_TYPE, Span, redact
from clickrank.llm.texts import map_text

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "".join(char for char in _BASE62 if char not in "0OIl")

# Bare hex keys have no keyword, so the automaton also scans a mask of the text in which lowercase hex digits are \x01
# and everything else is \x02. The start of a long hex run can then be matched as an ordinary keyword.
_HEX_MASK_TABLE = bytes(
    1 if chr(byte) in "0123456789abcdef" else 2 for byte in range(256)
)
_HEX_RUN = "\x02" + "\x01" * 24


class Rule(NamedTuple):
    """A detection rule. Every match of ``pattern`` must start with one of the ASCII ``keywords`` (case-insensitive)."""

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    check: Callable[[re.Match], bool] = bool
    base: bool = False


def _decode_base_n(encoded: str, alphabet: str) -> int:
    return sum(
        alphabet.index(char) * len(alphabet) ** exponent
        for exponent, char in enumerate(reversed(encoded))
    )


def _has_valid_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(
        match["checksum"], _BASE62
    )


def _is_base58check(match: re.Match) -> bool:
    decoded = _decode_base_n(match[0], _BASE58)
    data = decoded.to_bytes((decoded.bit_length() + 7) // 8, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


# Base rules, followed by publicly documented credential formats.
RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match["value"]) >= 6,
        base=True,
    ),
    Rule(
        "access",
        ("AKIA",),
        r"AKIA[A-Z0-9]+",
        lambda match: len(match[0]) >= 20,
        base=True,
    ),
    Rule("hex", (_HEX_RUN,), r"[0-9a-f]{24,}", base=True),
    Rule(
        "checked_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(?:gh[pousr]|npm)_(?P<body>[A-Za-z0-9]{30})(?P<checksum>[A-Za-z0-9]{6})",
        _has_valid_crc32,
    ),
    Rule(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        r"[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}",
        _is_base58check,
    ),
    Rule("chat_token", ("xoxb-", "xoxp-"), r"xox[bp]-[0-9]{8,}-[A-Za-z0-9-]{16,}"),
    Rule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----(?:\s+[A-Za-z0-9+/=]+)+\s+-----END (?:[A-Z]+ )?PRIVATE KEY-----",
    ),
)
BASE_KINDS = tuple(rule.kind for rule in RULES if rule.base)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a ``spans`` column with the secrets found in each full text, sorted by start, then rule order.

    Each rule's matches are leftmost and non-overlapping. A match that fails validation is dropped and not rescanned.
    This is a single narrow transformation with no shuffle. Null or empty text has no spans. Rows are processed
    independently, including duplicates and rows without an id, and empty input produces empty output. Any existing
    ``spans`` column is replaced; other columns are preserved.
    """
    return docs.withColumn(
        "spans", map_text(Scanner(rules).scan, SPANS_TYPE, col("text"))
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Redact the spans that ``find_secrets`` detects in the ``text`` column. Null text stays null."""
    scanner = Scanner(rules)
    redacted = map_text(
        lambda text: redact(text, scanner.scan(text), placeholder),
        "string",
        col("text"),
    )
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))


class Scanner:
    """A secret scanner compiled from one or more rules."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self._rules = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        rules_by_keyword = defaultdict(list)
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords:
                rules_by_keyword[keyword.lower()].append(rule_index)
        self._automaton = ahocorasick.Automaton()
        for keyword, rule_indices in rules_by_keyword.items():
            self._automaton.add_word(keyword, (len(keyword), rule_indices))
        self._automaton.make_automaton()

    def scan(self, text: str) -> list[Span]:
        spans, last_match_end = [], [0] * len(self._rules)
        for start, rule_index in self._keyword_hits(text):
            rule, pattern = self._rules[rule_index]
            if start >= last_match_end[rule_index] and (
                match := pattern.match(text, start)
            ):
                last_match_end[rule_index] = match.end()
                if rule.check(match):
                    spans.append(Span(rule.kind, start, match.end(), rule.base))
        return spans

    def _keyword_hits(self, text: str) -> list[tuple[int, int]]:
        """Return sorted ``(start, rule_index)`` candidates. Encoding one byte per code point preserves offsets."""
        ascii_bytes = text.encode("ascii", "replace")
        views = ascii_bytes.lower(), (b" " + ascii_bytes).translate(_HEX_MASK_TABLE)
        return sorted(
            (end_index + 1 - length, rule_index)
            for view in views
            for end_index, (length, rule_indices) in self._automaton.iter(
                view.decode("ascii")
            )
            for rule_index in rule_indices
        )
