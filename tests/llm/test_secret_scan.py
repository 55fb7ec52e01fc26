"""Tests for the secret scanner. All credentials in this file are fake and grant no access."""

import hashlib
import re
import string
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from clickrank.llm import jobs
from clickrank.llm.secret_scan import Rule, Scanner, find_secrets, redact_secrets
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_ROWS, documents

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = re.sub("[0OIl]", "", BASE62)

# Secret kind -> (regex, capture group to check, minimum length of that group).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def reference_matches(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(alphabet: str, number: int, length: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(length))
    )


def detect_secret_kinds(text: str) -> list[str]:
    return [span.kind for span in Scanner().scan(text)]


FRAGMENTS = [
    "token",
    "Secret",
    "ſecret",
    "API_KEY",
    "apikey",
    "passwd",
    "PassWord",
    "=",
    ":",
    " ",
    '"',
    "\U0001f9ed",
]


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *FRAGMENTS,
                "token=",
                "AKIA",
                "akia",
                "X" * 8,
                "0123456789ab",
                "f",
                "\x01" * 24,
            ]
        )
    )
)
def test_base_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert [
        span[:3] for span in Scanner().scan(text) if span.base
    ] == reference_matches(text)


def test_match_below_min_length_is_not_rescanned():
    assert detect_secret_kinds("secret=token :abcdefgh") == []
    assert detect_secret_kinds("secretoken=abcdefgh") == ["assign"]


def test_token_requires_valid_crc32():
    body = "MadeUpForTheTest" + "Z" * 14
    checksum = encode_base_n(BASE62, zlib.crc32(body.encode()), 6)
    assert detect_secret_kinds(f"use ghp_{body}{checksum} here") == ["checked_token"]
    assert detect_secret_kinds(f"use ghp_{body.swapcase()}{checksum} here") == []


def test_wallet_key_requires_valid_double_sha256_checksum():
    payload = bytes.fromhex("0488ade4") + bytes(74)
    key_int = int.from_bytes(
        payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4], "big"
    )
    assert detect_secret_kinds(encode_base_n(BASE58, key_int, 111)) == ["wallet_key"]
    assert detect_secret_kinds(encode_base_n(BASE58, key_int + 1, 111)) == []


def test_private_key_after_long_text_is_detected_as_single_span():
    pem = "-----BEGIN {0}-----\nTWFkZSB1cA==\nZm9yIHRlc3Rz\n-----END {0}-----".format(
        "RSA PRIVATE KEY"
    )
    assert Scanner().scan(LONG_TEXT + pem) == [
        ("private_key", len(LONG_TEXT), len(LONG_TEXT + pem), False)
    ]


def test_pattern_matches_only_at_keyword_positions():
    scanner = Scanner([Rule("pin", ("pin",), r"(pin|puk) [0-9]+")])
    assert scanner.scan("puk 1 pin 2") == [("pin", 6, 11, False)]


def test_secret_report_matches_reference_on_sample_documents(spark, medium_data):
    text_by_id = dict(
        jobs.read_table(spark, medium_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    report = jobs.secret_report(spark, medium_data).collect()
    assert len(report) == len(text_by_id) and any(row.spans for row in report)
    for row in report:
        expected_spans = reference_matches(text_by_id[row.doc_id])
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in expected_spans) for kind in REFERENCE_RULES
        ]
        assert row.spans == ",".join(
            ":".join(map(str, span)) for span in expected_spans
        )
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    result_df = find_secrets(odd_docs)
    assert result_df.columns == odd_docs.columns
    assert [(row.doc_id, row.text, row.spans) for row in result_df.collect()] == [
        (*row, []) for row in EDGE_CASE_ROWS
    ]
    assert find_secrets(no_docs).collect() == []


def test_redaction_merges_overlapping_spans(spark):
    docs_df = documents(spark, [(1, f"é token={'ab' * 12} end"), (2, None)])
    assert redact_secrets(docs_df, placeholder="*").collect() == [
        (1, "é * end"),
        (2, None),
    ]
