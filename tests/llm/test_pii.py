"""Tests for PII detection and its semi-Markov CRF. All names, addresses and numbers in this module are synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickrank.llm import jobs, pii
from clickrank.llm.pii_examples import generate_labelled_sentences
from clickrank.llm.pii_features import TokenizedLine, candidate_line_bounds
from clickrank.llm.semi_crf import Batch, Candidate, Example, SemiCrf
from clickrank.operators.bounded import create_local_df
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_ROWS, documents


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_matches(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_pii(text: str) -> list[tuple[str, str]]:
    return [
        (span.kind, text[span.start : span.end])
        for span in pii.personal_spans(pii.default_tagger(), text)
    ]


class TinyCrf:
    """A semi-Markov CRF over four tokens and two entity types, small enough to enumerate every labelling."""

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        segments = [
            pair for pair in itertools.combinations(range(5), 2) if pair != (1, 3)
        ]
        self.candidates = [Candidate(*segment, [str(segment)]) for segment in segments]
        feature_ids = {str(segment): row for row, segment in enumerate(segments)}
        self.model = SemiCrf(
            ("a", "b"),
            feature_ids,
            rng.normal(size=(len(feature_ids), 2)),
            rng.normal(size=(3, 3)),
        )

    def labellings(
        self, start: int = 0, prev_label: int = 0
    ) -> list[tuple[float, list]]:
        """Return ``(score, entities)`` for every labelling of the tokens from ``start`` onwards."""
        transitions = self.model.transitions[prev_label]
        if start == 4:
            return [(transitions[0], [])]
        paths = [
            (transitions[0] + score, rest) for score, rest in self.labellings(start + 1)
        ]
        for row, (span_start, end, _) in enumerate(self.candidates):
            for kind in range(2) if span_start == start else ():
                span_score = transitions[kind + 1] + self.model.weights[row, kind]
                paths += [
                    (span_score + score, [(start, end, "ab"[kind]), *rest])
                    for score, rest in self.labellings(end, kind + 1)
                ]
        return paths


@pytest.mark.parametrize("seed", range(8))
def test_decode_returns_highest_scoring_labelling(seed):
    crf = TinyCrf(seed)
    assert crf.model.decode(4, crf.candidates) == max(crf.labellings())[1]


def test_log_likelihood_gradient_matches_finite_differences():
    crf = TinyCrf(0)
    true_spans = [(0, 2, "b"), (3, 4, "a")]
    parameters = crf.model.weights, crf.model.transitions

    def log_likelihood() -> float:
        scores, entities = zip(*crf.labellings())
        return scores[entities.index(true_spans)] - np.logaddexp.reduce(scores)

    example = Example(
        4, crf.candidates, {(start, end): kind for start, end, kind in true_spans}
    )
    for values, gradient in zip(
        parameters, Batch(crf.model, [example]).gradient(*parameters)
    ):
        for index in np.ndindex(values.shape):
            baseline = log_likelihood()
            values[index] += 1e-7
            assert (log_likelihood() - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_crf_precision_and_recall_on_unseen_sentences():
    predicted, expected = set(), set()
    for index, (text, spans) in enumerate(generate_labelled_sentences(500, seed=99)):
        lines = [TokenizedLine(text, *bounds) for bounds in candidate_line_bounds(text)]
        predicted |= {
            (index, *span[:3])
            for line in lines
            for span in pii.tagged_spans(pii.default_tagger(), line)
        }
        expected |= {(index, *span) for span in spans}
    assert len(predicted & expected) > 0.97 * max(len(predicted), len(expected))


FRAGMENTS = [
    "a",
    "_",
    ".",
    "@",
    "b.c",
    "-",
    " ",
    "\n",
    "+",
    "(",
    ")",
    "1",
    "256",
    "007",
    "1.2",
    "é",
    "5551234",
]


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*FRAGMENTS, "4111111111111111", "x@y.z", "10.0.0.1", "+49 30"]
        ),
        max_size=14,
    )
)
def test_base_spans_match_reference_rules(fragments):
    text = "".join(fragments)
    assert [
        span[:3] for span in pii.personal_spans(pii.default_tagger(), text) if span.base
    ] == reference_matches(text)


def test_separates_adjacent_numbers_merged_by_regexes():
    text = "call +1 (202) 555-0100 4111111111111111 today"
    assert reference_matches(text) == []
    assert detect_pii(text) == [
        ("card", "4111111111111111"),
        ("phone", "+1 (202) 555-0100"),
    ]


def test_detects_entities_not_covered_by_regexes():
    text = "Write to Dr. Alma Quint, who lives at 12 Birch Road, or call (202) 555-0100 about SSN 000-12-3456."
    assert detect_pii(text) == [
        ("phone", "(202) 555-0100"),
        ("ssn", "000-12-3456"),
        ("address", "12 Birch Road"),
        ("name", "Alma Quint"),
    ]


def test_ignores_non_pii_numbers():
    assert (
        detect_pii(
            "Version 2.0 of 2024-05-17 costs $19.99, order 4111111111111112, host 999.1.1.1. Dear reader"
        )
        == []
    )


def test_detects_pii_at_end_of_long_text_with_long_character_runs():
    text = f"{'a' * 200_000}@ {'7' * 200_000} 1.2.3.{'0' * 9_000}\n{LONG_TEXT} \U0001f9ed last@example.org"
    assert ("email", "last@example.org") in detect_pii(text)


def test_pii_report_matches_reference_on_sample_documents(spark, small_data):
    texts = dict(
        jobs.read_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    report = jobs.personal_data_report(spark, small_data).collect()
    assert len(report) == len(texts) and any(row.spans for row in report)
    for row in report:
        base_spans = reference_matches(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in base_spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in base_spans) for kind in REFERENCE_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            entry for entry in row.spans.split(",") if entry in formatted_spans
        ] == formatted_spans


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    actual = pii.find_pii(odd_docs)
    assert actual.columns == odd_docs.columns
    assert [(row.doc_id, row.text, row.spans) for row in actual.collect()] == [
        (*row, []) for row in EDGE_CASE_ROWS
    ]
    assert pii.find_pii(no_docs).collect() == []


def test_redaction(spark):
    docs = documents(
        spark, [(1, "é a@example.org, 10.0.0.1."), (2, None), (3, "nothing")]
    )
    assert pii.redact_pii(docs, placeholder="*").collect() == [
        (1, "é *, *."),
        (2, None),
        (3, "nothing"),
    ]


def test_tagger_learns_new_entity_type_from_custom_labels(spark, monkeypatch):
    monkeypatch.setattr(pii, "GENERATED_SENTENCES", 50)
    rows = [
        (f"badge ZX/{number} was seen", [("badge", 6, 12)])
        for number in range(100, 160)
    ] + [(None, None)]
    tagger = pii.fit_tagger(
        create_local_df(
            spark,
            rows,
            "text string, spans array<struct<kind string, start int, end int>>",
        )
    )
    assert pii.personal_spans(tagger, "the badge ZX/987 is lost") == [
        ("badge", 10, 16, False)
    ]
