"""Detect personally identifiable information (PII) with a semi-Markov conditional random field (CRF).

The CRF scores whole candidate segments and picks the best segmentation of each line, so it separates adjacent numbers
that a greedy regex would merge, and detects names, addresses and local formats. A rule-based pass over the same lines
then adds every base match (see ``pii_patterns``), so base matches never depend on the model.
"""

import functools
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, xxhash64

from clickrank.llm.pii_examples import KINDS, LabelledText, generate_labelled_sentences
from clickrank.llm.pii_features import TokenizedLine, candidate_line_bounds
from clickrank.llm.pii_patterns import (
    CHECKED_KINDS,
    find_base_matches,
    matching_formats,
)
from clickrank.llm.semi_crf import Candidate, Example, SemiCrf, fit_semi_crf
from clickrank.llm.spans import PLACEHOLDER, SPANS_TYPE, Span, redact
from clickrank.llm.texts import map_text

GENERATED_SENTENCES = 2_500
MAX_LABELLED_ROWS = 5_000


def find_pii(docs: DataFrame, tagger: SemiCrf | None = None) -> DataFrame:
    """Add a ``spans`` column with the PII found in each full text, sorted by kind (in ``KINDS`` order), then start.

    This is a single narrow transformation with no shuffle. Null or empty text has no spans. Rows are processed
    independently, including duplicates and rows without an id, and empty input produces empty output. Any existing
    ``spans`` column is replaced; other columns are preserved.
    """
    scan = functools.partial(personal_spans, tagger or default_tagger())
    return docs.withColumn("spans", map_text(scan, SPANS_TYPE, col("text")))


def redact_pii(
    docs: DataFrame, tagger: SemiCrf | None = None, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Redact the spans that ``find_pii`` detects in the ``text`` column. Null text stays null."""
    tagger = tagger or default_tagger()
    redacted = map_text(
        lambda text: redact(text, personal_spans(tagger, text), placeholder),
        "string",
        col("text"),
    )
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))


@functools.cache
def default_tagger() -> SemiCrf:
    """Return the CRF trained only on synthetic sentences. Training is deterministic."""
    return _fit(generate_labelled_sentences(GENERATED_SENTENCES))


def fit_tagger(labelled_df: DataFrame, max_rows: int = MAX_LABELLED_ROWS) -> SemiCrf:
    """Train a CRF on the synthetic sentences plus up to ``max_rows`` labelled rows, sampled by hash.

    ``labelled_df`` contains ``text`` and its non-overlapping ``spans`` (kind, start, end), which may introduce new
    kinds. Rows with a null in either column are skipped, as are spans that do not match a candidate segment.
    """
    rows = (
        labelled_df.select("text", "spans")
        .dropna()
        .orderBy(xxhash64("text"), "text")
        .take(max_rows)
    )
    custom_texts = [
        (text, [(span.kind, span.start, span.end) for span in spans])
        for text, spans in rows
    ]
    return _fit([*generate_labelled_sentences(GENERATED_SENTENCES), *custom_texts])


def personal_spans(tagger: SemiCrf, text: str) -> list[Span]:
    """Return the base matches and the tagger's entities, excluding any that fail checksum or range validation.

    Spans detected by both are deduplicated, keeping the base span.
    """
    spans_by_key = {}
    for start, end in candidate_line_bounds(text):
        for span in (
            *tagged_spans(tagger, TokenizedLine(text, start, end)),
            *find_base_matches(text, start, end),
        ):
            if span.kind not in CHECKED_KINDS or span.kind in matching_formats(
                text[span.start : span.end]
            ):
                spans_by_key[tagger.kinds.index(span.kind), span.start, span.end] = span
    return [spans_by_key[key] for key in sorted(spans_by_key)]


def tagged_spans(tagger: SemiCrf, line: TokenizedLine) -> Iterator[Span]:
    """Yield the entities in a line's best labelling. Candidate runs are independent, so each is decoded separately."""
    for run in line.segment_runs():
        offset, length = _token_extent(run)
        for start, end, kind in tagger.decode(length, _build_candidates(line, run)):
            yield Span(kind, *line.code_points(offset + start, offset + end), False)


def _token_extent(run: list[tuple[int, int]]) -> tuple[int, int]:
    """Return the token offset and token count of a run of segments."""
    offset = run[0][0]
    return offset, max(end for _, end in run) - offset


def _build_candidates(
    line: TokenizedLine, run: list[tuple[int, int]]
) -> Iterator[Candidate]:
    offset = run[0][0]
    return (
        Candidate(start - offset, end - offset, line.features(start, end))
        for start, end in run
    )


def _fit(texts: list[LabelledText]) -> SemiCrf:
    new_kinds = sorted(
        {kind for _, spans in texts for kind, _, _ in spans}.difference(KINDS)
    )
    return fit_semi_crf(list(_build_examples(texts)), [*KINDS, *new_kinds])


def _build_examples(texts: Iterable[LabelledText]) -> Iterator[Example]:
    for text, spans in texts:
        kind_by_span = {(start, end): kind for kind, start, end in spans}
        for line in (
            TokenizedLine(text, *bounds) for bounds in candidate_line_bounds(text)
        ):
            for run in line.segment_runs():
                offset, length = _token_extent(run)
                kinds = {
                    (start - offset, end - offset): kind_by_span.get(
                        line.code_points(start, end)
                    )
                    for start, end in run
                }
                entities = {segment: kind for segment, kind in kinds.items() if kind}
                yield Example(length, list(_build_candidates(line, run)), entities)
