"""Text spans reported by the PII and secret scanners."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, size, transform

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, base: boolean>>"
PLACEHOLDER = "[REDACTED]"


class Span(NamedTuple):
    """The code point range ``[start, end)``. ``base`` flags matches of patterns a scanner is guaranteed to detect."""

    kind: str
    start: int
    end: int
    base: bool


def redact(text: str, spans: Iterable[Span], placeholder: str = PLACEHOLDER) -> str:
    """Replace each span with a placeholder, merging overlapping spans."""
    parts, cursor = [], 0
    for start, end in sorted((span.start, span.end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def base_spans(spans: Column) -> Column:
    return F.filter(spans, lambda span: span["base"])


def count_of_kind(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
        ",",
    )
