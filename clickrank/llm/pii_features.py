"""Candidate segment generation and span-level feature extraction for PII detection."""

import functools
import itertools
import re
from collections.abc import Iterator

from clickrank.llm.pii_patterns import matching_formats, extract_digits
from clickrank.llm.semi_crf import MAX_TOKENS

# Words indicating that a person's name may follow within two tokens.
NAME_CUES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Mme", "Sra", "Dear", "Name", "name")

_TOKEN = re.compile(r"\([0-9]+\)|\+?\w+(?:[-.@:%+'/]+\w+)*|\S")
_HAS_ANCHOR = re.compile(r"[0-9@]")
_MAY_HOLD_ANCHOR = re.compile("|".join([*"0123456789@", *NAME_CUES]))


def candidate_line_bounds(text: str) -> Iterator[tuple[int, int]]:
    """Yield the bounds of each line with a digit, ``@`` or name cue. Other lines have no candidates or matches."""
    end = 0
    while match := _MAY_HOLD_ANCHOR.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.start())
        end = len(text) if end < 0 else end
        yield start, end


class TokenizedLine:
    """The tokens of ``text[start:end]``. Segments are half-open ranges of token indices."""

    def __init__(self, text: str, start: int, end: int):
        self._text = text
        self._bounds = [match.span() for match in _TOKEN.finditer(text, start, end)]
        self.words = [
            text[token_start:token_end] for token_start, token_end in self._bounds
        ]
        self._shape = functools.lru_cache(4 * MAX_TOKENS)(
            lambda word: _short_word_shape(_word_shape(word))
        )

    def code_points(self, start: int, end: int) -> tuple[int, int]:
        return self._bounds[start][0], self._bounds[end - 1][1]

    def segment_runs(self) -> Iterator[list[tuple[int, int]]]:
        """Yield runs of overlapping or adjacent candidate segments.

        A candidate contains an anchor (a token with a digit or ``@``, or a capitalised token after a name cue), and
        starts and ends with an anchor or a capitalised token.
        """
        anchors = {index for index in range(len(self.words)) if self._is_anchor(index)}
        endpoints = [
            index
            for index, word in enumerate(self.words)
            if index in anchors or word[0].isupper()
        ]
        run, run_end = [], 0
        for i, start in enumerate(endpoints):
            for last in endpoints[i : i + MAX_TOKENS]:
                if last - start < MAX_TOKENS and not anchors.isdisjoint(
                    range(start, last + 1)
                ):
                    if run and start > run_end:
                        yield run
                        run = []
                    run.append((start, last + 1))
                    run_end = max(run_end, last + 1)
        if run:
            yield run

    def features(self, start: int, end: int) -> list[str]:
        span = self._text[slice(*self.code_points(start, end))]
        shape = _word_shape(span)
        prev_word = self._word(start - 1)
        second_prev_word = self._word(start - 2)
        next_word = self._word(end)
        features = [
            "bias",
            f"tokens={end - start}",
            f"layout={shape}",
            f"shape={_short_word_shape(shape)}",
            f"digits={min(len(extract_digits(span)), 24)}",
            f"first={self._shape(self.words[start])}",
            f"last={self._shape(self.words[end - 1])}",
            f"last word={self.words[end - 1].lower()}",
            f"before={prev_word.lower()}",
            f"two before={second_prev_word.lower()} {prev_word.lower()}",
            f"opening={self._shape(prev_word)} {self._shape(self.words[start])}",
            f"closing={self._shape(self.words[end - 1])} {self._shape(next_word)}",
            *(f"holds={self._shape(word)}" for word in self.words[start:end]),
            *(f"valid={kind}" for kind in matching_formats(span) or ["nothing"]),
        ]
        return list(dict.fromkeys(features))

    def _word(self, index: int) -> str:
        return self.words[index] if 0 <= index < len(self.words) else ""

    def _is_anchor(self, index: int) -> bool:
        word = self.words[index]
        if word[0].isupper() and (
            self._word(index - 1) in NAME_CUES or self._word(index - 2) in NAME_CUES
        ):
            return True
        return bool(_HAS_ANCHOR.search(word))


def _word_shape(text: str) -> str:
    """Map letters and digits to their character class, e.g. ``Ab-12`` becomes ``Aa-99``."""
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in text
    )


def _short_word_shape(shape: str) -> str:
    """Collapse consecutive duplicate characters, e.g. ``Aa-99`` becomes ``Aa-9``."""
    return "".join(char for char, _ in itertools.groupby(shape))
