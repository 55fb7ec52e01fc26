"""SentencePiece text normalisation with byte-level alignment to the source.

An alignment maps each normalised byte to the source offset of the character or rule match that produced it. A final
entry holds the end offset.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

SPACE_MARK = "▁".encode()

_SPACE = ord(" ")
_LABEL_MASK = 0x800000FF
_VALUE_MASK = 0x7FFFFFFF


class CharacterMap:
    """A precompiled SentencePiece character map.

    ``compiled`` holds the byte length of a double-array trie, the trie itself, and the null-terminated replacements.
    ``protected`` strings (the model's user-defined symbols) are copied unchanged.
    """

    def __init__(self, compiled: bytes, protected: Sequence[bytes] = ()):
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        self._child_offsets = self._units >> 10 << ((self._units & 512) >> 6)
        self._replacements = compiled[trie_end:]
        self._protected = sorted(protected, key=len)

    def apply(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Replace leftmost-longest rule matches, copy unmatched characters, and return the text and its alignment."""
        data = np.frombuffer(source, np.uint8)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_offsets = np.append(
            np.repeat(starts, np.diff(starts, append=len(data))), len(data)
        )
        parts, offsets, cursor = [], [], 0
        for start, (length, replacement) in sorted(
            self._longest_matches(source, starts).items()
        ):
            if start >= cursor:
                parts += [source[cursor:start], replacement]
                offsets += [
                    char_offsets[cursor:start],
                    np.full(len(replacement), start),
                ]
                cursor = start + length
        return b"".join([*parts, source[cursor:]]), np.concatenate(
            [*offsets, char_offsets[cursor:]]
        )

    def _longest_matches(
        self, source: bytes, starts: np.ndarray
    ) -> dict[int, tuple[int, bytes]]:
        """Map each matching start offset to the length and replacement of its longest match.

        The trie traversal is vectorised across all start offsets.
        """
        if not len(self._units):
            return {}
        data = np.frombuffer(source + b"\0", np.uint8)
        matches = {}
        nodes = np.full(len(starts), self._child_offsets[0])
        length = 0
        while len(starts):
            labels = data[starts + length]
            nodes ^= labels
            active = (self._units[nodes] & _LABEL_MASK == labels) & (labels > 0)
            starts = starts[active]
            nodes = nodes[active]
            length = length + 1
            has_leaf = self._units[nodes] & 256 > 0
            nodes ^= self._child_offsets[nodes]
            for start, offset in zip(
                starts[has_leaf].tolist(),
                (self._units[nodes[has_leaf]] & _VALUE_MASK).tolist(),
            ):
                matches[start] = (
                    length,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
        for symbol in self._protected:
            start = -1
            while (start := source.find(symbol, start + 1)) >= 0:
                matches[start] = len(symbol), symbol
        return matches


@dataclass(frozen=True)
class Normaliser:
    """Text normaliser that applies the character map, then the model's whitespace rules."""

    characters: CharacterMap
    squeeze_spaces: bool
    mark_spaces: bool
    space_before: bool
    space_after: bool

    def apply(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Normalise UTF-8 text and return it with its alignment."""
        text, offsets = self.characters.apply(source)
        if self.squeeze_spaces:
            data = np.frombuffer(b" " + text, np.uint8)
            keep_mask = (data[1:] != _SPACE) | (data[:-1] != _SPACE)
            text = data[1:][keep_mask].tobytes()
            offsets = offsets[np.append(keep_mask, True)]
        if not (text if self.squeeze_spaces else source):
            return b"", offsets

        space = SPACE_MARK if self.mark_spaces else b" "
        widths = np.where(
            np.frombuffer(text + b"\0", np.uint8) == _SPACE, len(space), 1
        )
        widths[0] += self.space_before * len(space)
        text = self.space_before * space + text.replace(b" ", space)
        offsets = np.repeat(offsets, widths)
        end = len(text)
        while self.squeeze_spaces and text.endswith(space, 0, end):
            end -= len(space)
        suffix = self.space_after * space
        return text[:end] + suffix, np.append(
            offsets[:end], [offsets[end]] * (len(suffix) + 1)
        )
