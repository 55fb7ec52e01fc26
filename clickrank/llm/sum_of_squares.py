"""Online bin packing with the sum-of-squares algorithm (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, 2006)."""

from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_NO_WINDOW = 1 << 30


class Piece(NamedTuple):
    """A slice of a document's token ``ids`` at offset ``start``. ``doc_tokens`` is the full document's token count."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, offset: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:offset]), self._replace(
            start=self.start + offset, ids=self.ids[offset:]
        )


Window = list[Piece]


def window_token_count(window: Window) -> int:
    return sum(len(piece.ids) for piece in window)


class Packer:
    """Packs each piece so as to minimise the sum of squared counts of partially filled windows per fill level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open_windows = 0
        self._at_level: dict[int, list[Window]] = defaultdict(list)
        # Change in the sum of squares when a window leaves or enters each level. Empty and full windows are excluded.
        self._leaving = np.array([0] + [_NO_WINDOW] * capacity, np.int32)
        self._arriving = np.array([1] * capacity + [0], np.int32)

    def best_level(self, size: int) -> int:
        """Return the best fill level for ``size`` tokens, preferring the highest on ties. 0 opens a new window."""
        cost_deltas = self._leaving[: self.capacity - size + 1] + self._arriving[size:]
        return len(cost_deltas) - 1 - int(cost_deltas[::-1].argmin())

    def place(self, piece: Piece) -> Window | None:
        """Add a piece of 1 to ``capacity`` tokens. Return its window if it is now full, otherwise None."""
        level = self.best_level(len(piece.ids))
        window = self._take(level) if level else []
        window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            return window
        self._at_level[level].append(window)
        self._recount(level, +1)
        return None

    def flush(self, max_gap: int) -> Iterator[Window]:
        """Drain all open windows, filling gaps larger than ``max_gap`` with tokens moved from the emptiest windows."""
        levels = [
            level for level in sorted(self._at_level) for _ in self._at_level[level]
        ]
        windows = deque(map(self._take, levels))
        while windows:
            window = windows.pop()
            gap = self.capacity - window_token_count(window)
            while windows and gap > max_gap:
                piece = windows[0].pop()
                if len(piece.ids) > gap:
                    remainder, piece = piece.cut(len(piece.ids) - gap)
                    windows[0].append(remainder)
                elif not windows[0]:
                    windows.popleft()
                window.append(piece)
                gap -= len(piece.ids)
            yield window

    def _take(self, level: int) -> Window:
        window = self._at_level[level].pop()
        self._recount(level, -1)
        return window

    def _recount(self, level: int, delta: int) -> None:
        count = len(self._at_level[level])
        self.open_windows += delta
        self._leaving[level] = 1 - 2 * count if count else _NO_WINDOW
        self._arriving[level] = 2 * count + 1
