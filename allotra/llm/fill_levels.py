"""Online bin packing with the Sum-of-Squares algorithm (Csirik et al., Journal of the ACM, 2006).

A histogram counts the open windows at each fill level. Each item is placed to minimize the sum of
the squared counts, which keeps gaps of all sizes available for later items.
"""

from collections import deque
from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, with its start offset in the document."""

    document: Any
    start: int
    ids: np.ndarray


Window = list[Piece]


class SumOfSquaresPacker:
    """Packs documents into windows of ``capacity`` tokens, with at most ``max_open`` kept open."""

    def __init__(self, capacity: int, max_open: int):
        self._capacity = capacity
        self._max_open = max_open
        self._levels = np.zeros(capacity + 1, np.int32)
        self._windows: dict[int, list[Window]] = {}
        self._open = 0

    def add(self, document: Any, token_ids: np.ndarray) -> Iterator[Window]:
        """Pack a document and yield any completed windows.

        A long document is split into full windows, and its remainder is packed like a short one.
        """
        remainder_start = len(token_ids) - len(token_ids) % self._capacity
        for start in range(0, remainder_start, self._capacity):
            yield [Piece(document, start, token_ids[start : start + self._capacity])]
        if remainder_start == len(token_ids):
            return
        remainder = Piece(document, remainder_start, token_ids[remainder_start:].copy())
        level = self.best_level(len(remainder.ids))
        window = [*self._take(level), remainder]
        level += len(remainder.ids)
        if level == self._capacity:
            yield window
            return
        self._windows.setdefault(level, []).append(window)
        self._levels[level] += 1
        self._open += 1
        if self._open >= self._max_open:
            yield from self.close()

    def best_level(self, size: int) -> int:
        """Return the best fill level for ``size`` tokens (0: new window), the highest on a tie."""
        source_counts = self._levels[: self._capacity - size + 1]
        target_counts = self._levels[size:]
        source_delta = 1 - 2 * source_counts
        target_delta = 1 + 2 * target_counts
        source_delta[source_counts == 0] = 4 * self._max_open
        # Empty and full windows do not contribute to the sum of squares.
        source_delta[0] = target_delta[-1] = 0
        return (
            len(source_counts) - 1 - int(np.argmin((source_delta + target_delta)[::-1]))
        )

    def close(self) -> Iterator[Window]:
        """Flush open windows, splitting the emptiest to fill the rest. The last may be partial."""
        pending = deque(
            (level, self._take(level))
            for level in sorted(self._windows)
            for _ in range(self._levels[level])
        )
        donor_window: Window = []
        while pending or donor_window:
            level, window = pending.pop() if pending else (0, [])
            while level < self._capacity and (pending or donor_window):
                donor_window = donor_window or pending.popleft()[1]
                document, start, token_ids = donor_window.pop()
                free_space = self._capacity - level
                window.append(Piece(document, start, token_ids[:free_space]))
                if len(token_ids) > free_space:
                    donor_window.append(
                        Piece(document, start + free_space, token_ids[free_space:])
                    )
                level += min(free_space, len(token_ids))
            yield window

    def _take(self, level: int) -> Window:
        if level == 0:
            return []
        self._levels[level] -= 1
        self._open -= 1
        return self._windows[level].pop()
