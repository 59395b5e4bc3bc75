"""Smith-Waterman local alignment of two word sequences, computing the score matrix row by row."""

from typing import NamedTuple

import numpy as np


class Alignment(NamedTuple):
    """Score and passage word range ``[start, end)`` of the best local alignment."""

    score: int
    start: int
    end: int


class AlignmentScoring(NamedTuple):
    """Per-word match score, mismatch penalty and gap (insertion or deletion) penalty."""

    match: int = 2
    mismatch: int = 1
    gap: int = 1

    def align(self, query: np.ndarray, passage: np.ndarray) -> Alignment:
        """Return the highest-scoring local alignment between ``query`` and ``passage``."""
        # Pack each cell as score * base + start, so taking the max also propagates the start index.
        base = len(passage) + 1
        initial_row = np.arange(base)
        gap_penalties = initial_row * (self.gap * base)
        row, best = initial_row, Alignment(0, 0, 0)
        for word in query:
            cells = np.maximum(initial_row, row - self.gap * base)
            diag = row[:-1] + np.where(
                passage == word, self.match * base, -self.mismatch * base
            )
            np.maximum(cells[1:], diag, out=cells[1:])
            row = np.maximum.accumulate(cells + gap_penalties) - gap_penalties
            end = int((row // base).argmax())
            score, start = divmod(int(row[end]), base)
            if score > best.score:
                best = Alignment(score, start, end)
        return best
