"""Local alignment of two word sequences (Smith and Waterman, 1981), in linear space."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The best alignment score and its word span in the passage; `end` is exclusive."""

    score: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment. Its start is found by aligning the reversed prefixes."""
    score, query_end, end = _find_best_cell(query, passage)
    _, _, length = _find_best_cell(query[:query_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def _find_best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return (score, row, column) of the scoring matrix's first maximum. Vectorized per row."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row_index, word in enumerate(query, 1):
        diagonal_scores = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] + GAP), 0)
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        col_index = int(row.argmax())
        if row[col_index] > best[0]:
            best = int(row[col_index]), row_index, col_index
    return best
