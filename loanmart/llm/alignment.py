"""Smith-Waterman local alignment of two word sequences."""

from typing import NamedTuple

import numpy as np

# Per-word match reward, substitution penalty and insertion/deletion penalty.
MATCH, MISMATCH, GAP = 2, 1, 1


class Alignment(NamedTuple):
    """The best alignment score and its word span `[start, end)` in the passage."""

    score: int
    start: int
    end: int


def align(
    query: np.ndarray, passage: np.ndarray, min_score: float = 1
) -> Alignment | None:
    """Return the best local alignment of `query` with `passage`, or None if below `min_score`."""
    if MATCH * np.count_nonzero(np.isin(query, passage)) < min_score:
        return None
    score, query_end, passage_end = _best_cell(query, passage)
    if score < min_score:
        return None
    # Align the reversed prefixes to find the start without storing a traceback matrix.
    _, _, span_length = _best_cell(query[:query_end][::-1], passage[:passage_end][::-1])
    return Alignment(score, passage_end - span_length, passage_end)


def _best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the scoring matrix's maximum and the row and column where it first occurs."""
    best = (0, 0, 0)
    scores = np.zeros(len(passage) + 1, np.int64)
    gap_costs = GAP * np.arange(len(scores))
    for row_idx, word in enumerate(query, 1):
        diagonal = scores[:-1] + np.where(passage == word, MATCH, -MISMATCH)
        scores[1:] = np.maximum(np.maximum(diagonal, scores[1:] - GAP), 0)
        # With a linear gap penalty, horizontal gaps reduce to a single cumulative maximum.
        scores = np.maximum.accumulate(scores + gap_costs) - gap_costs
        if scores[col_idx := int(scores.argmax())] > best[0]:
            best = (int(scores[col_idx]), row_idx, col_idx)
    return best
