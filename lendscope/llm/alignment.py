"""Banded local alignment (Smith-Waterman) of two sequences of word hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


@dataclass(frozen=True)
class Alignment:
    """The alignment score and the ascending text positions of the words that match a template word."""

    score: int
    matched: np.ndarray


def align_banded(
    template: np.ndarray, text: np.ndarray, min_diagonal: int, max_diagonal: int
) -> Alignment:
    """Return the best local alignment whose diagonals (text position minus template position) stay within the band.

    The score matrix has a row per template word and a column per diagonal, so its size is independent of text length.
    """
    width = max_diagonal - min_diagonal + 1
    positions = np.arange(len(template))[:, None] + np.arange(
        min_diagonal, max_diagonal + 1
    )
    is_match = (
        (text.take(positions, mode="clip") == template[:, None])
        & (positions >= 0)
        & (positions < len(text))
    )
    match_scores = np.where(is_match, MATCH, MISMATCH)
    gap_penalties = GAP * np.arange(width)
    matrix = np.zeros((len(template) + 1, width + 1), np.int64)
    for prev_row, row, row_match_scores in zip(matrix, matrix[1:], match_scores):
        from_prev_row = np.maximum(
            np.maximum(prev_row[:-1] + row_match_scores, prev_row[1:] + GAP), 0
        )
        # Skipping text words moves right along the row; a running maximum evaluates every gap length at once.
        row[:-1] = np.maximum.accumulate(from_prev_row - gap_penalties) + gap_penalties

    row, column = divmod(int(matrix.argmax()), width + 1)
    score, matched = int(matrix[row, column]), []
    while cell_score := matrix[row, column]:
        if cell_score == matrix[row - 1, column] + match_scores[row - 1, column]:
            row -= 1
            if is_match[row, column]:
                matched.append(positions[row, column])
        elif cell_score == matrix[row - 1, column + 1] + GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return Alignment(score, np.array(matched[::-1], np.int64))
