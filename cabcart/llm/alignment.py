"""Vectorised Smith-Waterman local alignment for batches of word sequence pairs."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from cabcart.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges

MATCH, MISMATCH, GAP = 2, -1, -1

# Each DP cell packs the alignment's start position into these low bits and its score above them.
_BEGIN_BITS = 26
_SCORE_UNIT = 1 << _BEGIN_BITS


class Alignments(NamedTuple):
    """The best score for each pair and the corresponding word range in the passage."""

    scores: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


def align(items: Sequence[np.ndarray], passages: Sequence[np.ndarray]) -> Alignments:
    """Align each item with its passage, keeping only one row of each DP matrix in memory.

    The rows of all matrices are concatenated, longest item first. The gap penalty is linear, so
    the dependency within a row reduces to a cumulative maximum.
    """
    order = np.argsort([-len(item) for item in items], kind="stable")
    heights = np.array([len(items[pair]) for pair in order])
    widths = np.array([len(passages[pair]) + 1 for pair in order])
    item_words = np.concatenate([items[pair] for pair in order])
    item_starts = lengths_to_offsets(heights)
    words = np.concatenate([np.insert(passages[pair], 0, 0) for pair in order])
    offsets = lengths_to_offsets(widths)
    column = concat_ranges(0, widths)
    # The bias jumps between matrices by enough to stop scores leaking from one pair to the next.
    bias = (
        segment_ids(offsets) * (MATCH * heights[0] + 1) - GAP * np.arange(len(words))
    ) * _SCORE_UNIT

    row, best = column.copy(), column.copy()
    for i in range(heights[0]):
        n_active = np.count_nonzero(heights > i)
        n_cells = offsets[n_active]
        is_match = words[:n_cells] == np.repeat(
            item_words[item_starts[:n_active] + i], widths[:n_active]
        )
        diagonal = (
            np.roll(row[:n_cells], 1)
            + (is_match * (MATCH - MISMATCH) + MISMATCH) * _SCORE_UNIT
        )
        diagonal[offsets[:n_active]] = 0
        row = np.maximum(
            np.maximum(diagonal, row[:n_cells] + GAP * _SCORE_UNIT), column[:n_cells]
        )
        row = np.maximum.accumulate(row + bias[:n_cells]) - bias[:n_cells]
        np.maximum(best[:n_cells], row, out=best[:n_cells])

    first_best = np.maximum.reduceat((best | (_SCORE_UNIT - 1)) - column, offsets[:-1])
    ends = _SCORE_UNIT - 1 - first_best % _SCORE_UNIT
    scores, begins = np.divmod(best[offsets[:-1] + ends], _SCORE_UNIT)
    inverse_order = np.argsort(order)
    return Alignments(scores[inverse_order], begins[inverse_order], ends[inverse_order])
