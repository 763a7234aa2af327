"""Context-mixing model that predicts the next token id for many lanes in parallel.

The order-1 and order-2 models each predict the id that recently followed the last one or two ids,
with a confidence that rises on hits and falls on misses. The order-0 model tracks id frequencies.
The mixer weights the three models by their observed accuracy for each pair of confidences.
Integer arithmetic keeps the intervals identical across machines, and all tables together fit in
the CPU cache.
"""

from functools import cache

import numpy as np

from cabcart.llm.arrays import lengths_to_offsets

TOTAL_BITS = 30
ID_BITS = 20

_ID_MASK = (1 << ID_BITS) - 1
_CONFIDENCE_LEVELS = 32
# A mixer state encodes both confidences and, in the lowest bit, whether the predictions differ.
# A cell stores its confidence above the id bits, premultiplied by its state stride.
_NUM_STATES = 2 * _CONFIDENCE_LEVELS**2
_STATE_STRIDES = np.array([[2 * _CONFIDENCE_LEVELS], [2]])
_REWARD = 6
_ORDER_2_BITS = 17
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MAX_UPDATE_INTERVAL = 32


class ContextMixture:
    """Assigns each id below ``vocab_size`` a subinterval of ``[0, 2 ** TOTAL_BITS)`` per lane.

    Ids, points and nearly all arithmetic use ``int32``, because wider types are much slower.
    """

    def __init__(self, n_lanes: int, vocab_size: int):
        self._base_bits = vocab_size.bit_length() + 3
        self._id_counts = np.ones(vocab_size, np.int64)
        # One order-1 cell per id, then the hashed order-2 cells. Each packs a confidence and an id.
        self._cells = np.zeros(vocab_size + (1 << _ORDER_2_BITS) + 1, np.int32)
        # Outcome counts per state: both orders missed, only order 1 hit, or order 2 hit.
        self._outcomes = np.ones((3, _NUM_STATES), np.int64)
        self._uncounted: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._slots = np.zeros(2 * n_lanes, np.int64)
        self._last, self._hashed = self._slots.view(np.uint64).reshape(2, n_lanes)
        # Order 2 has no context before a lane's first id, so it uses the reserved last cell.
        self._hashed[:] = len(self._cells) - 1
        self._changes = _build_transition_table()
        self._steps = 0
        self._refresh()
        self._predict()

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with each lane's actual id. Return its prior interval start and size."""
        diff_bits = self._named ^ ids
        hits = (diff_bits == 0).view(np.int8)
        intervals = self._base.take(ids, axis=1, mode="wrap")
        preceding_masses = self._masses & _sign_mask(self._named - ids)
        for row, masses in enumerate((preceding_masses, self._masses * hits)):
            bound = intervals[row]
            bound *= self._base_weight
            bound += masses[0]
            bound += masses[1]
        self._learn(ids, diff_bits, hits)
        self._predict()
        return intervals[0].astype(np.uint64), intervals[1].astype(np.uint64)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each lane's point."""
        if self._id_at is None:
            ids = np.arange(
                len(self._id_counts), dtype=np.min_scalar_type(len(self._id_counts))
            )
            self._id_at = np.repeat(ids, self._base[1])
        mass_below = self._base[0].take(self._named, mode="wrap")
        second_is_lower = _sign_mask(self._named[1] - self._named[0])
        for order, other_is_lower in enumerate((second_is_lower, ~second_is_lower)):
            starts = mass_below[order]
            starts *= self._base_weight
            starts += self._masses[1 - order] & other_is_lower
            np.subtract(np.maximum(points, starts), starts, out=starts)
        np.minimum(mass_below, self._masses, out=mass_below)
        # Truncated float64 division gives the exact integer quotient for 32-bit operands.
        base_points = (
            (points - mass_below[0] - mass_below[1]) / self._base_weight
        ).astype(np.int64)
        return self._id_at[base_points].astype(np.int32)

    def _learn(self, ids: np.ndarray, diff_bits: np.ndarray, hits: np.ndarray) -> None:
        outcomes = np.maximum(hits[0], hits[1] + hits[1])
        transitions = self._situations * 3 + outcomes
        self._uncounted.append((transitions, outcomes, ids))

        cells = self._changes.take(transitions, axis=1, mode="wrap")
        cells &= diff_bits | ~_ID_MASK
        cells ^= self._named
        # Assignment through a flat index is ordered, so the last write wins if lanes share a cell.
        self._cells[self._slots] = cells.ravel()

        context_hash = np.left_shift(self._last, ID_BITS, out=self._hashed)
        self._last[:] = ids
        context_hash |= self._last
        context_hash *= _GOLDEN_RATIO
        context_hash >>= 64 - _ORDER_2_BITS
        context_hash += len(self._id_counts)
        self._steps += 1
        if self._steps.bit_count() == 1 or self._steps % _MAX_UPDATE_INTERVAL == 0:
            self._count()
            self._refresh()

    def _predict(self) -> None:
        cells = self._cells.take(self._slots, mode="wrap").reshape(2, len(self._last))
        # The addition carries into the state's lowest bit if and only if the two ids differ.
        self._situations = ((cells[0] ^ cells[1]) + _ID_MASK) >> ID_BITS
        self._named = np.bitwise_and(cells, _ID_MASK, out=cells)
        weights = self._weights.take(self._situations, axis=1, mode="wrap")
        self._base_weight, self._masses = weights[0], weights[1:]

    def _count(self) -> None:
        """Flush buffered steps to the counts in one batch, since only ``_refresh`` reads them."""
        transitions, outcomes, ids = map(np.concatenate, zip(*self._uncounted))
        self._uncounted.clear()
        self._outcomes += (
            np.bincount(transitions, minlength=self._outcomes.size).reshape(-1, 3).T
        )
        self._id_counts += np.bincount(
            ids.compress(outcomes == 0), minlength=len(self._id_counts)
        )

    def _refresh(self) -> None:
        """Recompute the mixer weights and order-0 interval starts and sizes from the counts."""
        self._weights = _normalise_counts(
            self._outcomes, TOTAL_BITS - self._base_bits
        ).astype(np.int32)
        self._weights[1:] <<= self._base_bits
        sizes = _normalise_counts(self._id_counts, self._base_bits)
        self._base = np.array([lengths_to_offsets(sizes)[:-1], sizes], np.int32)
        self._id_at = None


@cache
def _build_transition_table() -> np.ndarray:
    """Build the cell update table, indexed by order and by (state, outcome).

    The high bits hold the new confidence. The id bits are all set if the actual id should replace
    the predicted one.
    """
    states, outcomes = np.divmod(np.arange(3 * _NUM_STATES), 3)
    orders_agree = states % 2 == 0
    hits = np.array([(outcomes == 1) | (outcomes == 2) & orders_agree, outcomes == 2])
    confidence = states // _STATE_STRIDES % _CONFIDENCE_LEVELS - 1 + _REWARD * hits
    high_bits = confidence.clip(1, _CONFIDENCE_LEVELS - 1) * _STATE_STRIDES << ID_BITS
    return (high_bits | (confidence < 1) * _ID_MASK).astype(np.int32)


def _sign_mask(values: np.ndarray) -> np.ndarray:
    """Return a 32-bit mask of all ones for negative values and zero otherwise."""
    return values >> 31


def _normalise_counts(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale each column's counts to positive integers that sum to at most ``2 ** bits``."""
    return 1 + counts * ((1 << bits) - len(counts)) // counts.sum(axis=0)
