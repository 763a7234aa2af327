"""Exact top-k item search per user over a sharded catalogue.

An item's popularity plus the product of the user and item factor norms is an upper bound on its
score. A user is scored only on item blocks where that bound reaches their current k-th best score.

This module is pickled by value for executors, so it must not import the rest of the package.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

_ITEMS_PER_BLOCK = 256
_USERS_PER_TILE = 1024
# Buffer this many bytes of user factors and purchases to amortise each shard read.
_USER_BATCH_BYTES = 1 << 24
# Round scores to this many decimals so that summation order does not affect tie-breaking.
_SCORE_DECIMALS = 12
# Slack allowed on every upper bound so that rounding never puts it below an actual score.
_SCORE_TOLERANCE = 1e-9
_RESULT_SCHEMA = pa.schema(
    {
        "user_id": pa.int64(),
        "position": pa.int32(),
        "product_id": pa.int64(),
        "score": pa.float64(),
    }
)


class ItemShard(NamedTuple):
    """A Parquet directory of items, with their max ``popularity`` and factor norm (``length``)."""

    folder: str
    popularity: float
    length: float

    def read(self) -> pa.Table:
        """Read the items from a mounted path or any filesystem that Arrow supports."""
        location = re.sub("^s3a:", "s3:", re.sub("^file:/+", "/", self.folder))
        return pq.read_table(location, partitioning=None, use_threads=False)


def best_items(
    users: Iterable[pa.RecordBatch], shelves: Sequence[ItemShard], count: int
) -> Iterator[pa.RecordBatch]:
    """Yield each user's top ``count`` items across all shards, breaking ties by lowest item id.

    Each user row has an id (``basket``), latent factors (``taste``) and a list of ``owned`` items,
    which are excluded from the results.
    """
    for user_table in _coalesce_user_batches(users):
        batch = _UserBatch(user_table, count)
        for shard in shelves:
            batch.visit(shard)
        rows, ranks = np.nonzero(batch.scores > -np.inf)
        user_ids = user_table["basket"].to_numpy()[rows]
        columns = [
            user_ids,
            ranks + 1,
            batch.items[rows, ranks],
            batch.scores[rows, ranks],
        ]
        yield pa.record_batch(columns, schema=_RESULT_SCHEMA)


def _coalesce_user_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffer_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffer_bytes += batch.nbytes
        if buffer_bytes >= _USER_BATCH_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffer_bytes = [], 0
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


class _UserBatch:
    """Running top-k ``items`` for a batch of users. ``scores`` are descending, padded with -inf."""

    def __init__(self, users: pa.Table, count: int):
        factors = _to_matrix(users["taste"])
        self._lengths = np.linalg.norm(factors, axis=1)
        self._tastes = np.column_stack([factors, np.ones(len(users))])
        self._rough_tastes = self._tastes.astype(np.float32)
        owned = pc.list_flatten(users["owned"]).to_numpy()
        owners = np.repeat(
            np.arange(len(users)), pc.list_value_length(users["owned"]).to_numpy()
        )
        item_order = np.argsort(owned)
        self._owned = owned[item_order]
        self._owners = owners[item_order]
        self._floors = np.full(len(users), -np.inf)
        self.scores = np.full((len(users), count), -np.inf)
        self.items = np.zeros((len(users), count), np.int64)

    def visit(self, shard: ItemShard) -> None:
        """Update the top-k from a shard, skipping the read if it cannot improve any user's."""
        candidates = np.flatnonzero(
            shard.popularity + self._lengths * shard.length >= self._floors
        )
        if not len(candidates):
            return
        items = shard.read()
        ids, popularity, norms = (
            items[name].to_numpy() for name in ("item", "popularity", "length")
        )
        vectors = np.column_stack([_to_matrix(items["traits"]), popularity])
        for block in _slices(len(ids), _ITEMS_PER_BLOCK):
            bounds = (
                popularity[block].max() + self._lengths[candidates] * norms[block].max()
            )
            can_improve = bounds >= self._floors[candidates]
            users = self._screened(
                candidates[can_improve], bounds[can_improve], vectors[block]
            )
            if len(users):
                is_owned = self._ownership(users, ids[block])
                for tile in _slices(len(users), _USERS_PER_TILE):
                    self._offer(users[tile], ids[block], vectors[block], is_owned[tile])

    def _screened(
        self, users: np.ndarray, bounds: np.ndarray, vectors: np.ndarray
    ) -> np.ndarray:
        """Return users whose best float32 score plus max rounding error meets their threshold."""
        vectors_f32 = vectors.astype(np.float32)
        max_scores = np.empty(len(users))
        for tile in _slices(len(users), _USERS_PER_TILE):
            max_scores[tile] = (
                vectors_f32 @ self._rough_tastes.take(users[tile], axis=0).T
            ).max(axis=0)
        max_error = bounds * (vectors_f32.shape[1] + 2) * np.finfo(np.float32).eps
        return users[max_scores + max_error >= self._floors[users]]

    def _ownership(self, users: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return a user-by-item ownership mask. ``users`` must be sorted in ascending order."""
        starts, ends = (
            np.searchsorted(self._owned, ids, side) for side in ("left", "right")
        )
        columns = np.repeat(np.arange(len(ids)), ends - starts)
        owners = self._owners[
            np.arange(len(columns)) + (ends - np.cumsum(ends - starts))[columns]
        ]
        rows = np.minimum(np.searchsorted(users, owners), len(users) - 1)
        is_owned = np.zeros((len(users), len(ids)), bool)
        is_match = users[rows] == owners
        is_owned[rows[is_match], columns[is_match]] = True
        return is_owned

    def _offer(
        self,
        users: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        is_owned: np.ndarray,
    ) -> None:
        new_scores = np.round(self._tastes[users] @ vectors.T, _SCORE_DECIMALS)
        new_scores[is_owned] = -np.inf
        self.scores[users], self.items[users] = _top_k(
            np.hstack([self.scores[users], new_scores]),
            np.hstack([self.items[users], np.broadcast_to(ids, new_scores.shape)]),
            self.scores.shape[1],
        )
        self._floors[users] = self.scores[users, -1] - _SCORE_TOLERANCE


def _slices(length: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, length, step))


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(column).to_numpy().astype(np.float64).reshape(len(column), -1)
    )


def _top_k(
    scores: np.ndarray, labels: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``count`` scores and their labels, breaking ties by lowest label."""
    rows, columns = np.nonzero(
        scores >= np.partition(scores, -count, axis=1)[:, [-count]]
    )
    order = np.lexsort((labels[rows, columns], -scores[rows, columns], rows))
    top_indices = order[
        np.searchsorted(rows, np.arange(len(scores)))[:, None] + np.arange(count)
    ]
    return (
        scores[rows[top_indices], columns[top_indices]],
        labels[rows[top_indices], columns[top_indices]],
    )
