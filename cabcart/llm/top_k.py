"""Exact top-k maximum inner product search with block-max pruning.

Follows Mallia, Suel and Tonellotto (2024), treating vector dimensions as terms. A block is a range
of vectors sorted by id. It stores each term's maximum and minimum weight, which bound the score of
any vector in the block, and a forward index of the weights. A query visits blocks in descending
order of upper bound and stops once the bound is below its k-th best score.

Spark partitions the collection into shards and the queries into groups, both of bounded size. Each
task searches one shard for one query group and emits at most ``k`` rows per query. Contiguous id
ranges are assigned to shards, so blocks keep narrow ranges and tight bounds at any shard count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cabcart.functions.numbers import finite_or_null, hash_bucket
from cabcart.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from cabcart.llm.documents import deduplicate_by_key
from cabcart.llm.tasks import Columns, RowType

_INT64_MAX = np.iinfo(np.int64).max
_NO_SCORE = -_INT64_MAX
_MAX_EXACT_DOUBLE = 2.0**53
_RANGES_PER_SHARD = 32


def quantise(
    vectors: DataFrame, scale: int = 1024, column: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and ``weights``, with each component as ``floor(scale * x)`` in a double.

    Drops vectors that are null or contain a null or non-finite component. Ids are deduplicated
    with ``deduplicate_by_key``.
    """
    scaled = F.transform(column, lambda value: value.cast("double") * scale)
    valid_df = vectors.select(
        F.col("vec_id").cast("bigint"), scaled.alias("weights")
    ).filter(F.forall("weights", lambda value: finite_or_null(value).isNotNull()))
    # Unlike ``floor``, this avoids a conversion to a 64-bit integer.
    floored = F.transform("weights", lambda x: F.rint(x) - (F.rint(x) > x).cast("int"))
    return deduplicate_by_key(valid_df, "vec_id", "weights").withColumn(
        "weights", floored
    )


def search(
    collection: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    skip_own_id: bool = True,
    block_size: int = 128,
    shard_size: int = 16384,
    group_size: int = 4096,
) -> DataFrame:
    """Return up to ``k`` highest-scoring vectors per query, breaking ties by smallest id.

    Both inputs must come from ``quantise``. Returns ``query_id``, ``rank`` (1-based), ``vec_id``
    and ``score``. Shorter vectors are zero-padded, and scores that overflow 64 bits are clipped.
    The result is empty if either input is empty.
    """
    schema = RowType(
        collection.sparkSession, "query_id bigint, vec_id bigint, score bigint"
    )

    def search_shard(shard: pa.Table, query_group: pa.Table) -> pa.Table:
        if not (shard.num_rows and query_group.num_rows):
            return schema.table(dict.fromkeys(schema.struct.names, []))
        return schema.table(
            BlockIndex(shard, block_size).search(query_group, k, skip_own_id)
        )

    num_shards = collection.count() // shard_size + 1
    num_groups = queries.count() // group_size + 1

    def group_by_tile(vectors: DataFrame, shard: Column, group: Column) -> GroupedData:
        keyed_df = vectors.withColumn("shard", shard).withColumn("group", group)
        return keyed_df.groupBy("shard", "group")

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    grouped_vectors = group_by_tile(
        collection,
        shard_of(num_shards, shard_size, block_size),
        explode_range(num_groups),
    )
    grouped_queries = group_by_tile(
        queries,
        explode_range(num_shards),
        hash_bucket(num_groups, "vec_id").cast("int"),
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        grouped_vectors.cogroup(grouped_queries)
        .applyInArrow(search_shard, schema.struct)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def shard_of(num_shards: int, shard_size: int, block_size: int) -> Column:
    """Map ``vec_id`` to a shard, hashing id ranges to balance shards for any id distribution."""
    ids_per_range = block_size * max(shard_size // block_size // _RANGES_PER_SHARD, 1)
    return hash_bucket(num_shards, F.expr(f"vec_id div {ids_per_range}")).cast("int")


class BlockIndex:
    """Block-max index over one shard. ``visits`` counts the (query, block) pairs scored."""

    def __init__(self, shard: pa.Table, block_size: int):
        shard = shard.sort_by("vec_id")
        weights = _to_matrix(shard["weights"])
        starts = np.arange(0, len(weights), block_size)
        self._ids = np.split(shard["vec_id"].to_numpy(), starts[1:])
        self._forward = np.split(weights, starts[1:])
        block_max = np.maximum.reduceat(weights, starts)
        block_min = np.minimum.reduceat(weights, starts)
        self._extremes = np.hstack([block_max, block_min])
        self.visits = 0

    def search(self, query_group: pa.Table, k: int, skip_own_id: bool) -> Columns:
        """Return the top ``k`` vectors in this shard for each query.

        Queries are processed together in rounds that cover increasingly many blocks, so one matrix
        product scores a block for all the queries that visit it in that round.
        """
        query_ids = query_group["vec_id"].to_numpy()
        queries = _to_matrix(query_group["weights"], width=self._forward[0].shape[1])
        max_abs_score = np.abs(queries).sum(axis=1).max() * np.abs(self._extremes).max(
            initial=0
        )
        dot_products = (
            _float_dot_products
            if max_abs_score < _MAX_EXACT_DOUBLE
            else _bigint_dot_products
        )
        queries_by_sign = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        bounds = dot_products(queries_by_sign, self._extremes)

        top_scores = np.full((len(queries), k), _NO_SCORE)
        top_ids = np.zeros_like(top_scores)
        for in_round in _iter_search_rounds(bounds):
            for block in np.flatnonzero(
                (in_round & (bounds >= top_scores[:, -1:])).any(axis=0)
            ):
                active_idx = np.flatnonzero(
                    in_round[:, block] & (bounds[:, block] >= top_scores[:, -1])
                )
                self.visits += len(active_idx)
                scores = dot_products(queries[active_idx], self._forward[block])
                ids = self._ids[block]
                if skip_own_id:
                    scores[query_ids[active_idx, None] == ids] = _NO_SCORE
                _update_top_k(top_scores, top_ids, active_idx, scores, ids)
        query_idx, rank_idx = np.nonzero(top_scores != _NO_SCORE)
        return {
            "query_id": query_ids[query_idx],
            "vec_id": top_ids[query_idx, rank_idx],
            "score": top_scores[query_idx, rank_idx],
        }


def _iter_search_rounds(bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield masks for each query's highest-bound block, then its next 3, its next 12, and so on."""
    block_rank = np.argsort(np.argsort(-bounds, axis=1, kind="stable"), axis=1)
    start, end = 0, 1
    while start < bounds.shape[1]:
        yield (start <= block_rank) & (block_rank < end)
        start, end = end, 4 * end


def _update_top_k(
    top_scores: np.ndarray,
    top_ids: np.ndarray,
    query_idx: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> None:
    has_candidate = scores.max(axis=1) >= top_scores[query_idx, -1]
    query_idx = query_idx[has_candidate]
    scores = scores[has_candidate]
    ids = np.hstack([top_ids[query_idx], np.broadcast_to(ids, scores.shape)])
    scores = np.hstack([top_scores[query_idx], scores])
    order = np.lexsort((ids, -scores))[:, : top_scores.shape[1]]
    top_scores[query_idx] = np.take_along_axis(scores, order, axis=1)
    top_ids[query_idx] = np.take_along_axis(ids, order, axis=1)


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, truncated or zero-padded to ``width`` (default: the max length)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)))
    matrix[segment_ids(lengths_to_offsets(lengths)), concat_ranges(0, lengths)] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix[:, :width]


def _float_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left @ right.T).astype(np.int64)


def _bigint_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute dot products with Python ints, for weights so large that doubles lose precision."""
    to_int = np.frompyfunc(int, 1, 1)
    return np.clip(to_int(left) @ to_int(right).T, _NO_SCORE + 1, _INT64_MAX).astype(
        np.int64
    )
