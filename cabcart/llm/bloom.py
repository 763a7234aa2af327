"""Bloom filters for dropping non-matching rows before a shuffle join."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcart.llm.tasks import ship_library
from cabcart.operators.sizing import fits_broadcast

_MOST_CELL_BITS = 22
_PROBE_SHIFTS = (0, 12, 24, 36)


class BloomFilter:
    """A Bloom filter over 64-bit hashes, capped at 32 MB so it can be sent to every task.

    It has no false negatives. Exceeding its capacity only raises the false positive rate.
    """

    def __init__(self, df: DataFrame, hash_col: Column, bits_per_row: int = 16):
        n_cells = 1 << min(
            (df.count() * bits_per_row // 64).bit_length(), _MOST_CELL_BITS
        )
        probes = F.array(
            *(F.shiftrightunsigned(hash_col, shift) for shift in _PROBE_SHIFTS)
        )
        nonzero_cells = (
            df.select(F.explode(probes).alias("probe"))
            .groupBy(F.pmod(F.shiftrightunsigned("probe", 6), n_cells).alias("cell"))
            .agg(F.expr("bit_or(shiftleft(1L, int(probe & 63)))").alias("bits"))
            .toArrow()
        )
        self._cells = np.zeros(n_cells, np.int64)
        self._cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that the filter might contain."""
        indices = np.arange(len(hashes))
        hashes = hashes.view(np.int64)
        for shift in _PROBE_SHIFTS:
            probe = hashes[indices] >> shift
            cells = self._cells[(probe >> 6) & (len(self._cells) - 1)]
            indices = indices[(cells >> (probe & 63)) & 1 == 1]
        return indices


def bloom_prefilter(build_df: DataFrame, key: str) -> Column:
    """Return a predicate that is true for every ``key`` in the materialised ``build_df``.

    It is false for most other integers. If ``build_df`` is small enough to broadcast, there is no
    shuffle to reduce, so the predicate is always true.
    """
    if fits_broadcast(build_df):
        return F.lit(True)
    ship_library(build_df.sparkSession)
    key_hash = F.xxhash64(F.col(key).cast("bigint"))
    bloom = BloomFilter(build_df, key_hash)

    @F.arrow_udf("boolean")
    def passes_bloom_filter(hashes: pa.Array) -> pa.Array:
        mask = np.zeros(len(hashes), bool)
        mask[bloom.passing(hashes.to_numpy())] = True
        return pa.array(mask)

    return passes_bloom_filter(key_hash)
