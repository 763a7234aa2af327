"""Shingle sets, their MinHash signatures, and the sequential Bayesian test on those signatures."""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from math import ceil, comb, log

import numpy as np
import pyarrow as pa

from cabcart.llm.arrays import changes, mix64, lengths_to_offsets, segment_sums
from cabcart.llm.texts import Texts, ngram_hashes

_BATCH_HASHES = 32


@dataclass(frozen=True)
class MinHash:
    """Texts are near copies if their shingle sets have a Jaccard similarity of ``percent`` or more.

    A pair right at that threshold is overlooked with ``miss_probability`` at most, and a more
    similar one less often. Half of that is granted to the bands, and half to the pruning.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_probability: float = 1e-6
    band_rows: int = 5

    @cached_property
    def bands(self) -> int:
        """How many bands it takes for near copies to agree on one."""
        disagreement = 1 - (self.percent / 100) ** self.band_rows
        return ceil(log(self.miss_probability / 2, disagreement)) if disagreement else 1

    def shingle_sets(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's distinct shingles as sorted 64-bit hashes, and their offsets.

        A to Z are folded. A text with too few words is one shingle, and one without words has none.
        """
        texts = Texts(column, fold_case=True)
        words = texts.words()
        counts = np.diff(words.offsets)
        lacking = np.maximum(self.shingle_words - counts, 0) * (counts > 0)
        padded = np.insert(
            texts.hashes(words), np.repeat(words.offsets[1:], lacking), 0
        )
        shingles, offsets = ngram_hashes(
            padded, lengths_to_offsets(counts + lacking), self.shingle_words
        )
        for begin, end in pairwise(offsets.tolist()):
            shingles[begin:end].sort()
        distinct = changes(shingles)
        distinct[offsets[:-1][counts > 0]] = True
        return shingles[distinct], lengths_to_offsets(segment_sums(distinct, offsets))

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row per set, with the low 16 bits of its minimum under each permutation."""
        seeds = np.arange(1, self.bands * self.band_rows + 1)
        filled = np.flatnonzero(np.diff(offsets))
        starts = offsets[filled]
        values = shingles.astype(np.uint32)
        multipliers = mix64(seeds).astype(np.uint32) | 1
        minima = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers
        ]
        signatures = np.zeros((len(offsets) - 1, len(seeds)), "<u2")
        signatures[filled] = np.transpose(minima)
        return signatures

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """One number per signature and band."""
        bands = signatures.reshape(len(signatures), self.bands, self.band_rows)
        return bands @ mix64(np.arange(1, self.band_rows + 1))

    def survivors(
        self, signatures: np.ndarray, one: int, others: np.ndarray
    ) -> np.ndarray:
        """Those ``others`` that may still be near copies of ``one`` after every batch of hashes."""
        matches = np.zeros(len(others), np.int64)
        for batch, least in self.pruning_schedule:
            matches += (signatures[others, batch] == signatures[one, batch]).sum(axis=1)
            others = others[matches >= least]
            matches = matches[matches >= least]
            if not len(others):
                break
        return others

    @cached_property
    def pruning_schedule(self) -> list[tuple[slice, int]]:
        """Each batch of hashes, and how many of all hashes so far must match after it.

        As in BayesLSH (Satuluri and Parthasarathy, 2012), the prior is uniform. After ``m`` matches
        in ``n`` hashes the posterior is Beta(m + 1, n - m + 1), whose mass above the threshold
        ``t`` is P(Binomial(n + 1, t) <= m). A pair is pruned once that mass is below a bound, which
        is chosen so that all looks together keep to the miss probability whatever the true prior.
        """
        threshold = self.percent / 100
        total = self.bands * self.band_rows
        cuts = [*range(0, total, _BATCH_HASHES), total]
        bound = self.miss_probability / 2 * (1 - threshold) / (len(cuts) - 1)

        def least_matches(seen: int) -> int:
            chances = (
                comb(seen + 1, hits)
                * threshold**hits
                * (1 - threshold) ** (seen + 1 - hits)
                for hits in range(seen)
            )
            return sum(posterior <= bound for posterior in accumulate(chances))

        return [
            (slice(begin, end), least_matches(end)) for begin, end in pairwise(cuts)
        ]

    def is_similar(self, shared, size, other_size):
        """The exact test for sets with ``shared`` shingles in common, on arrays or on columns."""
        return 100 * shared >= self.percent * (size + other_size - shared)
