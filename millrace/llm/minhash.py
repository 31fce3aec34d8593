"""Shingling, MinHash signatures and sequential pruning of candidate pairs.

Pruning uses BayesLSH-Lite, from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing
for Fast Similarity Search" (2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import xxhash

HASH_TYPE = np.dtype("<u2")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their shingle sets is at least
    `percent` percent. With the defaults, a pair exactly at the threshold shares no band with
    probability 2.3e-6. A pair is pruned without verification once the posterior probability that
    it meets the threshold falls below `miss_probability`.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_hashes: int = 5
    batch_bands: int = 8
    miss_probability: float = 1e-6

    @classmethod
    def of_at_least(cls, percent: int) -> SimilarityConfig:
        """Build a config with the widest bands whose false negative rate at `percent` is < 1e-5."""
        n_hashes = cls.bands * cls.band_hashes
        for width in (20, 10, 8, 5, 4, 2, 1):
            if (1 - (percent / 100) ** width) ** (n_hashes // width) < 1e-5:
                band_params = {"bands": n_hashes // width, "band_hashes": width}
                return cls(percent=percent, batch_bands=40 // width, **band_params)
        raise ValueError(f"a similarity of {percent} percent is too low to search for")

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the distinct ASCII-lowercased word n-grams. Text under n words is one shingle."""
        words = text.lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )

    def holds_for(self, left: set, right: set) -> bool:
        n_common = len(left & right)
        return n_common > 0 and 100 * n_common >= self.percent * (
            len(left) + len(right) - n_common
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of the text's shingles."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for start in range(width):
            hashes = (
                hashes + word_hashes[start : start + len(hashes)]
            ) * _HASH_MULTIPLIER
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def sketch(self, text: bytes) -> tuple[int, bytes | None, bytes | None]:
        """Return the size, 128-bit digest and MinHash signature of the text's shingle set."""
        if not len(hashes := self.hashes(text)):
            return 0, None, None
        keys = (hashes >> np.uint64(32)).astype(np.uint32)
        batch_minima = [
            (self._permutations * keys[start : start + _SHINGLE_BATCH_SIZE]).min(axis=1)
            for start in range(0, len(keys), _SHINGLE_BATCH_SIZE)
        ]
        signature = np.minimum.reduce(batch_minima).astype(HASH_TYPE)
        return (
            len(hashes),
            xxhash.xxh3_128_digest(hashes.tobytes()),
            signature.tobytes(),
        )

    def least_matches(self, n_compared: int) -> int:
        """Return the minimum matches out of `n_compared` hashes for a pair to avoid pruning.

        With a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior on the
        similarity. Its mass above t equals the Binomial(n + 1, t) CDF at m.
        """
        trials = n_compared + 1
        threshold = self.percent / 100
        cdf = accumulate(
            math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
            for m in range(n_compared)
        )
        return sum(probability < self.miss_probability for probability in cdf)

    def survivors(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray, band: int
    ) -> np.ndarray:
        """Return the `candidates` for `row` that pass the pruning test after every hash batch.

        Pairs that match in a band before `band` are skipped, as that band's bucket handles them.
        """
        matches = np.zeros(len(candidates), np.int64)
        for start_band, end_band, min_matches in self._batches:
            if not len(candidates):
                break
            batch = signatures[
                :, start_band * self.band_hashes : end_band * self.band_hashes
            ]
            hash_matches = (batch[candidates] == batch[row]).T.copy()
            matches += hash_matches.sum(axis=0, dtype=np.uint16)
            band_matches = hash_matches.reshape(
                end_band - start_band, self.band_hashes, -1
            ).all(axis=1)
            keep_mask = (matches >= min_matches) & ~band_matches[
                : max(band - start_band, 0)
            ].any(axis=0)
            candidates = candidates[keep_mask]
            matches = matches[keep_mask]
        return candidates

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd multipliers, each defining a permutation of the 32-bit integers."""
        seeds = range(self.bands * self.band_hashes)
        return np.array(
            [[xxhash.xxh32_intdigest(b"", seed) | 1] for seed in seeds], np.uint32
        )

    @cached_property
    def _batches(self) -> list[tuple[int, int, int]]:
        start_bands = range(0, self.bands, self.batch_bands)
        return [
            (start_band, end_band, self.least_matches(end_band * self.band_hashes))
            for start_band, end_band in zip(start_bands, [*start_bands[1:], self.bands])
        ]
