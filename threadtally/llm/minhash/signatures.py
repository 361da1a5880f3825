"""b-bit MinHash (after Li and König, 2010): shingle sets, band keys and packed signatures."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadtally.llm.arrays import RaggedArray, mix64
from threadtally.llm.tokens import ngram_hashes, split_on_whitespace

# Maximum probability that a pair exactly at the similarity threshold shares no LSH band.
FALSE_NEGATIVE_RATE = 1e-5
# Skip verification if a pair's estimate is more than this many standard errors below the threshold.
ESTIMATE_MARGIN = 5


@dataclass(frozen=True)
class MinHash:
    """Parameters and sketch operations for near-duplicate detection.

    A text's shingle set contains its distinct n-grams of ``shingle_words`` words, ASCII-lowercased
    and hashed to 64 bits. A text with fewer words forms a single shingle. Two sets are near
    duplicates if their Jaccard similarity is at least ``percent / 100``. A signature stores the low
    ``bits`` bits of each of the ``n_hashes`` MinHash values.
    """

    shingle_words: int = 5
    percent: int = 80
    n_hashes: int = 256
    bits: int = 2

    def __post_init__(self) -> None:
        if self.n_hashes <= 0 or self.n_hashes % 64:
            raise ValueError("n_hashes must be a positive multiple of 64")
        if not (
            0 < self.percent <= 100 and 0 < self.bits <= 32 and self.shingle_words > 0
        ):
            raise ValueError(
                "percent must be 1 to 100, bits 1 to 32 and shingle_words positive"
            )

    @property
    def band_rows(self) -> int:
        """The maximum rows per LSH band that satisfies ``FALSE_NEGATIVE_RATE`` at the threshold."""

        def false_negative_rate(rows: int) -> float:
            return (1 - (self.percent / 100) ** rows) ** (self.n_hashes // rows)

        valid_sizes = (
            rows
            for rows in range(1, self.n_hashes + 1)
            if false_negative_rate(rows) <= FALSE_NEGATIVE_RATE
        )
        return max(valid_sizes, default=1)

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to qualify for exact verification."""
        threshold = self.percent / 100
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.n_hashes) / (
            1 - collision_prob
        )
        return threshold - ESTIMATE_MARGIN * std_error

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return the sorted, distinct shingle hashes of each text."""
        word_hashes = split_on_whitespace(pc.ascii_lower(texts)).hashes()
        shingles = ngram_hashes(word_hashes, self.shingle_words, whole_if_shorter=True)
        for text_shingles in shingles:
            text_shingles.sort()
        is_first_occurrence = shingles.values != np.roll(shingles.values, 1)
        is_first_occurrence[shingles.offsets[:-1][shingles.sizes > 0]] = True
        distinct = np.flatnonzero(is_first_occurrence)
        return RaggedArray(
            shingles.values[distinct], np.searchsorted(distinct, shingles.offsets)
        )

    def minima(self, shingle_sets: RaggedArray) -> np.ndarray:
        """Compute the MinHash value for each set and permutation. Empty sets get zeros.

        Shingles are already hashed, so multiplying by an odd number is a good enough permutation.
        It leaves the low bits correlated, so the minima are rehashed afterwards.
        """
        seeds = mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64))
        shingles = shingle_sets.values.astype(np.uint32)
        is_non_empty = shingle_sets.sizes > 0
        starts = shingle_sets.offsets[:-1][is_non_empty]
        raw_minima = np.empty((self.n_hashes, len(starts)), np.uint32)
        permuted = np.empty_like(shingles)
        for row, multiplier in zip(raw_minima, seeds.astype(np.uint32) | 1):
            np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), starts, out=row
            )
        minima = np.zeros((len(shingle_sets), self.n_hashes), np.uint64)
        minima[is_non_empty] = mix64(raw_minima.T + seeds)
        return minima

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Compute one key per LSH band from each set's full-width MinHash values."""
        rows = self.band_rows
        n_bands = self.n_hashes // rows
        return (
            minima[:, : n_bands * rows].reshape(len(minima), n_bands, rows).sum(axis=2)
        )

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack each set's b-bit signature into 64-bit words by bit plane, lowest bit first."""
        planes = [(minima >> bit & 1).astype(np.uint8) for bit in range(self.bits)]
        return np.packbits(np.hstack(planes), axis=1).view(np.uint64)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity for signature pairs, correcting for b-bit collisions."""
        planes = (left ^ right).reshape(len(left), self.bits, self.n_hashes // 64)
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(
            axis=1
        )
        collision_prob = 2.0**-self.bits
        return (1 - n_mismatches / self.n_hashes - collision_prob) / (
            1 - collision_prob
        )
