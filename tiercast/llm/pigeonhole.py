"""Partition-based signatures for an exact Jaccard similarity join over shingle sets.

Follows Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins" (VLDB 2015).
Similar sets differ in at most H shingles. All shingles are hash-partitioned into segments. If two sets' subsets in a
segment are unequal, they differ by at least 1 there; if neither is a one-deletion variant of the other, by at least 2.
A set can therefore probe any segments with a total weight of H + 1, where a segment weighs 1, or 2 if its one-deletion
neighbourhood is included, and every similar set is guaranteed to match at least one probe.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tiercast.llm.arrays import (
    GOLDEN_GAMMA,
    distinct_per_row,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from tiercast.llm.texts import TextBytes

# Wider bands use more segments than most of their sets need; narrower bands replicate more sets into two bands.
BAND_RATIO = Fraction(3, 2)
# A few segments beyond the pigeonhole minimum let a set skip its empty or high-frequency segments.
SPARE_SEGMENT_FRACTION = Fraction(1, 10)


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes. Set ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``, in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, batch: pa.Array, n: int) -> "ShingleSets":
        """Hash the distinct word n-grams of each ASCII-lowercased text. Fewer than ``n`` words form a single shingle."""
        texts = TextBytes.of(batch).lower_ascii()
        words = texts.words()
        n_words = np.diff(words.offsets)
        # Zero-pad each text so that a short one still fills a shingle.
        padded_offsets = lengths_to_offsets(n_words + n - 1)
        padded = np.zeros(padded_offsets[-1] + n, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], n_words)] = mix64(
            texts.hash_words(words)
        )
        shingles = np.zeros(padded_offsets[-1], np.uint64)
        for step in range(n):
            shingles *= GOLDEN_GAMMA
            shingles += padded[step : step + len(shingles)]
        counts = np.maximum(n_words - n + 1, np.minimum(n_words, 1))
        return cls(
            *distinct_per_row(
                mix64(shingles[concat_ranges(padded_offsets[:-1], counts)]),
                lengths_to_offsets(counts),
            )
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit fingerprint for each set."""
        halves = np.column_stack(
            [
                row_sums(self.hashes, self.offsets),
                row_sums(mix64(self.hashes), self.offsets),
            ]
        )
        return (
            TextBytes(halves.view(np.uint8).ravel(), 16 * np.arange(len(self.offsets)))
            .to_arrow()
            .cast(pa.binary())
        )


@dataclass(frozen=True)
class Signatures:
    """Subset hashes, with the source set, band and segment of each."""

    values: np.ndarray
    rows: np.ndarray
    bands: np.ndarray
    segments: np.ndarray


def empty_signatures(bands: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """Return the signatures of empty subsets. Any other signature is this value plus the subset's shingle hashes."""
    return mix64(bands.astype(np.int64) << 40 | segments)


class SizeBands:
    """Buckets set sizes into bands, each with its own segments. A pair is compared in the band of its smaller set.

    Band ``b`` covers sizes in ``(tops[b - 1], tops[b]]``. All bounds are computed with integer arithmetic.
    """

    def __init__(self, similarity: float):
        if not 0 < similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")
        threshold = Fraction(similarity).limit_denominator(10_000)
        self.numerator = threshold.numerator
        self.denominator = threshold.denominator
        upper_bounds = [1]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(
                int(upper_bounds[-1] * max(BAND_RATIO, 1 / threshold)) + 1
            )
        self.tops = np.array(upper_bounds)
        self.n_segments = np.array(
            [
                int((1 + SPARE_SEGMENT_FRACTION) * (int(bound / threshold) - bound)) + 1
                for bound in upper_bounds
            ]
        )

    def are_similar(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return self.denominator * intersection >= self.numerator * union

    def max_difference(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between two similar sets of these sizes."""
        return (
            (sizes + other_sizes)
            * (self.denominator - self.numerator)
            // (self.denominator + self.numerator)
        )

    def memberships(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (set, band) pairs: each set's own band, plus the band below if it could contain a similar set."""
        own_band = np.searchsorted(self.tops, sizes)
        lowest_band = np.searchsorted(
            self.tops, -(-sizes * self.numerator // self.denominator)
        )
        n_bands = (own_band - lowest_band + 1) * (sizes > 0)
        return offsets_to_row_indices(lengths_to_offsets(n_bands)), concat_ranges(
            lowest_band, n_bands
        )

    def min_equal_segments(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the minimum number of segments (at least 1) in which a set equals any similar set in a band."""
        max_other_sizes = np.where(
            sizes <= self.tops[bands],
            sizes * self.denominator // self.numerator,
            self.tops[bands],
        )
        return self.n_segments[bands] - self.max_difference(sizes, max_other_sizes)

    def signatures(self, sets: ShingleSets, deletions: bool) -> Signatures:
        """Return the signature of each segment's subset or, with ``deletions``, of each of its one-deletion variants."""
        rows, bands = self.memberships(sets.sizes)
        sizes = sets.sizes[rows]
        n_segments = self.n_segments[bands]
        shingles = sets.hashes[concat_ranges(sets.offsets[rows], sizes)]
        slot_offsets = lengths_to_offsets(n_segments)
        # Segments are hash ranges, so a set sorted by hash is also sorted by segment.
        slots = (
            (shingles >> 33).view(np.int64) * n_segments.repeat(sizes) >> 31
        ) + slot_offsets[:-1].repeat(sizes)
        sums = row_sums(
            shingles, lengths_to_offsets(np.bincount(slots, minlength=slot_offsets[-1]))
        )
        rows = rows.repeat(n_segments)
        bands = bands.repeat(n_segments)
        segments = concat_ranges(0, n_segments)
        sums += empty_signatures(bands, segments)
        if deletions:
            return Signatures(
                sums[slots] - shingles, rows[slots], bands[slots], segments[slots]
            )
        return Signatures(sums, rows, bands, segments)

    def allocate(
        self, size: int, band: int, exact_costs: np.ndarray, deletion_costs: np.ndarray
    ) -> np.ndarray:
        """Assign each segment a weight (0, 1 or 2) so that a set finds all similar sets of equal or smaller size.

        The costs are the numbers of index entries matched by each segment's subset and by its one-deletion
        neighbourhood. Weight is allocated greedily by cost, and a segment's exact probe precedes its deletion probe.
        """
        required_weight = self.max_difference(size, min(size, self.tops[band])) + 1
        probes = np.argsort(
            np.append(exact_costs, np.maximum(exact_costs, deletion_costs)),
            kind="stable",
        )[:required_weight]
        return np.bincount(probes % len(exact_costs), minlength=len(exact_costs))
