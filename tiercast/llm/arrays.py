"""NumPy helpers for ragged arrays (flat values plus row offsets) and for 64-bit hashing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def hash_to_uniform(keys: np.ndarray) -> np.ndarray:
    """A number strictly between 0 and 1 for each key, always the same one."""
    return ((mix64(keys) >> 12).view(np.int64) + 0.5) * 2.0**-52


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to zero."""
    values = values.astype(np.int64) if values.dtype == bool else values
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows])
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each row in ascending order and deduplicate it, returning the new values and offsets."""
    values = values.copy()
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)


def balanced_slices(offsets: np.ndarray, max_values: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges of at most ``max_values`` values. An oversized row gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield start, stop
        start = stop


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. Null lists are treated as empty."""
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    lengths = list_array.value_lengths().fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


class HashPrefilter:
    """A bitmap membership filter on the leading bits of 64-bit hashes.

    It has no false negatives and a false positive rate of at most 1/64.
    """

    def __init__(self, hashes: np.ndarray):
        self._shift = np.uint64(64 - max(16, len(hashes).bit_length() + 6))
        slots = self._slots(hashes)
        self._bits = np.zeros(1 << (61 - int(self._shift)), np.uint8)
        np.bitwise_or.at(
            self._bits, slots >> 3, np.uint8(1) << (slots & 7).astype(np.uint8)
        )

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be members."""
        slots = self._slots(hashes)
        return np.flatnonzero(
            ((self._bits.take(slots >> 3) >> (slots.astype(np.uint8) & 7)) & 1).view(
                bool
            )
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)


class HashIndex:
    """A static index of 64-bit hashes, bucketed by their leading bits with about one hash per bucket."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes, kind="stable").astype(np.int32)
        self._sorted = hashes[self._order]
        self._screen = HashPrefilter(hashes)
        n_bits = max(1, len(hashes).bit_length())
        self._shift = np.uint64(64 - n_bits)
        self._bucket_offsets = lengths_to_offsets(
            np.bincount(self._buckets(hashes), minlength=2**n_bits)
        ).astype(np.int32)

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of every match in ``hashes`` (ascending) and in the originally indexed array."""
        candidates = self._screen.passing(hashes)
        buckets = self._buckets(hashes.take(candidates))
        bucket_starts = self._bucket_offsets.take(buckets)
        bucket_sizes = self._bucket_offsets.take(buckets + 1) - bucket_starts
        query_indices = np.repeat(candidates, bucket_sizes)
        sorted_indices = concat_ranges(bucket_starts, bucket_sizes)
        matched = np.flatnonzero(
            hashes.take(query_indices) == self._sorted.take(sorted_indices)
        )
        return query_indices.take(matched), self._order.take(
            sorted_indices.take(matched)
        )

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)
