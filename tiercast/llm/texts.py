"""Text batches stored as one contiguous UTF-8 byte array, for vectorised word splitting and hashing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiercast.llm.arrays import (
    GOLDEN_GAMMA,
    balanced_slices,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

BATCH_BYTES = 2**20


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of words. The words of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TextBytes:
    """A batch of texts in one byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBytes":
        """Create a view of an Arrow string or binary array, treating nulls as empty."""
        binary = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = binary.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def rows(self, start: int, stop: int) -> "TextBytes":
        bounds = self.offsets[start : stop + 1]
        return TextBytes(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def cut(self, split_mask: np.ndarray) -> tuple["TextBytes", np.ndarray]:
        """Split before each byte where ``split_mask`` is true. Return the segments and each text's segment offsets."""
        is_boundary = np.append(split_mask, True)
        is_boundary[self.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return TextBytes(self.data, bounds), np.searchsorted(bounds, self.offsets)

    def lower_ascii(self) -> "TextBytes":
        return TextBytes(
            self.data | (in_range(self.data, ord("A"), ord("Z")).view(np.uint8) << 5),
            self.offsets,
        )

    def words(self, word_mask: np.ndarray | None = None) -> WordSpans:
        """Return the maximal runs of bytes where ``word_mask`` is true. By default, split on ASCII whitespace."""
        word_mask = ~is_space(self.data) if word_mask is None else word_mask
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        return WordSpans(
            starts,
            np.flatnonzero(word_mask & ~continues_word[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def hash_words(self, words: WordSpans) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        windows = load_uint64_windows(self.data)
        lengths = words.ends - words.starts
        hashes = mix64(keep_first_bytes(windows[words.starts], lengths)) + lengths.view(
            np.uint64
        )
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunk_hashes = mix64(
            keep_first_bytes(
                windows[words.starts[word_indices] + chunk_offsets],
                lengths[word_indices] - chunk_offsets,
            )
        )
        hashes[long_words] += row_sums(
            mix64(chunk_hashes + chunk_offsets.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(n_extra_chunks),
        )
        return hashes


def in_range(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return (data - np.uint8(low)) <= high - low


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | in_range(data, 0x09, 0x0D)


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters, ASCII digits and all bytes of non-ASCII characters."""
    return (
        in_range(data | 0x20, ord("a"), ord("z"))
        | in_range(data, ord("0"), ord("9"))
        | (data >= 0x80)
    )


def load_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian integer, zero-padded past the end."""
    return np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def keep_first_bytes(windows: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    """Left-shift each eight-byte window to discard all but its first ``n_bytes`` bytes (must be at least 1)."""
    return windows << (64 - 8 * np.minimum(n_bytes, 8)).astype(np.uint64)


def slice_by_bytes[T: (pa.Array, pa.RecordBatch)](
    batches: Iterable[T], size: int = BATCH_BYTES
) -> Iterator[T]:
    """Split text arrays, or record batches with a ``text`` column, into slices of about ``size`` bytes."""
    for batch in batches:
        lengths = pc.binary_length(
            batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        )
        for start, stop in balanced_slices(
            lengths_to_offsets(lengths.fill_null(0).to_numpy()), size
        ):
            yield batch.slice(start, stop - start)


def slice_by_value_count(
    batches: Iterable[pa.RecordBatch], list_col: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with a total of about ``size`` elements in the list column ``list_col``."""
    for batch in batches:
        for start, stop in balanced_slices(
            lengths_to_offsets(batch[list_col].value_lengths().to_numpy()), size
        ):
            yield batch.slice(start, stop - start)
