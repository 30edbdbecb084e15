"""A prefilter that finds candidate spans for approximate matches of a passage, with no false negatives.

Each passage is split into more pieces than its maximum number of edits. An edit changes at most one piece and shifts
later ones by at most one byte. By the pigeonhole principle, a match therefore contains at least ``n_pieces - max_edits``
unchanged pieces (the spare count), and they all imply nearly the same start position.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tiercast.llm.arrays import (
    GOLDEN_GAMMA,
    balanced_slices,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from tiercast.llm.texts import TextBytes, load_uint64_windows, keep_first_bytes

# The piece size is chosen to leave this many spare pieces, since fewer would often align by chance.
MIN_SPARE_PIECES = 5
HITS_AT_ONCE = 2**17
# Candidate matches that start in the same region of this many bytes are merged into one span.
REGION_SIZE = 64
_POSITION_BITS = 36


class PiecePrefilter:
    """An index of passage pieces. Each passage's maximum edit count must be less than a quarter of its byte length."""

    def __init__(self, passages: list[bytes], max_edits: np.ndarray):
        passage_bytes = TextBytes.of(pa.array(passages, pa.large_binary()))
        self._passages = passages
        self._lengths = np.diff(passage_bytes.offsets)
        self._max_edits = max_edits
        self._reach = int((self._lengths + max_edits).max())
        self._sizes = np.clip(self._lengths // (max_edits + MIN_SPARE_PIECES), 1, 8)
        self._n_spare = self._lengths // self._sizes - max_edits
        self._tables = [
            _PieceHashTable(passage_bytes, np.flatnonzero(self._sizes == size), size)
            for size in np.unique(self._sizes)
        ]

    def stretches(self, texts: TextBytes) -> Iterator[tuple[int, int, bytes]]:
        """Yield ``(row, passage_id, span)`` candidates. Every match is fully contained in a span for its passage."""
        windows = np.ascontiguousarray(load_uint64_windows(texts.data)[:-1])
        for table in self._tables:
            for hits in table.hits(windows, self._reach):
                yield from self._around(self._lined_up(hits), texts)

    def _lined_up(self, hits: np.ndarray) -> np.ndarray:
        """Filter sorted hits to those followed by enough hits for the same passage within its maximum edit distance."""
        lookahead = hits[self._n_spare.min() - 1 :]
        first_indices = np.flatnonzero(
            lookahead - hits[: len(lookahead)] <= self._max_edits.max()
        )
        passage_ids = hits[first_indices] >> _POSITION_BITS
        last_indices = first_indices + self._n_spare[passage_ids] - 1
        is_aligned = (
            hits.take(last_indices, mode="clip") - hits[first_indices]
            <= self._max_edits[passage_ids]
        )
        return hits[first_indices[is_aligned & (last_indices < len(hits))]]

    def _around(
        self, hits: np.ndarray, texts: TextBytes
    ) -> Iterator[tuple[int, int, bytes]]:
        passage_ids = hits >> _POSITION_BITS
        starts = (hits & (2**_POSITION_BITS - 1)) - self._reach
        lengths = self._lengths[passage_ids]
        max_edits = self._max_edits[passage_ids]
        # Find the row by midpoint, since a truncated match may appear to start or end in an adjacent text.
        rows = np.searchsorted(texts.offsets[1:-1], starts + lengths // 2, "right")
        span_starts = np.maximum(starts - max_edits, texts.offsets[rows])
        span_ends = np.minimum(starts + lengths + max_edits, texts.offsets[rows + 1])
        bounds = np.union1d(run_offsets(hits // REGION_SIZE), run_offsets(rows))
        for first, last in zip(
            bounds[:-1].tolist(), (bounds[1:] - 1).tolist(), strict=True
        ):
            span = texts.data[span_starts[first] : span_ends[last]].tobytes()
            if self._has_finer_pieces(passage_ids[first], span):
                yield int(rows[first]), int(passage_ids[first]), span

    def _has_finer_pieces(self, passage_id: int, span: bytes) -> bool:
        """Recheck a span with shorter pieces, counting each once, since repetitive text hits one piece many times."""
        passage = self._passages[passage_id]
        max_edits = int(self._max_edits[passage_id])
        size = max(int(self._sizes[passage_id]) - 1, 1)
        slack = len(span) - len(passage) + max_edits
        missing = (
            span.find(
                passage[offset : offset + size],
                max(offset - max_edits, 0),
                offset + size + slack,
            )
            < 0
            for offset in range(0, len(passage) - size + 1, size)
        )
        return slack >= 0 and sum(missing) <= max_edits


class _PieceHashTable:
    """A hash table of all pieces of one size. Collisions are rare and only cause false positives."""

    def __init__(self, passages: TextBytes, passage_ids: np.ndarray, size: int):
        counts = np.diff(passages.offsets)[passage_ids] // size
        piece_passage_ids = np.repeat(passage_ids, counts)
        positions = size * concat_ranges(0, counts)
        self._size = size
        self._n_bits = int(np.clip(len(piece_passage_ids).bit_length() + 6, 16, 22))
        slots = self._slots(
            load_uint64_windows(passages.data)[
                passages.offsets[piece_passage_ids] + positions
            ]
        )
        self._entries = ((piece_passage_ids << _POSITION_BITS) - positions)[
            np.argsort(slots)
        ]
        self._offsets = lengths_to_offsets(
            np.bincount(slots, minlength=2**self._n_bits)
        ).astype(np.int32)
        self._is_filled = np.diff(self._offsets) > 0

    def hits(self, windows: np.ndarray, max_match_length: int) -> Iterator[np.ndarray]:
        """Yield sorted batches of hits, each packing a passage id (high bits) and a position (low bits).

        The position is the implied match start plus ``max_match_length``. Batches overlap by ``max_match_length`` bytes
        of text, so at least one batch contains all the hits of a given match.
        """
        slots = self._slots(windows)
        positions = np.flatnonzero(self._is_filled.take(slots))
        slots = slots.take(positions)
        entry_starts = self._offsets.take(slots)
        counts = self._offsets[1:].take(slots) - entry_starts
        for start, stop in balanced_slices(
            lengths_to_offsets(counts), max(HITS_AT_ONCE, len(self._entries))
        ):
            batch = slice(
                np.searchsorted(positions, positions[start] - max_match_length), stop
            )
            hits = self._entries.take(concat_ranges(entry_starts[batch], counts[batch]))
            hits += np.repeat(positions[batch] + max_match_length, counts[batch])
            hits.sort()
            yield hits

    def _slots(self, windows: np.ndarray) -> np.ndarray:
        slots = keep_first_bytes(windows, self._size)
        slots ^= slots >> 32
        slots *= GOLDEN_GAMMA
        slots >>= 64 - self._n_bits
        return slots.view(np.int64)
