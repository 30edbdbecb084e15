"""Approximate substring search under edit distance, using the CGK embedding and bit-sampling LSH.

The embedding (Chakraborty, Goldenberg and Koucký, STOC 2016) is a random walk over a string: each step emits the
current byte, then advances or stays according to a random bit indexed by the step and the byte. Walks misaligned by an
edit soon realign, so a small edit distance maps to a small Hamming distance, and a few sampled steps form a hash key.
Multiple walks with multiple samples each increase recall (Zhang and Zhang, "EmbedJoin", KDD 2017).
"""

from itertools import batched, compress

import numpy as np
import pyarrow as pa

from tiercast.llm.arrays import HashIndex, mix64, concat_ranges
from tiercast.llm.piece_screen import PiecePrefilter
from tiercast.llm.texts import TextBytes

# Walks restart at each segment of a passage, because they rarely realign after a replaced word or a missing prefix.
SEGMENT_BYTES = 16
# A walk needs about two steps per byte.
STEPS_PER_WALK = 2 * SEGMENT_BYTES
SAMPLES_PER_WALK = 16
STEPS_PER_SAMPLE = 8
# Calibration measures mean recall over all passages, which underestimates the walks needed for the shortest ones.
MIN_WALKS = 8
MAX_WALKS = 64
N_TRIALS = 1024
SPANS_PER_BATCH = 128


def substring_edit_distance(passage: bytes, text: bytes) -> int:
    """Return the minimum Levenshtein distance between the passage and any substring of the text.

    Each column of the DP matrix is stored as two bit vectors, of its positive and negative deltas (Myers, 1999).
    """
    if passage in text:
        return 0
    match_masks = [0] * 256
    for position, symbol in enumerate(passage):
        match_masks[symbol] |= 1 << position
    all_ones = (1 << len(passage)) - 1
    high_bit = 1 << (len(passage) - 1)
    vert_pos = all_ones
    vert_neg = 0
    distance = len(passage)
    min_distance = len(passage)
    for symbol in text:
        match_or_neg = match_masks[symbol] | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ((diag_zero | vert_pos) ^ all_ones)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & high_bit:
            distance += 1
        elif horiz_neg & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ((diag_zero | horiz_pos) ^ all_ones)) & all_ones
        vert_neg = horiz_pos & diag_zero & all_ones
    return min_distance


def cgk_embed(
    data: np.ndarray, starts: np.ndarray, random_bits: np.ndarray
) -> np.ndarray:
    """Return the CGK embeddings of the strings at ``starts``, with shape (step, walk, string).

    ``random_bits`` has shape (step, walk, byte).
    """
    n_steps, n_walks, _ = random_bits.shape
    positions = np.tile(starts, (n_walks, 1))
    walk_offsets = 256 * np.arange(n_walks)[:, None]
    embeddings = np.empty((n_steps, *positions.shape), np.uint8)
    for step in range(n_steps):
        embeddings[step] = data.take(positions)
        positions += random_bits[step].take(walk_offsets + embeddings[step])
    return embeddings


class EditIndex:
    """Finds the passages that occur in a text with at most ``floor(edit_rate * length)`` edits.

    Embedding every window would cost hundreds of steps per byte of text, so only the candidate spans that pass a
    ``PiecePrefilter`` are embedded. A span is verified if it contains the passage verbatim, or if any of its windows
    shares a hash key with any segment of the passage.
    """

    def __init__(
        self, passages: list[bytes], edit_rate: float, target_recall: float, seed: int
    ):
        random = np.random.default_rng(seed)
        lengths = np.array([len(passage) for passage in passages])
        self.passages = passages
        self.max_edits = (edit_rate * lengths).astype(int)
        self._screen = PiecePrefilter(passages, self.max_edits)
        self._coins = random.integers(0, 2, (STEPS_PER_WALK, MAX_WALKS, 256), np.uint8)
        steps = np.tile(np.arange(STEPS_PER_WALK), (MAX_WALKS, SAMPLES_PER_WALK, 1))
        self._sampled_steps = random.permuted(steps, axis=2)[..., :STEPS_PER_SAMPLE]
        self._salts = random.integers(0, 2**64, (SAMPLES_PER_WALK, 1), np.uint64)
        self.n_walks, self.recall = self._calibrate(target_recall, random)

    def search(self, texts: TextBytes) -> dict[int, dict[int, int]]:
        """Return ``{row: {passage index: smallest edit distance found}}`` for the texts that contain a match."""
        matches: dict[int, dict[int, int]] = {}

        def best_distance(row: int, passage_idx: int) -> int:
            return matches.get(row, {}).get(
                passage_idx, self.max_edits[passage_idx] + 1
            )

        candidates = (
            candidate
            for candidate in self._screen.stretches(texts)
            if best_distance(*candidate[:2]) > 0
        )
        for batch in batched(candidates, SPANS_PER_BATCH):
            walks_needed = self._walks_needed(
                [candidate[1:] for candidate in batch], self.n_walks
            )
            for row, passage_idx, span in compress(batch, walks_needed <= self.n_walks):
                distance = substring_edit_distance(self.passages[passage_idx], span)
                if distance < best_distance(row, passage_idx):
                    matches.setdefault(row, {})[passage_idx] = distance
        return matches

    def _walks_needed(self, pairs: list[tuple[int, bytes]], n_walks: int) -> np.ndarray:
        """Return the number of walks until each ``(passage index, span)`` pair shares a hash key.

        The result is 0 for a verbatim match and ``n_walks + 1`` if no walk produces a shared key.
        """
        padded_passages = _concat_with_padding(
            [self.passages[idx] for idx, _ in pairs], STEPS_PER_WALK
        )
        padded_spans = _concat_with_padding([span for _, span in pairs], STEPS_PER_WALK)
        walks_needed = np.array(
            [0 if self.passages[idx] in span else n_walks + 1 for idx, span in pairs]
        )
        for walk in range(n_walks):
            if not len(unmatched := np.flatnonzero(walks_needed > n_walks)):
                break
            segment_keys, _ = self._keys(
                padded_passages, unmatched, SEGMENT_BYTES, walk
            )
            window_keys, window_rows = self._keys(padded_spans, unmatched, 1, walk)
            hits, _ = HashIndex(segment_keys.ravel()).matches(window_keys.ravel())
            walks_needed[window_rows[hits % len(window_rows)]] = walk + 1
        return walks_needed

    def _keys(
        self, padded: TextBytes, rows: np.ndarray, stride: int, walk: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one walk's hash keys, with shape (sample, window), and each window's row. Keys are salted by row."""
        n_windows = -(-(np.diff(padded.offsets)[rows] - STEPS_PER_WALK) // stride)
        window_rows = np.repeat(rows, n_windows)
        embeddings = cgk_embed(
            padded.data,
            padded.offsets[window_rows] + stride * concat_ranges(0, n_windows),
            self._coins[:, [walk]],
        )
        samples = np.moveaxis(embeddings[self._sampled_steps[walk], 0], 1, 2)
        return (
            mix64(
                np.ascontiguousarray(samples).view(np.uint64)[..., 0]
                + self._salts
                + mix64(window_rows)
            ),
            window_rows,
        )

    def _calibrate(
        self, target_recall: float, random: np.random.Generator
    ) -> tuple[int, float]:
        """Return the fewest walks that reach the target recall for every edit type, and their worst-case recall."""
        recalls = np.ones(MAX_WALKS + 1)
        for edit_fn in (
            _apply_random_edits,
            _apply_evenly_spaced_edits,
            _replace_random_words,
            _truncate_ends,
        ):
            passage_indices = random.integers(0, len(self.passages), N_TRIALS).tolist()
            trials = [
                (idx, edit_fn(self.passages[idx], int(self.max_edits[idx]), random))
                for idx in passage_indices
            ]
            walks_needed = [
                self._walks_needed(list(batch), MAX_WALKS)
                for batch in batched(trials, SPANS_PER_BATCH)
            ]
            recalls = np.minimum(
                recalls,
                (
                    np.concatenate(walks_needed) <= np.arange(MAX_WALKS + 1)[:, None]
                ).mean(axis=1),
            )
        if recalls[-1] < target_recall:
            raise ValueError(
                f"{MAX_WALKS} walks reach a recall of {recalls[-1]:.3f}; lower the target or edit rate"
            )
        n_walks = max(MIN_WALKS, int(np.argmax(recalls >= target_recall)))
        return n_walks, float(recalls[n_walks])


def _concat_with_padding(strings: list[bytes], padding: int) -> TextBytes:
    """Concatenate strings, zero-padding each so that a walk cannot run into the next one."""
    return TextBytes.of(
        pa.array([string + bytes(padding) for string in strings], pa.large_binary())
    )


def _apply_random_edits(
    original: bytes, n_edits: int, random: np.random.Generator
) -> bytes:
    return _apply_edits_at(
        original, random.permutation(len(original))[:n_edits], random
    )


def _apply_evenly_spaced_edits(
    original: bytes, n_edits: int, random: np.random.Generator
) -> bytes:
    """Apply edits at regular intervals. This is the hardest case to detect, as it leaves no segment intact."""
    return _apply_edits_at(
        original,
        (2 * np.arange(n_edits) + 1) * len(original) // max(2 * n_edits, 1),
        random,
    )


def _apply_edits_at(
    original: bytes, positions: np.ndarray, random: np.random.Generator
) -> bytes:
    edited = bytearray(original)
    edits = random.integers(0, [3, len(original)], (len(positions), 2)).tolist()
    for position, (edit_type, source_idx) in zip(
        sorted(positions.tolist(), reverse=True), edits, strict=True
    ):
        is_insertion = edit_type == 0
        is_deletion = edit_type == 1
        edited[position : position + (not is_insertion)] = (
            b"" if is_deletion else original[source_idx : source_idx + 1]
        )
    return bytes(edited)


def _replace_random_words(
    original: bytes, n_edits: int, random: np.random.Generator
) -> bytes:
    words = original.split(b" ")
    replacements = [words[idx] for idx in random.permutation(len(words)).tolist()]
    for position, replacement in zip(
        random.permutation(len(words)).tolist(), replacements, strict=True
    ):
        if (cost := max(len(words[position]), len(replacement))) <= n_edits:
            words[position], n_edits = replacement, n_edits - cost
    return b" ".join(words)


def _truncate_ends(original: bytes, n_edits: int, random: np.random.Generator) -> bytes:
    """Remove a total of ``n_edits`` bytes from the end, the start, or both."""
    start = n_edits * int(random.integers(3)) // 2
    return original[start : start + len(original) - n_edits]
