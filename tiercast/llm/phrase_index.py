"""An index for exact, whole-word matching of short phrases in texts."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tiercast.llm.arrays import HashPrefilter, mix64
from tiercast.llm.texts import TextBytes, load_uint64_windows, keep_first_bytes


class PhraseIndex:
    """Finds phrases by prefiltering on prefix hashes and verifying each candidate. Phrases must be non-empty."""

    def __init__(self, phrases: list[bytes]):
        self._head = min([8, *map(len, phrases)])
        self._numbers = defaultdict(list)
        self._lengths = defaultdict(set)
        for phrase_id, phrase in enumerate(phrases):
            self._numbers[phrase].append(phrase_id)
            self._lengths[phrase[: self._head]].add(len(phrase))
        phrase_bytes = TextBytes.of(pa.array(phrases, pa.large_binary()))
        self._heads = HashPrefilter(
            self._head_hashes(phrase_bytes.data)[phrase_bytes.offsets[:-1]]
        )

    def search(self, texts: TextBytes) -> dict[int, dict[int, int]]:
        """Return ``{row: {phrase_id: edit_distance}}`` for texts with a match. The edit distance is always 0."""
        matches: dict[int, dict[int, int]] = {}
        candidates = self._heads.passing(self._head_hashes(texts.data))
        bounds = np.searchsorted(candidates, texts.offsets)
        for row in np.flatnonzero(np.diff(bounds)).tolist():
            starts = candidates[bounds[row] : bounds[row + 1]] - texts.offsets[row]
            if row_matches := dict.fromkeys(
                self._held(texts.rows(row, row + 1).data.tobytes(), starts.tolist()), 0
            ):
                matches[row] = row_matches
        return matches

    def _held(self, text: bytes, starts: list[int]) -> Iterator[int]:
        for start in starts:
            for length in self._lengths.get(text[start : start + self._head], ()):
                phrase_ids = self._numbers.get(text[start : start + length])
                if (
                    phrase_ids
                    and not _splits_word(text, start)
                    and not _splits_word(text, start + length)
                ):
                    yield from phrase_ids

    def _head_hashes(self, data: np.ndarray) -> np.ndarray:
        return mix64(keep_first_bytes(load_uint64_windows(data)[:-1], self._head))


def _splits_word(text: bytes, position: int) -> bool:
    """Return whether both adjacent characters are alphanumeric. Decodes them, as quotes and dashes may be multi-byte."""
    before = text[max(position - 4, 0) : position]
    after = text[position : position + 4]
    return (
        before.decode(errors="ignore")[-1:].isalnum()
        and after.decode(errors="ignore")[:1].isalnum()
    )
