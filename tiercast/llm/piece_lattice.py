"""A lattice of all segmentations of a batch of texts under a SentencePiece vocabulary."""

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tiercast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from tiercast.llm.texts import TextBytes

SPACE_MARKER = "▁"
MAX_RUN_BYTES = 256


class PieceVocabulary:
    """The vocabulary of a model with byte fallback, stored as a trie with a log-probability per piece.

    A unigram model's scores are already log-probabilities. A BPE model's scores are only ranks, so they are converted
    to probabilities using Zipf's law.
    """

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(processor.is_byte(self.byte_ids.tolist())):
            raise ValueError("The SentencePiece model must have byte fallback")
        self._adds_space = processor.normalize("a").startswith(SPACE_MARKER)

        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        piece_to_id = {
            processor.id_to_piece(piece_id)
            .replace(SPACE_MARKER, " ")
            .encode(): piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        }
        id_to_bytes = {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        id_to_bytes |= {piece_id: piece for piece, piece_id in piece_to_id.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(i) or processor.decode([i]).encode() for i in ids],
            pa.large_binary(),
        )
        self.log_probs = _log_probs(
            np.array(processor.get_score(list(ids))),
            np.array(list(piece_to_id.values())),
        )

        # Number prefixes by length, then lexicographically, so their (parent, last byte) keys are in ascending order.
        prefixes = sorted(
            {piece[:end] for piece in piece_to_id for end in range(len(piece) + 1)},
            key=lambda p: (len(p), p),
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        self._branches = np.array(
            [
                -1,
                *(256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]),
                2**62,
            ]
        )
        self.piece_at = np.array(
            [piece_to_id.get(prefix, -1) for prefix in prefixes], np.int32
        )
        self._never_joined = np.ones(2**16, bool)
        self._never_joined[
            [
                256 * left + right
                for piece in piece_to_id
                for left, right in pairwise(piece)
            ]
        ] = False

    def normalise(self, texts: pa.Array) -> TextBytes:
        normalised = [
            self._processor.normalize(text).replace(SPACE_MARKER, " ")
            for text in texts.to_pylist()
        ]
        return TextBytes.of(pa.array(normalised, pa.large_string()))

    def split(self, texts: TextBytes) -> tuple[TextBytes, np.ndarray]:
        """Split texts into runs at boundaries that no piece can span, and split long runs about every 256 bytes."""
        data = texts.data
        is_boundary = np.zeros(len(data), bool)
        is_boundary[1:] = self._never_joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        runs, offsets = texts.cut(is_boundary)
        long_runs = np.flatnonzero(np.diff(runs.offsets) > MAX_RUN_BYTES)
        if not len(long_runs):
            return runs, offsets
        n_splits = (np.diff(runs.offsets)[long_runs] - 1) // MAX_RUN_BYTES
        split_points = np.repeat(
            runs.offsets[long_runs], n_splits
        ) + MAX_RUN_BYTES * concat_ranges(1, n_splits)
        for _ in range(3):
            split_points -= (data[split_points] & 0xC0) == 0x80
        is_boundary[split_points] = True
        return texts.cut(is_boundary)

    def extend(self, prefixes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the trie node of each prefix extended by one byte, or 0 if no piece has that prefix."""
        keys = 256 * prefixes + next_bytes
        nodes = np.searchsorted(self._branches, keys)
        return nodes * (self._branches[nodes] == keys)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        pieces = TextBytes.of(self._spellings.take(ids))
        raw_texts = TextBytes(pieces.data, pieces.offsets[offsets]).to_arrow()
        if self._adds_space:
            raw_texts = pc.if_else(
                pc.starts_with(raw_texts, " "),
                pc.binary_replace_slice(raw_texts, 0, 1, b""),
                raw_texts,
            )
        try:
            return raw_texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in raw_texts.to_pylist()
            )
            return pa.array(
                [
                    re.sub(r"[\udc80-\udcff]", "\N{REPLACEMENT CHARACTER}", text)
                    for text in escaped
                ]
            )


@dataclass(frozen=True)
class Lattice:
    """A segmentation lattice whose nodes are run suffixes, shared across runs. Node 0 is the empty suffix.

    A node's outgoing edges are ``first_edge[node]:first_edge[node + 1]``. An edge's probability is the total over all
    segmentations through it, conditional on its source node, so ancestral sampling gives an exact sample for a run.
    """

    run_nodes: np.ndarray
    first_edge: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    log_prob: np.ndarray
    cumulative: np.ndarray

    @classmethod
    def of(
        cls, runs: TextBytes, vocabulary: PieceVocabulary, alpha: float
    ) -> "Lattice":
        encoded = runs.to_arrow().dictionary_encode()
        nodes, first_byte, next_node, levels = _build_suffix_nodes(
            TextBytes.of(encoded.dictionary)
        )
        edges_by_length = _build_piece_edges(first_byte, next_node, vocabulary)

        # Order each node's edges longest piece first, since that is usually the most likely one.
        first_edge = lengths_to_offsets(
            np.bincount(
                np.concatenate([edges[0] for edges in edges_by_length]),
                minlength=len(next_node),
            )
        )
        target, piece, length = np.zeros((3, first_edge[-1]), np.int32)
        next_slot = first_edge.copy()
        for size, (sources, targets, pieces) in reversed(
            list(enumerate(edges_by_length, start=1))
        ):
            slots = next_slot[sources]
            target[slots], piece[slots], length[slots], next_slot[sources] = (
                targets,
                pieces,
                size,
                slots + 1,
            )

        source = offsets_to_row_indices(first_edge)
        log_prob = alpha * vocabulary.log_probs[piece]
        log_total = np.zeros(len(next_node))
        for low, high in pairwise(levels):
            edges = slice(first_edge[low], first_edge[high])
            log_prob[edges] += log_total[target[edges]]
            log_total[low:high] = np.logaddexp.reduceat(
                log_prob[edges], first_edge[low:high] - edges.start
            )
        log_prob -= log_total[source]

        cumulative, edges, ends = np.exp(log_prob), first_edge[1:-1], first_edge[2:]
        while len(edges):
            has_next = edges + 1 < ends
            edges, ends = edges[has_next] + 1, ends[has_next]
            cumulative[edges] += cumulative[edges - 1]
        cumulative[first_edge[2:] - 1] = 1.0
        return cls(
            nodes[encoded.indices.to_numpy()],
            first_edge,
            source,
            target,
            piece,
            length,
            log_prob,
            cumulative,
        )


def _log_probs(scores: np.ndarray, regular_ids: np.ndarray) -> np.ndarray:
    """Return log-probabilities indexed by piece id. Byte pieces get the value of the rarest regular piece."""
    regular_scores = scores[regular_ids]
    if np.array_equal(regular_scores, np.round(regular_scores)):
        ranks = 1 + np.argsort(np.argsort(-regular_scores, kind="stable"))
        regular_scores = -np.log(ranks * np.sum(1 / ranks))
    log_probs = np.full(len(scores), regular_scores.min())
    log_probs[regular_ids] = regular_scores
    return log_probs


def _build_suffix_nodes(
    runs: TextBytes,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Assign a node id to each distinct suffix of the runs, in order of length.

    Returns each run's node, each node's first byte, the node left after dropping that byte, and the first node id for
    each suffix length.
    """
    sizes = np.diff(runs.offsets)
    nodes = np.zeros(len(runs), np.int64)
    suffix_keys = [np.zeros(1, np.int64)]
    levels = [1]
    active = np.arange(len(runs))
    while len(active):
        encoded = pa.array(
            256 * nodes[active] + runs.data[runs.offsets[active + 1] - len(levels)]
        ).dictionary_encode()
        nodes[active] = levels[-1] + encoded.indices.to_numpy()
        suffix_keys.append(encoded.dictionary.to_numpy())
        active = active[sizes[active] > len(levels)]
        levels.append(levels[-1] + len(encoded.dictionary))
    next_node, first_byte = np.divmod(np.concatenate(suffix_keys), 256)
    return nodes, first_byte, next_node, levels


def _build_piece_edges(
    first_byte: np.ndarray, next_node: np.ndarray, vocabulary: PieceVocabulary
) -> list[tuple[np.ndarray, ...]]:
    """Return (sources, targets, pieces) for edges of 1, 2, ... bytes, using byte fallback where no piece matches."""
    sources = cursors = np.arange(1, len(next_node))
    prefixes = np.zeros_like(sources)
    edges_by_length = []
    needs_fallback = np.arange(len(next_node)) > 0
    while len(sources) or not edges_by_length:
        prefixes = vocabulary.extend(prefixes, first_byte[cursors])
        cursors = next_node[cursors]
        pieces = vocabulary.piece_at[prefixes]
        matched = np.flatnonzero(pieces >= 0)
        active = np.flatnonzero((prefixes > 0) & (cursors > 0))
        edges_by_length.append((sources[matched], cursors[matched], pieces[matched]))
        needs_fallback[sources[matched]] = False
        sources = sources[active]
        prefixes = prefixes[active]
        cursors = cursors[active]
    fallback_nodes = np.flatnonzero(needs_fallback)
    fallback_edges = (
        fallback_nodes,
        next_node[fallback_nodes],
        vocabulary.byte_ids[first_byte[fallback_nodes]],
    )
    edges_by_length[0] = tuple(map(np.append, edges_by_length[0], fallback_edges))
    return edges_by_length
