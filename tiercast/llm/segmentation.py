"""Sampling of SentencePiece segmentations without replacement, and decoding them back to text.

Adding Gumbel noise to the log-probability of every segmentation of a text and taking the top k yields a sample without
replacement. A* search finds the top k without enumerating the rest (Maddison, Tarlow and Minka, "A* Sampling", NIPS
2014; Kool, van Hoof and Welling, "Stochastic Beams and Where to Find Them", ICML 2019). The agenda (search frontier)
holds prefixes, each prioritised by the highest perturbed score among its completions. The best completion of a prefix
is drawn by ordinary ancestral sampling, and each alternative edge along that path becomes a new prefix, with its noise
truncated at the path's score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf, lit, xxhash64
from pyspark.sql.types import StructType

from tiercast.functions.values import column
from tiercast.llm.arrays import (
    from_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_list_array,
    hash_to_uniform,
)
from tiercast.llm.frames import WorkerBroadcast, limit_arrow_batches, text_or_empty
from tiercast.llm.piece_lattice import Lattice, PieceVocabulary
from tiercast.llm.texts import TextBytes, slice_by_bytes
from tiercast.operators.partitions import repartition_small_input

# The search uses about 100 bytes of memory per byte of text.
SEARCH_BATCH_BYTES = 3 * 2**18
# Costs (negative log-probabilities) are summed in fixed point so that results do not depend on other texts in the batch.
UNITS_PER_NAT = 2**32
# Prune branches this much less likely than their prefix: noise from 52 random bits spans only about 40 nats.
HORIZON = 50 * UNITS_PER_NAT

_SAMPLE_SCHEMA = "sample_no int, ids array<int>, n_pieces long, log_prob double, log_inclusion double, lossless boolean"


class Prefixes(NamedTuple):
    """Search prefixes. Each follows sample ``parent`` of text ``row`` up to byte offset ``place``, then takes ``edge``."""

    row: np.ndarray
    parent: np.ndarray
    place: np.ndarray
    edge: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class Samples:
    """One sampled segmentation for each text in ``rows``."""

    rows: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray
    log_probs: np.ndarray


class GumbelSearch:
    """A* search vectorised over a batch of texts. A path stores an edge index at each piece's first byte, -1 elsewhere."""

    def __init__(
        self,
        texts: TextBytes,
        seeds: np.ndarray,
        vocabulary: PieceVocabulary,
        alpha: float,
    ):
        runs, run_offsets = vocabulary.split(texts)
        self._lattice = Lattice.of(runs, vocabulary, alpha)
        self._edge_costs = np.rint(-self._lattice.log_prob * UNITS_PER_NAT).astype(
            np.int64
        )
        self._run_starts = runs.offsets[:-1]
        self._run_rows = offsets_to_row_indices(run_offsets)
        self._texts = texts
        self._seeds = seeds
        self._paths = []
        zeros = np.zeros(len(texts), np.int64)
        root_positions = texts.offsets[:-1] - 1
        self._agenda = Prefixes(
            np.arange(len(texts)), zeros, root_positions, zeros, _gumbel(seeds)
        )

    def next_samples(self) -> Samples:
        """Return the next segmentation for every text whose segmentations are not yet exhausted."""
        prefixes = self._pop()
        path = self._complete(prefixes)
        positions = np.flatnonzero(path >= 0)
        edges = path[positions]
        cumulative_costs = lengths_to_offsets(self._edge_costs[edges])
        offsets = np.append(
            np.searchsorted(positions, self._texts.offsets[prefixes.row]),
            len(positions),
        )
        self._push_branches(prefixes, positions, edges, cumulative_costs, offsets)
        self._paths.append(path)
        return Samples(
            prefixes.row,
            self._lattice.piece[edges],
            offsets,
            -np.diff(cumulative_costs[offsets]) / UNITS_PER_NAT,
        )

    def best_scores_left(self) -> np.ndarray:
        best_scores = np.full(len(self._texts), -np.inf)
        np.maximum.at(best_scores, self._agenda.row, self._agenda.score)
        return best_scores

    def _pop(self) -> Prefixes:
        agenda = self._agenda
        best_indices = np.flatnonzero(
            agenda.score == self.best_scores_left()[agenda.row]
        )
        best_indices = best_indices[
            np.unique(agenda.row[best_indices], return_index=True)[1]
        ]
        self._agenda = Prefixes(*(np.delete(field, best_indices) for field in agenda))
        return Prefixes(*(field[best_indices] for field in agenda))

    def _complete(self, prefixes: Prefixes) -> np.ndarray:
        """Copy each prefix and sample the remainder of its text, vectorised across all runs."""
        lattice = self._lattice
        text_starts = self._texts.offsets[:-1]
        path = np.full(len(self._texts.data), -1, np.int32)
        prefix_ends = self._texts.offsets[1:].copy()
        prefix_ends[prefixes.row] = prefixes.place
        pending_runs = np.flatnonzero(self._run_starts > prefix_ends[self._run_rows])
        rows = self._run_rows[pending_runs]
        positions = self._run_starts[pending_runs]
        nodes = lattice.run_nodes[pending_runs]
        for parent, parent_path in enumerate(self._paths):
            row, _, position, edge, _ = (
                field[prefixes.parent == parent] for field in prefixes
            )
            prefix_indices = concat_ranges(
                text_starts[row], position - text_starts[row]
            )
            path[prefix_indices], path[position] = parent_path[prefix_indices], edge
            rows = np.append(rows, row)
            nodes = np.append(nodes, lattice.target[edge])
            positions = np.append(positions, position + lattice.length[edge])

        keys = self._random_keys(purpose=1)[rows]
        while len(active := np.flatnonzero(nodes)):
            keys, positions = keys[active], positions[active]
            draws = hash_to_uniform(keys + positions.view(np.uint64))
            edges = lattice.first_edge[nodes[active]]
            to_advance = np.flatnonzero(lattice.cumulative[edges] < draws)
            while len(to_advance):
                edges[to_advance] += 1
                to_advance = to_advance[
                    lattice.cumulative[edges[to_advance]] < draws[to_advance]
                ]
            path[positions] = edges
            positions = positions + lattice.length[edges]
            nodes = lattice.target[edges]
        return path

    def _push_branches(
        self,
        prefixes: Prefixes,
        positions: np.ndarray,
        edges: np.ndarray,
        cumulative_costs: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        """Add a prefix to the agenda for each alternative edge at the newly sampled steps."""
        lattice = self._lattice
        first_step = np.searchsorted(positions, prefixes.place, "right")
        n_steps = (
            np.minimum(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[first_step] + HORIZON
                ),
                offsets[1:],
            )
            - first_step
        )
        steps = concat_ranges(first_step, n_steps)
        prefix_index = offsets_to_row_indices(lengths_to_offsets(n_steps))
        nodes = lattice.source[edges[steps]]
        n_edges = lattice.first_edge[nodes + 1] - lattice.first_edge[nodes]
        branch_edges = concat_ranges(lattice.first_edge[nodes], n_edges)
        steps = steps.repeat(n_edges)
        prefix_index = prefix_index.repeat(n_edges)
        not_taken = np.flatnonzero(branch_edges != edges[steps])
        branch_edges = branch_edges[not_taken]
        steps = steps[not_taken]
        prefix_index = prefix_index[not_taken]

        cost = (
            cumulative_costs[steps]
            - cumulative_costs[offsets[prefix_index]]
            + self._edge_costs[branch_edges]
        )
        keys = mix64(
            self._random_keys(purpose=2)[prefixes.row[prefix_index]]
            + positions[steps].view(np.uint64)
        )
        untruncated_score = (
            _gumbel(keys + lattice.length[branch_edges].astype(np.uint64))
            - cost / UNITS_PER_NAT
        )
        score = -np.logaddexp(-prefixes.score[prefix_index], -untruncated_score)
        branches = Prefixes(
            prefixes.row[prefix_index],
            np.full(len(prefix_index), len(self._paths)),
            positions[steps],
            branch_edges,
            score,
        )
        self._agenda = Prefixes(*map(np.append, self._agenda, branches))

    def _random_keys(self, purpose: int) -> np.ndarray:
        """Return per-text RNG keys for this sample. Adding a byte position gives draws independent of batch layout."""
        return mix64(
            self._seeds + np.uint64(2 * len(self._paths) + purpose)
        ) - self._texts.offsets[:-1].view(np.uint64)


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    k: int = 2,
    alpha: float = 1.0,
    seed: int = 42,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample ``k`` distinct segmentations of each full text, or all of them if there are fewer. Requires no shuffle.

    A segmentation's probability is the normalised product of its piece probabilities raised to the power ``alpha``.
    The output columns are ``key_col``, ``sample_no`` (0-based), ``ids``, ``n_pieces``, ``log_prob``, ``log_inclusion``
    and ``lossless``. Weighting by the inverse inclusion probability makes sums over the samples unbiased. ``lossless``
    is true if the ids decode to exactly the input text, which holds unless the model's normaliser changes it.

    Sampling is deterministic given ``seed``, the key and the text, so task retries and duplicate rows produce identical
    samples. Null keys are treated like any other key. A null or empty text has one empty segmentation. A run of over
    256 bytes with no natural boundary gets a forced piece boundary every 256 bytes. Other columns are ignored.
    """
    if k < 1 or alpha < 0:
        raise ValueError("k must be positive and alpha must not be negative")
    limit_arrow_batches(docs.sparkSession)
    vocabulary = WorkerBroadcast(
        docs.sparkSession, PieceVocabulary(Path(model_path).read_bytes())
    )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_bytes(batches, SEARCH_BATCH_BYTES):
            texts = vocabulary.value.normalise(batch["text"])
            seeds = batch["seed"].to_numpy().view(np.uint64)
            search = GumbelSearch(texts, seeds, vocabulary.value, alpha)
            all_samples = [search.next_samples() for _ in range(k)]
            thresholds = search.best_scores_left()
            del search
            for sample_no, samples in enumerate(all_samples):
                decoded = vocabulary.value.decode(samples.ids, samples.offsets)
                columns = {
                    "key": batch["key"].take(samples.rows),
                    "sample_no": np.full(len(samples.rows), sample_no, np.int32),
                    "ids": to_list_array(samples.ids, samples.offsets),
                    "n_pieces": np.diff(samples.offsets),
                    "log_prob": samples.log_probs,
                    "log_inclusion": _log_inclusion_prob(
                        samples.log_probs - thresholds[samples.rows]
                    ),
                    "lossless": pc.equal(decoded, batch["text"].take(samples.rows)),
                }
                yield pa.record_batch(columns)

    seeds = xxhash64(column(key_col), lit(seed))
    input_df = repartition_small_input(docs).select(
        column(key_col).alias("key"),
        text_or_empty(text_col).alias("text"),
        seeds.alias("seed"),
    )
    schema = StructType([input_df.schema["key"], *StructType.fromDDL(_SAMPLE_SCHEMA)])
    return input_df.mapInArrow(sample_partition, schema).withColumnRenamed(
        "key", key_col
    )


def with_decoded_text(
    df: DataFrame, model_path: str, ids_col: str = "ids", output_col: str = "text"
) -> DataFrame:
    """Decode arrays of piece ids into a text column. A null array decodes to an empty string; null ids are skipped."""
    limit_arrow_batches(df.sparkSession)
    vocabulary = WorkerBroadcast(
        df.sparkSession, PieceVocabulary(Path(model_path).read_bytes())
    )

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return vocabulary.value.decode(*from_list_array(id_lists))

    return df.withColumn(output_col, decode(array_compact(column(ids_col))))


def _gumbel(keys: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(hash_to_uniform(keys)))


def _log_inclusion_prob(margins: np.ndarray) -> np.ndarray:
    """Return ``log(1 - exp(-exp(margin)))``, the log-probability that a perturbed score exceeds the best unsampled one."""
    return np.where(
        margins < -30, margins, np.log(-np.expm1(-np.exp(np.clip(margins, -30, 30))))
    )
