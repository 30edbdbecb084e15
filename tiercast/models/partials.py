"""Partial aggregates: arrays computed per partition and summed with a tree reduction."""

import io
import math
from collections.abc import Callable, Iterable
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tiercast.functions.matrices import chunk_slices

PARTIALS_SCHEMA = "key long, source int, content binary"
FAN_IN = 16
# Sorting costs about as much per weight as zeroing and scanning this many cells of a dense array.
CELLS_PER_SORTED_WEIGHT = 16


class Histogram(NamedTuple):
    """Sparse histogram: the integer-valued weights of the non-empty cells, sorted by cell index."""

    cells: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, cells: np.ndarray, weights: np.ndarray) -> "Histogram":
        """Build a histogram by summing positive weights per cell."""
        max_cell = int(cells.max(initial=0))
        if max_cell <= 2 * len(cells):
            sums = np.bincount(cells.astype(np.intp, copy=False), weights)
            return cls(nonempty_cells := np.flatnonzero(sums > 0), sums[nonempty_cells])
        weight_bits = int(weights.max()).bit_length()
        if max_cell << weight_bits >= 2**63:
            nonempty_cells, inverse = np.unique(cells, return_inverse=True)
            return cls(nonempty_cells.astype(np.int64), np.bincount(inverse, weights))
        # Packing the weights into the low bits of the sort keys is several times faster than an argsort.
        keys = cells.astype(np.uint32 if max_cell << weight_bits < 2**32 else np.int64)
        keys <<= weight_bits
        keys |= weights.astype(keys.dtype)
        keys.sort()
        sorted_cells = keys >> weight_bits
        run_ends = np.flatnonzero(
            np.append(sorted_cells[1:] != sorted_cells[:-1], True)
        )
        keys &= 2**weight_bits - 1
        sums = np.diff(
            keys.cumsum(dtype=np.int64).take(run_ends, mode="wrap"), prepend=0
        )
        return cls(
            sorted_cells.take(run_ends, mode="wrap").astype(np.int64),
            sums.astype(np.float64),
        )

    @classmethod
    def total(
        cls, parts: Iterable[tuple[np.ndarray, np.ndarray]], n_cells: int
    ) -> "Histogram":
        """Sum ``(cells, weights)`` pairs in O(``n_cells``) memory. Sparse input uses sort-based aggregation."""
        parts = iter(parts)
        buffered = [(np.empty(0, np.uint8), np.empty(0, np.uint8))]
        n_buffered = 0
        while n_buffered * CELLS_PER_SORTED_WEIGHT < n_cells:
            if (part := next(parts, None)) is None:
                histogram = cls.of(*map(np.concatenate, zip(*buffered, strict=True)))
                return cls(*(values[histogram.weights > 0] for values in histogram))
            buffered.append(part)
            n_buffered += len(part[0])
        sums = np.zeros(n_cells, np.uint32)
        upper_bound = 0
        for cells, weights in chain(buffered, parts):
            upper_bound += int(weights.max(initial=0)) * len(weights)
            if upper_bound >= 2**32:
                sums = sums.astype(np.int64, copy=False)
            for chunk in chunk_slices(len(cells)):
                # np.add.at is only fast when no dtype conversion is needed.
                np.add.at(
                    sums,
                    cells[chunk].astype(np.intp, copy=False),
                    weights[chunk].astype(sums.dtype),
                )
        return cls(
            nonempty_cells := np.flatnonzero(sums > 0),
            sums.take(nonempty_cells, mode="wrap").astype(np.float64),
        )

    @classmethod
    def sum_of(cls, partials: pa.Table) -> "Histogram":
        """Sum histograms serialised by ``packed``, deserialising them one at a time."""

        def iter_streams() -> Iterable[io.BytesIO]:
            return (io.BytesIO(content.as_py()) for content in partials["content"])

        max_cell = max(int(np.load(stream).sum()) for stream in iter_streams())
        return cls.total(
            (
                (np.load(stream).cumsum(dtype=np.int64), np.load(stream))
                for stream in iter_streams()
            ),
            max_cell + 1,
        )

    def packed(self) -> np.ndarray:
        """Serialise the delta-encoded cell indices and the weights, each in the smallest integer dtype that fits."""
        stream = io.BytesIO()
        for values in (np.diff(self.cells, prepend=0), self.weights):
            np.save(stream, downcast_integers(values))
        return np.frombuffer(stream.getvalue(), np.uint8)


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integer values to the smallest integer dtype that fits them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def make_partial_row(key: int, source: int, content: np.ndarray) -> pa.RecordBatch:
    """Build a single-row record batch matching ``PARTIALS_SCHEMA``."""
    columns = [
        pa.array([key], pa.int64()),
        pa.array([source], pa.int32()),
        pa.array([content.tobytes()], pa.binary()),
    ]
    return pa.record_batch(columns, ["key", "source", "content"])


def sum_of(partials: pa.Table) -> np.ndarray:
    """Sum partial float64 arrays in ``source`` order so that the result is deterministic."""
    return sum(
        np.frombuffer(content.as_buffer())
        for content in partials.sort_by("source")["content"]
    )


def tree_reduce_partials(
    partials: DataFrame,
    n_sources: int,
    max_per_key: int = FAN_IN,
    reduce_fn: Callable[[pa.Table], np.ndarray] = sum_of,
) -> DataFrame:
    """Tree-reduce partials to at most ``max_per_key`` rows per key. Source ids must be below ``n_sources``."""

    def reduce_group(group: pa.Table) -> pa.Table:
        return pa.table(
            make_partial_row(
                group["key"][0].as_py(), group["bundle"][0].as_py(), reduce_fn(group)
            )
        )

    while n_sources > max_per_key:
        bucketed_df = partials.selectExpr("*", f"source div {FAN_IN} AS bundle")
        partials = bucketed_df.groupBy("key", "bundle").applyInArrow(
            reduce_group, PARTIALS_SCHEMA
        )
        n_sources = math.ceil(n_sources / FAN_IN)
    return partials
