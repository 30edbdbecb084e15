"""NumPy routines that random forest tasks run on their assigned rows and nodes.

A tree is an array of nodes sorted by ``id``. The root is 1 and the children of ``i`` are ``2i`` and ``2i + 1``, so
the children of the j-th split node are at indices ``2j + 1`` and ``2j + 2``. Feature values are replaced by bin
indices, and a row goes right if its bin is greater than the node's. Indices are always in range; ``mode="wrap"`` is
used only because it is the fastest ``take`` mode.
"""

from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np

from tiercast.functions.matrices import chunk_slices
from tiercast.models.partials import Histogram, downcast_integers

# Sentinel values of the feature field for unsplit nodes.
LEAF_NODE = -1
OPEN_NODE = -2
# Small blocks are sampled together in batches of up to roughly this many rows.
ROWS_PER_SAMPLE = 100_000
# The top levels have few nodes, so given enough rows, whole-column comparisons are faster than per-row node lookups.
TOP_LEVELS = 5
MIN_ROWS_BY_COLUMN = 15_000
# Maximum fraction of a sample's rows that may remain in it after their nodes have become leaves.
MAX_INACTIVE_FRACTION = 0.15


class TreeParams(NamedTuple):
    """Dimensions and hyperparameters shared by all trees in a forest. ``n_bins`` is per feature or a single value."""

    seed: int
    n_features: int
    n_classes: int
    n_bins: tuple[int, ...] | int
    features_per_split: int
    min_leaf_rows: int
    max_depth: int

    def first_cuts(self, features: np.ndarray) -> np.ndarray:
        """Return each given feature's start offset in their concatenated bins, followed by the total bin count."""
        return np.append(
            0, np.full(self.n_features, self.n_bins).take(features).cumsum()
        )


class Sample(NamedTuple):
    """Weighted rows sampled from the ``bins`` matrix, with their row offsets (ascending) and current nodes."""

    bins: np.ndarray
    offsets: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    nodes: np.ndarray

    @classmethod
    def of(cls, bins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> "Sample":
        offsets = np.arange(len(bins))
        roots = np.zeros(len(bins), np.uint8)
        return cls(
            np.asfortranarray(bins),
            offsets,
            downcast_integers(labels),
            downcast_integers(weights),
            roots,
        )

    def take(self, indices: np.ndarray) -> "Sample":
        return Sample(
            self.bins, *(values.take(indices, mode="wrap") for values in self[1:])
        )

    def part(self, chunk: slice) -> "Sample":
        return Sample(self.bins, *(values[chunk] for values in self[1:]))

    def moved_to(self, nodes: np.ndarray, node_mask: np.ndarray) -> "Sample":
        """Reassign rows to ``nodes``, keeping those whose node is in ``node_mask`` and reindexing the selected nodes.

        If only a few rows are excluded, they are kept with zero weight, which is cheaper than copying the rest.
        """
        reassigned = self._replace(
            nodes=((np.cumsum(node_mask) - 1) * node_mask).take(nodes, mode="wrap")
        )
        is_active = node_mask.take(nodes, mode="wrap")
        if np.count_nonzero(is_active) < (1 - MAX_INACTIVE_FRACTION) * len(is_active):
            return reassigned.take(np.flatnonzero(is_active))
        return reassigned._replace(weights=self.weights * is_active)

    def packed(self) -> np.ndarray:
        rows = np.empty(len(self.offsets), row_dtype(self.bins.shape[1]))
        rows["bins"], rows["label"], rows["weight"] = (
            self.bins[self.offsets],
            self.labels,
            self.weights,
        )
        return rows


class Routes(NamedTuple):
    """Compact lookup tables for tree traversal. A row's next node index is ``(exits[node] + bin) >> 8``."""

    features: np.ndarray
    exits: np.ndarray
    depth: int

    @classmethod
    def of(cls, tree: np.ndarray) -> "Routes":
        is_split = tree["feature"] >= 0
        left = np.where(is_split, 2 * np.cumsum(is_split) - 1, np.arange(len(tree)))
        exits = (left << 8) + (255 - tree["bin"]) * is_split
        return cls(
            downcast_integers(tree["feature"] * is_split),
            downcast_integers(exits),
            int(tree["id"][-1]).bit_length() - 1,
        )

    def follow(self, bins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the terminal node index of each row in ``offsets`` (ascending). Column-major input is not copied."""
        column_starts = self.features.astype(np.intp) * len(bins)
        exits = self.exits.astype(np.intp)
        flat_bins = bins.ravel("F")
        leaf_indices = np.empty(len(offsets), np.intp)
        n_top_levels = (
            min(self.depth, TOP_LEVELS) if len(offsets) >= MIN_ROWS_BY_COLUMN else 0
        )
        start_nodes = (
            self._by_column(bins[offsets[0] : offsets[-1] + 1], 0, n_top_levels)
            if n_top_levels
            else None
        )
        for chunk in chunk_slices(len(offsets)):
            chunk_offsets = offsets[chunk]
            nodes = (
                start_nodes.take(chunk_offsets - offsets[0], mode="wrap").astype(
                    np.intp
                )
                if n_top_levels
                else 0
            )
            for _ in range(n_top_levels, self.depth):
                flat_indices = column_starts.take(nodes, mode="wrap")
                flat_indices += chunk_offsets
                nodes = exits.take(nodes, mode="wrap")
                nodes += flat_bins.take(flat_indices, mode="wrap")
                nodes >>= 8
            leaf_indices[chunk] = nodes
        return leaf_indices

    def _by_column(self, bins: np.ndarray, node: int, levels: int) -> np.ndarray | int:
        """Return each row's node index ``levels`` below ``node``. Branch selection relies on uint8 wraparound."""
        left, bin_offset = divmod(int(self.exits[node]), 256)
        if not levels or left == node:
            return node
        left_nodes = self._by_column(bins, left, levels - 1)
        right_nodes = self._by_column(bins, left + 1, levels - 1)
        node_indices = (bins[:, self.features[node]] > 255 - bin_offset).view(np.uint8)
        if levels > 1:
            node_indices *= right_nodes - left_nodes
        node_indices += left_nodes
        return node_indices


def node_dtype(n_classes: int) -> np.dtype:
    return np.dtype(
        [
            ("id", "<i4"),
            ("feature", "<i2"),
            ("bin", "<i2"),
            ("counts", "<f4", (n_classes,)),
        ]
    )


def row_dtype(n_features: int) -> np.dtype:
    return np.dtype(
        [("bins", "u1", (n_features,)), ("label", "<i2"), ("weight", "<f4")]
    )


def bin_features(matrix: np.ndarray, thresholds: list[np.ndarray]) -> np.ndarray:
    bins = [
        np.searchsorted(edges, values)
        for edges, values in zip(thresholds, matrix.T, strict=True)
    ]
    return np.array(bins, np.uint8).T


def bootstrap_block(
    block: Sample, params: TreeParams, tree_no: int, block_no: int
) -> Sample:
    """Draw a tree's bootstrap sample from a block of consecutive rows. Each copy of a row is drawn Poisson(1) times."""
    rng = np.random.default_rng([params.seed, tree_no, block_no])
    n = len(block.offsets)
    draws = np.zeros(n, np.uint8)
    for chunk in chunk_slices(rng.poisson(n)):
        np.add.at(draws, rng.integers(n, size=chunk.stop - chunk.start), np.uint8(1))
    duplicate_indices = np.flatnonzero(block.weights > 1)
    duplicate_draws = downcast_integers(
        draws[duplicate_indices] + rng.poisson(block.weights[duplicate_indices] - 1)
    )
    draws = draws.astype(duplicate_draws.dtype, copy=False)
    draws[duplicate_indices] = duplicate_draws
    indices = np.flatnonzero(draws > 0)
    labels = block.labels.take(indices, mode="wrap")
    weights = draws.take(indices, mode="wrap")
    indices += block.offsets[0]
    return Sample(block.bins, indices, labels, weights, block.nodes[: len(indices)])


def bootstrap_blocks(
    blocks: dict[int, Sample], params: TreeParams, tree_no: int
) -> Sample:
    """Concatenate the ``bootstrap_block`` samples of numbered blocks that share one bin matrix."""
    samples = [
        bootstrap_block(block, params, tree_no, block_no)
        for block_no, block in blocks.items()
    ]
    bins, *fields = zip(*samples, strict=True)
    return (
        Sample(bins[0], *map(np.concatenate, fields))
        if len(samples) > 1
        else samples[0]
    )


def find_leaf_indices(
    tree: np.ndarray, bins: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the index of the leaf or open node reached by each row in ``offsets``."""
    return Routes.of(tree).follow(bins, offsets)


def candidates(nodes: np.ndarray, params: TreeParams, tree_no: int) -> np.ndarray:
    """Return random candidate split features for each node. They depend on the node id, not on the task."""
    salts = np.random.SeedSequence([params.seed, tree_no]).generate_state(
        params.n_features, np.uint64
    )
    keys = nodes["id"].astype(np.uint64)[:, None] + salts
    # The mixing constants of the SplitMix64 generator.
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        keys = (keys ^ (keys >> shift)) * np.uint64(factor)
    return np.argsort(keys)[:, : params.features_per_split].T


def iter_open_node_samples(
    blocks: dict[int, Sample], tree: np.ndarray, params: TreeParams, tree_no: int
) -> Iterator[Sample]:
    """Yield the bootstrap rows that reach the tree's open nodes, one block or batch of small blocks at a time."""
    is_open = tree["feature"] == OPEN_NODE
    max_block_rows = max(len(block.offsets) for block in blocks.values())
    for batch in batched(blocks.items(), max(ROWS_PER_SAMPLE // max_block_rows, 1)):
        sample = bootstrap_blocks(dict(batch), params, tree_no)
        yield sample.moved_to(
            find_leaf_indices(tree, sample.bins, sample.offsets), is_open
        )


def build_histogram(
    samples: Sample | Iterable[Sample], features: np.ndarray, params: TreeParams
) -> Histogram:
    """Sum the weights of one or more samples into cells indexed by (candidate feature, node, bin, class)."""
    cut_offsets = params.first_cuts(features)
    bounds, cut_offsets = cut_offsets[
        :: features.shape[1]
    ] * params.n_classes, cut_offsets[:-1].reshape(features.shape)
    cut_offsets = (cut_offsets - cut_offsets[:, :1]).astype(
        np.min_scalar_type(np.diff(bounds).max())
    )
    samples = [samples] if isinstance(samples, Sample) else samples
    weighted_cells = [
        (
            _compute_cell_indices(sample, features, cut_offsets, params.n_classes),
            sample.weights,
        )
        for sample in samples
    ]
    slot_histograms = [
        Histogram.total(
            ((cells[slot], weights) for cells, weights in weighted_cells), n_cells
        )
        for slot, n_cells in enumerate(np.diff(bounds))
    ]
    return Histogram(
        np.concatenate(
            [
                histogram.cells + bounds[slot]
                for slot, histogram in enumerate(slot_histograms)
            ]
        ),
        np.concatenate([histogram.weights for histogram in slot_histograms]),
    )


def _compute_cell_indices(
    sample: Sample, features: np.ndarray, cut_offsets: np.ndarray, n_classes: int
) -> np.ndarray:
    flat_bins = sample.bins.ravel("F")
    column_starts = np.ascontiguousarray(features) * len(sample.bins)
    cells = np.empty((len(features), len(sample.offsets)), cut_offsets.dtype)
    for chunk in chunk_slices(len(sample.offsets)):
        batch = sample.part(chunk)
        labels = batch.labels.astype(cells.dtype)
        for column_start, cut_offset, slot_cells in zip(
            column_starts, cut_offsets, cells[:, chunk], strict=True
        ):
            flat_indices = column_start.take(batch.nodes, mode="wrap")
            cuts = cut_offset.take(batch.nodes, mode="wrap")
            flat_indices += batch.offsets
            cuts += flat_bins.take(flat_indices, mode="wrap")
            cuts *= n_classes
            np.add(cuts, labels, out=slot_cells)
    return cells


def split(
    nodes: np.ndarray, features: np.ndarray, histogram: Histogram, params: TreeParams
) -> list[np.ndarray]:
    """Split each open node to minimise Gini impurity, or make it a leaf. Return the updated nodes and their children.

    ``histogram`` comes from ``build_histogram``. Cuts (split points) only follow non-empty bins, so empty bins add no
    work.
    """
    updated_nodes = nodes.copy()
    updated_nodes["feature"], updated_nodes["counts"] = LEAF_NODE, 0
    if not len(histogram.cells):
        return [updated_nodes, nodes[:0]]
    cell_cuts = histogram.cells // params.n_classes
    is_new_cut = np.diff(cell_cuts, prepend=-1) > 0
    cuts = cell_cuts[is_new_cut]
    cum_counts = np.zeros((params.n_classes, len(cuts) + 1))
    cum_counts[histogram.cells - cell_cuts * params.n_classes, is_new_cut.cumsum()] = (
        histogram.weights
    )
    cum_counts = cum_counts.cumsum(axis=1)

    # Group the cuts into segments, one per (candidate feature, node) pair.
    cut_offsets = params.first_cuts(features)
    bounds = np.searchsorted(cuts, cut_offsets)
    n_cuts = np.diff(bounds)
    totals = np.diff(cum_counts[:, bounds])
    left = cum_counts[:, 1:] - cum_counts[:, bounds[:-1]].repeat(n_cuts, axis=1)
    right = totals.repeat(n_cuts, axis=1) - left
    n_left = left.sum(axis=0)
    n_right = right.sum(axis=0)
    purity = np.einsum("kc,kc->c", left, left) / n_left + np.einsum(
        "kc,kc->c", right, right
    ) / np.maximum(n_right, 1)
    purity *= np.minimum(n_left, n_right) >= params.min_leaf_rows

    best_purity = np.maximum.reduceat(purity, bounds[:-1])
    totals = totals[:, : len(nodes)]
    slot_purity = best_purity.reshape(features.shape)
    splittable = np.flatnonzero(
        slot_purity.max(axis=0) * totals.sum(axis=0)
        > (totals**2).sum(axis=0) * (1 + 1e-14)
    )
    slots = slot_purity.argmax(axis=0)[splittable]
    best_cuts = np.flatnonzero(purity == best_purity.repeat(n_cuts))
    segments = slots * len(nodes) + splittable
    selected_cuts = best_cuts[np.searchsorted(best_cuts, bounds[segments])]
    updated_nodes["counts"] = totals.T
    updated_nodes["feature"][splittable], updated_nodes["bin"][splittable] = (
        features[slots, splittable],
        cuts[selected_cuts] - cut_offsets[segments],
    )
    counts = np.vstack([left[:, selected_cuts], right[:, selected_cuts]]).T.reshape(
        -1, params.n_classes
    )
    return [updated_nodes, _build_child_nodes(nodes[splittable], counts, params)]


def _build_child_nodes(
    parents: np.ndarray, counts: np.ndarray, params: TreeParams
) -> np.ndarray:
    children = np.zeros(len(counts), parents.dtype)
    sizes = counts.sum(axis=1)
    children["id"], children["counts"] = (
        2 * parents["id"][:, None] + [0, 1]
    ).ravel(), counts
    can_split = (sizes >= 2 * params.min_leaf_rows) & (
        children["id"] < 2**params.max_depth
    )
    children["feature"] = np.where(
        can_split & (sizes > counts.max(axis=1)), OPEN_NODE, LEAF_NODE
    )
    return children


def upsert_nodes(tree: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Insert nodes into a tree, replacing existing nodes with the same id."""
    merged = np.concatenate([nodes, tree])
    return merged.take(np.unique(merged["id"], return_index=True)[1])


def compute_impurity_decrease(tree: np.ndarray, n_features: int) -> np.ndarray:
    """Return the tree's total decrease in row-weighted Gini impurity per feature."""
    counts = tree["counts"].astype(np.float64)
    is_split = tree["feature"] >= 0
    purity = (counts**2).sum(axis=1) / np.maximum(counts.sum(axis=1), 1)
    gains = np.maximum(purity[1::2] + purity[2::2] - purity[is_split], 0)
    return np.bincount(tree["feature"][is_split], gains, n_features).astype(np.float64)
