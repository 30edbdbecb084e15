"""Exact Jaccard verification of grouped shingle sets against their candidates, computed in bounded-size tiles."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tiercast.llm.arrays import from_list_array, offsets_to_row_indices
from tiercast.llm.frames import checkpoint_and_release, with_group_aggregates
from tiercast.llm.pigeonhole import SizeBands

SETS_PER_BLOCK = 512
SHINGLES_PER_CHUNK = 4096


def verify_in_tiles(
    left_df: DataFrame,
    right_df: DataFrame,
    sets_df: DataFrame,
    bands: SizeBands,
    shingles_per_block: int,
) -> DataFrame:
    """Compare each group's left (host) sets with its right (guest) sets. Both inputs have ``group`` and ``doc_id``.

    Each side is hash-partitioned into blocks of about ``shingles_per_block`` shingles, and a tile pairs one block from
    each side. For every set with a match in a tile, the result has ``group``, ``doc_id`` and ``root``, the smallest id
    in the set's connected component within that tile.
    """
    members_df = left_df.select("group", "doc_id", lit(True).alias("is_host"))
    members_df = members_df.union(right_df.select("group", "doc_id", lit(False)))
    members_df = checkpoint_and_release(
        members_df.join(sets_df.select("doc_id", "n_shingles"), "doc_id")
    )
    load = least(
        greatest(col("n_shingles") / shingles_per_block, lit(1 / SETS_PER_BLOCK)),
        lit(1.0),
    )
    # Sum loads as integers so that every task computes the same number of blocks.
    load = ceil(load * SETS_PER_BLOCK)
    load_aggregates = {
        "host_load": (F.sum, when(col("is_host"), load)),
        "guest_load": (F.sum, when(~col("is_host"), load)),
    }
    members_df = with_group_aggregates(
        members_df, "group", "doc_id", load_aggregates
    ).filter("host_load > 0 AND guest_load > 0")

    def assign_blocks(is_same_side: Column, load_col: str) -> Column:
        n_blocks = ceil(col(load_col) / SETS_PER_BLOCK)
        hashed_block = array(pmod(xxhash64("doc_id"), n_blocks))
        return explode(
            when(is_same_side, hashed_block).otherwise(sequence(lit(0), n_blocks - 1))
        )

    tiles_df = members_df.join(sets_df.select("doc_id", "shingles"), "doc_id")
    tiles_df = tiles_df.withColumn(
        "host_block", assign_blocks(col("is_host"), "host_load")
    )
    tiles_df = tiles_df.withColumn(
        "guest_block", assign_blocks(~col("is_host"), "guest_load")
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        is_left = tile["is_host"].to_numpy()
        shingles, offsets = from_list_array(tile["shingles"])
        intersection_sizes = _count_common_shingles(
            shingles, offsets_to_row_indices(offsets), is_left
        )
        set_sizes = np.diff(offsets)
        adjacency = bands.are_similar(
            intersection_sizes,
            set_sizes[is_left][:, None] + set_sizes[~is_left] - intersection_sizes,
        )
        doc_ids, roots = _find_component_roots(adjacency, ids[is_left], ids[~is_left])
        return pa.table(
            {
                "group": tile["group"].take(np.zeros(len(doc_ids), int)),
                "doc_id": doc_ids,
                "root": roots,
            }
        )

    schema = members_df.select("group", "doc_id", col("doc_id").alias("root")).schema
    tiles_df = tiles_df.select(
        "group", "host_block", "guest_block", "doc_id", "is_host", "shingles"
    )
    return checkpoint_and_release(
        tiles_df.groupBy("group", "host_block", "guest_block")
        .applyInArrow(verify_tile, schema)
        .distinct()
    )


def _count_common_shingles(
    shingles: np.ndarray, rows: np.ndarray, is_left: np.ndarray
) -> np.ndarray:
    """Return each left-right pair's intersection size by multiplying incidence matrices of shingles found on both sides."""
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    from_left = is_left[rows]
    on_side = np.zeros((2, len(codes)), bool)
    on_side[from_left.view(np.uint8), codes] = True
    on_both = on_side.all(axis=0)
    rows = rows[on_both[codes]]
    columns = (np.cumsum(on_both) - 1)[codes[on_both[codes]]]
    intersection_sizes = np.zeros((is_left.sum(), (~is_left).sum()), np.int64)
    n_columns = on_both.sum()
    for chunk_start in range(0, n_columns, SHINGLES_PER_CHUNK):
        in_chunk = np.flatnonzero(
            (columns >= chunk_start) & (columns < chunk_start + SHINGLES_PER_CHUNK)
        )
        incidence = np.zeros(
            (len(is_left), min(SHINGLES_PER_CHUNK, n_columns - chunk_start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - chunk_start] = 1
        intersection_sizes += (incidence[is_left] @ incidence[~is_left].T).astype(
            np.int64
        )
    return intersection_sizes


def _find_component_roots(
    adjacency: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids with an edge in a left x right adjacency matrix, and the smallest id in each one's component."""
    left_has_edge = adjacency.any(axis=1)
    right_has_edge = adjacency.any(axis=0)
    left_indices, right_indices = np.nonzero(adjacency)
    left_roots = left_ids.copy()
    right_roots = right_ids.copy()
    while not np.array_equal(left_roots[left_indices], right_roots[right_indices]):
        np.minimum.at(right_roots, right_indices, left_roots[left_indices])
        np.minimum.at(left_roots, left_indices, right_roots[right_indices])
    ids = np.append(left_ids[left_has_edge], right_ids[right_has_edge])
    return ids, np.append(left_roots[left_has_edge], right_roots[right_has_edge])
