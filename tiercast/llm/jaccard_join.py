"""Exact Jaccard similarity join over word shingles, which clusters near-duplicate documents.

1. Group documents with identical shingle sets into an equivalence class, represented by its smallest id.
2. Count all segment subsets (see ``pigeonhole``) and prune sets that share too few to match. This removes most sets.
3. Index the remaining sets with their one-deletion neighbourhoods and choose the cheapest probes for each.
4. Verify each set against the most central set that it probes. Sets that match the same centre need no edges between
   them, so a cluster of near-duplicates is resolved in linear time.
5. Verify all other candidates in tiles of bounded size, which return spanning trees rather than pairs.
6. Compute connected components and label each with its smallest id.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    least,
    min_by,
    struct,
    when,
)

from tiercast.functions.values import column
from tiercast.llm.arrays import (
    from_list_array,
    mix64,
    lengths_to_offsets,
    row_sums,
    run_offsets,
    to_list_array,
)
from tiercast.llm.components import connected_components
from tiercast.llm.frames import (
    filter_by_ids,
    limit_arrow_batches,
    checkpoint_and_release,
    text_or_empty,
    with_group_aggregates,
)
from tiercast.llm.pigeonhole import ShingleSets, Signatures, SizeBands, empty_signatures
from tiercast.llm.set_tiles import verify_in_tiles
from tiercast.llm.texts import slice_by_bytes, slice_by_value_count
from tiercast.operators.partitions import repartition_small_input

INDEX_BATCH_BYTES = 2 * 2**20
INDEX_BATCH_SHINGLES = 2**18
# A signature shared by this many sets in one batch is hot: its ids are not sent to the task that counts it.
HOT_SIGNATURE_THRESHOLD = 4
# Near-duplicates recur under all of a set's signatures and are verified once, but each empty subset adds unrelated sets.
EMPTY_SUBSET_WEIGHT = 1e12

_POSTINGS_SCHEMA = "route long, band int, segment int, deletion boolean, n int, hot_signature long, doc_ids array<long>"


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity >= ``similarity``.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. The full text is used, and shingles are
    compared by 64-bit hash. A text with fewer words forms a single shingle; a null or blank text matches nothing.

    The integer ``key`` column identifies a document. Rows with a null key are excluded from matching. Rows that share a
    key are one document; if their texts differ, the set with the smallest fingerprint is used. Other columns are ignored.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    tile_shingles: int = 2**18

    def components(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each document's ``key``, ``n_shingles`` and ``component_id`` (the smallest key in its component)."""
        return self._grouped(docs, key, text).select(
            col("doc_id").alias(key), "n_shingles", "component_id"
        )

    def keep_one_per_group(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Deduplicate to one row per component, keeping the smallest key. Rows with a null key pass through unchanged."""
        duplicates = checkpoint_and_release(
            self._grouped(docs, key, text).filter(
                "doc_id != component_id OR n_rows > 1"
            )
        )
        unique_docs = filter_by_ids(docs, key, duplicates.select("doc_id"), "anti")
        repeated_ids = duplicates.filter("doc_id = component_id").select("doc_id")
        if repeated_ids.count() == 0:
            return unique_docs
        return unique_docs.union(
            filter_by_ids(docs, key, repeated_ids, "semi").dropDuplicates([key])
        )

    def _grouped(self, docs: DataFrame, key: str, text: str) -> DataFrame:
        limit_arrow_batches(docs.sparkSession)
        bands = SizeBands(self.similarity)
        texts = docs.select(
            column(key).cast("long").alias("doc_id"), text_or_empty(text).alias("text")
        )
        texts = repartition_small_input(texts.filter("doc_id IS NOT NULL"))
        classes = self._classes(texts, bands)
        sets = self._sets_with_partners(texts, classes, bands)
        roots = connected_components(self._links(sets, bands)).withColumnRenamed(
            "node", "doc_id"
        )
        # Only a class's representative has a root; the salted min aggregate propagates it to the other members.
        with_roots = checkpoint_and_release(
            classes.join(roots, "doc_id", "left").drop("fingerprint", "needed")
        )
        component_agg = {"component_id": (F.min, least("root", "class_id"))}
        return with_group_aggregates(
            with_roots, "class_id", "doc_id", component_agg
        ).drop("root", "class_id")

    def _classes(self, texts: DataFrame, bands: SizeBands) -> DataFrame:
        """Return each document's set size, fingerprint, ``class_id`` and minimum equal segments for a match per band."""

        def compute_fingerprints(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_by_bytes(batches):
                sets = ShingleSets.of(batch["text"], self.shingle_words)
                rows, band_ids = bands.memberships(sets.sizes)
                offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(
                    np.int32
                )
                min_segments = pa.MapArray.from_arrays(
                    offsets,
                    band_ids,
                    bands.min_equal_segments(sets.sizes[rows], band_ids),
                )
                names = ["doc_id", "fingerprint", "n_shingles", "needed"]
                yield pa.record_batch(
                    [batch["doc_id"], sets.fingerprints(), sets.sizes, min_segments],
                    names,
                )

        fingerprinted = texts.mapInArrow(
            compute_fingerprints,
            "doc_id long, fingerprint binary, n_shingles long, needed map<long, long>",
        )
        agg_exprs = (
            min_by(name, "fingerprint").alias(name)
            for name in ("fingerprint", "n_shingles", "needed")
        )
        documents = fingerprinted.groupBy("doc_id").agg(
            *agg_exprs, count("*").alias("n_rows")
        )
        # Give empty sets unique fingerprints so that they do not match each other.
        fingerprint = expr("if(n_shingles > 0, fingerprint, binary(string(doc_id)))")
        documents = checkpoint_and_release(
            documents.withColumn("fingerprint", fingerprint)
        )
        return checkpoint_and_release(
            with_group_aggregates(
                documents, "fingerprint", "doc_id", {"class_id": (F.min, "doc_id")}
            )
        )

    def _sets_with_partners(
        self, texts: DataFrame, classes: DataFrame, bands: SizeBands
    ) -> DataFrame:
        """Return the ``shingles`` of each class that shares enough segment subsets to be a match candidate."""

        def index_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_by_bytes(batches, INDEX_BATCH_BYTES):
                sets = ShingleSets.of(batch["text"], self.shingle_words)
                yield _build_postings(
                    bands.signatures(sets, deletions=False),
                    batch["doc_id"].to_numpy(),
                    deletion=False,
                )

        def compute_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_by_bytes(batches):
                sets = ShingleSets.of(batch["text"], self.shingle_words)
                columns = [
                    batch["doc_id"],
                    sets.fingerprints(),
                    to_list_array(sets.hashes.view(np.int64), sets.offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "fingerprint", "shingles"])

        shared_counts = (
            _find_shared_entries(texts.mapInArrow(index_batches, _POSTINGS_SCHEMA))
            .groupBy("doc_id", "band")
            .count()
        )
        meets_threshold = (classes.doc_id == shared_counts.doc_id) & (
            shared_counts["count"] >= classes.needed[shared_counts.band]
        )
        candidate_classes = classes.filter("doc_id = class_id").join(
            shared_counts, meets_threshold, "semi"
        )
        candidate_classes = checkpoint_and_release(
            candidate_classes.select("doc_id", "fingerprint", "n_shingles")
        )
        candidate_texts = filter_by_ids(
            texts, "doc_id", candidate_classes.select("doc_id"), "semi"
        )
        sets = candidate_texts.mapInArrow(
            compute_shingles, "doc_id long, fingerprint binary, shingles array<long>"
        )
        join_keys = ["doc_id", "fingerprint"]
        return checkpoint_and_release(
            sets.join(candidate_classes, join_keys)
            .dropDuplicates(join_keys)
            .drop("fingerprint")
        )

    def _links(self, sets: DataFrame, bands: SizeBands) -> DataFrame:
        """Return verified edges that give the same connected components as the full similarity graph."""
        probe_plans = checkpoint_and_release(_plan_probes(sets, bands))
        entries = probe_plans.select("doc_id", "centrality", inline("entries"))

        centre_agg = {"centre": (F.max, struct("centrality", "doc_id"))}
        probes = with_group_aggregates(
            entries, "signature", "doc_id", centre_agg
        ).filter("probed")
        assignments = probes.groupBy("doc_id").agg(
            F.max("centre").doc_id.alias("group"),
            collect_list("signature").alias("probes"),
        )
        assignments = checkpoint_and_release(assignments)
        centres = assignments.select("group", col("group").alias("doc_id")).distinct()
        centre_edges = verify_in_tiles(
            centres, assignments, sets, bands, self.tile_shingles
        )

        # Split the sets assigned to each centre into two groups: those that matched it and those that did not.
        group_key = struct(
            col("group").alias("centre"), col("root").isNotNull().alias("linked")
        )
        members = checkpoint_and_release(
            assignments.join(centre_edges, ["group", "doc_id"], "left")
            .withColumn("group", group_key)
            .drop("root")
        )
        group_probes = checkpoint_and_release(
            members.select("group", explode("probes").alias("signature")).distinct()
        )
        # Both sides are materialized, so adaptive query execution can split the skewed partition of a hot signature.
        candidates = (
            group_probes.join(entries, "signature").select("group", "doc_id").distinct()
        )
        candidates = candidates.join(
            members.filter("group.linked"), ["group", "doc_id"], "anti"
        )
        remaining_edges = verify_in_tiles(
            members, candidates, sets, bands, self.tile_shingles
        )
        return centre_edges.drop("group").unionByName(remaining_edges.drop("group"))


def _build_postings(
    signatures: Signatures, doc_ids: np.ndarray, deletion: bool
) -> pa.RecordBatch:
    """Build a batch's inverted index postings: one row per signature, with the signature as its ``route`` partition key.

    To avoid skew, a hot signature sends only its count to that partition. Its ids go in a separate row with a salted
    ``route``, and the original signature is kept in ``hot_signature``.
    """
    order = np.argsort(signatures.values)
    offsets = run_offsets(signatures.values[order])
    first_indices = order[offsets[:-1]]
    counts = np.diff(offsets)
    ids = doc_ids[signatures.rows[order]]
    values = signatures.values[first_indices]
    is_hot = counts >= HOT_SIGNATURE_THRESHOLD
    hot_indices = np.flatnonzero(is_hot)
    routes = np.append(values, values[hot_indices])
    routes[hot_indices] += mix64(row_sums(ids, offsets)[hot_indices])
    rows = np.append(np.arange(len(values)), hot_indices)
    columns = {
        "route": routes.view(np.int64),
        "band": signatures.bands[first_indices[rows]].astype(np.int32),
        "segment": signatures.segments[first_indices[rows]].astype(np.int32),
        "deletion": np.full(len(rows), deletion),
        "n": counts[rows].astype(np.int32),
        "hot_signature": pa.array(values[rows].view(np.int64), mask=~is_hot[rows]),
        "doc_ids": to_list_array(
            ids, np.pad(offsets, (0, len(hot_indices)), mode="edge")
        ),
    }
    return pa.record_batch(columns)


def _find_shared_entries(postings: DataFrame) -> DataFrame:
    """Return the index entries that may collide with another, with the subset and deletion counts of their signature.

    Collisions between two deletions are ignored. A hot entry uses its own batch's count as an estimate of both counts.
    """
    is_hot = col("hot_signature").isNotNull()
    route_window = Window.partitionBy("route")
    with_counts = postings.withColumns(
        {
            "n_subsets": F.sum(
                when(is_hot | ~col("deletion"), col("n")).otherwise(0)
            ).over(route_window),
            "n_deletions": F.sum(
                when(is_hot | col("deletion"), col("n")).otherwise(0)
            ).over(route_window),
        }
    )
    return with_counts.filter("n_subsets > 0 AND n_subsets + n_deletions > 1").select(
        explode("doc_ids").alias("doc_id"),
        coalesce("hot_signature", "route").alias("signature"),
        *("band", "segment", "deletion", "n_subsets", "n_deletions"),
    )


def _plan_probes(sets: DataFrame, bands: SizeBands) -> DataFrame:
    """Return each set's shared ``entries``, flagged if probed, and its ``centrality`` (how common its subsets are)."""

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_value_count(batches, "shingles", INDEX_BATCH_SHINGLES):
            hashes, offsets = from_list_array(batch["shingles"])
            for deletion in (False, True):
                signatures = bands.signatures(
                    ShingleSets(hashes.view(np.uint64), offsets), deletion
                )
                yield _build_postings(signatures, batch["doc_id"].to_numpy(), deletion)

    def allocate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_value_count(batches, "entries", INDEX_BATCH_SHINGLES):
            entries, offsets = batch["entries"].flatten(), lengths_to_offsets(
                batch["entries"].value_lengths().to_numpy()
            )
            fields = [
                field.to_numpy(zero_copy_only=False) for field in entries.flatten()
            ]
            probed = np.zeros(len(entries), bool)
            centrality = np.zeros(len(batch))
            for row, size in enumerate(batch["n_shingles"].to_pylist()):
                row_slice = slice(offsets[row], offsets[row + 1])
                probed[row_slice], centrality[row] = _choose_probes(
                    size, bands, *(field[row_slice] for field in fields)
                )
            flagged_entries = to_list_array(
                pa.StructArray.from_arrays(
                    [fields[0], probed], ["signature", "probed"]
                ),
                offsets,
            )
            yield pa.record_batch(
                [batch["doc_id"], centrality, flagged_entries],
                ["doc_id", "centrality", "entries"],
            )

    shared_entries = _find_shared_entries(
        sets.mapInArrow(index_batches, _POSTINGS_SCHEMA)
    )
    entries_by_set = shared_entries.groupBy("doc_id").agg(
        collect_list(struct(*shared_entries.columns[1:])).alias("entries")
    )
    schema = "doc_id long, centrality double, entries array<struct<signature: long, probed: boolean>>"
    return entries_by_set.join(
        sets.select("doc_id", "n_shingles"), "doc_id"
    ).mapInArrow(allocate_probes, schema)


def _choose_probes(
    size: int,
    bands: SizeBands,
    signatures: np.ndarray,
    band_ids: np.ndarray,
    segments: np.ndarray,
    deletion: np.ndarray,
    n_subsets: np.ndarray,
    n_deletions: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Return a mask of the shared entries a set should probe, and the mean number of other sets sharing each subset."""
    exact_costs = np.where(deletion, 0, n_subsets - 1)
    deletion_costs = np.where(deletion, n_subsets, n_deletions)
    is_empty = signatures.view(np.uint64) == empty_signatures(band_ids, segments)
    weighted_costs = np.where(is_empty, EMPTY_SUBSET_WEIGHT, 1) * [
        exact_costs,
        deletion_costs,
    ]
    probe_levels = np.zeros(len(segments), int)
    total_segments = 0
    for band in np.unique(band_ids):
        in_band, n_segments = band_ids == band, bands.n_segments[band]
        segment_costs = (
            np.bincount(segments[in_band], cost[in_band], n_segments)
            for cost in weighted_costs
        )
        probe_levels[in_band] = bands.allocate(size, band, *segment_costs)[
            segments[in_band]
        ]
        total_segments += n_segments
    probed = ((probe_levels >= 1) & (exact_costs > 0)) | (
        (probe_levels == 2) & (deletion_costs > 0)
    )
    return probed, exact_costs[~is_empty].sum() / total_segments
