"""Detect and remove documents that contain exact or approximate matches of benchmark items."""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    unhex,
    xxhash64,
)

from tiercast.llm.edit_index import EditIndex
from tiercast.llm.frames import (
    WorkerBroadcast,
    checkpoint_and_release,
    text_or_empty,
    with_text_metrics,
)
from tiercast.llm.phrase_index import PhraseIndex
from tiercast.llm.texts import TextBytes, is_alphanumeric
from tiercast.operators.columns import unique_column_name
from tiercast.operators.joins import LookupTable

MAX_PASSAGE_BYTES = 512
MAX_EDIT_RATE = 0.2

_LEAKS_TYPE = "array<struct<item_id:bigint,edit_distance:int>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "edit_distance": pa.int32()})
)


def normalise(texts: pa.Array) -> TextBytes:
    """Lowercase the texts and collapse each run of ASCII punctuation and whitespace after a word to one space."""
    lowercased = TextBytes.of(pc.utf8_lower(texts))
    in_word = is_alphanumeric(lowercased.data)
    follows_word = np.append(False, in_word)
    follows_word[lowercased.offsets] = False
    keep_mask = in_word | follows_word[:-1]
    data = np.maximum(lowercased.data * in_word, ord(" "))[keep_mask]
    return TextBytes(
        data,
        lowercased.offsets
        - np.searchsorted(np.flatnonzero(~keep_mask), lowercased.offsets),
    )


@dataclass(frozen=True)
class Decontaminator:
    """Detect benchmark contamination in documents using approximate substring matching.

    A document leaks an item if it has a substring within ``floor(edit_rate * length)`` byte edits of the item, after
    ``normalise`` is applied to both. Every reported leak is verified exactly. The index uses enough walks to reach
    ``target_recall`` at the maximum edit distance, whether the edits are single bytes, replaced words or truncated
    ends. Recall is higher for closer matches, and exact matches are always found. Items over 512 bytes are split into
    equal-length passages, and a match on any passage counts as a leak: a match of the whole item always contains one.

    Items shorter than ``min_item_bytes`` would produce false positives if edits were allowed, so they are matched
    exactly, on word boundaries. Those that also have fewer than ``min_item_words`` words, including null and empty
    items, are skipped, and a warning reports their count.

    The index is broadcast, so documents are scanned without a shuffle. A benchmark larger than ``index_bytes`` is
    hash-partitioned into shards of about that size, and the documents are scanned once per shard. Only the leaks are
    checkpointed between scans.
    """

    edit_rate: float = 0.15
    target_recall: float = 0.99
    index_bytes: int = 4 * 2**20
    seed: int = 42
    min_item_bytes: int = 32
    min_item_words: int = 2

    def __post_init__(self):
        if not 0 <= self.edit_rate <= MAX_EDIT_RATE:
            raise ValueError(f"edit_rate must lie between 0 and {MAX_EDIT_RATE}")
        if min(self.min_item_bytes, self.min_item_words) < 1:
            raise ValueError("min_item_bytes and min_item_words must be at least 1")

    def with_leaks(
        self,
        docs_df: DataFrame,
        benchmark_df: DataFrame,
        text_col: str = "text",
        output_col: str = "leaks",
    ) -> DataFrame:
        """Add ``output_col``, an array of ``(item_id, edit_distance)`` structs sorted by item ID.

        ``benchmark_df`` must have ``item_id`` and ``text`` columns. The full text of each document is searched. The
        array is empty if the text is null or empty, or if the benchmark is empty. If an item matches more than once,
        or several items share an ID, the smallest edit distance is reported. Duplicate rows are preserved, and an
        existing ``output_col`` is overwritten.
        """
        shards = (
            WorkerBroadcast(docs_df.sparkSession, shard)
            for shard in self._parts(benchmark_df)
        )
        if (first_shard := next(shards, None)) is None:
            return docs_df.withColumn(output_col, array().cast(_LEAKS_TYPE))
        scan_col, digest_col, extra_leaks_col = (
            unique_column_name(docs_df, f"_{output_col}_{suffix}")
            for suffix in ("found", "digest", "more")
        )
        scanned_df = _scan_for_leaks(docs_df, text_col, first_shard, scan_col)
        leaks = col(scan_col).leaks
        # Scan each remaining shard in a separate job, so a task holds only one shard's indexes in memory at a time.
        if extra_leak_dfs := [
            checkpoint_and_release(_find_contaminated_texts(docs_df, text_col, shard))
            for shard in shards
        ]:
            leaks_by_digest_df = (
                reduce(DataFrame.union, extra_leak_dfs)
                .groupBy("digest")
                .agg(flatten(collect_list("leaks")))
            )
            leaks_lookup = LookupTable(
                checkpoint_and_release(
                    leaks_by_digest_df.toDF(digest_col, extra_leaks_col)
                ),
                [digest_col],
            )
            scanned_df = leaks_lookup.attach(
                scanned_df.withColumn(digest_col, _digest(text_col)), "left"
            )
            leaks = concat(leaks, coalesce(extra_leaks_col, array().cast(_LEAKS_TYPE)))
        return scanned_df.withColumn(output_col, sort_array(leaks)).drop(
            scan_col, digest_col, extra_leaks_col
        )

    def drop_leaks(
        self, docs_df: DataFrame, benchmark_df: DataFrame, text_col: str = "text"
    ) -> DataFrame:
        """Filter out documents that match any benchmark item, leaving the schema unchanged."""
        leaks_col = unique_column_name(docs_df, "_leaks")
        return (
            self.with_leaks(docs_df, benchmark_df, text_col, leaks_col)
            .filter(size(leaks_col) == 0)
            .drop(leaks_col)
        )

    def _parts(
        self, benchmark_df: DataFrame
    ) -> Iterator[list[tuple[EditIndex | PhraseIndex, list[int | None]]]]:
        """Yield a list of ``(index, item_ids)`` pairs per benchmark shard, with one item ID per index entry."""
        items_df = benchmark_df.select(
            col("item_id").cast("long"), text_or_empty("text").alias("text")
        ).distinct()
        n_shards = -(
            -(items_df.agg(F.sum(octet_length("text"))).first()[0] or 0)
            // self.index_bytes
        )
        n_skipped = 0
        for shard_id in range(n_shards):
            table = items_df.filter(
                pmod(xxhash64("item_id"), lit(n_shards)) == shard_id
            ).toArrow()
            table = table.sort_by([("item_id", "ascending"), ("text", "ascending")])
            item_texts = (
                normalise(table["text"].combine_chunks()).to_arrow().to_pylist()
            )
            passages = []
            passage_ids = []
            phrases = []
            phrase_ids = []
            indexes = []
            for item_id, item_text in zip(
                table["item_id"].to_pylist(), map(bytes.rstrip, item_texts), strict=True
            ):
                if len(item_text) >= self.min_item_bytes:
                    passages += (item_passages := _passages(item_text))
                    passage_ids += [item_id] * len(item_passages)
                elif len(item_text.split()) >= self.min_item_words:
                    phrases.append(item_text)
                    phrase_ids.append(item_id)
                else:
                    n_skipped += 1
            if passages:
                indexes.append(
                    (
                        EditIndex(
                            passages, self.edit_rate, self.target_recall, self.seed
                        ),
                        passage_ids,
                    )
                )
            if phrases:
                indexes.append((PhraseIndex(phrases), phrase_ids))
            if indexes:
                yield indexes
        if n_skipped:
            skip_reason = (
                f"under {self.min_item_bytes} bytes and {self.min_item_words} words"
            )
            warnings.warn(
                f"Benchmark items not sought, being {skip_reason}: {n_skipped}",
                stacklevel=4,
            )


def _passages(item_text: bytes) -> list[bytes]:
    n_passages = -(-len(item_text) // MAX_PASSAGE_BYTES)
    return [
        item_text[
            len(item_text) * i // n_passages : len(item_text) * (i + 1) // n_passages
        ]
        for i in range(n_passages)
    ]


def _digest(text_col: str) -> Column:
    return unhex(sha2(text_or_empty(text_col), 256))


def _find_contaminated_texts(
    docs_df: DataFrame, text_col: str, broadcast_indexes: WorkerBroadcast
) -> DataFrame:
    """Return the ``digest`` and ``leaks`` of each distinct text with at least one leak."""
    contaminated_df = _scan_for_leaks(
        docs_df.select(text_or_empty(text_col).alias("text")),
        "text",
        broadcast_indexes,
        "found",
    ).filter("size(found.leaks) > 0")
    return contaminated_df.select(
        _digest("text").alias("digest"), sort_array("found.leaks").alias("leaks")
    ).distinct()


def _scan_for_leaks(
    df: DataFrame, text_col: str, broadcast_indexes: WorkerBroadcast, output_col: str
) -> DataFrame:
    def find_leaks(texts: pa.Array) -> list[pa.Array]:
        normalised = normalise(texts)
        matches_by_row = [[] for _ in range(len(texts))]
        for index, item_ids in broadcast_indexes.value:
            for row, distances in index.search(normalised).items():
                matches_by_row[row] += [
                    (item_ids[entry], distance) for entry, distance in distances.items()
                ]
        matches_by_distance_desc = (
            sorted(matches, key=lambda match: -match[1]) for matches in matches_by_row
        )
        leaks = [list(dict(matches).items()) for matches in matches_by_distance_desc]
        return [pa.array(leaks, _LEAKS_ARROW_TYPE)]

    return with_text_metrics(
        df, text_col, find_leaks, f"leaks {_LEAKS_TYPE}", into=output_col
    )
