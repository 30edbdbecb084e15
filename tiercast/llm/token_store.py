"""Storage for a corpus as a single stream of token ids, bit-packed to the minimum width for the vocabulary.

The stream is split into shards, and each shard into blocks of complete documents. Each block is one Parquet row.
``packed`` holds the ids, with id ``i`` in bits ``i * width`` to ``(i + 1) * width``, counting from the least
significant bit of the first byte. ``block_start`` and ``block_end`` are the block's offsets within its shard, and
``doc_ids`` and ``doc_offsets`` index the documents within the block. The manifest records the bit width and each
shard's start offset, which allows random access to any id without unpacking the preceding ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tiercast.functions.values import column
from tiercast.llm.arrays import balanced_slices, lengths_to_offsets, to_list_array
from tiercast.llm.encoders import ENCODING_BATCH_BYTES, load_encoder
from tiercast.llm.frames import WorkerBroadcast, limit_arrow_batches, text_or_empty
from tiercast.llm.texts import TextBytes, slice_by_bytes, load_uint64_windows
from tiercast.storage.versions import VersionStore

BLOCK_SCHEMA = (
    "shard int, block_start long, block_end long, first_doc_id long, last_doc_id long, "
    "doc_ids array<long>, doc_offsets array<long>, packed binary"
)
# Keep row groups small, checking their size after every block, so that filters on block offsets can prune them.
PARQUET_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def id_bit_width(vocabulary_size: int) -> int:
    return max(1, (vocabulary_size - 1).bit_length())


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Bit-pack ids of up to 32 bits. A group of eight ids fills ``width`` bytes, so each slot has a fixed bit offset."""
    groups = np.append(ids, np.zeros(-len(ids) % 8, ids.dtype)).reshape(-1, 8)
    packed = np.zeros((len(groups), width), np.uint8)
    for slot in range(8):
        first_byte, shift = divmod(slot * width, 8)
        shifted = groups[:, slot].astype(np.uint64) << shift
        for byte in range((shift + width + 7) // 8):
            packed[:, first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()[: (len(ids) * width + 7) // 8]


def unpack_ids(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Unpack the ids in ``[start, stop)`` as uint32, reading only the eight-id groups that contain them."""
    first_group = start // 8
    end_group = (stop + 7) // 8
    windows = load_uint64_windows(
        np.frombuffer(packed, np.uint8)[first_group * width : end_group * width]
    )
    ids = np.zeros((end_group - first_group, 8), "<u4")
    for slot in range(8):
        first_byte, shift = divmod(slot * width, 8)
        slot_windows = windows[first_byte::width][: len(ids)]
        ids[: len(slot_windows), slot] = (slot_windows >> shift) & (2**width - 1)
    return ids.ravel()[start - 8 * first_group : stop - 8 * first_group]


@dataclass(frozen=True)
class TokenStore:
    """Reader for a persisted token stream. The last element of ``shard_starts`` is the total token count."""

    blocks: DataFrame
    width: int
    shard_starts: list[int]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        limit_arrow_batches(spark)
        version = VersionStore(spark, path).current("token store")
        blocks_df = spark.read.schema(BLOCK_SCHEMA).parquet(version.folder)
        return cls(
            blocks_df, version.manifest["width"], version.manifest["shard_starts"]
        )

    def documents(
        self, between: tuple[int, int] | None = None, as_bytes: bool = False
    ) -> DataFrame:
        """Read all documents, or those whose id is in the inclusive range ``between``.

        The output columns are ``doc_id``, ``start`` (offset in the stream), ``n_tokens`` and ``ids``. ``ids`` is an
        array or, if ``as_bytes`` is set, a buffer of little-endian uint32 values for ``numpy.frombuffer``.
        """
        width = self.width
        shard_starts = self.shard_starts

        def unpack_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches):
                offsets = np.array(block["doc_offsets"])
                ids = unpack_ids(block["packed"], width, 0, int(offsets[-1]))
                id_bytes = TextBytes(ids.view(np.uint8), 4 * offsets)
                columns = {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": shard_starts[block["shard"]]
                    + block["block_start"]
                    + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": (
                        id_bytes.to_arrow().cast(pa.binary())
                        if as_bytes
                        else to_list_array(ids.view("<i4"), offsets)
                    ),
                }
                yield pa.record_batch(columns)

        schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
        if between is None:
            return self.blocks.mapInArrow(unpack_documents, schema)
        min_id, max_id = between
        starts_at_or_before_max = (col("first_doc_id") <= max_id) | col(
            "first_doc_id"
        ).isNull()
        blocks_df = self.blocks.filter(
            starts_at_or_before_max & (col("last_doc_id") >= min_id)
        )
        return blocks_df.mapInArrow(unpack_documents, schema).filter(
            col("doc_id").between(min_id, max_id)
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Read the tokens in ``[start, stop)``, returning one row of ``start`` and ``ids`` per overlapping block."""
        width = self.width
        shard_starts = self.shard_starts

        def unpack_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches):
                block_offset = shard_starts[block["shard"]] + block["block_start"]
                local_start = max(start - block_offset, 0)
                local_stop = min(
                    stop - block_offset, block["block_end"] - block["block_start"]
                )
                if local_start < local_stop:
                    ids = unpack_ids(
                        block["packed"], width, local_start, local_stop
                    ).view("<i4")
                    yield pa.record_batch(
                        {
                            "start": [block_offset + local_start],
                            "ids": to_list_array(ids, np.array([0, len(ids)])),
                        }
                    )

        first_shard, last_shard = np.maximum(
            np.searchsorted(shard_starts, [start, stop], "right") - 1, 0
        ).tolist()
        blocks_df = self.blocks.filter(
            col("shard").between(first_shard, last_shard)
            & (
                (col("shard") > first_shard)
                | (col("block_end") > start - shard_starts[first_shard])
            )
            & (
                (col("shard") < last_shard)
                | (col("block_start") < stop - shard_starts[last_shard])
            )
        )
        return blocks_df.drop("doc_ids", "doc_offsets").mapInArrow(
            unpack_range, "start long, ids array<int>"
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = 2**16,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> TokenStore:
    """Tokenize each full text, append ``end_id``, and write the ids in ascending order of the integer ``key_col``.

    A null or empty text is stored as ``end_id`` alone. Null keys sort first, ties are broken by text hash, and
    duplicate rows are preserved. A document longer than ``block_tokens`` gets its own block. Empty input produces an
    empty store, and other columns are ignored. An existing store is replaced only after the write completes.
    """
    spark = docs.sparkSession
    limit_arrow_batches(spark)
    encoder = load_encoder(tokenizer_path)
    if end_id < 0:
        raise ValueError("end_id must not be negative")
    width = id_bit_width(max(encoder.vocabulary_size, end_id + 1))
    broadcast_encoder = WorkerBroadcast(spark, encoder)

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in slice_by_bytes(batches, ENCODING_BATCH_BYTES):
            ids, offsets = broadcast_encoder.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            for row_start, row_stop in balanced_slices(offsets, block_tokens):
                doc_ids = batch["doc_id"][row_start:row_stop]
                token_start = offsets[row_start]
                token_stop = offsets[row_stop]
                block = {
                    "shard": pa.array([shard], pa.int32()),
                    "block_start": [tokens_written + token_start],
                    "block_end": [tokens_written + token_stop],
                    "first_doc_id": doc_ids[:1],
                    "last_doc_id": doc_ids[-1:],
                    "doc_ids": to_list_array(doc_ids, np.array([0, len(doc_ids)])),
                    "doc_offsets": [offsets[row_start : row_stop + 1] - token_start],
                    "packed": [pack_ids(ids[token_start:token_stop], width)],
                }
                yield pa.record_batch(block)
            tokens_written += len(ids)

    def write_version(folder: str) -> dict:
        sort_keys = ["doc_id", xxhash64("text")]
        input_df = docs.select(
            column(key_col).cast("long").alias("doc_id"),
            text_or_empty(text_col).alias("text"),
        )
        blocks_df = (
            input_df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(pack_shard, BLOCK_SCHEMA)
        )
        blocks_df.write.options(**PARQUET_OPTIONS).parquet(folder)
        # Safe to collect: one row per shard, and the shard count is bounded by the number of shuffle partitions.
        shard_sizes = dict(
            spark.read.schema(BLOCK_SCHEMA)
            .parquet(folder)
            .groupBy("shard")
            .max("block_end")
            .collect()
        )
        shard_starts = lengths_to_offsets(
            [
                shard_sizes.get(shard, 0)
                for shard in range(max(shard_sizes, default=0) + 1)
            ]
        )
        return {"width": width, "end_id": end_id, "shard_starts": shard_starts.tolist()}

    VersionStore(spark, path).publish(write_version)
    return TokenStore.open(spark, path)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
