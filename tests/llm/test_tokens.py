"""Tests for token counts and the bit-packed token store, checked against the tokenizer libraries."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_other_columns_preserved,
    generate_edge_case_texts,
    generate_text,
)
from tiercast.llm import encoders, queries
from tiercast.llm.encoders import ByteLevelEncoder, load_encoder, resolve_tokenizer_path
from tiercast.llm.texts import slice_by_bytes
from tiercast.llm.token_counts import with_token_counts
from tiercast.llm.token_store import (
    TokenStore,
    id_bit_width,
    pack_ids,
    unpack_ids,
    write_token_store,
)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert np.array_equal(encoder.count(pa.array(texts)), np.diff(offsets))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def test_splitting_and_cache_eviction_preserve_token_ids(
    byte_bpe, library_ids, monkeypatch
):
    monkeypatch.setattr(encoders, "ENCODING_BATCH_BYTES", 5_000)
    monkeypatch.setattr(encoders, "MAX_REMEMBERED_PIECES", 300)
    encoder = load_encoder(byte_bpe)
    texts = [
        *generate_edge_case_texts(20_000),
        "".join(generate_edge_case_texts(5_000, seed=1)),
    ]
    assert isinstance(encoder, ByteLevelEncoder)
    assert encode_texts(encoder, texts) == list(map(library_ids, texts))


def test_non_byte_level_tokenizers_encode_whole_texts(piece_model):
    texts = generate_edge_case_texts(500)
    word_bpe = resolve_tokenizer_path("word_bpe_49k.json")
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_file(word_bpe).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert encode_texts(load_encoder(word_bpe), texts) == expected
    assert encode_texts(load_encoder(piece_model), texts) == SentencePieceProcessor(
        model_file=piece_model
    ).encode(texts)


def test_batches_are_balanced_by_bytes():
    batches = slice_by_bytes(
        [pa.array(["aaaa", None, "bbbb", "cc", "d" * 50, "é" * 4, ""])], size=8
    )
    assert [batch.to_pylist() for batch in batches] == [
        ["aaaa", None, "bbbb"],
        ["cc"],
        ["d" * 50],
        ["é" * 4, ""],
    ]


def test_token_counts_handle_edge_case_rows(odd_docs, byte_bpe, library_ids):
    counts_df = with_token_counts(odd_docs, byte_bpe, limit=1)
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit"),
        [(*row, row[2] > 1) for row in expected],
    )
    assert_other_columns_preserved(counts_df, odd_docs, ["n_tokens"])
    assert with_token_counts(odd_docs.limit(0), byte_bpe).count() == 0


def test_filtering_on_token_count_evaluates_udf_once(odd_docs, byte_bpe):
    plan = get_physical_plan(
        with_token_counts(odd_docs, byte_bpe).filter("NOT over_limit")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_matches_integer_arithmetic(width):
    ids = np.append(
        np.random.default_rng(width).integers(0, 2**width, 42), 2**width - 1
    )
    packed = pack_ids(ids, width)
    expected_int = sum(int(value) << width * i for i, value in enumerate(ids))
    assert packed == expected_int.to_bytes((43 * width + 7) // 8, "little")
    for start, stop in [(0, 43), (0, 0), (7, 9), (8, 16), (42, 43), (13, 41)]:
        assert (
            unpack_ids(packed, width, start, stop).tolist() == ids[start:stop].tolist()
        )


def test_bit_width_is_minimal_for_vocab_size():
    assert [
        id_bit_width(vocab_size)
        for vocab_size in (1, 2, 3, 32_000, 32_768, 32_769, 50_257)
    ] == [1, 1, 2, 15, 15, 16, 16]


def test_token_store_handles_edge_case_rows(
    odd_docs, byte_bpe, library_ids, tmp_path, many_partitions
):
    store = write_token_store(
        odd_docs, str(tmp_path), byte_bpe, end_id=2, block_tokens=200
    )
    stored_rows = store.documents().orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [None, -7, 1, 2, 3, 4, 5, 5, 6, 8, 9]
    assert [row.ids for row in stored_rows] == [
        [*library_ids(dict(EDGE_CASE_ROWS)[row.doc_id]), 2] for row in stored_rows
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == [
        *(row.start for row in stored_rows[1:]),
        store.shard_starts[-1],
    ]
    assert sorted(row.doc_id for row in store.documents(between=(-7, 2)).collect()) == [
        -7,
        1,
        2,
    ]

    empty_store = write_token_store(
        odd_docs.limit(0), str(tmp_path), byte_bpe, end_id=2
    )
    assert empty_store.documents().count() == empty_store.tokens(0, 10).count() == 0


def test_token_store_supports_random_access_with_15_bit_ids(
    spark, table, piece_model, tmp_path, many_partitions
):
    rows = [(doc_id, generate_text(doc_id % 40, doc_id)) for doc_id in range(300)]
    write_token_store(
        table(rows[::-1]), str(tmp_path), piece_model, end_id=2, block_tokens=256
    )
    store = TokenStore.open(spark, str(tmp_path))
    processor = SentencePieceProcessor(model_file=piece_model)
    stream = [token for _, text in rows for token in (*processor.encode(text), 2)]
    n_blocks, n_bytes = store.blocks.selectExpr(
        "count(*)", "sum(length(packed))"
    ).first()
    assert (
        store.width == 15
        and len(store.shard_starts) > 3
        and 0 <= n_bytes - len(stream) * 15 / 8 < n_blocks
    )
    for start, stop in [
        (0, 1),
        (777, 778),
        (1001, 9003),
        (len(stream) - 3, len(stream) + 50),
        (5, 5),
    ]:
        parts = store.tokens(start, stop).orderBy("start").collect()
        assert [token for part in parts for token in part.ids] == stream[start:stop]
    assert "GreaterThanOrEqual(shard" in get_physical_plan(store.tokens(1001, 9003))


def test_token_count_and_digest_queries_match_reference(
    spark, folder, documents, library_ids
):
    counts, digests, start = [], [], 0
    for row in documents:
        ids = library_ids(row["text"])
        counts.append(
            (row["doc_id"], len(row["text"].encode()), len(ids), len(ids) > 512)
        )
        digests.append(
            (
                row["doc_id"],
                start,
                len(ids) + 1,
                zlib.crc32(np.array([*ids, 2], "<u4").tobytes()),
            )
        )
        start += len(ids) + 1
    assert_rows_equal(queries.token_counts(spark, folder), counts)
    assert_rows_equal(queries.packed_token_digests(spark, folder), digests)
