"""Tests for segmentation sampling, checked against exact distributions for short texts and the SentencePiece decoder."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.helpers import assert_rows_equal, get_physical_plan, collect_sorted_rows
from tests.llm.brute_force import enumerate_segmentations
from tests.llm.corpus import EDGE_CASE_ROWS, generate_edge_case_texts, generate_text
from tiercast.llm import queries
from tiercast.llm.piece_lattice import PieceVocabulary
from tiercast.llm.segmentation import sample_segmentations, with_decoded_text

ALPHA = 0.2


@pytest.fixture(scope="module")
def processor(piece_model):
    return SentencePieceProcessor(model_file=piece_model)


@pytest.fixture(scope="module")
def distribution(piece_model, processor):
    log_probs = PieceVocabulary(Path(piece_model).read_bytes()).log_probs

    def compute_distribution(text):
        segmentations = enumerate_segmentations(processor.normalize(text), processor)
        weights = np.exp([ALPHA * log_probs[list(ids)].sum() for ids in segmentations])
        return dict(zip(segmentations, weights / weights.sum(), strict=True))

    return compute_distribution


def test_large_k_returns_every_segmentation_once(table, piece_model, distribution):
    expected = distribution("the cat")
    samples = sample_segmentations(
        table([(1, "the cat")]), piece_model, k=len(expected) + 5, alpha=ALPHA
    ).collect()
    assert (
        sorted(row.sample_no for row in samples) == list(range(len(expected)))
        and len(expected) > 30
    )
    assert {tuple(row.ids): np.exp(row.log_prob) for row in samples} == pytest.approx(
        expected
    )
    assert all(row.log_inclusion == 0 for row in samples)


def test_sample_frequencies_match_sampling_without_replacement(
    spark, piece_model, distribution
):
    n, probs = 20_000, distribution("to be")
    docs_df = spark.range(n).selectExpr("id AS doc_id", "'to be' AS text")
    samples = (
        sample_segmentations(docs_df, piece_model, k=3, alpha=ALPHA)
        .toArrow()
        .to_pylist()
    )
    first_counts, second_counts = (
        Counter(tuple(row["ids"]) for row in samples if row["sample_no"] == sample_no)
        for sample_no in (0, 1)
    )
    for ids, prob in probs.items():
        second_prob = sum(
            other_prob * prob / (1 - other_prob)
            for other_ids, other_prob in probs.items()
            if other_ids != ids
        )
        assert first_counts[ids] == pytest.approx(
            n * prob, abs=4.5 * (n * prob) ** 0.5 + 1
        )
        assert second_counts[ids] == pytest.approx(
            n * second_prob, abs=4.5 * (n * second_prob) ** 0.5 + 1
        )
    estimate = (
        sum(
            row["n_pieces"] * np.exp(row["log_prob"] - row["log_inclusion"])
            for row in samples
        )
        / n
    )
    assert estimate == pytest.approx(
        sum(len(ids) * prob for ids, prob in probs.items()), rel=0.02
    )


def test_samples_depend_on_key_and_seed_but_not_partitioning(table, piece_model):
    docs_df = table([(doc_id, generate_text(80, doc_id % 20)) for doc_id in range(60)])
    samples_df = sample_segmentations(docs_df, piece_model, k=4)
    assert "Exchange" not in get_physical_plan(samples_df)
    assert collect_sorted_rows(samples_df) == collect_sorted_rows(
        sample_segmentations(docs_df.repartition(7), piece_model, k=4)
    )
    assert samples_df.select("ids").distinct().count() == 240
    assert (
        sample_segmentations(docs_df, piece_model, k=4, seed=1)
        .intersect(samples_df)
        .count()
        == 0
    )


def test_edge_case_texts_round_trip_losslessly(table, piece_model, processor):
    texts = [*generate_edge_case_texts(1500), "中" * 500, " " * 700, "é" * 301]
    samples = with_decoded_text(
        sample_segmentations(table(enumerate(texts)), piece_model, k=3), piece_model
    ).collect()
    assert {row.doc_id for row in samples} == set(range(len(texts)))
    assert len({(row.doc_id, *row.ids) for row in samples}) == len(samples)
    assert all(
        row.lossless and row.text == texts[row.doc_id] == processor.decode(row.ids)
        for row in samples
    )


def test_sampling_handles_edge_case_rows(odd_docs, table, piece_model, processor):
    samples = sample_segmentations(odd_docs, piece_model).collect()
    assert Counter(row.doc_id for row in samples) == {
        doc_id: 2 for doc_id, _ in EDGE_CASE_ROWS
    } | {1: 1, 2: 1, 5: 4}
    assert all(
        processor.decode(row.ids) == (dict(EDGE_CASE_ROWS)[row.doc_id] or "")
        for row in samples
    )
    assert len({tuple(row.ids) for row in samples if row.doc_id == 5}) == 2
    assert all(-np.inf < row.log_inclusion <= 0 for row in samples)
    assert sample_segmentations(odd_docs.limit(0), piece_model).count() == 0
    assert not sample_segmentations(table([(1, "a▁b")]), piece_model).first().lossless


def test_decoding_handles_edge_case_ids(table, piece_model, processor):
    truncated_ids = processor.encode("a 📱\U000e0041")[:-1]
    ids_df = table(
        [(None,), ([],), ([1, None, *processor.encode("hi"), 2],), (truncated_ids,)],
        "ids array<int>",
    )
    decoded_df = with_decoded_text(ids_df, piece_model).select("text")
    assert_rows_equal(
        decoded_df, [("",), ("",), ("hi",), (processor.decode(truncated_ids),)]
    )


def test_sampled_segmentations_query_returns_distinct_lossless_samples(
    spark, folder, documents, processor
):
    samples = queries.sampled_segmentations(spark, folder).toArrow().to_pylist()
    assert (
        len({(row["doc_id"], *row["ids"]) for row in samples})
        == len(samples)
        == 2 * len(documents)
    )
    assert all(
        processor.decode(row["ids"]) == documents[row["doc_id"]]["text"]
        for row in samples
    )
