"""Tests for the corpus pipeline. The injected insults and credentials are synthetic."""

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.brute_force import jaccard_components, pattern_secrets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_other_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tiercast.llm.frames import checkpoint_and_release

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_handles_its_target_rows_and_preserves_the_rest(
    spark, folder, table, piece_model
):
    item = pq.read_table(f"{folder}/benchmark.parquet")["text"][0].as_py()
    injected = {
        20: f"{generate_text(30, 20)} pathetic loser, stupid worthless clown",
        21: generate_text(200, 21),
        22: generate_text(200, 21) + " and three more",
        23: f"{generate_text(50, 23)} {item} {generate_text(50, 24)}",
        24: f'{generate_text(50, 25)} password = "{"x" * 14}" end',
    }
    rows = [
        (doc_id, text, None, None, 7)
        for doc_id, text in [*EDGE_CASE_ROWS, *injected.items()]
    ]
    docs = input_df = with_conflicting_columns(table(rows, DOCUMENT_SCHEMA))
    expected_ids = [doc_id for doc_id, *_ in rows]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[20], [5, 6, 22], [23], []], strict=False
    ):
        docs = checkpoint_and_release(stage(spark, docs, folder))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert sorted(map(str, expected_ids)) == sorted(
            str(row.doc_id) for row in docs.select("doc_id").collect()
        )
        assert docs.dtypes == input_df.dtypes
    assert_other_columns_preserved(docs, input_df)
    redacted = f'{generate_text(50, 25)} [SECRET]" end'
    assert docs.filter("n_chars != 7").select(
        "doc_id", "text", "n_chars"
    ).collect() == [(24, redacted, len(redacted))]

    samples = (
        corpus_pipeline.segment(spark, docs, folder).select("doc_id", "ids").collect()
    )
    processor = SentencePieceProcessor(model_file=piece_model)
    assert {row.doc_id for row in samples} == set(expected_ids)
    assert [processor.decode(row.ids) for row in samples if row.doc_id == 24] == [
        redacted
    ] * 2


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_returns_empty_output_for_empty_input(spark, data_dir, table, stage):
    assert (
        stage(
            spark,
            checkpoint_and_release(table([], DOCUMENT_SCHEMA)),
            f"{data_dir}/sf0.001",
        ).count()
        == 0
    )


def test_end_to_end_run_produces_clean_corpus(spark, folder, documents, piece_model):
    processor = SentencePieceProcessor(model_file=piece_model)
    samples = corpus_pipeline.run(spark, folder).filter("sample_no = 0").collect()
    texts = {row.doc_id: processor.decode(row.ids) for row in samples}
    assert 0.65 * len(documents) < len(texts) < 0.85 * len(documents)

    labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    toxic_ids = {row["doc_id"] for row in labels if row["toxic"]}
    assert len(toxic_ids & set(texts)) < 0.15 * len(toxic_ids)
    originals = [(doc_id, documents[doc_id]["text"]) for doc_id in texts]
    assert all(
        doc_id == component
        for doc_id, _, component in jaccard_components(originals, 5, 0.8)
    )
    items = pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
    assert not any(
        pattern_secrets(text) or any(item in text for item in items)
        for text in texts.values()
    )
