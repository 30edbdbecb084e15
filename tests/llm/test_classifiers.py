"""Tests for the toxicity and language classifiers, using held-out accuracy. The insults and languages are synthetic."""

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.helpers import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_other_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tiercast.llm import queries
from tiercast.llm.language import ByteConvNet, LanguageModel, loss_gradients
from tiercast.llm.samples import draw_labelled_sample
from tiercast.llm.toxicity import FtrlClassifier, ToxicityModel

ALPHABETS = {"low": "abcdefghij", "high": "ghijklmnop", "accented": "abcghiéöñ"}
COMMENT_SCHEMA = "doc_id long, text string, toxic int"


def remark(key):
    """Build a labelled comment containing 'you' and 'dull'. Only the skip-gram 'you <word> dull' is toxic."""
    phrase = (
        f"You {generate_text(1, key)} DULL!"
        if key % 4 == 0
        else f"dull {generate_text(1, key)} you"
    )
    return (
        key,
        f"{generate_text(15, -key)} {phrase} {generate_text(15, key + 0.5)}",
        int(key % 4 == 0),
    )


@pytest.fixture(scope="module")
def remarks(table):
    rows = [
        *map(remark, range(400)),
        (None, None, 0),
        (400, "x", None),
        (401, "y", 7),
        remark(0),
    ]
    return with_conflicting_columns(table(rows, COMMENT_SCHEMA))


@pytest.fixture(scope="module")
def toxicity(remarks):
    return FtrlClassifier().fit(remarks, remarks)


@pytest.fixture(scope="module")
def languages(table):
    rows = [
        (generate_text(30, n, letters=letters), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(20)
    ]
    rows += [(None, "low"), ("123", "digits"), ("unlabelled", None), rows[0]]
    return ByteConvNet(steps=120).fit(
        with_conflicting_columns(table(rows, "text string, lang string"))
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    columns = [
        "id AS key",
        "if(id < 40, 'rare', 'common') AS label",
        "lpad(id, 100, 'x') AS text",
    ]
    df = spark.range(6000).selectExpr(*columns)
    examples = df.drop("key")
    sample = draw_labelled_sample(
        examples.union(examples), max_rows=200, max_bytes=10**6, seed=1
    )
    assert Counter(sample.labels) == {"rare": 40, "common": 160}
    assert sample.rates == pytest.approx({"rare": 1, "common": 160 / 5960})
    assert (
        draw_labelled_sample(examples.repartition(5), 200, 10**6, seed=1).texts
        == sample.texts
    )
    assert Counter(
        draw_labelled_sample(examples, 200, max_bytes=3000, seed=1).labels
    ) == {"rare": 15, "common": 15}
    joined_sample = draw_labelled_sample(
        df.drop("label"), 200, 10**6, seed=1, labels=df.drop("text")
    )
    assert (joined_sample.texts, joined_sample.labels) == (sample.texts, sample.labels)


def test_toxicity_model_learns_skip_gram_with_sparse_weights(toxicity, table):
    test_df = table(map(remark, range(1000, 1200)), COMMENT_SCHEMA)
    assert toxicity.score(test_df).where("predicted != toxic").count() == 0
    assert_rows_equal(
        toxicity.drop_toxic(test_df), collect_sorted_rows(test_df.where("toxic = 0"))
    )
    assert 0 < len(toxicity.weights) < 50


def test_toxicity_model_detects_unseen_inflections_by_stem(table):
    def make_row(key):
        insult = f"blockhead{generate_text(1, key)}" if key % 4 == 0 else ""
        return (
            key,
            f"{generate_text(15, -key)} {insult} {generate_text(15, key + 0.5)}",
            int(bool(insult)),
        )

    train_df, test_df = (
        table(map(make_row, keys), COMMENT_SCHEMA)
        for keys in (range(1, 100), range(100, 300))
    )
    assert (
        FtrlClassifier()
        .fit(train_df, train_df)
        .score(test_df)
        .where("predicted != toxic")
        .count()
        == 0
    )


@pytest.mark.parametrize(
    "rows",
    [[(1, "you fool", 1)], [(1, None, 1), (2, "fine", 0)], [(1, "fool fool", 1)]],
)
def test_tiny_training_set_yields_valid_probabilities(table, rows):
    train_df = table(rows, COMMENT_SCHEMA)
    assert all(
        0 < row.score < 1
        for row in FtrlClassifier().fit(train_df, train_df).score(train_df).collect()
    )


def test_toxicity_model_is_unchanged_by_repartitioning_and_save_load(
    spark, toxicity, remarks, tmp_path
):
    FtrlClassifier().fit(remarks.repartition(7), remarks).save(spark, str(tmp_path))
    loaded = ToxicityModel.load(spark, str(tmp_path))
    assert np.array_equal(loaded.hashes, toxicity.hashes) and np.array_equal(
        loaded.weights, toxicity.weights
    )


def test_toxicity_scoring_handles_edge_case_rows(toxicity, odd_docs, remarks):
    scored = toxicity.score(odd_docs)
    rows = scored.select("doc_id", "score", "predicted").collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.3 and row.predicted == 0 for row in rows
    )
    intercept_score = 1 / (1 + np.exp(-toxicity.intercept))
    assert [row.score for row in rows if row.doc_id in (1, 2, 3)] == pytest.approx(
        [intercept_score] * 3
    )
    assert_other_columns_preserved(scored, odd_docs, ["score", "predicted"])
    assert toxicity.score(odd_docs.limit(0)).count() == 0
    assert FtrlClassifier().fit(remarks, remarks.limit(0)).drop_toxic(
        odd_docs
    ).count() == len(EDGE_CASE_ROWS)


def test_toxicity_held_out_recall_and_false_positive_rate(spark, data_dir):
    sf_dir = f"{data_dir}/sf0.1"
    result = queries.toxicity_scores(spark, sf_dir).toPandas()
    assert len(result) == 10_000 and (result.predicted == (result.score >= 0.3)).all()
    assert list(result.held_out) == [
        zlib.crc32(str(key).encode()) % 4 == 2 for key in result.doc_id
    ]
    flagged = (
        result[result.held_out]
        .merge(pd.read_parquet(f"{sf_dir}/labels.parquet"))
        .groupby("toxic")
        .predicted
    )
    assert flagged.mean()[1] >= 0.9 and flagged.mean()[0] <= 0.005


def test_loss_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    layers = [rng.normal(size=shape) for shape in [(2, 256, 5), (5, 3), (3,)]]
    windows = rng.integers(1, 9, (6, 12), np.uint8)
    labels = rng.integers(0, 3, 6)

    def loss(filters, weights, biases):
        padded = np.pad(windows, ((0, 0), (0, 1)))
        pooled = np.maximum(
            (filters[0][padded[:, :-1]] + filters[1][padded[:, 1:]]).max(axis=1), 0
        )
        logits = pooled @ weights + biases
        return np.mean(
            np.logaddexp.reduce(logits, axis=1) - logits[np.arange(6), labels]
        )

    for layer_idx, gradient in enumerate(loss_gradients(*layers, windows, labels)):
        step = 1e-6 * rng.normal(size=gradient.shape)
        perturbed = [
            layer + step if i == layer_idx else layer for i, layer in enumerate(layers)
        ]
        assert loss(*perturbed) - loss(*layers) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_language_prediction_uses_full_text(spark, languages, table, tmp_path):
    rows = [
        (generate_text(12, "new", letters=letters).upper(), lang)
        for lang, letters in ALPHABETS.items()
    ]
    rows.append(
        (
            generate_text(3000, 1, letters=ALPHABETS["low"])
            + generate_text(6000, 2, letters=ALPHABETS["high"]),
            "high",
        )
    )
    languages.save(spark, str(tmp_path))
    predicted = (
        LanguageModel.load(spark, str(tmp_path))
        .predict(table(rows, "text string, lang string"))
        .collect()
    )
    assert languages.languages == sorted(ALPHABETS) and all(
        row.lang_pred == row.lang for row in predicted
    )
    assert min(row.score for row in predicted) == pytest.approx(2 / 3, abs=0.03)


def test_language_prediction_handles_edge_case_rows(languages, odd_docs, table):
    predicted = languages.predict(odd_docs)
    rows = predicted.select("doc_id", "lang_pred", "score").collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert sorted(
        (row.doc_id, row.score) for row in rows if row.lang_pred == "und"
    ) == [(1, 0), (2, 0), (3, 0)]
    assert languages.predict(table([(1, "12 + 3 … 📱")])).first().lang_pred == "und"
    assert_other_columns_preserved(predicted, odd_docs, ["lang_pred", "score"])
    assert languages.predict(odd_docs.limit(0)).count() == 0
    for rows, expected in [([], "und"), ([("some words", "only")], "only")]:
        model = ByteConvNet().fit(table(rows, "text string, lang string"))
        assert model.predict(table([(1, "other text")])).first().lang_pred == expected


def test_language_held_out_accuracy(spark, folder, documents):
    result = (
        queries.language_predictions(spark, folder)
        .toPandas()
        .merge(pd.DataFrame(documents))
    )
    assert list(result.held_out) == [
        zlib.crc32(str(key).encode()) % 5 == 0 for key in result.doc_id
    ]
    assert (
        len(result) == len(documents)
        and (result.lang_pred == result.lang)[result.held_out].mean() >= 0.98
    )
