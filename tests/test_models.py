"""Tests for classifiers and model artifacts on small datasets."""

import json
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import ExactLogistic, ExactTwoClassLogistic, fit_exact_logistic
from tests.helpers import assert_rows_equal, get_physical_plan
from tiercast.models import (
    Artifact,
    LinearModel,
    LogisticRegression,
    NearestMean,
    Signature,
    grouped,
    load_artifact,
    logistic,
    newton,
    save_artifact,
    trees,
)
from tiercast.models.grouped import fit_per_group
from tiercast.models.linear import predict_by_partition
from tiercast.models.training import training_set
from tiercast.plans.comparison import compare_models
from tiercast.plans.scoring import build_prediction_table, score_table
from tiercast.storage.tables import read_latest_version

NAN, INF = float("nan"), float("inf")
FEATURES = ["size.cm", "the `weight`", "noise", "constant"]


def make_clusters(n_rows=300, labels=(2, 10, 30), spread=0.6, seed=0):
    rng = np.random.default_rng(seed)
    class_idx = rng.integers(len(labels), size=n_rows)
    values = np.column_stack(
        [3.0 * class_idx, 3.0 * (class_idx % 2), np.zeros(n_rows)]
    ) + rng.normal(0, spread, (n_rows, 3))
    return pd.DataFrame(values, columns=FEATURES[:3]).assign(
        constant=0.1, label=np.array(labels)[class_idx]
    )


def make_rings(n_rows, seed):
    values = np.random.default_rng(seed).normal(size=(n_rows, 2))
    return pd.DataFrame(values, columns=["x", "y"]).assign(
        label=np.digitize(np.hypot(*values.T), [0.9, 1.5])
    )


def accuracy(model, df):
    return model.predict(df).selectExpr("avg(int(predicted = label))").first()[0]


@pytest.mark.parametrize(
    "rows, schema, message",
    [
        ([(None, 0), (1.0, 1)], "x double, label int", "infinite values: x"),
        ([(INF, 0), (1.0, 1)], "x double, label int", "infinite values: x"),
        ([(0.0, None), (1.0, 1)], "x double, label int", "no value in label"),
        ([], "x double, label int", "no rows"),
        ([("a", 0)], "x string, label int", "not numeric: x"),
        ([(1.0, 0)], "X double, label int", "feature columns: x"),
        ([(1.0, 0)], "x double, Label int", "target column: label"),
    ],
)
def test_fit_rejects_invalid_input(spark, rows, schema, message):
    with pytest.raises(ValueError, match=message):
        LogisticRegression().fit(spark.createDataFrame(rows, schema), ["x"], "label")


def fit_regression(df, **params):
    with training_set(df, FEATURES, "label") as training_data:
        return logistic.fit_together(training_data, [LogisticRegression(**params)])[0]


@pytest.mark.parametrize(
    "arrangement", ["shuffled", "sorted by class", "sorted by a feature"]
)
@pytest.mark.parametrize("spread, c", [(2.0, 1.0), (0.2, 100.0)])
def test_logistic_regression_matches_reference_across_partitions(
    spark, monkeypatch, arrangement, spread, c
):
    monkeypatch.setattr(newton, "MIN_ROWS_PER_TASK", 1)
    pdf = make_clusters(600, spread=spread)
    pdf.loc[0, "noise"] = 1e6
    sort_cols = {
        "shuffled": [],
        "sorted by class": ["label"],
        "sorted by a feature": ["size.cm"],
    }[arrangement]
    records = pdf.sort_values(sort_cols).to_dict("records")
    fit = fit_regression(
        spark.createDataFrame(spark.sparkContext.parallelize(records, 20)), c=c
    )
    reference = ExactLogistic(pdf[FEATURES], pdf.label, c)
    assert fit.objective == pytest.approx(reference.objective, rel=1e-6)
    assert fit.objective == pytest.approx(
        reference.objective_at(fit.model.weights, fit.model.intercepts), rel=1e-9
    )


@pytest.mark.parametrize("c", [0.01, 1.0, 100.0])
@pytest.mark.parametrize("distance", [0.3, 3, 3_000])
def test_newton_search_converges_from_any_initial_point(c, distance):
    for seed in range(20):
        pdf = make_clusters(spread=0.3 + seed % 3, seed=seed)
        reference = ExactLogistic(pdf[FEATURES], pdf.label, c)
        design = logistic.with_intercept(reference.z)
        penalty = logistic.softmax_penalty(3, len(FEATURES))
        problem = newton.OptimisationProblem(
            None, logistic.softmax_loss, penalty, c, len(pdf), 3, logistic.TOLERANCE, 50
        )
        search = newton.NewtonSearch(
            problem, np.random.default_rng(seed).normal(0, distance, len(penalty))
        )
        while not search.done:
            search.advance(problem.terms(design, reference.y, search.trial))
        assert search.objective == pytest.approx(reference.objective, rel=1e-6)


def test_warm_start_from_local_solutions_reduces_passes(spark, monkeypatch):
    monkeypatch.setattr(newton, "MIN_ROWS_PER_TASK", 1_000)
    df = spark.createDataFrame(make_clusters(4_000, spread=1.0))

    def count_passes():
        with patch.object(newton, "_terms_at", wraps=newton._terms_at) as terms_spy:
            fit_regression(df)
        return terms_spy.call_count

    warm_start_passes = 1 + count_passes()
    monkeypatch.setattr(newton, "_local_solutions", lambda problems: lambda blocks: {})
    assert warm_start_passes < count_passes()


def test_logistic_regression_converges_with_conflicting_local_solutions(
    spark, monkeypatch
):
    monkeypatch.setattr(newton, "MIN_ROWS_PER_TASK", 1)
    records = [
        (centre + n / 100, int(n * sign > 0))
        for centre, sign in ((0, 1), (90, -1))
        for n in range(-70, 30)
    ]
    pdf = pd.DataFrame(records, columns=["noise", "label"]).reindex(
        columns=[*FEATURES, "label"], fill_value=0.0
    )
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(pdf.to_dict("records"), 2)
    )
    reference = ExactLogistic(pdf[FEATURES], pdf.label, c=1e4)
    assert fit_regression(df, c=1e4).objective == pytest.approx(
        reference.objective, rel=1e-6
    )


def test_mllib_fallback_for_wide_data_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_NEWTON_PARAMETERS", 0)
    pdf = make_clusters(spread=2.0)
    fit = fit_regression(spark.createDataFrame(pdf), c=0.5)
    reference = ExactLogistic(pdf[FEATURES], pdf.label, 0.5)
    assert fit.objective == pytest.approx(reference.objective, rel=1e-5)
    np.testing.assert_allclose(fit.model.weights, reference.weights, atol=1e-3)


@pytest.mark.parametrize("max_newton_parameters", [0, 1_000])
def test_binary_fit_uses_single_weight_vector_unless_multinomial(
    spark, monkeypatch, max_newton_parameters
):
    monkeypatch.setattr(logistic, "MAX_NEWTON_PARAMETERS", max_newton_parameters)
    pdf = make_clusters(80, labels=("no", "yes"), spread=2.0)
    binomial_fit, multinomial_fit = (
        fit_regression(spark.createDataFrame(pdf), multinomial=flag)
        for flag in (False, True)
    )
    reference = ExactTwoClassLogistic(pdf[FEATURES], pdf.label)
    assert (
        binomial_fit.objective == pytest.approx(reference.objective, rel=1e-5)
        and not binomial_fit.model.weights[0].any()
    )
    np.testing.assert_allclose(
        binomial_fit.model.weights[1:], reference.weights, atol=1e-3
    )
    assert multinomial_fit.objective == pytest.approx(
        ExactLogistic(pdf[FEATURES], pdf.label).objective, rel=1e-5
    )


@pytest.mark.parametrize("last_labels", [(2, 10, 30), (10, 30)])
def test_predict_by_partition_scores_each_row_with_matching_model(spark, last_labels):
    train_pdfs = [
        make_clusters(spread=3.0),
        make_clusters(labels=last_labels, spread=3.0, seed=1),
    ]
    models = [
        LogisticRegression().fit(spark.createDataFrame(pdf), FEATURES, "label")
        for pdf in train_pdfs
    ]
    df = spark.createDataFrame(
        make_clusters(spread=3.0, seed=2).assign(part=[0, 1] * 150)
    )
    expected = [
        row
        for i, model in enumerate(models)
        for row in model.predict(df.where(df.part == i)).collect()
    ]
    assert_rows_equal(predict_by_partition(df, models, "part"), expected)
    assert ("Arrow" in get_physical_plan(predict_by_partition(df, models, "part"))) == (
        len(last_labels) == 2
    )


def test_logistic_regression_warns_at_iteration_limit(spark):
    with pytest.warns(RuntimeWarning, match="iteration limit"):
        fit_regression(spark.createDataFrame(make_clusters()), max_iterations=1)


@pytest.mark.parametrize("max_rows_in_task", [0, 50, 1000])
def test_fit_per_group_matches_reference_in_single_task_and_distributed_modes(
    spark, monkeypatch, max_rows_in_task
):
    monkeypatch.setattr(grouped, "BLOCK_ROWS", 20 if max_rows_in_task else 150)
    groups = {
        None: make_clusters(200, spread=2.0),
        "hot": make_clusters(400, spread=2.0, seed=1),
        "Hot": make_clusters(30, labels=(10, 30), seed=2),
        "": make_clusters(5, labels=(2,)),
        "one row": make_clusters(1),
    }
    df = spark.createDataFrame(
        pd.concat(pdf.assign(maker=maker) for maker, pdf in groups.items())
    )
    fits = fit_per_group(
        df, "maker", FEATURES, "label", max_rows_in_task=max_rows_in_task
    ).collect()
    assert len(fits) == len(groups)
    for fit in fits:
        pdf = groups[fit.maker]
        reference = fit_exact_logistic(pdf[FEATURES], pdf.label)
        assert (fit.n_rows, fit.classes) == (len(pdf), list(reference.classes))
        assert fit.objective == pytest.approx(reference.objective, rel=1e-6)
        assert fit.objective == pytest.approx(
            reference.objective_at(fit.weights, fit.intercepts)
        )
        assert fit.train_accuracy == pytest.approx(
            np.mean(reference.predict(pdf[FEATURES]) == pdf.label)
        )
        np.testing.assert_allclose(
            [fit.means, fit.scales], [reference.mean, reference.scale]
        )


@pytest.mark.parametrize("max_rows_in_task", [0, 1000])
@pytest.mark.parametrize("faulty", [(1, None, 0), (1, 1.0, None)])
def test_fit_per_group_rejects_null_feature_or_label(spark, max_rows_in_task, faulty):
    df = spark.createDataFrame(
        [(1, 0.0, 0), (1, 2.0, 1), faulty], "maker int, x double, label int"
    )
    with pytest.raises(
        Exception, match="missing label or a feature that is not finite"
    ):
        fit_per_group(
            df, "maker", ["x"], "label", max_rows_in_task=max_rows_in_task
        ).collect()


def test_tree_splits_minimise_impurity_over_candidate_features():
    rng = np.random.default_rng(0)
    bins = rng.integers(6, size=(300, 5), dtype=np.uint8)
    weights = rng.integers(1, 4, size=300)
    labels = (bins[:, 0] + bins[:, 1] + rng.integers(3, size=300)) // 5
    params = trees.TreeParams(
        1,
        n_features=5,
        n_classes=3,
        n_bins=6,
        features_per_split=2,
        min_leaf_rows=4,
        max_depth=7,
    )
    root = np.array([(1, trees.OPEN_NODE, 0, 0)], trees.node_dtype(3))
    sample = trees.Sample.of(bins, labels, weights)
    tree = root
    while (is_open := tree["feature"] == trees.OPEN_NODE).any():
        candidates = trees.candidates(tree[is_open], params, tree_no=0)
        histogram = trees.build_histogram(
            sample.moved_to(
                trees.find_leaf_indices(tree, bins, sample.offsets), is_open
            ),
            candidates,
            params,
        )
        tree = trees.upsert_nodes(
            tree,
            np.concatenate(trees.split(tree[is_open], candidates, histogram, params)),
        )

    def gini_impurity(*masks):
        counts = [np.bincount(labels[mask], weights[mask], 3) for mask in masks]
        return (
            sum(c.sum() - c @ c / c.sum() for c in counts)
            if min(c.sum() for c in counts) >= 4
            else np.inf
        )

    node_masks = {1: np.ones(300, bool)}
    leaf_indices = trees.find_leaf_indices(tree, bins, sample.offsets)
    impurity_decrease = np.zeros(5)
    for node_idx, (node_id, feature, split_bin, counts) in enumerate(tree):
        in_node = node_masks[node_id]
        assert list(counts) == list(np.bincount(labels[in_node], weights[in_node], 3))
        candidates = trees.candidates(tree[[node_idx]], params, 0).ravel()
        min_impurity = min(
            gini_impurity(in_node & (bins[:, f] <= b), in_node & (bins[:, f] > b))
            for f in candidates
            for b in range(6)
        )
        if feature == trees.LEAF_NODE:
            assert (leaf_indices[in_node] == node_idx).all()
            assert node_id >= 2**7 or min_impurity >= gini_impurity(in_node) - 1e-9
        else:
            child_masks = in_node & (bins[:, feature] <= split_bin), in_node & (
                bins[:, feature] > split_bin
            )
            node_masks[2 * node_id], node_masks[2 * node_id + 1] = child_masks
            assert feature in candidates and gini_impurity(
                *child_masks
            ) == pytest.approx(min_impurity)
            impurity_decrease[feature] += gini_impurity(in_node) - min_impurity
    np.testing.assert_allclose(
        trees.compute_impurity_decrease(tree, 5), impurity_decrease
    )


def test_bootstrap_count_mean_and_variance_match_row_weights():
    block = trees.Sample.of(
        np.zeros((3, 1), np.uint8), np.zeros(3), np.array([1, 1, 50])
    )
    samples = [
        trees.bootstrap_block(block, trees.TreeParams(*[1] * 7), tree_idx, block_no=0)
        for tree_idx in range(4000)
    ]
    draws = np.array(
        [np.bincount(sample.offsets, sample.weights, 3) for sample in samples]
    )
    np.testing.assert_allclose(
        [draws.mean(axis=0), draws.var(axis=0)], [[1, 1, 50]] * 2, rtol=0.1
    )


def make_threshold_artifact(name="threshold"):
    """Build an artifact that predicts class 5 for ram < 10 and class 9 for ram > 10, with tied scores at 10."""
    arrays = [[0.0, 10.0], [1.0, 2.0], [[0.0, -1.0], [0.0, 1.0]], [0.0, 0.0]]
    return Artifact(
        LinearModel(Signature(("blue", "ram"), (5, 9)), *map(np.array, arrays)),
        name,
        "tier",
    )


def test_scoring_matches_features_case_sensitively_and_breaks_ties_by_lowest_class(
    spark,
):
    df = spark.createDataFrame(
        [(1, 99, 9, 0), (2, 0, 10, 0), (3, 0, 11, 0)],
        "id long, RAM int, ram int, blue int",
    )
    assert_rows_equal(
        score_table(df, make_threshold_artifact(), ["id"]), [(1, 5), (2, 5), (3, 9)]
    )
    with pytest.raises(ValueError, match="feature columns: blue, ram$"):
        score_table(spark.createDataFrame([(1,)], "RAM int"), make_threshold_artifact())


def test_build_prediction_table_generates_ids_when_missing(spark, many_partitions):
    df = spark.createDataFrame(
        [(30 - n, n, 0) for n in range(30)], "line int, ram int, blue int"
    )
    assert_rows_equal(
        build_prediction_table(df, make_threshold_artifact(), ["line"]),
        [(n, 9 if n < 20 else 5) for n in range(1, 31)],
    )
    assert_rows_equal(
        build_prediction_table(
            df.selectExpr("*", "7L AS id").limit(1), make_threshold_artifact()
        ),
        [(7, 5)],
    )
    with pytest.raises(ValueError, match="needs an order"):
        build_prediction_table(df, make_threshold_artifact())


def test_load_artifact_handles_glob_characters_in_path(spark, tmp_path):
    save_artifact(spark, make_threshold_artifact(), str(tmp_path / "a [b]"))
    assert load_artifact(spark, str(tmp_path / "a [b]")).name == "threshold"


def test_save_artifact_adds_version_and_load_skips_partial_writes(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_artifact(spark, str(tmp_path))
    save_artifact(spark, make_threshold_artifact("first"), str(tmp_path))
    (tmp_path / "v00000002/model").mkdir(parents=True)
    assert load_artifact(spark, str(tmp_path)).name == "first"
    assert (
        save_artifact(spark, make_threshold_artifact("second"), str(tmp_path)).number
        == 3
    )
    assert [
        load_artifact(spark, str(tmp_path), version=version).name
        for version in (None, 1)
    ] == ["second", "first"]
    with pytest.raises(RuntimeError, match="Fit the classifier first"):
        save_artifact(
            spark, Artifact(LogisticRegression(), "unfitted", "tier"), str(tmp_path)
        )


@pytest.mark.parametrize("field", ["model", "name", "features", "target"])
def test_load_artifact_rejects_manifest_missing_required_field(spark, tmp_path, field):
    manifest = save_artifact(
        spark, make_threshold_artifact(), str(tmp_path / "whole")
    ).manifest
    (tmp_path / "partial/v00000001").mkdir(parents=True)
    del manifest[field]
    (tmp_path / "partial/v00000001/_manifest.json").write_text(json.dumps(manifest))
    with pytest.raises(ValueError, match=f"lacks: {field}"):
        load_artifact(spark, str(tmp_path / "partial"))


def test_load_artifact_rejects_missing_or_incomplete_catalogue_entry(spark, tmp_path):
    path = str(tmp_path / "catalogue")
    spark.createDataFrame(
        [("current", "linear")], "artifact string, model_name string"
    ).write.parquet(path)
    with pytest.raises(FileNotFoundError, match="'next'"):
        load_artifact(spark, path, "next")
    with pytest.raises(ValueError, match="lacks: features, target"):
        load_artifact(spark, path, "current")


def test_compare_models_without_key_breaks_ties_by_candidate_order(spark):
    candidates = [
        LogisticRegression("noise only", features=("noise",)),
        NearestMean("z"),
        NearestMean("a"),
    ]
    comparison = compare_models(
        spark.createDataFrame(make_clusters()),
        "label",
        candidates=candidates,
        metric="f1",
    )
    assert [entry["model_name"] for entry in comparison.ranking] == [
        "z",
        "a",
        "noise only",
    ]
    assert (
        comparison.artifact().features == tuple(FEATURES)
        and comparison.artifact().selection_metric == "f1"
    )


def test_compare_models_uses_default_candidates_and_reports_unselected_forest_importances(
    spark, tmp_path
):
    comparison = compare_models(
        spark.createDataFrame(make_clusters(spread=0.1)), "label", candidates=[]
    )
    comparison.write_reports(str(tmp_path))
    assert list(comparison.models) == ["logistic_regression", "random_forest", "svm"]
    assert comparison.winner == "logistic_regression"
    expected_counts = {
        "leaderboard": 3,
        "confusion_matrix": 27,
        "classification_report": 18,
        "importances/random_forest": 4,
    }
    assert {
        name: read_latest_version(spark, tmp_path / name).count()
        for name in expected_counts
    } == expected_counts


@pytest.mark.parametrize(
    ("column", "name"),
    [("label", "predicted"), ("noise", "Split"), ("noise", "model_name")],
)
def test_compare_models_rejects_reserved_column_names(spark, column, name):
    df = spark.createDataFrame(make_clusters().rename(columns={column: name}))
    with pytest.raises(ValueError, match=f"rename: {name}"):
        compare_models(
            df, name if column == "label" else "label", candidates=[NearestMean()]
        )


def test_validation_rows_do_not_leak_into_training(spark):
    df = spark.createDataFrame(make_clusters().reset_index())
    options = {"key": ["index"], "candidates": [LogisticRegression()]}
    baseline = compare_models(df, "label", **options)
    perturbed_df = baseline.rows.selectExpr(
        "* EXCEPT (noise, split)", "if(split = 'train', noise, 1e9) AS noise"
    )
    perturbed = compare_models(perturbed_df, "label", features=FEATURES, **options)
    np.testing.assert_allclose(
        perturbed.artifact().model.weights, baseline.artifact().model.weights
    )


@pytest.mark.parametrize(
    "target, options, message",
    [
        ("price", {}, "target column: price"),
        ("label", {"metric": "auc"}, "Unknown metric"),
        ("label", {"validation_fraction": 1}, "strictly between"),
        ("label", {"candidates": [NearestMean(), NearestMean()]}, "name of its own"),
    ],
)
def test_compare_models_rejects_invalid_options(spark, target, options, message):
    with pytest.raises(ValueError, match=message):
        compare_models(spark.createDataFrame(make_clusters()), target, **options)
