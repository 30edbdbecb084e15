"""Tests for relational operators, checked against hand-computed results, NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest

from tests.helpers import assert_rows_equal, get_physical_plan, collect_sorted_rows
from tiercast.operators import (
    columns,
    correlation,
    distributions,
    joins,
    metrics,
    ordering,
    sketches,
)
from tiercast.operators.scaling import Scaling
from tiercast.session import temporary_settings

NAN, INF = float("nan"), float("inf")


def create_double_df(spark, **column_values):
    records = [
        [None if v is None else float(v) for v in row]
        for row in zip(*column_values.values(), strict=True)
    ]
    return spark.createDataFrame(
        records, ", ".join(f"`{name}` double" for name in column_values)
    )


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    return request.param


def test_drop_target_is_case_sensitive(spark):
    df = spark.createDataFrame([(1, 2, 3)], "Price int, price int, `a.b` int")
    features_df = columns.drop_target(df, "price")
    assert features_df.columns == ["Price", "a.b"] and collect_sorted_rows(
        features_df
    ) == [(1, 3)]
    assert columns.drop_target(features_df, "price") is features_df
    with pytest.raises(ValueError, match="target column: price"):
        columns.get_feature_names(features_df, "price")


def test_align_features_reorders_columns_and_reports_all_missing(spark):
    df = spark.createDataFrame(
        [(1, 2048, 0, "x")], "id int, ram int, blue int, note string"
    )
    assert columns.align_features(df, ["blue", "ram"]).columns == ["blue", "ram"]
    assert columns.get_numeric_columns(df, exclude=["id"]) == ["ram", "blue"]
    with pytest.raises(ValueError, match=": RAM, lte, touch$"):
        columns.align_features(df, ["touch", "blue", "lte", "RAM"])


def test_approx_distinct_counts_are_exact_at_low_cardinality_and_within_tolerance_at_high(
    spark,
):
    cardinalities = [1, 19, 20, 700, 5_000, 200_000]
    df = spark.range(200_000).selectExpr(
        *(f"string(id % {n}) AS `{n}`" for n in cardinalities)
    )
    for name, n_present, n_distinct in sketches.approx_distinct_counts(df).collect():
        assert (
            abs(n_distinct - int(name)) <= int(name) // 40 and n_distinct <= n_present
        )


def test_describe_interpolates_quartiles_and_handles_constant_columns(spark):
    df = create_double_df(
        spark,
        value=[1, 2, 3, 10, NAN],
        n=[0.1] * 5,
        **{"a.b": [None, INF, -INF, NAN, 7]},
    )
    expected = [
        ("value", 4, 4.0, np.std([1, 2, 3, 10], ddof=1), 1, 1.75, 2.5, 4.75, 10),
        ("n", 5, 0.1, 0, *[0.1] * 5),
        ("a.b", 1, 7, None, *[7] * 5),
    ]
    assert_rows_equal(distributions.describe(df, df.columns), expected)


def test_describe_is_exact_for_skewed_groups_across_partitions(
    spark, many_partitions, either_join
):
    rng = np.random.default_rng(0)
    values = np.where(rng.random(5000) < 0.3, 1.0, rng.lognormal(size=5000)) + 1e6
    pdf = pd.DataFrame(
        {"group": rng.choice(["hot", "hot", "hot", None, ""], 5000), "x": values}
    )
    groups = pdf.groupby("group", dropna=False).x
    expected = [
        (None if pd.isna(group) else group, "x", *series.describe())
        for group, series in groups
    ]
    assert_rows_equal(
        distributions.describe(spark.createDataFrame(pdf), ["x"], ["group"]), expected
    )


def test_approx_quartiles_are_within_rank_error_bound(spark):
    values = np.random.default_rng(0).exponential(size=60_000)
    df = spark.createDataFrame(
        pd.DataFrame({"x": np.append(values, [NAN, INF]), "kind": "a"})
    ).repartition(12)
    summary = sketches.approx_describe(df, ["x"]).first()
    box = sketches.approx_box_statistics(df, ["x"], "kind").first()
    assert (summary.n_values, summary.mean, summary.std) == pytest.approx(
        (60_000, values.mean(), values.std(ddof=1))
    )
    for stats in (summary, box):
        ranks = [
            np.mean(values <= quartile)
            for quartile in (stats.q1, stats.median, stats.q3)
        ]
        assert ranks == pytest.approx([0.25, 0.5, 0.75], abs=0.001)
    inliers = values[values <= box.q3 + 1.5 * (box.q3 - box.q1)]
    assert (box.whisker_low, box.whisker_high, box.n_outliers) == (
        values.min(),
        inliers.max(),
        60_000 - len(inliers),
    )


@pytest.mark.parametrize(
    "values",
    [[5, 5], np.arange(5, 31) / 10, np.arange(-300, 301) * 0.07, [0, 0, 0, 1e12]],
)
def test_histogram_matches_numpy_at_bin_edges(spark, values):
    counts, edges = np.histogram(values, bins=25)
    expected = [("x", i, edges[i], edges[i + 1], int(counts[i])) for i in range(25)]
    assert_rows_equal(
        distributions.histogram(
            create_double_df(spark, x=[*values, NAN, None, INF]), ["x"]
        ),
        expected,
    )


def test_box_plot_clamps_whiskers_to_quartiles_and_uses_inclusive_fences(
    spark, either_join
):
    df = create_double_df(
        spark,
        id=range(11),
        x=[1, 2, 3, 10, -1, 2, 3, 4, 7, 99, 99],
        label=[0] * 4 + [1] * 5 + [None, NAN],
    )
    box_plots = distributions.BoxPlots(df, ["x"], "label")
    assert_rows_equal(
        box_plots.statistics(),
        [("x", 0.0, 4, 1.75, 2.5, 4.75, 1, 4.75, 1), ("x", 1.0, 5, 2, 3, 4, -1, 7, 0)],
    )
    assert_rows_equal(box_plots.outliers(["id"]), [(3, "x", 0, 10, "high")])


def test_distribution_shift_is_0_when_identical_and_1_when_disjoint(spark):
    training_df = create_double_df(spark, same=[1, 2], apart=[1, 2])
    scoring_df = create_double_df(spark, same=[2, 1] * 2, apart=[3, 3, 4, NAN])
    shift_df = distributions.distribution_shift(
        training_df, scoring_df, ["same", "apart"]
    )
    assert_rows_equal(
        shift_df, [("same", 2, 4, 1.5, 1.5, 0, 0), ("apart", 2, 3, 1.5, 10 / 3, 3, 1)]
    )


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_correlations_handle_missing_values_large_offsets_and_pairwise_constant_columns(
    spark, batch_rows
):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.integers(-99, 99, size=(400, 3)),
        columns=["plain", "gappy", "far"],
        dtype=float,
    )
    is_missing = np.arange(400) % 5 == 0
    pdf["far"] += pdf.plain
    pdf["stuck"] = np.where(is_missing, pdf.plain, 0.1)
    pdf["spiky"] = np.where(is_missing, 1e12, pdf.gappy + pdf.plain)
    pdf["gappy"] = pdf.gappy.where(~is_missing)
    pdf["constant"] = 0.3
    expected = pdf.corr().astype(object).where(pdf.corr().notna(), None)
    df = spark.createDataFrame(pdf.assign(far=pdf.far + 1e9).fillna(INF))
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        for a, b, n_pairs, actual in correlation.correlation_matrix(
            df, df.columns
        ).collect():
            assert n_pairs == (
                320 if "gappy" in (a, b) else 400
            ) and actual == pytest.approx(expected[a][b], abs=1e-8)
    ranked_df = correlation.target_correlations(
        df, ["stuck", "constant", "spiky"], "gappy"
    )
    assert_rows_equal(
        ranked_df,
        [
            ("spiky", 1, expected.spiky.gappy, 320),
            ("constant", 2, None, 320),
            ("stuck", 3, None, 320),
        ],
    )


def test_scaling_uses_population_stddev(spark):
    scaling = Scaling.fit(
        create_double_df(spark, x=[1, 3], constant=[0.1, 0.1]), ["x", "constant"]
    )
    scaled_df = scaling.apply(
        create_double_df(
            spark, constant=[0.1, 2.1, None], other=[5, 5, 5], x=[1, INF, 9]
        )
    )
    assert_rows_equal(scaled_df, [(0, 5, -1), (2, 5, None), (None, 5, 7)])


def test_metrics_handle_classes_missing_from_predictions_or_labels(spark):
    pairs = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 3), (2, 1), (None, 1), (1, None)]
    counts_df = metrics.confusion_counts(
        spark.createDataFrame(pairs, "truth int, guess int"), "truth", "guess"
    )
    assert_rows_equal(
        metrics.weighted_metrics(counts_df), [(6, 0.5, 11 / 18, 0.5, 8 / 15)]
    )
    assert_rows_equal(
        metrics.confusion_matrix(counts_df),
        [(a, p, pairs.count((a, p))) for a in range(4) for p in range(4)],
    )
    expected_report = [
        ("0", 1, 2 / 3, 0.8, 3),
        ("1", 1 / 3, 0.5, 0.4, 2),
        ("2", 0, 0, 0, 1),
        ("3", 0, 0, 0, 0),
        ("accuracy", 0.5, 0.5, 0.5, 6),
        ("macro avg", 1 / 3, 7 / 24, 0.3, 6),
        ("weighted avg", 11 / 18, 0.5, 8 / 15, 6),
    ]
    assert_rows_equal(metrics.classification_report(counts_df), expected_report)


def test_row_numbers_are_consecutive_across_partitions(
    spark, many_partitions, either_join
):
    records = [
        (key, 3 * n)
        for key, size in (("hot", 500), (None, 20), ("z", 1))
        for n in range(size)
    ]
    df = spark.createDataFrame(records[::-1], "key string, place int")
    assert_rows_equal(
        ordering.add_row_numbers(df, ["place"], "n", ["key"]),
        [(*row, row[1] // 3 + 1) for row in records],
    )
    numbered_df = ordering.add_row_numbers(df, ["key", "place"], "n")
    assert [row.n for row in numbered_df.orderBy("key", "place").collect()] == list(
        range(1, 522)
    )


def test_lookup_join_salts_skewed_key_when_too_large_to_broadcast(
    spark, many_partitions, either_join
):
    df = spark.range(4000, numPartitions=32).selectExpr(
        "id", "if(id % 10 = 0, NULL, 'hot') AS key"
    )
    lookup_df = spark.createDataFrame([("hot", 1), (None, 2)], "key string, fact int")
    joined_df = joins.LookupTable(lookup_df, ["key"]).attach(df)
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == (
        either_join == "broadcast"
    )
    assert_rows_equal(
        joined_df.groupBy("key", "fact").count(), [("hot", 1, 3600), (None, 2, 400)]
    )
    assert max(joined_df.rdd.glom().map(len).collect()) < 2000


def test_lookup_join_preserves_columns_that_collide_with_internal_names(
    spark, either_join
):
    df = spark.range(2).selectExpr(
        "id", "'mine' AS _salt", "'mine too' AS _right_key_0"
    )
    joined_df = joins.LookupTable(
        spark.range(1).selectExpr("id", "7 AS fact"), ["id"]
    ).attach(df, "left")
    assert_rows_equal(
        joined_df, [(0, "mine", "mine too", 7), (1, "mine", "mine too", None)]
    )
