from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import get_physical_plan, collect_sorted_rows
from tiercast.operators import split


def table(spark, class_sizes):
    labels = [label for label, size in class_sizes.items() for _ in range(size)]
    return spark.createDataFrame(list(enumerate(labels)), "id long, label string")


def count_train_rows_by_label(df):
    return Counter(row.label for row in df.collect() if row.split == "train")


@pytest.mark.parametrize(
    "sizes, fraction, expected",
    [
        ({"a": 10, "b": 10, "c": 10, "d": 10}, 0.2, {"a": 8, "b": 8, "c": 8, "d": 8}),
        ({"a": 5, "b": 3, "c": 3}, 0.25, {"a": 4, "b": 2, "c": 2}),
        ({"a": 5, "B": 5, "a ": 5}, 0.3, {"B": 4, "a": 3, "a ": 3}),
        ({"a": 100}, 0.07, {"a": 92}),
        ({"large": 198, "small": 2}, 0.9, {"large": 20}),
        ({"large": 198, "small": 2}, 0.1, {"large": 178, "small": 2}),
    ],
)
def test_split_sizes_are_exact(spark, sizes, fraction, expected):
    result = split.stratified_split(table(spark, sizes), "label", ["id"], fraction)
    assert count_train_rows_by_label(result) == expected and result.count() == sum(
        sizes.values()
    )


@given(st.lists(st.integers(1, 10**12), min_size=1, max_size=9), st.floats(0.01, 0.99))
def test_train_counts_are_within_one_row_of_proportional_allocation(sizes, fraction):
    train_counts = split.allocate_train_counts(dict(enumerate(sizes)), fraction)
    n_rows = sum(sizes)
    n_train = sum(train_counts.values())
    assert all(
        abs(train_counts[label] * n_rows - size * n_train) < n_rows
        for label, size in enumerate(sizes)
    )


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(30_000).selectExpr("id", "string(id % 7 = 0) AS label")
    baseline = collect_sorted_rows(split.stratified_split(df, "label", ["id"]))
    assert (
        collect_sorted_rows(
            split.stratified_split(
                df.repartition(5).sortWithinPartitions("label"), "label", ["id"]
            )
        )
        == baseline
    )
    assert (
        collect_sorted_rows(split.stratified_split(df, "label", ["id"], seed=43))
        != baseline
    )


def test_keyed_split_does_not_shuffle(spark):
    result = split.stratified_split(
        spark.range(100).selectExpr("id", "id % 2 AS label"), "label", ["id"]
    )
    assert "Exchange" not in get_physical_plan(result).replace("BroadcastExchange", "")


def test_duplicate_rows_are_preserved_and_assigned_to_both_splits(spark, monkeypatch):
    monkeypatch.setattr(split, "COPIES_PER_CHUNK", 7)
    records = (
        [(1.0, None, "a")] * 70
        + [(None, 1.0, "a")] * 29
        + [(float("inf"), 2.0, "")] * 21
    )
    result = split.stratified_split(
        spark.createDataFrame(records, "x double, y double, label string"), "label"
    )
    assert result.columns == ["x", "y", "label", "split", "class_train_rows"]
    assert Counter(row[:3] for row in result.collect()) == Counter(records)
    assert (
        count_train_rows_by_label(result) == {"a": 79, "": 17}
        and result.distinct().count() == 6
    )


def test_stratified_folds_handle_classes_smaller_than_fold_count(spark):
    folds_df = split.stratified_folds(table(spark, {"a": 13, "b": 2}), "label", ["id"])
    fold_sizes = Counter((row.label, row.fold) for row in folds_df.collect())
    assert sorted(fold_sizes["a", fold] for fold in range(5)) == [2, 2, 3, 3, 3]
    assert sorted(fold_sizes["b", fold] for fold in range(5)) == [0, 0, 0, 1, 1]


@pytest.mark.parametrize(
    "sizes, fraction, message",
    [
        ({"a": 10}, 0, "strictly between"),
        ({"a": 10}, 1, "strictly between"),
        ({"a": 10, "b": 1}, 0.2, "at least two rows"),
        ({"a": 2, "b": 2, "c": 2}, 0.2, "Each side"),
        ({"a": 10, None: 5}, 0.2, "no value in label"),
        ({}, 0.2, "no rows"),
    ],
)
def test_rejects_invalid_splits(spark, sizes, fraction, message):
    with pytest.raises(ValueError, match=message):
        split.stratified_split(table(spark, sizes), "label", ["id"], fraction)


def test_rejects_non_unique_key(spark):
    with pytest.raises(ValueError, match="not unique"):
        split.stratified_split(
            table(spark, {"a": 10}).selectExpr("0 AS id", "label"), "label", ["id"]
        )


def test_drops_singleton_and_null_classes(spark):
    df = table(spark, {"a": 2, "A": 1, None: 3})
    assert collect_sorted_rows(split.drop_singleton_classes(df, "label")) == [
        (0, "a"),
        (1, "a"),
    ]
