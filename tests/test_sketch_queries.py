"""Check that built-in sketch jobs keep estimates within their error bounds and compute all other statistics exactly."""

import pandas as pd
import pytest

from tiercast.queries import profiling

RANK_ERROR = 0.001


@pytest.fixture
def folder(data_dir):
    return f"{data_dir}/sf0.1"


def assert_quartiles(row, values):
    assert row.n_values == len(values)
    for quantile, estimate in zip(
        (0.25, 0.5, 0.75), (row.q1, row.median, row.q3), strict=True
    ):
        assert (values < estimate).sum() <= (quantile + RANK_ERROR) * len(values) + 1
        assert (values <= estimate).sum() >= (quantile - RANK_ERROR) * len(values) - 1


def test_approx_describe(spark, folder):
    lineitem_pdf = pd.read_parquet(f"{folder}/lineitem.parquet")
    rows = profiling.approx_describe(spark, folder).collect()
    assert sorted(row.column_name for row in rows) == [
        "l_discount",
        "l_extendedprice",
        "l_quantity",
        "l_tax",
    ]
    for row in rows:
        values = lineitem_pdf[row.column_name].dropna()
        assert_quartiles(row, values)
        expected = list(values.agg(["mean", "std", "min", "max"]))
        assert [row.mean, row.std, row.min_value, row.max_value] == pytest.approx(
            expected
        )


def test_approx_box_stats(spark, folder):
    groups = (
        pd.read_parquet(f"{folder}/events.parquet")
        .dropna(subset="value")
        .groupby("event_type")
        .value
    )
    rows = profiling.approx_box_stats(spark, folder).collect()
    assert sorted(row.event_type for row in rows) == sorted(groups.groups)
    for row in rows:
        values = groups.get_group(row.event_type)
        fence_offset = 1.5 * (row.q3 - row.q1)
        assert_quartiles(row, values)
        inliers = values[values.between(row.q1 - fence_offset, row.q3 + fence_offset)]
        assert (row.whisker_low, row.whisker_high) == (inliers.min(), inliers.max())
        assert row.n_outliers == len(values) - len(inliers)


def test_approx_distinct_counts(spark, folder):
    requests_pdf = pd.read_parquet(f"{folder}/phone_requests.parquet")
    rows = profiling.approx_distinct_counts(spark, folder).collect()
    assert sorted(row.column_name for row in rows) == sorted(requests_pdf.columns)
    for row in rows:
        values = requests_pdf[row.column_name]
        assert (
            row.n_present == values.count()
            and abs(row.n_distinct - values.nunique()) <= values.nunique() // 20
        )
