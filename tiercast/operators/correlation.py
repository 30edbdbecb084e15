"""Pearson correlations. Each pair of columns uses the rows in which both are finite.

A correlation is null, never NaN, when there are fewer than two such rows or either column is constant over them.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit

from tiercast.functions.values import finite_sql, name_sql
from tiercast.operators.columns import reindex_by_column, melt, require_columns
from tiercast.operators.ordering import global_row_number

# Correlations are rounded to this many decimals for ranking, so that summation order cannot affect the rank.
RANK_PRECISION = 9
# A sum of squared deviations below this fraction of the raw sum of squares indicates catastrophic cancellation.
CANCELLATION_THRESHOLD = 1e-6

_MOMENTS = ("n", "mean_a", "mean_b", "squares_a", "squares_b", "products")


def target_correlations(
    df: DataFrame, columns: Sequence[str], target_col: str
) -> DataFrame:
    """Return each ``feature``'s correlation with the target, ranked by magnitude with nulls last and ties by name."""
    require_columns(df, [target_col], "target column")
    long_df = melt(
        df.withColumn("_target", expr(finite_sql(target_col))), columns, ["_target"]
    )
    pairs = long_df.filter("value IS NOT NULL AND _target IS NOT NULL").toDF(
        "y", "column_no", "x"
    )
    pearson = _pearson_sql("covar_pop(x, y)", "var_pop(x)", "var_pop(y)")
    stats = pairs.groupBy("column_no").agg(
        expr(
            f"if(min(x) < max(x) AND min(y) < max(y), {pearson}, NULL) AS correlation"
        ),
        expr("count(*) AS n_pairs"),
    )
    correlations = reindex_by_column(stats, columns, ["n_pairs"]).withColumnRenamed(
        "column_name", "feature"
    )
    rank = global_row_number(
        F.round(F.abs("correlation"), RANK_PRECISION).desc_nulls_last(), "feature"
    )
    return correlations.select(
        "feature", rank.alias("feature_rank"), "correlation", "n_pairs"
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_a, column_b, n_pairs, correlation)`` for all ordered column pairs, including the diagonal."""
    require_columns(df, columns)
    array_df = df.selectExpr(
        f"array({', '.join(f'double({name_sql(name)})' for name in columns)}) AS cells"
    )
    # An all-null row does not affect the statistics, but ensures every pair is returned even for an empty input.
    null_row = df.sparkSession.range(1, numPartitions=1).selectExpr(
        f"array_repeat(double(NULL), {len(columns)})"
    )
    upper_triangle = _compute_pairwise_correlations(array_df.union(null_row))
    symmetric_df = upper_triangle.selectExpr(
        "explode(array_distinct(array(array(a, b), array(b, a)))) AS pair",
        "n_pairs",
        "correlation",
    )
    labels = lit(list(columns))
    return symmetric_df.select(
        get(labels, col("pair")[0]).alias("column_a"),
        get(labels, col("pair")[1]).alias("column_b"),
        "n_pairs",
        "correlation",
    )


def array_correlations(df: DataFrame, array_col: str) -> DataFrame:
    """Correlate the positions of an array column: one row per ``position_a < position_b``, up to the longest array."""
    require_columns(df, [array_col])
    upper_triangle = _compute_pairwise_correlations(
        df.selectExpr(f"CAST({name_sql(array_col)} AS array<double>) AS cells")
    )
    return upper_triangle.filter("a < b").toDF(
        "position_a", "position_b", "n_pairs", "correlation"
    )


def _pearson_sql(covariance: str, variance_a: str, variance_b: str) -> str:
    quotient = f"try_divide({covariance}, sqrt({variance_a}) * sqrt({variance_b}))"
    return f"CASE WHEN isnan({quotient}) THEN NULL WHEN abs({quotient}) > 1 THEN sign({quotient}) ELSE {quotient} END"


def _compute_pairwise_correlations(array_df: DataFrame) -> DataFrame:
    """Compute each pair's central moments per partition using matrix products, then merge them into correlations.

    Means are shifted by the minimum partition mean, which keeps a constant column's variance at exactly 0.
    """
    schema = "a int, b int, " + ", ".join(f"{name} double" for name in _MOMENTS)
    shifted_moments = array_df.mapInArrow(
        _compute_partition_moments, schema
    ).selectExpr(
        "*",
        "mean_a - min(if(n > 0, mean_a, NULL)) OVER (PARTITION BY a, b) AS da",
        "mean_b - min(if(n > 0, mean_b, NULL)) OVER (PARTITION BY a, b) AS db",
    )

    def pooled_moment_sql(moment: str, left: str, right: str) -> str:
        return f"sum({moment} + n * {left} * {right}) - try_divide(sum(n * {left}) * sum(n * {right}), sum(n))"

    merged = shifted_moments.groupBy("a", "b").agg(
        expr("bigint(sum(n)) AS n_pairs"),
        expr(pooled_moment_sql("products", "da", "db")).alias("products"),
        expr(pooled_moment_sql("squares_a", "da", "da")).alias("squares_a"),
        expr(pooled_moment_sql("squares_b", "db", "db")).alias("squares_b"),
    )
    pearson = _pearson_sql("products", "squares_a", "squares_b")
    return merged.selectExpr(
        "a",
        "b",
        "n_pairs",
        f"if(a = b AND squares_a > 0, 1.0D, {pearson}) AS correlation",
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((4, 0, 0))
    for batch in batches:
        matrix = _to_padded_matrix(batch.column(0), moments.shape[1])
        if matrix.size:
            padding = matrix.shape[1] - moments.shape[1]
            moments = _merge_moments(
                np.pad(moments, [(0, 0), (0, padding), (0, padding)]),
                _compute_batch_moments(matrix),
            )
    n, mean, squares, products = moments
    a, b = np.triu_indices(len(n))
    columns = [
        n[a, b],
        mean[a, b],
        mean[b, a],
        squares[a, b],
        squares[b, a],
        products[a, b],
    ]
    yield pa.record_batch(
        [a.astype(np.int32), b.astype(np.int32), *columns], ["a", "b", *_MOMENTS]
    )


def _to_padded_matrix(list_array: pa.ListArray, min_width: int) -> np.ndarray:
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    mask = np.arange(lengths.max(initial=min_width)) < lengths[:, None]
    matrix = np.full(mask.shape, np.nan)
    matrix[mask] = list_array.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _compute_batch_moments(matrix: np.ndarray) -> np.ndarray:
    """Return matrices of the count, mean of a, centred sum of squares of a and centred sum of cross-products.

    Entry [a, b] of each matrix covers the rows in which both columns are finite.
    """
    is_finite = np.isfinite(matrix)
    shift = np.where(
        is_finite.any(axis=0),
        matrix[is_finite.argmax(axis=0), np.arange(matrix.shape[1])],
        0.0,
    )
    values = np.where(is_finite, matrix - shift, 0.0)
    mask = is_finite.astype(np.float64)
    n = mask.T @ mask
    sums = values.T @ mask
    raw_squares = (values * values).T @ mask
    offset = sums / np.maximum(n, 1)
    mean = shift[:, None] + offset
    squares = raw_squares - sums * offset
    products = values.T @ values - sums * offset.T
    for a, b in np.argwhere(squares < CANCELLATION_THRESHOLD * raw_squares):
        pair = matrix[:, [a, b]][is_finite[:, a] & is_finite[:, b]]
        shifted_pair = pair - pair[0]
        x, y = (shifted_pair - shifted_pair.mean(axis=0)).T
        mean[a, b], squares[a, b] = pair[0, 0] + shifted_pair[:, 0].mean(), x @ x
        products[a, b] = products[b, a] = x @ y
    return np.array([n, mean, squares, products])


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    n = left[0] + right[0]
    delta = right[1] - left[1]
    weight = right[0] / np.maximum(n, 1)
    weighted_delta = delta * left[0] * weight
    squares = left[2] + right[2] + weighted_delta * delta
    products = left[3] + right[3] + weighted_delta * delta.T
    return np.array([n, left[1] + delta * weight, squares, products])
