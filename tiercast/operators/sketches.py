"""Approximate profiles from fixed-size sketches, for columns with too many distinct values to shuffle.

Each task sketches its own partition. Sketches are first merged within buckets, so that a column's final merge
combines a few hundred sketches rather than one from each of potentially a million tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, spark_partition_id

from tiercast.functions.values import finite_sql, name_sql, present_sql
from tiercast.operators.columns import (
    reindex_by_column,
    melt,
    rename_by_position,
    require_columns,
    with_column_names,
)
from tiercast.operators.distributions import add_whiskers
from tiercast.operators.joins import LookupTable
from tiercast.operators.profile import where_present
from tiercast.operators.quantiles import QUARTILES
from tiercast.storage.scratch import checkpoint

NUM_SKETCH_BUCKETS = 512
# A HyperLogLog sketch with 2^15 registers has a standard error of 0.6%, and is exact at low cardinality.
DISTINCT_SKETCH_BITS = 15
# A KLL sketch of this size has a rank error below 0.02% with 99% confidence, and a negligible chance of a 0.1% error.
# It is randomised, so results vary within that range from run to run.
QUANTILE_SKETCH_SIZE = 16_384


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact ``n_present`` and estimated ``n_distinct`` of every column."""
    hashes = [
        f"if({value} IS NULL, NULL, xxhash64({value}))"
        for value in map(present_sql, df.schema)
    ]
    bucket_stats = _aggregate_by_bucket(
        df,
        hashes,
        f"count({{0}}) AS n, hll_sketch_agg({{0}}, {DISTINCT_SKETCH_BITS}) AS sketch",
    )
    counts = bucket_stats.groupBy("column_no").agg(
        expr("sum(n) AS n_present"),
        expr("least(sum(n), hll_sketch_estimate(hll_union_agg(sketch))) AS n_distinct"),
    )
    return reindex_by_column(counts, df.columns, ["n_present", "n_distinct"])


def approx_describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``describe`` in a single scan with approximate quartiles. The other statistics are exact."""
    require_columns(df, columns)
    agg_template = (
        "count({0}) AS n, avg({0}) AS average, var_pop({0}) AS variance, min({0}) AS low, max({0}) AS high, "
        f"kll_sketch_agg_double({{0}}, {QUANTILE_SKETCH_SIZE}) AS sketch"
    )
    bucket_stats = _aggregate_by_bucket(
        df, [finite_sql(name) for name in columns], agg_template
    ).filter("n > 0")
    centred = bucket_stats.selectExpr(
        "*",
        "average - sum(n * average) OVER (PARTITION BY column_no) / sum(n) OVER (PARTITION BY column_no) AS offset",
    )
    sum_of_squares = (
        "if(min(low) = max(high), 0, sum(n * (variance + offset * offset)))"
    )
    summary = centred.groupBy("column_no").agg(
        expr("sum(n) AS n_values"),
        expr("if(min(low) = max(high), min(low), sum(n * average) / sum(n)) AS mean"),
        expr(f"sqrt(try_divide({sum_of_squares}, sum(n) - 1)) AS std"),
        expr("min(low) AS min_value"),
        *_merged_quartile_exprs(),
        expr("max(high) AS max_value"),
    )
    return reindex_by_column(summary, columns, ["n_values"])


def approx_box_statistics(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Compute ``BoxPlots.statistics`` from approximate quartiles. Whiskers and outlier counts are exact given those."""
    values = melt(where_present(df, by), columns, [by]).filter("value IS NOT NULL")
    sketch = expr(f"kll_sketch_agg_double(value, {QUANTILE_SKETCH_SIZE}) AS sketch")
    bucket_sketches = values.groupBy(
        "column_no", name_sql(by), _sketch_bucket_id()
    ).agg(sketch)
    quartiles = checkpoint(
        bucket_sketches.groupBy("column_no", name_sql(by)).agg(
            *_merged_quartile_exprs()
        )
    )
    box_stats = add_whiskers(
        LookupTable(quartiles, ["column_no", by]), values.withColumn("n", lit(1))
    )
    return with_column_names(box_stats, columns)


def _sketch_bucket_id() -> Column:
    return (spark_partition_id() % NUM_SKETCH_BUCKETS).alias("_bundle")


def _aggregate_by_bucket(
    df: DataFrame, value_exprs: Sequence[str], agg_template: str
) -> DataFrame:
    """Return one row per bucket and value expression, with its ``column_no`` and the aggregates in ``agg_template``.

    ``{0}`` in the template is the placeholder for the value column.
    """
    values = rename_by_position(df.selectExpr(*value_exprs))
    structs = ", ".join(
        f"struct({agg_template.format(name)})" for name in values.columns
    )
    wide_df = values.groupBy(_sketch_bucket_id()).agg(
        expr(f"array({structs}) AS columns")
    )
    return wide_df.selectExpr("posexplode_outer(columns) AS (column_no, facts)").select(
        "column_no", "facts.*"
    )


def _merged_quartile_exprs() -> list[Column]:
    merged = f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE})"
    return [
        expr(f"kll_sketch_get_quantile_double({merged}, {p}D) AS {name}")
        for name, p in QUARTILES.items()
    ]
