"""Row numbers and running totals that avoid sorting a whole table or group in a single task.

Rows are split into contiguous range buckets. Each bucket's offset is computed from one summary row per bucket, and
is then added to the positions within that bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tiercast.functions.values import column, name_sql
from tiercast.operators.joins import LookupTable
from tiercast.storage.scratch import checkpoint, materialize_to_parquet

SEQUENCE_BUCKET_SIZE = 100_000


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a 1-based ``row_no`` as the first column."""
    sort_cols = [column(name) for name in order_by]
    return (
        df.orderBy(*sort_cols)
        .limit(n)
        .select(global_row_number(*sort_cols).alias("row_no"), "*")
    )


def global_row_number(*order_by: Column | str) -> Column:
    """Return a 1-based row number over an unpartitioned window. Only for tiny tables, e.g. one row per model."""
    return row_number().over(Window.orderBy(*order_by))


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers in the given order, restarting for each value of ``keys``."""
    sort_cols = [column(name) for name in (*keys, *order_by)]
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    # Materialise the rows with their positions so that a task retry cannot move a row after it has been counted.
    bucketed_df = materialize_to_parquet(
        sorted_df.withColumns(
            {"_run": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
    bucket_stats = bucketed_df.groupBy(*map(name_sql, keys), "_run").agg(
        *bucket_stats_exprs()
    )
    offsets = checkpoint(add_bucket_offsets(bucket_stats, keys, [col("_run")]))
    joined_df = LookupTable(offsets, [*keys, "_run"]).attach(bucketed_df)
    return joined_df.withColumn(output_col, expr("_position + _shift")).drop(
        "_run", "_position", "_shift"
    )


def bucket_stats_exprs() -> list[Column]:
    """Return the aggregates required by ``add_bucket_offsets``. ``_position`` must be consecutive within a bucket."""
    return [count("*").alias("_n"), F.max("_position").alias("_last")]


def add_bucket_offsets(
    bucket_stats: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add each bucket's offset, ``_shift``, which converts ``_position`` to a 1-based row number within the group."""
    running_window = (
        Window.partitionBy(*map(name_sql, keys))
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return bucket_stats.withColumn(
        "_shift", F.sum("_n").over(running_window) - col("_last")
    ).drop("_n", "_last")


def renumber_rows(
    df: DataFrame, keys: Sequence[str], sequence_col: str, output_col: str
) -> DataFrame:
    """Number stored rows from 1 for each non-null key, ordered by a sequence number that is unique within the key.

    Sequence number ranges already form buckets of bounded size, so no sampling or materialisation is needed.
    """
    group_cols = [name_sql(key) for key in keys]
    bucketed_df = df.withColumn(
        "_run", expr(f"{name_sql(sequence_col)} div {SEQUENCE_BUCKET_SIZE}")
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = coalesce(F.sum("count").over(preceding_window), lit(0)).alias("_before")
    offsets = (
        bucketed_df.groupBy(*group_cols, "_run")
        .count()
        .select(*group_cols, "_run", offset)
    )
    local_row_number = row_number().over(
        Window.partitionBy(*group_cols, "_run").orderBy(column(sequence_col))
    )
    return (
        bucketed_df.join(offsets, [*keys, "_run"])
        .withColumn(output_col, col("_before") + local_row_number)
        .drop("_run", "_before")
    )


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``<name>_through`` (the inclusive running total) and ``<name>_total`` per group for each value column.

    ``order_by`` must be unique within a group. The rows are checkpointed, so the result is cheap to reuse.
    """
    group_cols = [name_sql(key) for key in keys]
    bucketed_df = checkpoint(
        df.repartitionByRange(*group_cols, order_by).withColumn(
            "_run", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_cols)
    totals = {f"{name}_total": F.sum(name).over(group_window) for name in value_cols}
    if bucketed_df.rdd.getNumPartitions() <= 1:
        # Adaptive query execution coalesced all rows into one partition, so no offsets are needed.
        running_window = group_window.orderBy(order_by).rowsBetween(
            Window.unboundedPreceding, 0
        )
        running_totals = {
            f"{name}_through": F.sum(name).over(running_window) for name in value_cols
        }
        return bucketed_df.withColumns(totals | running_totals).drop("_run")

    preceding_window = group_window.orderBy("_run").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_exprs = {
        f"{name}_through": coalesce(F.sum(name).over(preceding_window), lit(0))
        for name in value_cols
    }
    bucket_sums = bucketed_df.groupBy(*group_cols, "_run").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = LookupTable(
        checkpoint(bucket_sums.withColumns(totals | offset_exprs).drop(*value_cols)),
        [*keys, "_run"],
    )
    bucket_window = (
        Window.partitionBy(*group_cols, "_run")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_through": col(f"{name}_through") + F.sum(name).over(bucket_window)
        for name in value_cols
    }
    return offsets.attach(bucketed_df).withColumns(running_totals).drop("_run")
