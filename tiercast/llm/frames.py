"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from tiercast.functions.values import column
from tiercast.llm.texts import BATCH_BYTES, slice_by_bytes
from tiercast.operators.columns import unique_column_name
from tiercast.operators.partitions import (
    get_shuffle_partitions,
    repartition_small_input,
)
from tiercast.session import temporary_settings
from tiercast.storage.scratch import materialize_to_parquet

MAX_BROADCAST_IDS = 2_000_000
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Slightly below a multiple of the operators' batch sizes, so that slicing does not leave a tiny trailing batch.
ARROW_BATCH_BYTES = 15 * 2**19
SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class WorkerBroadcast:
    """Broadcasts an object of bounded size. Each Python worker unpickles it once and caches it across tasks."""

    def __init__(self, spark: SparkSession, value: Any):
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("pickled"))
        return cache["value"]


def limit_arrow_batches(spark: SparkSession) -> None:
    """Reduce the size of Arrow batches sent to Python, unless the session already sets it. Results are unaffected.

    Spark's default suits short rows. With text, each task would hold several off-heap copies of up to 64 MB.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def text_or_empty(name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def with_struct_fields(
    df: DataFrame, struct_col: Column, into: str | None = None
) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, or add it as the single column ``into`` if given."""
    name = into or unique_column_name(df, "_result")
    # Using a generator stops Spark from inlining the expression into later projections and filters and recomputing it.
    df = df.withColumn(name, explode(array(struct_col)))
    if into:
        return df
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def with_text_metrics(
    df: DataFrame,
    text_col: str,
    metrics_fn: Callable[[pa.Array], Sequence[np.ndarray | pa.Array]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
    into: str | None = None,
) -> DataFrame:
    """Add the columns that ``metrics_fn`` computes on byte-balanced batches. Only the text column is sent to Python."""
    limit_arrow_batches(df.sparkSession)
    return_type = StructType.fromDDL(schema)

    @arrow_udf(return_type)
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_by_bytes(batches, batch_bytes):
            yield pa.StructArray.from_arrays(list(metrics_fn(texts)), return_type.names)

    return with_struct_fields(
        repartition_small_input(df), compute_metrics(text_or_empty(text_col)), into
    )


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    aggregates: Mapping[str, tuple[Callable[..., Column], Column | str]],
) -> DataFrame:
    """Add sum, min or max aggregates per non-null ``key``, specified as ``{name: (function, value)}``.

    A plain window would shuffle a whole group into one task. To avoid that skew, groups are salted by the hash of
    ``salt_by`` and only one partial aggregate per salt is combined. ``df`` is read twice, so it should be materialized.
    """
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(get_shuffle_partitions(df.sparkSession)))
    )
    partial_df = salted_df.groupBy(key, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    final_aggs = {
        name: agg_fn(name).over(Window.partitionBy(key))
        for name, (agg_fn, _) in aggregates.items()
    }
    return salted_df.join(partial_df.withColumns(final_aggs), [key, "_salt"]).drop(
        "_salt"
    )


def filter_by_ids(df: DataFrame, key: str, ids: DataFrame, how: str) -> DataFrame:
    """Apply a ``semi`` or ``anti`` join against a materialized column of integer ids, broadcasting it if small."""
    id_col = unique_column_name(df, "_id")
    ids = ids.toDF(id_col)
    return df.join(
        broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids,
        column(key) == col(id_col),
        how,
    )


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and let Spark clean up its upstream shuffle files."""
    with temporary_settings(df.sparkSession, SHUFFLE_CLEANUP_CONFIG):
        return materialize_to_parquet(df)
