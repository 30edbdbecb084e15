"""Streaming aggregations for monitoring input data and predictions."""

from abc import abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, window
from pyspark.sql.streaming import DataStreamWriter

from tiercast.functions.values import column, hash_sql, name_sql, present_sql
from tiercast.models import Artifact
from tiercast.operators.columns import reindex_by_column, melt
from tiercast.operators.metrics import confusion_counts_with_labels, weighted_metrics
from tiercast.operators.partitions import get_num_cores
from tiercast.sources.keyed_table import KeyedTable
from tiercast.storage.tables import read_version, write_version_data
from tiercast.storage.versions import VersionStore
from tiercast.streaming.job import StreamJob, publish_batch_idempotently
from tiercast.streaming.scoring import score_finite_rows

# A few partitions suffice: state is tiny (one row per hour or column) and rows are partially aggregated before the shuffle.
SMALL_STATE_PARTITIONS = 4
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StatefulAggregationJob(StreamJob):
    """An aggregation backed by Spark's state store. Each micro-batch upserts its updated groups into a table."""

    @abstractmethod
    def keys(self) -> list[str]:
        """Return the grouping columns of ``aggregate``."""

    @abstractmethod
    def aggregate(self, df: DataFrame) -> DataFrame:
        """Aggregate a batch or streaming DataFrame."""

    def settings(self) -> dict[str, str]:
        return {"spark.sql.shuffle.partitions": str(SMALL_STATE_PARTITIONS)}

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._table().upsert(
                batch_df.withColumn("batch", lit(batch_id).cast("bigint")),
                f"batch {batch_id}",
            )

        return (
            self.aggregate(stream)
            .writeStream.outputMode("update")
            .foreachBatch(upsert_batch)
        )

    def result(self) -> DataFrame:
        return self._table().read().drop("batch")

    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/totals", self.keys(), ["batch"])


@dataclass(frozen=True)
class HourlyClassCountsJob(StatefulAggregationJob):
    """Count rows per hourly tumbling window and predicted class, skipping null timestamps and unscorable rows."""

    artifact: Artifact
    time: str

    def keys(self) -> list[str]:
        return ["hour_start", self.artifact.target]

    def aggregate(self, df: DataFrame) -> DataFrame:
        target = column(self.artifact.target)
        scored = score_finite_rows(df, self.artifact, [self.time])
        counts = scored.groupBy(window(column(self.time), "1 hour"), target).agg(
            count("*").alias("n_rows")
        )
        return counts.select(col("window.start").alias("hour_start"), target, "n_rows")


@dataclass(frozen=True)
class ColumnProfileJob(StatefulAggregationJob):
    """Compute the count, mean, sample standard deviation, min and max of each column's finite values, and count the rest."""

    names: Sequence[str]

    def keys(self) -> list[str]:
        return ["column_no"]

    def aggregate(self, df: DataFrame) -> DataFrame:
        per_column = melt(df, self.names).groupBy("column_no")
        return per_column.agg(
            expr("count(value) AS n_values"),
            expr("count_if(value IS NULL) AS n_other"),
            expr("if(min(value) = max(value), min(value), avg(value)) AS mean"),
            expr(
                "if(min(value) = max(value) AND count(value) > 1, 0, stddev_samp(value)) AS std"
            ),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
        )

    def result(self) -> DataFrame:
        return reindex_by_column(super().result(), self.names, ["n_values", "n_other"])


@dataclass(frozen=True)
class DuplicateCountJob(StatefulAggregationJob):
    """Count total rows and exact duplicates of earlier rows per ``day``.

    Duplicates can arrive arbitrarily late, so a 128-bit hash of every distinct row is kept in a RocksDB state store.
    ``state_partitions`` defaults to one per core and cannot be changed after the first run.
    """

    time: str
    state_partitions: int | None = None

    def keys(self) -> list[str]:
        return ["day"]

    def settings(self) -> dict[str, str]:
        return {
            "spark.sql.shuffle.partitions": str(
                self.state_partitions or get_num_cores(self.spark)
            ),
            "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        }

    def aggregate(self, df: DataFrame) -> DataFrame:
        value_exprs = [present_sql(field) for field in df.schema]
        hashes = df.selectExpr(
            f"date({name_sql(self.time)}) AS day",
            f"{hash_sql(value_exprs, 1)} AS high",
            f"{hash_sql(value_exprs, 2)} AS low",
        )
        # Deduplicate locally before the shuffle to avoid skew: Spark would send every duplicate of a row to one task.
        locally_deduplicated = hashes.mapInArrow(
            _deduplicate_within_batches, hashes.schema
        )
        first_occurrences = locally_deduplicated.dropDuplicates(
            ["high", "low"]
        ).selectExpr("day", "true AS is_first")
        combined = hashes.selectExpr("day", "false AS is_first").union(
            first_occurrences
        )
        return combined.groupBy("day").agg(
            expr("count_if(NOT is_first) AS n_rows"),
            expr("sum(if(is_first, -1, 1)) AS n_duplicates"),
        )


@dataclass(frozen=True)
class DailyMetricsJob(StreamJob):
    """Compute metrics per model and ``day`` from streaming predictions and a static ``labels`` table.

    Each micro-batch is pre-aggregated by join key before it is joined to the labels, which a stream-static join could not
    do. Its confusion counts are added to the stored totals, which record the last batch ID so replayed batches are skipped.
    """

    labels: DataFrame
    on: str
    actual: str
    predicted: str
    model: str
    time: str

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        with_day = stream.withColumn("day", column(self.time).cast("date")).filter(
            "day IS NOT NULL"
        )
        return with_day.writeStream.foreachBatch(self._add_batch)

    def result(self) -> DataFrame:
        return weighted_metrics(
            read_version(self.spark, self._versions().current("batch"))
        )

    def _versions(self) -> VersionStore:
        return VersionStore(self.spark, f"{self.folder}/cells")

    def _add_batch(self, predictions: DataFrame, batch_id: int) -> None:
        counts = confusion_counts_with_labels(
            predictions,
            self.labels,
            self.on,
            self.actual,
            self.predicted,
            [self.model, "day"],
        )
        if latest_version := self._versions().latest():
            combined = counts.union(read_version(self.spark, latest_version))
            counts = combined.groupBy(*map(name_sql, counts.columns[:-1])).agg(
                F.sum("n_pairs").alias("n_pairs")
            )
        publish_batch_idempotently(
            self._versions(),
            batch_id,
            lambda version_dir: write_version_data(counts, version_dir),
        )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
