"""Streaming jobs that score incoming rows and files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tiercast.functions.values import all_finite, name_sql
from tiercast.models import Artifact
from tiercast.operators.profile import class_count_columns
from tiercast.plans.scoring import score_lines, score_table
from tiercast.plans.validation import (
    IS_ACCEPTED,
    IS_QUARANTINED,
    validate_scoring_lines,
)
from tiercast.sources.csv_files import CsvFiles, export_csv
from tiercast.sources.keyed_table import KeyedTable
from tiercast.sources.text_files import add_line_numbers
from tiercast.storage import file_system
from tiercast.storage.tables import create_local_df
from tiercast.storage.versions import VersionStore
from tiercast.streaming.job import StreamJob, publish_batch_idempotently


def score_finite_rows(
    df: DataFrame, artifact: Artifact, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Apply ``score_table`` to the rows whose features are all finite, dropping the rest."""
    return score_table(
        df.filter(all_finite(df, artifact.features)), artifact, passthrough_cols
    )


@dataclass(frozen=True)
class AppendPredictionsJob(StreamJob):
    """Append predictions to a table and quarantine unscorable rows with all their columns.

    Both outputs are partitions of one file sink, so its metadata log commits them atomically and exactly once.
    """

    artifact: Artifact
    schema: StructType
    keep: Sequence[str]

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self._judged(stream)
            .writeStream.format("parquet")
            .partitionBy("status")
            .option("path", self._path)
        )

    def result(self) -> DataFrame:
        return self._stored().filter(IS_ACCEPTED).drop("status", "rejected_row")

    def quarantined(self) -> DataFrame:
        return self._stored().filter(IS_QUARANTINED).select("rejected_row.*")

    @property
    def _path(self) -> str:
        return f"{self.folder}/predictions"

    def _judged(self, df: DataFrame) -> DataFrame:
        is_scorable = all_finite(df, self.artifact.features)
        status = when(is_scorable, "accepted").otherwise("quarantined")
        with_status = df.withColumns(
            {"rejected_row": when(~is_scorable, struct("*")), "status": status}
        )
        output_cols = [*self.keep, self.artifact.target, "rejected_row", "status"]
        return self.artifact.predict(with_status).select(*map(name_sql, output_cols))

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(
            self._judged(create_local_df(self.spark, [], self.schema)).schema
        ).parquet(self._path)


@dataclass(frozen=True)
class LatestPredictionsJob(StreamJob):
    """Upsert the latest prediction for each key. Null timestamps count as oldest, and ties go to the higher class."""

    artifact: Artifact
    key: str
    time: str

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        scored = score_finite_rows(stream, self.artifact, [self.key, self.time])
        return scored.writeStream.foreachBatch(
            lambda batch_df, batch_id: self._table().upsert(
                batch_df, f"batch {batch_id}"
            )
        )

    def result(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/latest",
            [self.key],
            [self.time, self.artifact.target],
        )


@dataclass(frozen=True)
class CsvScoringJob(StreamJob):
    """Score CSV files streamed from ``inbox`` by ``read_text_stream``, using each file's own header, and keep an audit log.

    Each micro-batch is one version under ``batches``, containing its predictions, quarantined rows and audit log entries.
    """

    artifact: Artifact
    inbox: str
    classes: Sequence

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            publish_batch_idempotently(
                self._batches(),
                batch_id,
                lambda version_dir: self._score_batch(batch_df, version_dir),
            )

        return stream.writeStream.foreachBatch(process_batch)

    def result(self) -> DataFrame:
        """Return the audit log: whether each file was accepted, and its data line counts by outcome."""
        class_count_ddl = ", ".join(
            f"{name_sql(f'n_class_{label}')} bigint" for label in self.classes
        )
        schema = f"file_name string, accepted boolean, n_lines bigint, n_rejected bigint, {class_count_ddl}"
        audit_log_paths = [
            f"{version.folder}/ledger" for version in self._batches().history()
        ]
        return self.spark.read.schema(schema).parquet(*audit_log_paths)

    def prediction_folders(self) -> list[str]:
        """Return each committed batch's directory of CSV files with columns ``(file_name, row_no, id, <target>)``."""
        return [
            version.manifest["predictions"] for version in self._batches().history()
        ]

    def _batches(self) -> VersionStore:
        return VersionStore(self.spark, f"{self.folder}/batches")

    def _score_batch(self, batch_df: DataFrame, version_dir: str) -> dict[str, str]:
        files = CsvFiles(
            *add_line_numbers(
                batch_df, file_system.get_uri_path(self.spark, self.inbox)
            )
        )
        validated_lines = validate_scoring_lines(files, self.artifact.features)
        predictions, validation = score_lines(
            files, validated_lines, self.artifact, f"{version_dir}/validation"
        )
        class_counts = class_count_columns(self.artifact.target, self.classes)
        file_stats = validation.report.selectExpr(
            "file_name",
            "missing_columns = '' AS accepted",
            "n_lines",
            "n_lines - n_good AS n_rejected",
        )
        audit_log = file_stats.join(
            validation.accepted().groupBy("file_name").agg(*class_counts),
            "file_name",
            "left",
        )
        audit_log.fillna(0).write.parquet(f"{version_dir}/ledger")
        return {"predictions": export_csv(predictions, f"{version_dir}/predictions")}
