"""Base class and helpers for starting streaming jobs and managing their checkpoints and output."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tiercast.storage.versions import VersionStore


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for streaming jobs. Jobs hold no in-memory state and resume from the checkpoint under ``folder``."""

    spark: SparkSession
    folder: str

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to a stream and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def settings(self) -> dict[str, str]:
        """Return the Spark configuration overrides for this query."""
        return {}

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``, e.g. '1 minute'. If omitted, process the available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(_with_isolated_session(stream, self.settings()))
        return (
            writer.option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )


def _with_isolated_session(stream: DataFrame, overrides: dict[str, str]) -> DataFrame:
    """Bind the stream to a new session so that its configuration overrides do not affect other jobs."""
    if not overrides:
        return stream
    parent_session = stream.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    isolated_session = parent_session.newSession()
    for key, value in (
        parent_session.conf.getAll | overrides
    ).items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(key, value)
    stream.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{isolated_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        isolated_session.catalog.dropGlobalTempView(view_name)


def publish_batch_idempotently(
    store: VersionStore, batch_id: int, write_fn: Callable[[str], dict[str, Any]]
) -> None:
    """Publish a micro-batch's output as a new version, skipping batches already committed before a restart."""
    latest = store.latest()
    if latest is None or latest.manifest["batch"] < batch_id:
        store.publish(lambda version_dir: write_fn(version_dir) | {"batch": batch_id})
