"""Retrain a model from a stream of new and corrected labelled rows."""

from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tiercast.layout import Layout
from tiercast.models import Artifact, Classifier, load_artifact, save_artifact
from tiercast.models.training import NoTrainingRows
from tiercast.sources.keyed_table import KeyedTable
from tiercast.streaming.job import StreamJob


@dataclass(frozen=True)
class RetrainingJob(StreamJob):
    """Upsert each micro-batch into the training ``table``, refit on its valid rows and publish the model.

    A full refit, unlike an incremental update, ensures that superseded rows no longer affect the model. Replaying a batch
    leaves the table's rows unchanged and republishes the same model. Nothing is published if there are no valid rows.
    """

    table: KeyedTable
    layout: Layout
    classifier: Classifier

    @property
    def model_path(self) -> str:
        return f"{self.folder}/model"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._learn_from)

    def result(self) -> DataFrame:
        """Return the valid training rows with the published model's ``predicted`` class."""
        return load_artifact(self.spark, self.model_path).model.predict(
            self.layout.usable(self.table.read())
        )

    def _learn_from(self, batch_df: DataFrame, batch_id: int) -> None:
        training_df = self.layout.usable(
            self.table.read(self.table.upsert(batch_df, f"batch {batch_id}"))
        )
        with suppress(NoTrainingRows):
            model = self.classifier.fit(
                training_df, self.layout.features, self.layout.target
            )
            save_artifact(
                self.spark,
                Artifact(model, self.classifier.name, self.layout.target),
                self.model_path,
            )
