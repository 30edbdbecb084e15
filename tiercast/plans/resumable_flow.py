"""Table-based pipeline with checkpointed stages, so an interrupted run can resume without retraining."""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from tiercast.layout import PHONE_LAYOUT, Layout
from tiercast.models import Classifier, load_artifact, save_artifact
from tiercast.operators.columns import require_columns_absent
from tiercast.plans.comparison import compare_models
from tiercast.plans.scoring import score_table
from tiercast.plans.validation import IS_ACCEPTED
from tiercast.storage.file_system import require_path
from tiercast.storage.tables import (
    read_version,
    read_latest_version,
    write_version_data,
)
from tiercast.storage.versions import Version, VersionStore

STAGES = ("validate", "train", "save", "predict")

type Work = Callable[[Version | None, str], dict[str, Any]]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ResumableFlow:
    """Trains on a labelled Parquet table, saves the artifact to ``model_path`` and scores an unlabelled table.

    Each stage writes a version under ``<folder>/<stage>`` whose manifest records its inputs and settings. A stage is
    skipped if these match its latest complete version. ``key`` uniquely identifies training rows, ``keep`` lists the
    scoring columns to pass through to the predictions, and ``options`` are passed to ``compare_models``.
    """

    spark: SparkSession
    training_path: str
    scoring_path: str
    model_path: str
    folder: str
    layout: Layout = PHONE_LAYOUT
    key: Sequence[str] = ()
    keep: Sequence[str] = ()
    options: dict[str, Any] = field(default_factory=dict)

    def run(self, stop_after: str = STAGES[-1]) -> list[str]:
        """Run any missing or stale stages up to and including ``stop_after``, and return their names."""
        if stop_after not in STAGES:
            raise ValueError(
                f"Unknown stage {stop_after!r}; the stages are {', '.join(STAGES)}"
            )
        executed_stages, upstream = [], None
        for name, (stage_fn, settings) in zip(
            STAGES[: STAGES.index(stop_after) + 1], self._stages(), strict=False
        ):
            inputs = json.dumps(
                [upstream and upstream.number, settings],
                default=_serialize_setting,
                sort_keys=True,
            )
            version = VersionStore(self.spark, f"{self.folder}/{name}").latest()
            if version is None or version.manifest["inputs"] != inputs:
                version = self._run_stage(name, stage_fn, upstream, inputs)
                executed_stages.append(name)
            upstream = version
        return executed_stages

    def predictions(self) -> DataFrame:
        return read_latest_version(self.spark, f"{self.folder}/predict")

    def _stages(self) -> Iterator[tuple[Work, list]]:
        """Yield each stage's function and its dependencies other than the upstream stage."""
        yield self._validate, [self._files_at(self.training_path), self.layout]
        yield self._train, [self.key, self.options]
        yield self._save, [self.model_path]
        yield self._predict, [self._files_at(self.scoring_path), self.keep]

    def _run_stage(
        self, name: str, stage_fn: Work, upstream: Version | None, inputs: str
    ) -> Version:
        logger.info("Running the stage %s under %s", name, self.folder)
        store = VersionStore(self.spark, f"{self.folder}/{name}")
        return store.publish(
            lambda output_dir: stage_fn(upstream, output_dir) | {"inputs": inputs}
        )

    def _validate(self, _: None, output_dir: str) -> dict[str, Any]:
        df = self.spark.read.parquet(self.training_path)
        require_columns_absent(df, ["status"])
        status = when(self.layout.is_usable(df), "accepted").otherwise("quarantined")
        return write_version_data(
            df.withColumn("status", status), output_dir, partition_by=["status"]
        )

    def _train(self, upstream: Version, output_dir: str) -> dict[str, Any]:
        df = read_version(self.spark, upstream).filter(IS_ACCEPTED)
        layout = self.layout
        comparison = compare_models(
            df, layout.target, features=layout.features, key=self.key, **self.options
        )
        comparison.save_winner(f"{output_dir}/winner")
        return {"leaderboard": comparison.ranking}

    def _save(self, upstream: Version, _: str) -> dict[str, Any]:
        artifact = load_artifact(self.spark, f"{upstream.folder}/winner")
        return {
            "model_version": save_artifact(self.spark, artifact, self.model_path).number
        }

    def _predict(self, upstream: Version, output_dir: str) -> dict[str, Any]:
        artifact = load_artifact(
            self.spark, self.model_path, version=upstream.manifest["model_version"]
        )
        return write_version_data(
            score_table(
                self.spark.read.parquet(self.scoring_path), artifact, self.keep
            ),
            output_dir,
        )

    def _files_at(self, path: str) -> tuple[int, int]:
        """Return the file count and a hash of file paths, sizes and modification times, without reading contents."""
        require_path(self.spark, path, "table")
        files_df = self.spark.read.load(
            path, format="binaryFile", recursiveFileLookup=True
        )
        return tuple(
            files_df.selectExpr(
                "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()
        )


def _serialize_setting(setting: Any) -> Any:
    return setting.settings() if isinstance(setting, Classifier) else repr(setting)
