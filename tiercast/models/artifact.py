"""Model persistence.

An artifact directory contains numbered versions. Saving publishes a new version and loading reads the latest complete
one, so models are replaced atomically. Artifacts contain no executable code. Models can also be loaded from a
*catalogue*: a Parquet table of linear models with one named artifact per row.
"""

from dataclasses import dataclass, field
from typing import Any

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from tiercast.models.base import Model, Signature, require_fitted
from tiercast.models.linear import LinearModel
from tiercast.storage.file_system import require_path
from tiercast.storage.tables import collect_bounded
from tiercast.storage.versions import Version, VersionStore

MAX_CATALOGUE_ENTRIES = 1_000
CATALOGUE_SCHEMA = (
    "artifact string, model_name string, target string, selection_metric string, features array<string>, "
    "means array<double>, scales array<double>, classes array<bigint>, intercepts array<double>, "
    "weights array<array<double>>"
)


@dataclass(frozen=True)
class Artifact:
    """A fitted model with its inference and model selection metadata."""

    model: Model
    name: str
    target: str
    selection_metric: str | None = None
    leaderboard: list[dict[str, Any]] = field(default_factory=list)

    @property
    def features(self) -> tuple[str, ...]:
        return self.model.signature.features

    @property
    def classes(self) -> tuple[Any, ...]:
        return self.model.signature.classes

    def predict(self, df: DataFrame) -> DataFrame:
        """Add or replace the target column with the predicted class, or null if any feature is not finite."""
        return self.model.predict(df.drop(self.target), self.target)


def save_artifact(spark: SparkSession, artifact: Artifact, path: str) -> Version:
    """Publish the artifact as the latest version at ``path``.

    Directories are created as needed. Earlier versions remain readable.
    """
    model = artifact.model
    require_fitted(model, "be saved")

    def write_version(version_dir: str) -> dict[str, Any]:
        return {
            "name": artifact.name,
            "target": artifact.target,
            "features": list(artifact.features),
            "selection_metric": artifact.selection_metric,
            "leaderboard": artifact.leaderboard,
            "model": {
                "kind": model.kind,
                "classes": list(artifact.classes),
                "label_type": model.signature.label_type,
                "parameters": model.save(spark, f"{version_dir}/model"),
            },
        }

    return VersionStore(spark, path).publish(write_version)


def load_artifact(
    spark: SparkSession, path: str, entry: str | None = None, version: int | None = None
) -> Artifact:
    """Load the latest artifact at ``path``, a specific ``version`` of it, or the named ``entry`` of a catalogue.

    Raises ``FileNotFoundError`` if the artifact does not exist, and ``ValueError`` if its model, name, features or
    target is missing.
    """
    if entry is not None:
        entry_df = _read_catalogue(spark, path).filter(col("artifact") == entry)
        for row in collect_bounded(entry_df, 1, f"artifact named {entry!r}"):
            return _from_catalogue_row(row)
        raise FileNotFoundError(f"No artifact named {entry!r} in {path}")
    store = VersionStore(spark, path)
    return _load_version(
        spark, store.current("artifact") if version is None else store.get(version)
    )


def load_catalogue(spark: SparkSession, path: str) -> dict[str, Artifact]:
    """Load all artifacts in a catalogue, keyed and sorted by name."""
    rows = collect_bounded(
        _read_catalogue(spark, path),
        MAX_CATALOGUE_ENTRIES,
        "artifacts in the catalogue",
    )
    return {
        row.artifact: _from_catalogue_row(row)
        for row in sorted(rows, key=lambda row: row.artifact)
    }


def _read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    require_path(spark, path, "model catalogue")
    return spark.read.schema(CATALOGUE_SCHEMA).parquet(str(path))


def _require_fields(
    record: dict[str, Any], field_names: list[str], location: str
) -> None:
    if missing := [name for name in field_names if record.get(name) is None]:
        raise ValueError(f"The artifact {location} lacks: {', '.join(missing)}")


def _load_version(spark: SparkSession, version: Version) -> Artifact:
    manifest = version.manifest
    _require_fields(manifest, ["model", "name", "features", "target"], version.folder)
    spec = manifest["model"]
    _require_fields(
        spec, ["kind", "classes", "label_type", "parameters"], version.folder
    )
    if spec["kind"] not in Model.kinds:
        raise ValueError(
            f"Unknown kind of model {spec['kind']!r}; import the module that defines it first"
        )
    signature = Signature(
        tuple(manifest["features"]), tuple(spec["classes"]), spec["label_type"]
    )
    try:
        model = Model.kinds[spec["kind"]].load(
            spark, f"{version.folder}/model", signature, spec["parameters"]
        )
    except (AnalysisException, KeyError, TypeError) as error:
        raise ValueError(
            f"The artifact {version.folder} lacks part of its model"
        ) from error
    leaderboard = manifest.get("leaderboard") or []
    return Artifact(
        model,
        manifest["name"],
        manifest["target"],
        manifest.get("selection_metric"),
        leaderboard,
    )


def _from_catalogue_row(row: Row) -> Artifact:
    required_fields = [
        "model_name",
        "features",
        "target",
        "classes",
        "means",
        "scales",
        "weights",
        "intercepts",
    ]
    _require_fields(row.asDict(), required_fields, repr(row.artifact))
    arrays = (
        np.array(values, np.float64)
        for values in (row.means, row.scales, row.weights, row.intercepts)
    )
    model = LinearModel(Signature(tuple(row.features), tuple(row.classes)), *arrays)
    return Artifact(model, row.model_name, row.target, row.selection_metric)
