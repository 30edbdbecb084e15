"""Numbered, immutable output versions, used to replace models and tables without deleting files."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tiercast.storage import file_system

# Spark skips files with a leading underscore, so a version directory can be read as a plain table.
MANIFEST_FILE = "_manifest.json"
_VERSION_PATTERN = "v" + "[0-9]" * 8


@dataclass(frozen=True)
class Version:
    number: int
    folder: str
    manifest: dict[str, Any]


class VersionStore:
    """Manage the version directories ``v00000001``, ``v00000002``, ... under a path. Supports one writer at a time.

    The manifest is written last and acts as the commit marker: directories without one are ignored. Readers therefore
    switch to a new version atomically, and keep seeing the previous one if a write is interrupted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def folder(self, number: int) -> str:
        return f"{self.path}/v{number:08d}"

    def get(self, number: int) -> Version:
        manifest_path = f"{self.folder(number)}/{MANIFEST_FILE}"
        file_system.require_path(self.spark, manifest_path, "complete version")
        return Version(
            number,
            self.folder(number),
            file_system.read_json(self.spark, manifest_path),
        )

    def latest(self) -> Version | None:
        return next(self._complete(), None)

    def current(self, description: str) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` with ``description`` in the message."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"No complete {description} at {self.path}")
        return version

    def history(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return list(self._complete())[::-1]

    def publish(self, write_fn: Callable[[str], dict[str, Any]]) -> Version:
        """Commit a new version. ``write_fn`` writes data to the given directory and returns the manifest."""
        number = next(self._started(), 0) + 1
        version = Version(number, self.folder(number), write_fn(self.folder(number)))
        file_system.write_json(
            self.spark, f"{version.folder}/{MANIFEST_FILE}", version.manifest
        )
        return version

    def _started(self) -> Iterator[int]:
        paths = file_system.glob_paths(
            self.spark, self.path, _VERSION_PATTERN, last_first=True
        )
        return (int(path.rpartition("/v")[2]) for path in paths)

    def _complete(self) -> Iterator[Version]:
        return (
            self.get(n)
            for n in self._started()
            if file_system.exists(self.spark, f"{self.folder(n)}/{MANIFEST_FILE}")
        )
