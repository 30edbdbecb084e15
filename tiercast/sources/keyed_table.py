"""A versioned table with one row per key that supports upserts and time travel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tiercast.operators.revisions import latest_per_key
from tiercast.storage.tables import write_version_data, get_version_schema
from tiercast.storage.versions import Version, VersionStore

MAX_CHANGE_SETS = 16


class KeyedTable:
    """A merge-on-read Parquet table made up of a base snapshot and the change sets upserted since.

    For each key, the row with the greatest ``order`` values is kept, so batches may arrive out of order or
    more than once. An upsert writes only its own batch; once ``MAX_CHANGE_SETS`` change sets accumulate, the
    next upsert compacts them into a new snapshot to keep reads cheap.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str]
    ):
        self.spark = spark
        self.keys = list(keys)
        self.order = list(order)
        self.versions = VersionStore(spark, path)

    def replace(self, df: DataFrame, label: str | None = None) -> Version:
        """Overwrite the table with ``df``, which must be unique by key."""
        return self._publish(df, label, builds_on=[])

    def upsert(self, df: DataFrame, label: str | None = None) -> Version:
        """Merge ``df`` into the table as a new version, keeping the latest row per key."""
        changes = latest_per_key(df, self.keys, self.order)
        current = self.versions.latest()
        if current is None:
            return self.replace(changes, label)
        table_dtypes = {
            field.name: field.dataType.simpleString()
            for field in get_version_schema(current)
        }
        if dict(changes.dtypes) != table_dtypes:
            raise ValueError(
                f"The table has the columns {table_dtypes}, but the batch has {dict(changes.dtypes)}"
            )
        parts = get_version_parts(current)
        if len(parts) > MAX_CHANGE_SETS:
            combined_df = self._files(current, parts).unionByName(changes)
            return self.replace(
                latest_per_key(combined_df, self.keys, self.order), label
            )
        return self._publish(changes, label, builds_on=parts)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: the latest committed version). Each data file is scanned once."""
        version = version or self.versions.current("table")
        parts = get_version_parts(version)
        df = self._files(version, parts)
        return latest_per_key(df, self.keys, self.order) if len(parts) > 1 else df

    def _files(self, version: Version, numbers: Sequence[int]) -> DataFrame:
        return self.spark.read.schema(get_version_schema(version)).parquet(
            *map(self.versions.folder, numbers)
        )

    def _publish(
        self, df: DataFrame, label: str | None, builds_on: list[int]
    ) -> Version:
        return self.versions.publish(
            lambda version_dir: write_version_data(df, version_dir)
            | {"label": label, "builds_on": builds_on}
        )


def get_version_parts(version: Version) -> list[int]:
    """Return the version numbers whose files make up ``version``: the base snapshot, then its change sets."""
    return [*version.manifest["builds_on"], version.number]
