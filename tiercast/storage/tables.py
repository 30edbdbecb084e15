"""Parquet table I/O, and conversions between DataFrames and small Python collections."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiercast.storage.file_system import require_path
from tiercast.storage.versions import Version, VersionStore


def table_path(directory: str, name: str) -> str:
    return f"{directory}/{name}.parquet"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the table stored as ``<directory>/<name>.parquet``."""
    path = table_path(directory, name)
    require_path(spark, path, "table")
    return spark.read.parquet(path)


def overwrite_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish a new Parquet version of the table at ``path`` and return the stored data."""
    version = VersionStore(rows.sparkSession, path).publish(
        lambda directory: write_version_data(rows, directory, partition_by)
    )
    return read_version(rows.sparkSession, version)


def write_report(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a table as a single file. Intended for small tables with one row per model, class or column."""
    return overwrite_table(rows.coalesce(1), path)


def read_latest_version(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version committed by ``overwrite_table`` at ``path``."""
    return read_version(spark, VersionStore(spark, path).current("table"))


def write_version_data(
    rows: DataFrame, version_dir: str, partition_by: Sequence[str] = ()
) -> dict[str, Any]:
    """Write rows to a new version's directory and return the manifest entries required by ``read_version``."""
    rows.write.parquet(version_dir, partitionBy=list(partition_by) or None)
    return {"schema": rows.schema.jsonValue()}


def read_version(spark: SparkSession, version: Version) -> DataFrame:
    return spark.read.schema(get_version_schema(version)).parquet(version.folder)


def get_version_schema(version: Version) -> StructType:
    return StructType.fromJson(version.manifest["schema"])


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the data in the query plan and avoids Python worker tasks."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    record_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(record_dicts, to_arrow_schema(schema)), schema
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Found more than {limit} {description}")
    return collected
