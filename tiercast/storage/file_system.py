"""File utilities built on the Hadoop FileSystem API, supporting local, HDFS and object-store paths."""

import json
import re
import uuid
from collections.abc import Iterator
from itertools import count
from typing import Any

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def require_path(spark: SparkSession, path: str, description: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"No {description} at {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and host."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_uri_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without scheme or host."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def get_file_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def glob_paths(
    spark: SparkSession, directory: str, pattern: str, last_first: bool = False
) -> Iterator[str]:
    """Yield the paths under a directory that match a glob pattern, sorted by name. A missing directory yields nothing."""
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(directory))
    fs, hadoop_path = _resolve_path(spark, f"{escaped_dir}/{pattern}")
    statuses = fs.globStatus(hadoop_path) or []
    return (
        status.getPath().toString()
        for status in (reversed(statuses) if last_first else statuses)
    )


def list_hidden_paths(spark: SparkSession, directory: str) -> Iterator[str]:
    """Recursively yield the files and directories that Spark skips because their names start with ``_`` or ``.``."""
    for depth in count():
        if not any(glob_paths(spark, directory, "[^_.]*/" * depth + "*")):
            return
        yield from glob_paths(spark, directory, "[^_.]*/" * depth + "[_.]*")


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    fs, destination_path = _resolve_path(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(f"{destination} already exists")
    if not fs.rename(_resolve_path(spark, source)[1], destination_path):
        raise OSError(f"Could not move {source} to {destination}")


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(
            getattr(spark._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        )
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a JSON file atomically by writing a temporary file and renaming it."""
    text = json.dumps(content, indent=1)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)
