"""Read and write text files as a *line table*: ``(file_name, line_no, line)``, numbered from 1 within each file.

A file is either a regular file or a ``file=<name>`` directory of consecutive chunks ``piece=0``, ``piece=1``, ...
Chunking lets multiple tasks write one large file in parallel; only the first chunk contains the header.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from tiercast.functions.csv_text import is_blank
from tiercast.operators.joins import LookupTable
from tiercast.operators.ordering import bucket_stats_exprs, add_bucket_offsets
from tiercast.operators.partitions import freeze_partitioning
from tiercast.storage import file_system
from tiercast.storage.scratch import checkpoint
from tiercast.storage.tables import create_local_df

LINES_PER_PIECE = 500_000

_CHUNK_PATH_PATTERN = r"(?:\A|/)file=([^/]*)/piece=(-?[0-9]+)/[^/]+\z"
_BYTE_ORDER_MARK = "\ufeff"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_METADATA_FILE_PATTERN = re.compile(r"/(_SUCCESS|_manifest\.json|\.[^/]*\.crc)$")


class TextFiles(NamedTuple):
    """A line table and its file summary. ``outline`` has the ``summarise_files`` schema, with any number of rows per file."""

    lines: DataFrame
    outline: DataFrame


def summarise_files(lines: DataFrame) -> DataFrame:
    """Return each file's first non-blank line (``first_no``, ``first_line``) and non-blank line count (``n_filled``)."""
    return lines.groupBy("file_name").agg(*_outline("line_no"))


def write_lines(lines: DataFrame, folder: str, subfolder: str | None = None) -> None:
    """Write a line table as text files in a new directory, optionally partitioned by the ``subfolder`` column."""
    partition_cols = [subfolder, "file", "piece"] if subfolder else ["file", "piece"]
    chunked = lines.withColumns(
        {
            "file": url_encode("file_name"),
            "piece": expr(f"line_no div {LINES_PER_PIECE}"),
        }
    )
    ordered = chunked.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "line_no"
    )
    ordered.select(
        *partition_cols, _escape_line(col("line")).alias("line")
    ).write.partitionBy(*partition_cols).text(folder)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or all files under a directory, into a line table. Large files are split across tasks."""
    return read_files(spark, path).lines


def read_files(spark: SparkSession, path: str) -> TextFiles:
    """Read a line table and its file summary, which also lists empty files and hidden files that Spark skips."""
    file_system.require_path(spark, path, "file or folder")
    raw_df = scan_text(spark.read, path)
    root = file_system.get_uri_path(spark, path)
    lines, summary = add_line_numbers(raw_df, root)
    input_files = create_local_df(spark, zip(raw_df.inputFiles()), "uri string").select(
        _extract_file_name(col("uri"), root)
    )
    prefix = file_system.qualify_path(spark, path).rstrip("/") + "/"
    hidden_uris = (
        uri
        for uri in file_system.list_hidden_paths(spark, path)
        if not _METADATA_FILE_PATTERN.search(uri)
    )
    names = create_local_df(
        spark, ([uri.removeprefix(prefix)] for uri in hidden_uris), "file_name string"
    ).union(input_files)
    return TextFiles(lines, summary.unionByName(names, allowMissingColumns=True))


def scan_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read lines with their source file path and block start offset, in batch or streaming mode."""
    text_df = reader.text(str(path), lineSep="\n", recursiveFileLookup=True)
    return text_df.select("value", "_metadata.file_path", "_metadata.file_block_start")


def add_line_numbers(raw_df: DataFrame, root: str) -> TextFiles:
    """Convert ``scan_text`` output to a line table. Regular files are named by their path relative to ``root``.

    A single scan counts the lines in each file block. Lines are never materialized or shuffled: later passes re-read
    the files and add each block's offset to the positions within it, so the files must not change between passes.
    """
    block_keys = ["file_path", "file_block_start"]
    line_without_cr = expr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
    )
    indexed = freeze_partitioning(
        raw_df.select(
            *block_keys,
            monotonically_increasing_id().alias("_position"),
            line_without_cr,
        )
    )
    blocks = indexed.groupBy(*block_keys).agg(
        *bucket_stats_exprs(), *_outline("_position")
    )
    blocks = blocks.withColumn("file_name", _extract_file_name(col("file_path"), root))
    chunk_index = regexp_extract("file_path", _CHUNK_PATH_PATTERN, 2).try_cast("bigint")
    blocks = checkpoint(
        add_bucket_offsets(blocks, ["file_name"], [chunk_index, *map(col, block_keys)])
    )
    lines = LookupTable(
        blocks.select(*block_keys, "file_name", "_shift"), block_keys
    ).attach(indexed)
    return TextFiles(
        lines.selectExpr("file_name", "_position + _shift AS line_no", "line"),
        blocks.selectExpr(
            "file_name", "first_no + _shift AS first_no", "first_line", "n_filled"
        ),
    )


def _outline(position_col: str) -> list[Column]:
    non_blank_position = when(~is_blank(col("line")), col(position_col))
    first_line = min_by("line", non_blank_position).alias("first_line")
    return [
        F.min(non_blank_position).alias("first_no"),
        first_line,
        count(non_blank_position).alias("n_filled"),
    ]


def _escape_line(line: Column) -> Column:
    """Duplicate the characters stripped on read: a BOM at the start of a chunk and a trailing carriage return."""
    is_chunk_start = expr(f"line_no = 1 OR line_no % {LINES_PER_PIECE} = 0")
    bom = when(is_chunk_start & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK)
    return concat_ws("", bom, line, when(line.endswith("\r"), "\r"))


def _extract_file_name(uri: Column, root: str) -> Column:
    path = url_decode(
        replace(regexp_replace(uri, r"\A[^/]*(?://[^/]*)?", ""), lit("+"), lit("%2B"))
    )
    prefix = root.rstrip("/") + "/"
    # File names in partition directories are URL-encoded twice: by write_lines and by Spark's writer.
    partition_value = regexp_extract(path, _CHUNK_PATH_PATTERN, 1)
    return (
        when(partition_value == _HIVE_DEFAULT_PARTITION, "")
        .when(partition_value != "", url_decode(url_decode(partition_value)))
        .when(path.startswith(prefix), substr(path, lit(len(prefix) + 1)))
        .otherwise(substring_index(path, "/", -1))
    )
