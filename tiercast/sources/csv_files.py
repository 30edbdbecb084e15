"""Read CSV files with differing schemas or malformed lines, and write lossless CSV exports."""

import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tiercast.functions import csv_text
from tiercast.functions.values import column, name_sql
from tiercast.operators.joins import LookupTable
from tiercast.operators.partitions import repartition_small_input
from tiercast.sources.text_files import summarise_files, read_files
from tiercast.storage import file_system
from tiercast.storage.scratch import checkpoint
from tiercast.storage.tables import collect_bounded
from tiercast.storage.versions import MANIFEST_FILE

MAX_COLUMNS = 10_000
MAX_HEADERS_SHOWN = 10
# Multiline CSV files are not splittable across tasks, so keep exported files small.
ROWS_PER_EXPORTED_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # With this option's default value, the reader drops NUL characters inside quotes.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class CsvFiles:
    """A set of CSV files, each parsed using its own header.

    Blank lines are ignored. The first non-blank line of a file is its header and the rest are *data lines*. A data line
    is *malformed* if it has more fields than the header or invalid quoting; missing trailing fields are allowed.
    Column names must match exactly, and the first of any duplicate names is used. Multiline fields are not supported.
    """

    def __init__(self, lines: DataFrame, file_summary: DataFrame | None = None):
        """Wrap a DataFrame of ``(file_name, line_no, line)``. Passing ``file_summary`` avoids an extra scan."""
        self.lines = lines
        self._outline = summarise_files(lines) if file_summary is None else file_summary

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "CsvFiles":
        """Read a file or a directory of files. Raises ``FileNotFoundError`` if the path does not exist."""
        return cls(*read_files(spark, path))

    @cached_property
    def headers(self) -> DataFrame:
        """One row per file: ``file_name``, ``header_line``, ``header`` (column names) and ``n_lines`` (data lines)."""
        files = self._outline.groupBy("file_name").agg(
            F.min("first_no").alias("header_line"),
            min_by("first_line", "first_no").alias("header"),
            greatest(F.sum("n_filled") - 1, lit(0)).alias("n_lines"),
        )
        return checkpoint(
            files.withColumn(
                "header", coalesce(csv_text.split_fields(col("header")), array())
            )
        )

    def column_names(self) -> list[str]:
        """Return the distinct column names across all headers, in order of first appearance."""
        fields = self.headers.select(
            "file_name", posexplode("header").alias("at", "name")
        )
        names = fields.groupBy("name").agg(
            F.min(struct("file_name", "at")).alias("first_seen")
        )
        name_rows = collect_bounded(names, MAX_COLUMNS, "column names")
        return [row.name for row in sorted(name_rows, key=lambda row: row.first_seen)]

    def require_same_columns(self, ignoring: Sequence[str] = ()) -> None:
        """Raise a ``ValueError`` listing example files and their extra columns if the headers' column sets differ."""
        names = sort_array(
            array_except("header", lit(list(ignoring)).cast("array<string>"))
        )
        column_sets = (
            self.headers.filter(size("header") > 0)
            .groupBy(names)
            .agg(F.min("file_name").alias("example"))
        )
        columns_by_file = {
            file_name: set(cols)
            for cols, file_name in column_sets.orderBy("example")
            .limit(MAX_HEADERS_SHOWN)
            .collect()
        }
        if len(columns_by_file) > 1:
            shared = set.intersection(*columns_by_file.values())
            extras = (
                f"{file_name} has {', '.join(sorted(cols - shared)) or 'none'}"
                for file_name, cols in columns_by_file.items()
            )
            raise ValueError(
                f"Name the features, as the files differ. Beyond the shared columns, {'; '.join(extras)}"
            )

    def data_lines(self) -> DataFrame:
        return self._below_headers(self.lines, {})

    def records(self, header_exprs: Mapping[str, Column] | None = None) -> DataFrame:
        """Return data lines with parsed ``fields``, a ``malformed`` flag and any columns derived from ``headers``."""
        lines = self._below_headers(
            repartition_small_input(self.lines),
            {"n_names": size("header"), **(header_exprs or {})},
        )
        # Use explode so each line is parsed once; a plain expression would be inlined into every filter that reads it.
        parsed = lines.withColumn(
            "fields", explode(array(csv_text.split_fields(col("line"))))
        )
        is_malformed = (size("fields") > col("n_names")) | csv_text.has_malformed_quote(
            col("line")
        )
        return parsed.withColumn("malformed", is_malformed).drop("n_names")

    def texts(
        self, names: Sequence[str], header_exprs: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Return ``records`` with a ``texts`` array of the raw values for ``names``, in order, null where missing."""
        positions = transform(lit(list(names)), position_in_header)
        records = self.records({"positions": positions, **(header_exprs or {})})
        return records.withColumn(
            "texts", transform("positions", lambda pos: get("fields", pos))
        ).drop("positions")

    def table(self, types: Mapping[str, str], place: Sequence[str] = ()) -> DataFrame:
        """Parse the well-formed lines into the given column types. Values that fail to parse become null.

        ``place`` lists the metadata columns (``file_name``, ``line_no``) to keep as leading columns.
        """
        names_by_type = {
            dtype: [name for name in types if types[name] == dtype]
            for dtype in csv_text.PARSERS_BY_TYPE
        }
        if unsupported_types := sorted(set(types.values()) - set(names_by_type)):
            raise ValueError(f"CSV columns cannot have the types {unsupported_types}")
        ordered_names = []
        typed_arrays = {}
        select_exprs = {}
        for dtype, names in names_by_type.items():
            if names:
                raw_values = F.slice("texts", len(ordered_names) + 1, len(names))
                parse = csv_text.PARSERS_BY_TYPE[dtype]
                typed_arrays[f"{dtype}s"] = (
                    csv_text.to_numbers(raw_values)
                    if dtype == "double"
                    else transform(raw_values, parse)
                )
                select_exprs.update(
                    {
                        name: f"{dtype}s[{index}] AS {name_sql(name)}"
                        for index, name in enumerate(names)
                    }
                )
                ordered_names += names
        typed_df = (
            self.texts(ordered_names).filter("NOT malformed").withColumns(typed_arrays)
        )
        return typed_df.selectExpr(*place, *(select_exprs[name] for name in types))

    def column_types(self) -> DataFrame:
        """Return the narrowest type that fits all values, and present and missing counts, per file and column.

        Scans every well-formed line. A column with no values defaults to double.
        """
        cells = (
            self.records()
            .filter("NOT malformed")
            .select("file_name", posexplode("fields").alias("at", "text"))
        )
        type_counts = cells.groupBy(
            "file_name", "at", _infer_type(col("text")).alias("kind")
        ).count()
        names = self.headers.select(
            "file_name", posexplode("header").alias("at", "column_name")
        )
        column_stats = (
            type_counts.unionByName(names, allowMissingColumns=True)
            .groupBy("file_name", "at")
            .agg(
                F.max("column_name").alias("column_name"),
                _common_type(collect_set("kind")).alias("inferred_type"),
                expr("coalesce(sum(count) FILTER (WHERE kind IS NOT NULL), 0)").alias(
                    "n_present"
                ),
                expr("coalesce(sum(count), 0)").alias("n_fields"),
            )
        )
        # Every line has a first field, so max(n_fields) equals the file's number of well-formed lines.
        return column_stats.selectExpr(
            "file_name",
            "at + 1 AS column_no",
            "column_name",
            "inferred_type",
            "n_present",
            "max(n_fields) OVER (PARTITION BY file_name) - n_present AS n_missing",
        )

    def infer_types(self, skip_malformed: bool = True) -> dict[str, str]:
        """Infer one type per column name across all files, in order of first appearance.

        If ``skip_malformed`` is false, the same scan checks for malformed lines and raises ``ValueError`` if any exist.
        """
        names = self.column_names()
        if not names:
            return {}
        cells = self.texts(names).select(
            "malformed", posexplode_outer("texts").alias("at", "text")
        )
        distinct_types = cells.select(
            "malformed", "at", _infer_type(col("text")).alias("kind")
        ).distinct()
        type_rows = (
            distinct_types.groupBy("malformed", "at")
            .agg(_common_type(collect_set("kind")))
            .collect()
        )
        if not skip_malformed and any(row.malformed for row in type_rows):
            self.require_well_formed()
        return dict.fromkeys(names, "double") | {
            names[pos]: dtype for malformed, pos, dtype in type_rows if not malformed
        }

    def require_well_formed(self) -> None:
        if (
            malformed_row := self.records()
            .filter("malformed")
            .select("file_name", "line_no")
            .first()
        ):
            raise ValueError(
                f"Line {malformed_row.line_no} of {malformed_row.file_name} is malformed"
            )

    def _below_headers(
        self, lines: DataFrame, header_exprs: Mapping[str, Column]
    ) -> DataFrame:
        files = self.headers.select(
            "file_name",
            "header_line",
            *(c.alias(name) for name, c in header_exprs.items()),
        )
        non_blank_lines = lines.filter(~csv_text.is_blank(col("line")))
        return (
            LookupTable(files, ["file_name"])
            .attach(non_blank_lines)
            .filter("line_no > header_line")
            .drop("header_line")
        )


def position_in_header(name: Column) -> Column:
    """Return the zero-based index of the first occurrence of ``name`` in a file's header, or -1 if absent."""
    return (array_position("header", name) - 1).cast("int")


def missing_header_columns(names: Column) -> Column:
    """Return the ``names`` missing from a file's header as a sorted, comma-separated string."""
    return array_join(sort_array(array_except(names, "header")), ",")


def _infer_type(text: Column) -> Column:
    return coalesce(
        *(
            when(parse(text).isNotNull(), dtype)
            for dtype, parse in csv_text.PARSERS_BY_TYPE.items()
        )
    )


def _common_type(dtypes: Column) -> Column:
    all_numeric = size(array_except(dtypes, lit(["bigint", "double"]))) == 0
    return (
        when(size(dtypes) == 1, get(dtypes, 0))
        .when(all_numeric, "double")
        .otherwise("string")
    )


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    skip_malformed: bool = False,
    place: Sequence[str] = (),
) -> DataFrame:
    """Read a CSV file, or a directory of them, into one typed DataFrame. Types are inferred unless provided.

    Malformed lines raise ``ValueError``, or are dropped if ``skip_malformed`` is set. ``place`` lists the
    metadata columns (``file_name``, ``line_no``) to add as leading columns.
    """
    files = CsvFiles.read(spark, path)
    if types and not skip_malformed:
        files.require_well_formed()
    types = types or files.infer_types(skip_malformed)
    if not types:
        raise ValueError(f"No CSV header at {path}")
    return files.table(types, place)


def read_multiline_csv(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_csv``, but for files whose quoted fields contain line breaks.

    The files must share a header and have no malformed lines. They are not splittable, so each is read by one task.
    """
    file_system.require_path(spark, path, "file or folder")
    raw_df = _strict_reader(spark).csv(str(path))
    dtypes = raw_df.select(
        *(
            _common_type(collect_set(_infer_type(column(name))))
            for name in raw_df.columns
        )
    ).first()
    typed_columns = {
        name: csv_text.PARSERS_BY_TYPE[dtype](column(name))
        for name, dtype in zip(raw_df.columns, dtypes, strict=True)
    }
    return raw_df.withColumns(typed_columns)


def export_csv(df: DataFrame, path: str) -> str:
    """Overwrite the directory ``path`` with ``df`` as UTF-8 CSV files with headers, and return the path.

    Files are written to a staging directory and replace the previous export only once all are complete. That export is
    archived in the hidden sibling directory ``_<name>.history`` for rollback. Raises ``FileExistsError`` if ``path``
    contains anything other than a completed export. Nulls and empty strings are both written as empty values.
    """
    spark = df.sparkSession
    parent, _, name = file_system.qualify_path(spark, path).rpartition("/")
    target_dir = f"{parent}/{name}"
    history_dir = f"{parent}/_{name}.history"
    target_exists = file_system.exists(spark, target_dir)
    if target_exists and not _is_replaceable(spark, target_dir):
        raise FileExistsError(f"{path} exists and is not an export")

    run_prefix = (
        f"{history_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_EXPORTED_FILE)
    writer.csv(f"{run_prefix}.draft", emptyValue="", lineSep="\n")
    file_system.write_json(
        spark, f"{run_prefix}.draft/{MANIFEST_FILE}", {"schema": df.schema.jsonValue()}
    )
    if target_exists:
        file_system.move(spark, target_dir, f"{run_prefix}.replaced")
    file_system.move(spark, f"{run_prefix}.draft", target_dir)
    return str(path)


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export using the schema in its manifest. Only empty values are read as null."""
    file_system.require_path(spark, f"{path}/{MANIFEST_FILE}", "CSV export")
    schema = StructType.fromJson(
        file_system.read_json(spark, f"{path}/{MANIFEST_FILE}")["schema"]
    )
    return _strict_reader(spark).csv(str(path), schema=schema, lineSep="\n")


def _is_replaceable(spark: SparkSession, path: str) -> bool:
    is_complete = any(
        file_system.glob_paths(spark, path, f"{{{MANIFEST_FILE},_SUCCESS}}")
    )
    return is_complete or (
        file_system.is_directory(spark, path)
        and not any(file_system.glob_paths(spark, path, "*"))
    )


def _strict_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
