"""Tests for CSV, text file and keyed table sources. The malformed lines are synthetic test data."""

import csv
import gzip
import random
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.helpers import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tiercast.functions import csv_text
from tiercast.queries import files, files_sql
from tiercast.session import temporary_settings
from tiercast.sources import keyed_table, text_files
from tiercast.sources.csv_files import (
    CsvFiles,
    export_csv,
    read_csv,
    read_exported_csv,
    read_multiline_csv,
)
from tiercast.sources.keyed_table import KeyedTable
from tiercast.storage import scratch

LINE_SCHEMA = "file_name string, line_no long, line string"


def random_texts(alphabet, n):
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 8))) for _ in range(n)]


def reference_split_fields(line):
    """Split a CSV line into fields, or return None if its quoting is malformed."""
    fields, remaining = [], line + ","
    while remaining:
        if remaining[0] != '"':
            field, _, remaining = remaining.partition(",")
        else:
            field, remaining = "", remaining[1:]
            while not remaining.startswith('",'):
                if not remaining or (remaining[0] == '"' and remaining[1] != '"'):
                    return None
                field = field + remaining[0]
                remaining = remaining[2 if remaining[0] == '"' else 1 :]
            remaining = remaining[2:]
        fields.append(field)
    return fields


def test_infers_types_by_column_name_across_files(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        "\ufeffn,x.y,flag,day,none\r\nNA,1,TRUE,2025-01-01,\r\n2,null,,7,\r\n".encode()
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b'flag,n,x.y,extra\nfalse," 3",2.5,"a,""b"""\n')
    )
    df = read_csv(spark, tmp_path)
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "double",
        "string",
    ]
    expected = [
        (None, 1.0, True, "2025-01-01", None, None),
        (2, None, None, "7", None, None),
    ]
    assert_rows_equal(df, [*expected, (3, 2.5, False, None, None, 'a,"b"')])


def test_shop_exports_load_with_inferred_types(spark, data_dir):
    df = files.csv_scan(spark, f"{data_dir}/sf0.01")
    assert_matches_sql(df, files_sql.TYPED_CATALOGUE_LINES, f"{data_dir}/sf0.01")


def test_duplicate_column_name_infers_type_from_first_occurrence(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,n\n1,text\nmore,than,two\n")
    assert_rows_equal(read_csv(spark, tmp_path, skip_malformed=True), [(1,)])


def test_malformed_line_raises_unless_skip_malformed_is_set(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,2\n\n3,4,5\n6\n")
    with pytest.raises(ValueError, match="Line 4 of a.csv"):
        read_csv(spark, tmp_path)
    df = read_csv(spark, tmp_path, {"b": "double", "a": "string"}, skip_malformed=True)
    assert_rows_equal(df, [(2.0, "1"), (None, "6")])


def test_quoted_newlines_require_multiline_reader(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'note,n.1\n"two\n""lines""",7\nNA,NA\n')
    (tmp_path / "b.csv").write_bytes(b"note,n.1\r\nplain,8\r\n")
    with pytest.raises(ValueError, match="malformed"):
        read_csv(spark, tmp_path)
    df = read_multiline_csv(spark, tmp_path)
    assert df.dtypes == [("note", "string"), ("n.1", "bigint")]
    assert_rows_equal(df, [('two\n"lines"', 7), (None, None), ("plain", 8)])


def test_empty_directory_raises_missing_header_error(spark, tmp_path):
    with pytest.raises(ValueError, match="No CSV header"):
        read_csv(spark, tmp_path)


def test_field_splitting_matches_reference_parser(spark):
    lines = ["a,b,c", *random_texts('""",,x\\é\t', 3000), '"' + '""x,' * 50_000 + '"']
    lines_df = spark.createDataFrame(
        [("f", line_no, line) for line_no, line in enumerate(lines, start=1)],
        LINE_SCHEMA,
    )
    records = CsvFiles(lines_df).records().collect()
    assert len(records) == len(lines) - 1
    for record in records:
        expected_fields = reference_split_fields(record.line)
        assert record.malformed == (
            expected_fields is None or len(expected_fields) > 3
        ), record.line
        assert record.malformed or record.fields == expected_fields


def test_to_numbers_accepts_only_finite_decimal_or_scientific_notation(spark):
    valid = {"7": 7, "-0.5": -0.5, "7.": 7, ".5": 0.5, " +1E2 ": 100, "9" * 60: 1e60}
    invalid = [
        "",
        ".",
        "-",
        "1-2",
        "1.2.3",
        "1,2",
        "\t7",
        "7\n",
        "1d",
        "0x10",
        "\u0663",
    ]
    invalid += ["Infinity", "1e999", "9" * 400]
    records = [(text, ["3", text, None]) for text in [*valid, *invalid]]
    df = spark.createDataFrame(records, "text string, texts array<string>")
    parsed_df = df.select("text", csv_text.to_numbers(df.texts))
    assert_rows_equal(
        parsed_df, [(text, [3, valid.get(text), None]) for text in [*valid, *invalid]]
    )


def test_line_numbers_are_preserved_across_chunked_writes_and_split_reads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "LINES_PER_PIECE", 150)
    line_counts = {"hot.csv": 2000, "ü/%41+ *.csv": 3, "": 2}
    line_keys = [
        (name, n) for name, count in line_counts.items() for n in range(1, count + 1)
    ]
    lines = [
        (name, n, "" if n % 9 == 0 else f'\ufeff "{n}",é\r\\ \r')
        for name, n in line_keys
    ]
    text_files.write_lines(
        spark.createDataFrame(lines[::-1], LINE_SCHEMA), str(tmp_path / "files")
    )
    (tmp_path / "files/deep").mkdir()
    (tmp_path / "files/deep/plain.csv").write_text(
        "".join(f"{n}\n" for n in range(1, 2001))
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual_df = text_files.read_lines(spark, str(tmp_path / "files"))
    assert_rows_equal(
        actual_df, lines + [("deep/plain.csv", n, str(n)) for n in range(1, 2001)]
    )


def test_export_round_trips_through_spark_and_python_csv_readers(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "NA",
        "null",
        "\\N",
        "x" * 200_000,
        *random_texts('"",\n\r\t\\ #\'é📱\u2028\ufeff\0x', 3000),
    ]
    df = spark.createDataFrame(
        [(text, n, text) for n, text in enumerate(texts)], "a string, n long, b string"
    )
    for _ in range(2):
        export_dir = export_csv(df, tmp_path / "new/out")
    expected = [(text or None, n, text or None) for n, text in enumerate(texts)]
    assert_rows_equal(read_exported_csv(spark, tmp_path / "new/out"), expected)

    csv.field_size_limit(sys.maxsize)
    python_values = {}
    for path in Path(export_dir).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            python_values |= {int(row["n"]): row["b"] for row in csv.DictReader(file)}
    assert python_values == {n: text or "" for n, text in enumerate(texts)}


def test_export_overwrites_previous_export_only_on_success(spark, tmp_path):
    path = str(tmp_path / "out")
    for n_rows in (10, 3):
        export_csv(spark.range(n_rows), path)
    with pytest.raises(Exception, match="stopped"):
        export_csv(
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id"),
            path,
        )
    for recursive in (False, True):
        assert_rows_equal(
            spark.read.csv(path, header=True, recursiveFileLookup=recursive),
            [("0",), ("1",), ("2",)],
        )
    (previous_export,) = (tmp_path / "_out.history").glob("*.replaced")
    assert read_exported_csv(spark, previous_export).count() == 10


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            export_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


@pytest.mark.parametrize("max_change_sets", [1, 16])
def test_upserts_ignore_arrival_order_and_keep_earlier_versions(
    spark, tmp_path, monkeypatch, max_change_sets
):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_SETS", max_change_sets)
    table = KeyedTable(spark, str(tmp_path), ["key"], ["time"])
    schema = "key int, time int, value string"
    base_version = table.replace(
        spark.createDataFrame(
            [(1, None, "base"), (2, 5, "base"), (None, 1, "base")], schema
        )
    )
    newer = [(1, 9, None), (1, 8, "stale"), (None, 2, "new")]
    older = [(1, 3, "late"), (2, 4, "late"), (3, 1, "added")]
    for batch in (newer, older, newer, []):
        table.upsert(spark.createDataFrame(batch, schema))
    assert_rows_equal(
        table.read(), [(1, 9, None), (2, 5, "base"), (3, 1, "added"), (None, 2, "new")]
    )
    assert {row.value for row in table.read(base_version).collect()} == {"base"}
    with pytest.raises(ValueError, match="columns"):
        table.upsert(spark.createDataFrame([], "key int, time int"))


def test_failed_upsert_leaves_last_committed_version_readable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["time"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(spark.range(2).selectExpr("id", "1 AS time"))
    spark.range(1).selectExpr("id", "7 AS time").write.parquet(
        str(tmp_path / "v00000002")
    )
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(2).selectExpr(
                "id", "if(id = 1, raise_error('stopped'), 8) AS time"
            )
        )
    assert collect_sorted_rows(table.read()) == [(0, 1), (1, 1)]
    table.upsert(spark.range(1, 2).selectExpr("id", "2 AS time"))
    assert collect_sorted_rows(table.read()) == [(0, 1), (1, 2)]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_and_uses_configured_checkpoint_dir(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.new_temp_path(session, "job").startswith(
        "hdfs:///shared/tiercast/job-"
    )
    assert checkpoint_dirs == ["hdfs:///shared/"]
