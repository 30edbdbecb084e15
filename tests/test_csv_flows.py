"""End-to-end tests for training, exploration and scoring on CSV files. All malformed lines are synthetic."""

import csv
import math
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from tests.helpers import assert_rows_equal, collect_sorted_rows, query_to_pandas
from tiercast import cli
from tiercast.layout import Layout
from tiercast.models import LogisticRegression, NearestMean, load_artifact
from tiercast.plans.exploration import explore_csv_files
from tiercast.plans.flow import run_csv_flow
from tiercast.plans.scoring import score_csv_files
from tiercast.plans.training import train_from_csv
from tiercast.queries import files_sql
from tiercast.sources.csv_files import read_csv
from tiercast.storage.tables import read_latest_version

LAYOUT = Layout(("ram", "battery"), "price_range", (0, 1, 2, 3))
FAST_OPTIONS = {"candidates": [LogisticRegression(), NearestMean()]}
VALID_LINES = [
    f"{1000 * label + 7 * n},{500 + 300 * label - n},{label}"
    for label in range(4)
    for n in range(10)
]
INVALID_LINES = {
    "1,2,3,4": ("malformed", None),
    "NA,lots,1": ("not_a_number", "battery"),
    "5,,1": ("missing_value", "battery"),
    "5,5,2.5": ("bad_class", "price_range"),
}


@pytest.fixture
def inputs(tmp_path):
    files = {
        "train/a.csv": ["ram,battery,price_range", *VALID_LINES, "", *INVALID_LINES],
        "train/b.csv": ["price_range,note,battery,ram", '3.0,"x, y",1400,3000'],
        "score/with_id.csv": [
            "battery,id,ram",
            "500,11,0",
            '1400,"12",3000',
            "800,x,1000",
            "NA,14,5",
            '1,"2',
        ],
        "score/without_id.csv": ["ram,battery", "2000,1100", "1,2,3", "0,500"],
        "score/refused.csv": ["id,RAM", "1,2"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines))
    return tmp_path


EXPECTED_PREDICTIONS = [
    ("with_id.csv", 1, 11, 0),
    ("with_id.csv", 2, 12, 3),
    ("with_id.csv", 3, None, 1),
    ("with_id.csv", 4, 14, None),
    ("without_id.csv", 1, 1, 2),
    ("without_id.csv", 2, 2, 0),
]


def read_exported_rows(export_dir):
    tables = [
        list(csv.reader(path.read_text().splitlines()))
        for path in export_dir.rglob("*.csv")
    ]
    assert all(table[0] == ["id", "price_range"] for table in tables)
    return sorted(row for table in tables for row in table[1:])


def test_training_quarantines_invalid_lines_and_saves_best_model(spark, inputs):
    model_path = str(inputs / "new/parents/model")
    validation, comparison = train_from_csv(
        spark, str(inputs / "train"), model_path, LAYOUT, **FAST_OPTIONS
    )
    expected_errors = [
        ("a.csv", line_no, *INVALID_LINES[line], line)
        for line_no, line in enumerate(INVALID_LINES, start=43)
    ]
    assert_rows_equal(validation.quarantined(), expected_errors)
    artifact = load_artifact(spark, model_path)
    assert (artifact.name, artifact.features, artifact.target) == (
        comparison.winner,
        LAYOUT.features,
        LAYOUT.target,
    )
    assert [
        (entry["n_train"], entry["n_validation"]) for entry in artifact.leaderboard
    ] == [(32, 9)] * 2


def test_training_raises_on_missing_files_or_target(spark, inputs):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        train_from_csv(spark, str(inputs / "nowhere"), str(inputs / "model"), LAYOUT)
    with pytest.raises(ValueError, match="target column price_range"):
        train_from_csv(spark, str(inputs / "score"), str(inputs / "model"), LAYOUT)


def test_schema_mismatch_between_files_requires_explicit_features(spark, inputs):
    with pytest.raises(ValueError, match="a.csv has none; b.csv has note"):
        train_from_csv(
            spark, str(inputs / "train"), str(inputs / "model"), **FAST_OPTIONS
        )
    assert not (inputs / "model").exists()


@pytest.mark.parametrize(
    ("labels", "text_labels", "classes"),
    [
        (["7", "-1", "7.0", " 12"], False, (-1, 7, 12)),
        (["7", "-1", "7.0", " 12"], True, (" 12", "-1", "7", "7.0")),
        (["low", "Low", '"a, b"', "3"], False, ("3", "Low", "a, b", "low")),
    ],
)
def test_classes_are_inferred_from_files(spark, tmp_path, labels, text_labels, classes):
    lines = [
        f"{100 * i + n},{label}" for i, label in enumerate(labels) for n in range(10)
    ]
    (tmp_path / "a.csv").write_text(
        "\n".join(["ram,price_range", *lines, "5,once", "5,NA", "x,3"])
    )
    paths = str(tmp_path / "a.csv"), str(tmp_path / "model")
    validation, _ = train_from_csv(
        spark, *paths, text_labels=text_labels, candidates=[NearestMean()]
    )
    assert load_artifact(spark, paths[1]).classes == classes
    rare_label_reason = "bad_class" if isinstance(classes[0], str) else "not_a_number"
    expected_errors = [
        ("5,once", rare_label_reason),
        ("5,NA", "missing_value"),
        ("x,3", "not_a_number"),
    ]
    assert_rows_equal(
        validation.quarantined().select("line", "reason"), expected_errors
    )


def test_report_includes_empty_and_hidden_files(spark, inputs):
    skipped_files = {"empty +.csv": "", "_late.csv": "ram", "deep/.hidden.csv": "ram"}
    (inputs / "train/deep").mkdir()
    for name, text in {**skipped_files, "_SUCCESS": ""}.items():
        (inputs / "train" / name).write_text(text)
    validation, _ = train_from_csv(
        spark, str(inputs / "train"), str(inputs / "model"), LAYOUT, **FAST_OPTIONS
    )
    expected = [
        ("a.csv", 44, False),
        ("b.csv", 1, True),
        *((name, 0, False) for name in skipped_files),
    ]
    assert_rows_equal(
        validation.report.select("file_name", "n_lines", "passed"), expected
    )


def test_reading_and_scoring_write_no_intermediate_tables(spark, inputs):
    artifact = train_from_csv(
        spark, str(inputs / "train"), str(inputs / "model"), LAYOUT, **FAST_OPTIONS
    )[1].artifact()
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as parquet_spy:
        assert (
            read_csv(spark, str(inputs / "train"), skip_malformed=True).count() == 44
            and not parquet_spy.called
        )
        score_csv_files(spark, str(inputs / "score"), artifact, str(inputs / "out"))
    written_tables = sorted(
        str(Path(call.args[1]).parent.relative_to(inputs / "out"))
        for call in parquet_spy.call_args_list
    )
    assert written_tables == ["class_counts", "validation/lines", "validation/report"]


def test_scoring_reports_rejected_files_validates_classes_and_overwrites_output(
    spark, inputs
):
    train_from_csv(
        spark, str(inputs / "train"), str(inputs / "model"), LAYOUT, **FAST_OPTIONS
    )
    artifact = load_artifact(spark, str(inputs / "model"))
    with pytest.raises(ValueError, match=r"not allowed: \[3\]"):
        score_csv_files(
            spark,
            str(inputs / "score"),
            artifact,
            str(inputs / "out"),
            classes=[0, 1, 2],
        )
    assert not (inputs / "out/predictions").exists()

    result = score_csv_files(
        spark, str(inputs / "score"), artifact, str(inputs / "out")
    )
    assert_rows_equal(result.predictions, EXPECTED_PREDICTIONS)
    assert ("refused.csv", "battery,ram", 1, 0, 1, 0, False) in collect_sorted_rows(
        result.validation.report
    )
    assert result.validation.quarantined().count() == 4
    assert_rows_equal(
        read_latest_version(spark, inputs / "out/class_counts"),
        [(0, 2), (1, 1), (2, 1), (3, 1), (None, 1)],
    )

    score_csv_files(
        spark, str(inputs / "score/without_id.csv"), artifact, str(inputs / "out")
    )
    assert read_exported_rows(inputs / "out/predictions") == [["1", "2"], ["2", "0"]]


def test_csv_flow_end_to_end(spark, inputs):
    paths = [str(inputs / name) for name in ("train", "score", "model", "out")]
    artifact, predictions_df = run_csv_flow(spark, *paths, LAYOUT, **FAST_OPTIONS)
    assert_rows_equal(predictions_df, EXPECTED_PREDICTIONS)
    assert len(read_exported_rows(inputs / "out/predictions")) == len(
        EXPECTED_PREDICTIONS
    )
    leaderboard_df = read_latest_version(spark, inputs / "out/leaderboard")
    assert leaderboard_df.where("model_rank = 1").first().model_name == artifact.name


def test_exploration_writes_all_tables_without_modifying_inputs(spark, inputs):
    original_contents = {
        path: path.read_bytes() for path in (inputs / "train").iterdir()
    }
    report = explore_csv_files(
        spark, str(inputs / "train"), str(inputs / "report"), LAYOUT, ("ram",)
    )
    assert original_contents == {
        path: path.read_bytes() for path in (inputs / "train").iterdir()
    }
    assert {path.name for path in (inputs / "report").iterdir()} == set(report)
    expected_counts = {
        "preview": 5,
        "column_types": 7,
        "histograms": 25,
        "box_statistics": 5,
        "correlations": 9,
        "summary": 3,
    }
    assert {name: report[name].count() for name in expected_counts} == expected_counts
    assert_rows_equal(report["box_outliers"], [("a.csv", 45, "ram", 1.0, 5.0, "low")])
    assert_rows_equal(
        report["class_counts"], [(0.0, 10), (1.0, 12), (2.0, 10), (2.5, 1), (3.0, 11)]
    )
    expected_checks = [
        ("feature_count", 1, 0, False),
        ("missing_classes", 0, 0, True),
        ("unexpected_classes", 1, 1, False),
    ]
    assert_rows_equal(report["checks"], expected_checks)


def test_cli_validates_trains_and_scores(spark, inputs, capsys):
    cli.main(
        [
            "validate",
            str(inputs / "train"),
            str(inputs / "checked"),
            "--features",
            "ram,battery",
        ]
    )
    cli.main(
        [
            "train",
            str(inputs / "train/a.csv"),
            str(inputs / "model"),
            "--candidates",
            "nearest_mean",
        ]
    )
    assert load_artifact(spark, str(inputs / "model")).features == ("ram", "battery")
    cli.main(
        ["score", str(inputs / "score"), str(inputs / "model"), str(inputs / "out")]
    )
    assert len(read_exported_rows(inputs / "out/predictions")) == len(
        EXPECTED_PREDICTIONS
    )
    assert "nearest_mean" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="No complete artifact"):
        cli.main(
            [
                "score",
                str(inputs / "score"),
                str(inputs / "nowhere"),
                str(inputs / "out"),
            ]
        )


@pytest.fixture(scope="module")
def sample(data_dir):
    sample_dir = f"{data_dir}/sf0.01"
    return sample_dir, query_to_pandas(
        files_sql.CSV_READ_TYPED, sample_dir
    ).dropna().query("price_range in (0, 1, 2, 3)")
