"""Train and save a model from CSV files."""

from dataclasses import replace
from typing import Any, NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.functions import array_contains

from tiercast.layout import INFERRED_LAYOUT, ID_COLUMN, Layout
from tiercast.plans.comparison import ModelComparison, compare_models
from tiercast.plans.scoring import score_table
from tiercast.plans.validation import (
    LINE_KEY,
    ValidationResult,
    infer_classes,
    validate_training_files,
)
from tiercast.sources.csv_files import CsvFiles, export_csv
from tiercast.storage.scratch import new_temp_path


class TrainingResult(NamedTuple):
    validation: ValidationResult
    comparison: ModelComparison


def train_from_csv(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    layout: Layout = INFERRED_LAYOUT,
    report_dir: str | None = None,
    text_labels: bool = False,
    export_path: str | None = None,
    **options: Any,
) -> TrainingResult:
    """Validate labelled CSV files, compare classifiers on the accepted lines and save the best to ``model_path``.

    Invalid lines are quarantined under ``report_dir``, never repaired. If ``export_path`` is set, the saved model is
    reloaded and its predictions for all accepted lines are exported there as CSV. ``options`` are passed to
    ``compare_models``.
    """
    files, layout = open_training_files(spark, data_path, layout, text_labels)
    validation = validate_training_files(
        files, layout, report_dir or new_temp_path(spark, "training-report")
    )
    comparison = compare_on_validated_lines(validation, layout, **options)
    comparison.save_winner(model_path)
    if export_path:
        export_csv(
            score_table(validation.accepted(), model_path, LINE_KEY), export_path
        )
    return TrainingResult(validation, comparison)


def open_training_files(
    spark: SparkSession, path: str, layout: Layout, text_labels: bool = False
) -> tuple[CsvFiles, Layout]:
    """Return the CSV files at ``path`` and the layout, with any unspecified features and classes inferred from them.

    Raises if the path does not exist, if no file has the target column, or if features must be inferred from files
    with different columns, since the inferred schema would reject every line of some files.
    """
    files = CsvFiles.read(spark, path)
    if files.headers.filter(array_contains("header", layout.target)).isEmpty():
        raise ValueError(f"No file at {path} has the target column {layout.target}")
    if not layout.features:
        files.require_same_columns(ignoring=[ID_COLUMN])
        layout = layout.with_features_among(files.column_names())
    return files, (
        layout
        if layout.classes
        else replace(layout, classes=infer_classes(files, layout, text_labels))
    )


def compare_on_validated_lines(
    validation: ValidationResult, layout: Layout, **options: Any
) -> ModelComparison:
    """Compare classifiers on accepted lines. Rows are keyed by file and line number, so duplicates are preserved."""
    return compare_models(
        validation.accepted(),
        layout.target,
        features=layout.features,
        key=LINE_KEY,
        **options,
    )
