"""Ingestion, validation and exploration of the raw CSV files stored in the line tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tiercast.layout import MAIN_FEATURES, PHONE_LAYOUT
from tiercast.models import load_catalogue
from tiercast.operators.ordering import add_row_numbers
from tiercast.plans import validation
from tiercast.plans.exploration import explore_csv_files
from tiercast.queries.inputs import restore_csv_files
from tiercast.session import run_concurrently
from tiercast.sources.csv_files import CsvFiles, read_csv
from tiercast.storage.scratch import new_temp_path
from tiercast.storage.tables import read_table, table_path


def csv_read_typed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the well-formed training lines into one table of doubles, mapping columns by each file's own header."""
    path = restore_csv_files(
        spark, sf_dir, "train_lines", new_temp_path(spark, "typed-read")
    )
    return CsvFiles.read(spark, path).table(
        dict.fromkeys(PHONE_LAYOUT.columns, "double"), ["file_name"]
    )


def csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the well-formed lines of the shop exports into one table, inferring the schema from the files."""
    path = restore_csv_files(
        spark, sf_dir, "catalog_lines", new_temp_path(spark, "scan")
    )
    return read_csv(spark, path, skip_malformed=True, place=["file_name"])


def csv_infer_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the type of every column in each scoring file from all of its values."""
    return CsvFiles(read_table(spark, sf_dir, "score_lines")).column_types()


def csv_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the invalid training lines with their location and rejection reason, so they can be fixed upstream."""
    files = CsvFiles(read_table(spark, sf_dir, "train_lines"))
    return validation.validate_training_files(
        files, PHONE_LAYOUT, new_temp_path(spark, "quarantine")
    ).quarantined()


def number_rows_in_file_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign consecutive ids starting at 1 to all training data lines, ordered by file name and line number."""
    line_keys = (
        CsvFiles(read_table(spark, sf_dir, "train_lines"))
        .data_lines()
        .select(*validation.LINE_KEY)
    )
    return add_row_numbers(line_keys, validation.LINE_KEY, "id")


def missing_scoring_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each saved artifact can score each file, listing the file's missing and extra columns."""
    catalogue = load_catalogue(spark, table_path(sf_dir, "saved_models"))
    files = CsvFiles(read_table(spark, sf_dir, "score_lines"))
    return validation.compare_headers_to_features(
        files, {name: artifact.features for name, artifact in catalogue.items()}
    )


def validate_input_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate all training and scoring files, write the accepted and quarantined lines, and report on each file."""
    folder = new_temp_path(spark, "validation")
    training_files, scoring_files = (
        CsvFiles(read_table(spark, sf_dir, table))
        for table in ("train_lines", "score_lines")
    )
    training_result, scoring_result = run_concurrently(
        spark,
        [
            lambda: validation.validate_training_files(
                training_files, PHONE_LAYOUT, f"{folder}/train"
            ),
            lambda: validation.validate_scoring_files(
                scoring_files, PHONE_LAYOUT.features, f"{folder}/score"
            ),
        ],
    )
    return training_result.report.selectExpr("'train' AS kind", "*").union(
        scoring_result.report.selectExpr("'score'", "*")
    )


def explore_training_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the exploration report for the training files and return its per-column summary."""
    folder = new_temp_path(spark, "exploration")
    path = restore_csv_files(spark, sf_dir, "train_lines", folder)
    report = explore_csv_files(
        spark, path, f"{folder}/report", PHONE_LAYOUT, MAIN_FEATURES
    )
    shape = report["shape"].first()
    target_correlations = report["correlations"].filter(
        col("column_b") == PHONE_LAYOUT.target
    )
    return (
        report["summary"]
        .join(target_correlations, expr("column_name = column_a"))
        .selectExpr(
            "column_name",
            f"{shape.n_rows}L AS n_rows",
            f"{shape.n_duplicates}L AS n_duplicates",
            f"{shape.n_rows} - n_values AS n_missing",
            *report["summary"].columns[2:],
            "correlation AS target_correlation",
        )
    )
