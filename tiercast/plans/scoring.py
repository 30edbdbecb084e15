"""Batch scoring of tables and CSV files with a saved model, without retraining."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tiercast.functions.values import column, name_sql
from tiercast.layout import ID_COLUMN
from tiercast.models import Artifact, load_artifact
from tiercast.operators.columns import align_features
from tiercast.operators.ordering import renumber_rows, add_row_numbers
from tiercast.plans.validation import (
    LINE_KEY,
    ValidationResult,
    validate_scoring_lines,
    write_validation_results,
)
from tiercast.session import run_concurrently
from tiercast.sources.csv_files import CsvFiles, export_csv
from tiercast.storage.tables import create_local_df, write_report


class ScoringResult(NamedTuple):
    """``predictions`` has columns ``(file_name, row_no, id, <target>)``; ``validation`` has rejections and reasons."""

    predictions: DataFrame
    validation: ValidationResult


def score_table(
    rows: DataFrame,
    artifact: Artifact | str,
    keep: Sequence[str] = (),
    entry: str | None = None,
) -> DataFrame:
    """Return the ``keep`` columns and each row's predicted class, which is null if any feature is not finite.

    ``artifact`` is a loaded artifact or its path. If the path is a catalogue, ``entry`` selects the artifact. Features
    are matched by exact name, and a ``ValueError`` lists any that are missing. No shuffle is required.
    """
    if not isinstance(artifact, Artifact):
        artifact = load_artifact(rows.sparkSession, artifact, entry)
    scored_df = artifact.predict(align_features(rows, artifact.features, keep))
    return scored_df.select(*map(name_sql, [*keep, artifact.target]))


def build_prediction_table(
    rows: DataFrame, artifact: Artifact, order: Sequence[str] = ()
) -> DataFrame:
    """Return ``(id, <target>)``. If the table has no id column, rows are numbered from 1, sorted by ``order``."""
    if ID_COLUMN in rows.columns:
        return score_table(rows, artifact, [ID_COLUMN])
    if not order:
        raise ValueError(
            f"A table without an {ID_COLUMN} column needs an order in which to number its rows"
        )
    return add_row_numbers(score_table(rows, artifact, order), order, ID_COLUMN).select(
        ID_COLUMN, column(artifact.target)
    )


def score_csv_files(
    spark: SparkSession,
    data_path: str,
    artifact: Artifact,
    output_dir: str,
    classes: Sequence | None = None,
) -> ScoringResult:
    """Score CSV files and write ``predictions``, ``class_counts`` and ``validation`` under ``output_dir``.

    Files missing a feature column are rejected entirely. In other files, every well-formed line gets a prediction,
    which is null if a feature value is missing or non-numeric. Files without an id column use row numbers as ids.
    """
    files = CsvFiles.read(spark, data_path)
    result = score_lines(
        files,
        validate_scoring_lines(files, artifact.features),
        artifact,
        f"{output_dir}/validation",
    )
    publish_predictions(result, artifact, output_dir, classes)
    return result


def score_lines(
    files: CsvFiles, validated_df: DataFrame, artifact: Artifact, output_dir: str
) -> ScoringResult:
    """Score the output of ``validate_scoring_lines`` and write it with the predicted class replacing the features."""
    scored_df = artifact.predict(validated_df).drop(*artifact.features)
    validation = write_validation_results(
        files, scored_df, artifact.features, output_dir
    )
    target = name_sql(artifact.target)
    parsed_df = validation.lines.filter(
        "has_columns AND reason IS DISTINCT FROM 'malformed'"
    )
    numbered_df = renumber_rows(
        parsed_df.select(*LINE_KEY, "has_id", ID_COLUMN, target),
        ["file_name"],
        "line_no",
        "row_no",
    )
    output_df = numbered_df.selectExpr(
        "file_name", "row_no", f"if(has_id, {ID_COLUMN}, row_no) AS {ID_COLUMN}", target
    )
    return ScoringResult(output_df, validation)


def publish_predictions(
    result: ScoringResult,
    artifact: Artifact,
    output_dir: str,
    classes: Sequence | None = None,
) -> None:
    """Export ``(id, <target>)`` as CSV after checking for one prediction per well-formed line and allowed classes."""
    spark = result.predictions.sparkSession
    target = column(artifact.target)
    counts_df = result.predictions.groupBy(target).agg(count("*").alias("n_rows"))
    expected_df = result.validation.report.filter("missing_columns = ''").selectExpr(
        "sum(n_lines - n_malformed)"
    )
    counts, (n_expected,) = run_concurrently(
        spark, [lambda: dict(counts_df.collect()), expected_df.first]
    )
    if sum(counts.values()) != (n_expected or 0):
        raise RuntimeError(
            f"There are {sum(counts.values())} results for {n_expected} well-formed lines"
        )
    if unexpected_classes := set(counts) - {None, *(classes or artifact.classes)}:
        raise ValueError(
            f"The model predicted classes that are not allowed: {sorted(unexpected_classes)}"
        )
    run_concurrently(
        spark,
        [
            lambda: export_csv(
                result.predictions.select(ID_COLUMN, target),
                f"{output_dir}/predictions",
            ),
            lambda: write_report(
                create_local_df(spark, counts.items(), counts_df.schema),
                f"{output_dir}/class_counts",
            ),
        ],
    )
