"""End-to-end pipeline: validate inputs, train and compare models, save the best one, then reload it and predict."""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tiercast.layout import INFERRED_LAYOUT, Layout
from tiercast.models import Artifact, load_artifact
from tiercast.plans.scoring import publish_predictions, score_lines
from tiercast.plans.training import compare_on_validated_lines, open_training_files
from tiercast.plans.validation import validate_scoring_files, validate_training_files
from tiercast.session import run_concurrently
from tiercast.sources.csv_files import CsvFiles
from tiercast.storage.tables import write_report


def run_csv_flow(
    spark: SparkSession,
    training_path: str,
    scoring_path: str,
    model_path: str,
    folder: str,
    layout: Layout = INFERRED_LAYOUT,
    **options: Any,
) -> tuple[Artifact, DataFrame]:
    """Train and score from CSV files, writing the artifact to ``model_path`` and results to ``<folder>/predictions``.

    Both inputs are validated before training starts. Quarantined lines, validation reports and the leaderboard are
    also written under ``folder``. Returns the reloaded artifact and the predictions. ``options`` are passed to
    ``compare_models``.
    """
    readers = [
        partial(open_training_files, spark, training_path, layout),
        partial(CsvFiles.read, spark, scoring_path),
    ]
    (training_files, layout), scoring_files = run_concurrently(spark, readers)
    validators = [
        partial(
            validate_training_files,
            training_files,
            layout,
            f"{folder}/validation/train",
        ),
        partial(
            validate_scoring_files,
            scoring_files,
            layout.features,
            f"{folder}/validation/score",
        ),
    ]
    validated_training, validated_scoring = run_concurrently(spark, validators)
    comparison = compare_on_validated_lines(validated_training, layout, **options)
    write_report(comparison.leaderboard(), f"{folder}/leaderboard")
    comparison.save_winner(model_path)

    artifact = load_artifact(spark, model_path)
    scoring_result = score_lines(
        scoring_files, validated_scoring.lines, artifact, f"{folder}/scored"
    )
    publish_predictions(scoring_result, artifact, folder, layout.classes)
    return artifact, scoring_result.predictions
