"""Batch scoring queries that predict price ranges for new phones using saved model artifacts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull

from tiercast.layout import PHONE_LAYOUT
from tiercast.operators.profile import class_count_columns
from tiercast.plans import model_insight, scoring
from tiercast.plans.daily_scoring import read_daily_predictions, score_by_day
from tiercast.queries.inputs import (
    PHONE_KEY,
    REQUEST_COLUMNS,
    restore_csv_files,
    load_saved_artifact,
)
from tiercast.sources.csv_files import export_csv, read_exported_csv
from tiercast.storage.scratch import new_temp_path
from tiercast.storage.tables import read_table, table_path

DAYS_IN_FIRST_RUN = 14


def score_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every request with the current model. The prediction is null if any feature is not finite."""
    requests = read_table(spark, sf_dir, "phone_requests")
    return scoring.score_table(
        requests, table_path(sf_dir, "saved_models"), REQUEST_COLUMNS, entry="current"
    )


def prediction_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ``(id, price_range)`` for the phones table, which has no ``id`` column, numbering from 1 in key order."""
    return scoring.build_prediction_table(
        read_table(spark, sf_dir, "phones"),
        load_saved_artifact(spark, sf_dir),
        PHONE_KEY,
    )


def score_csv_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the input CSV files with the current model, validate the predictions and export them as CSV."""
    work_dir = new_temp_path(spark, "scored-files")
    artifact = load_saved_artifact(spark, sf_dir)
    input_path = restore_csv_files(spark, sf_dir, "score_lines", work_dir)
    return scoring.score_csv_files(
        spark, input_path, artifact, work_dir, PHONE_LAYOUT.classes
    ).predictions


def csv_write_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export predictions and their free-text columns as CSV, then read the export back."""
    path = f"{new_temp_path(spark, 'export')}/predictions"
    requests = read_table(spark, sf_dir, "phone_requests")
    predictions = scoring.score_table(
        requests, load_saved_artifact(spark, sf_dir), ["id", "maker", "remarks"]
    )
    export_csv(predictions, path)
    return read_exported_csv(spark, path)


def resume_scoring_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score requests into daily partitions with a partial run and a resumed run, then count the stored rows per day."""
    output_dir = new_temp_path(spark, "daily-predictions")
    requests = read_table(spark, sf_dir, "phone_requests")
    artifact = load_saved_artifact(spark, sf_dir)
    score_by_day(
        requests, artifact, "sent_at", ["id"], output_dir, max_days=DAYS_IN_FIRST_RUN
    )
    score_by_day(requests, artifact, "sent_at", ["id"], output_dir)
    return (
        read_daily_predictions(spark, output_dir)
        .groupBy(col("sent_at").cast("date").alias("sent_day"))
        .agg(
            count("*").alias("n_rows"),
            count_if(isnull(artifact.target)).alias("n_unscored"),
            *class_count_columns(artifact.target, PHONE_LAYOUT.classes),
        )
    )


def model_disagreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-tabulate the price ranges that the previous and current models predict for the requests."""
    previous = load_saved_artifact(spark, sf_dir, "previous")
    current = load_saved_artifact(spark, sf_dir)
    return model_insight.disagreement(
        read_table(spark, sf_dir, "phone_requests"), previous, current
    )


def predicted_mix_by_maker(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of predicted price ranges for each maker's requests."""
    requests = read_table(spark, sf_dir, "phone_requests")
    return model_insight.predicted_mix(
        requests, load_saved_artifact(spark, sf_dir), "maker"
    )
