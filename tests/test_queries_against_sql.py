"""Check each built-in job that has a SQL equivalent against the result from DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_matches_sql
from tests.odd_tables import write_edge_case_tables
from tiercast.queries import (
    evaluation,
    evaluation_sql,
    files,
    files_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tiercast.session import temporary_settings

JOBS = {
    training.custom_classifier: training_sql.NEAREST_MEAN_CLASSES,
    scoring.score_table: scoring_sql.SCORE_TABLE,
    scoring.prediction_table: scoring_sql.PREDICTION_TABLE,
    scoring.score_csv_files: scoring_sql.SCORE_CSV_FILES,
    scoring.csv_write_predictions: scoring_sql.CSV_WRITE_PREDICTIONS,
    scoring.resume_scoring_after_stop: scoring_sql.RESUME_SCORING_AFTER_STOP,
    scoring.model_disagreement: scoring_sql.MODEL_DISAGREEMENT,
    scoring.predicted_mix_by_maker: scoring_sql.PREDICTED_MIX_BY_MAKER,
    evaluation.check_predictions: evaluation_sql.CHECK_PREDICTIONS,
    evaluation.weighted_metrics: evaluation_sql.WEIGHTED_METRICS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.leaderboard: evaluation_sql.LEADERBOARD,
    evaluation.best_model_per_metric: evaluation_sql.BEST_MODEL_PER_METRIC,
    evaluation.saved_model_leaderboard: evaluation_sql.SAVED_MODEL_LEADERBOARD,
    evaluation.metrics_by_maker: evaluation_sql.METRICS_BY_MAKER,
    evaluation.misclassified_phones: evaluation_sql.MISCLASSIFIED_PHONES,
    files.csv_read_typed: files_sql.CSV_READ_TYPED,
    files.csv_infer_types: files_sql.CSV_INFER_TYPES,
    files.csv_quarantine: files_sql.CSV_QUARANTINE,
    files.number_rows_in_file_order: files_sql.NUMBER_ROWS_IN_FILE_ORDER,
    files.missing_scoring_columns: files_sql.MISSING_SCORING_COLUMNS,
    files.validate_input_files: files_sql.VALIDATE_INPUT_FILES,
    files.explore_training_files: files_sql.EXPLORE_TRAINING_FILES,
    preparation.feature_table: preparation_sql.FEATURE_TABLE,
    preparation.align_features: preparation_sql.ALIGN_FEATURES,
    preparation.standard_scale: preparation_sql.STANDARD_SCALE,
    preparation.merge_phone_revisions: preparation_sql.MERGE_PHONE_REVISIONS,
    preparation.restore_dataset_versions: preparation_sql.RESTORE_DATASET_VERSIONS,
    profiling.preview_rows: profiling_sql.PREVIEW_ROWS,
    profiling.shape_and_duplicates: profiling_sql.SHAPE_AND_DUPLICATES,
    profiling.duplicate_groups: profiling_sql.DUPLICATE_GROUPS,
    profiling.null_counts: profiling_sql.NULL_COUNTS,
    profiling.schema_summary: profiling_sql.SCHEMA_SUMMARY,
    profiling.class_distribution: profiling_sql.CLASS_DISTRIBUTION,
    profiling.check_training_table: profiling_sql.CHECK_TRAINING_TABLE,
    profiling.describe_numeric: profiling_sql.DESCRIBE_NUMERIC,
    profiling.describe_by_maker: profiling_sql.DESCRIBE_BY_MAKER,
    profiling.histogram: profiling_sql.HISTOGRAM,
    profiling.box_stats_by_class: profiling_sql.BOX_STATS_BY_CLASS,
    profiling.box_outliers_by_class: profiling_sql.BOX_OUTLIERS_BY_CLASS,
    profiling.training_scoring_shift: profiling_sql.TRAINING_SCORING_SHIFT,
    profiling.correlation_matrix: profiling_sql.CORRELATION_MATRIX,
    profiling.wide_correlation_matrix: profiling_sql.WIDE_CORRELATION_MATRIX,
    profiling.target_correlation_rank: profiling_sql.TARGET_CORRELATION_RANK,
    streams.stream_score: streams_sql.STREAM_SCORE,
    streams.stream_score_csv_folder: streams_sql.STREAM_SCORE_CSV_FOLDER,
    streams.stream_latest_predictions: streams_sql.STREAM_LATEST_PREDICTIONS,
    streams.stream_hourly_class_mix: streams_sql.STREAM_HOURLY_CLASS_MIX,
    streams.stream_column_profile: streams_sql.STREAM_COLUMN_PROFILE,
    streams.stream_duplicate_count: streams_sql.STREAM_DUPLICATE_COUNT,
    streams.stream_daily_metrics: streams_sql.STREAM_DAILY_METRICS,
}

# Disable partition coalescing so small tables exercise the same code paths as large ones.
# Use a non-default session time zone to check that timestamps do not depend on it.
NON_DEFAULT_SESSION_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="module", params=["sample tables", "odd tables", "empty tables"])
def comparisons(request, spark, data_dir, tmp_path_factory):
    """Map each job to the completed future of its SQL check on one dataset. Jobs are short, so they run concurrently."""
    tables_dir = f"{data_dir}/sf0.01"
    if request.param != "sample tables":
        tables_dir = str(tmp_path_factory.mktemp("tables"))
        write_edge_case_tables(tables_dir, empty=request.param == "empty tables")

    def check_job(job):
        assert_matches_sql(job(spark, tables_dir), JOBS[job], tables_dir)

    session_config = NON_DEFAULT_SESSION_CONFIG if request.param == "odd tables" else {}
    with temporary_settings(spark, session_config), ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(check_job, job) for job in JOBS}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
