"""Streaming jobs backfilled from stored tables. Each table is replayed in batches, with a restart between them."""

from pyspark.sql import DataFrame, SparkSession

from tiercast.layout import PHONE_LAYOUT
from tiercast.models.logistic import MULTINOMIAL
from tiercast.queries.inputs import (
    PHONE_KEY,
    REQUEST_COLUMNS,
    load_saved_artifact,
    create_phones_table,
)
from tiercast.storage.scratch import new_temp_path
from tiercast.storage.tables import read_table
from tiercast.streaming.folders import Replay
from tiercast.streaming.monitoring import (
    ColumnProfileJob,
    DailyMetricsJob,
    DuplicateCountJob,
    HourlyClassCountsJob,
)
from tiercast.streaming.retraining import RetrainingJob
from tiercast.streaming.scoring import (
    AppendPredictionsJob,
    LatestPredictionsJob,
    CsvScoringJob,
)


def stream_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score incoming requests, writing each prediction exactly once and quarantining rows that cannot be scored."""
    replay = _create_replay(spark, sf_dir, "phone_requests")
    artifact = load_saved_artifact(spark, sf_dir)
    return replay.through(
        AppendPredictionsJob(
            spark, replay.folder, artifact, replay.stream.schema, REQUEST_COLUMNS
        )
    )


def stream_score_csv_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each CSV file once as it lands in a watched directory, and return the log of processed files."""
    replay = Replay.of_files(
        read_table(spark, sf_dir, "score_lines"), new_temp_path(spark, "stream")
    )
    artifact = load_saved_artifact(spark, sf_dir)
    return replay.through(
        CsvScoringJob(
            spark, replay.folder, artifact, replay.inbox, PHONE_LAYOUT.classes
        )
    )


def stream_latest_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the latest predicted price range for each ``id``, ordered by ``sent_at``."""
    replay = _create_replay(spark, sf_dir, "phone_requests")
    return replay.through(
        LatestPredictionsJob(
            spark, replay.folder, load_saved_artifact(spark, sf_dir), "id", "sent_at"
        )
    )


def stream_hourly_class_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count predicted price ranges per event-time hour, without dropping late-arriving requests."""
    replay = _create_replay(spark, sf_dir, "phone_requests")
    return replay.through(
        HourlyClassCountsJob(
            spark, replay.folder, load_saved_artifact(spark, sf_dir), "sent_at"
        )
    )


def stream_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain missing-value counts and summary statistics for each feature of the incoming requests."""
    replay = _create_replay(spark, sf_dir, "phone_requests")
    return replay.through(ColumnProfileJob(spark, replay.folder, PHONE_LAYOUT.features))


def stream_duplicate_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count requests and exact duplicates per event-time day, however far apart the duplicates arrive."""
    replay = _create_replay(spark, sf_dir, "phone_requests")
    return replay.through(
        DuplicateCountJob(spark, replay.folder, "sent_at")
    ).withColumnRenamed("day", "sent_day")


def stream_daily_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track daily metrics for each external classifier as its predictions arrive."""
    replay = _create_replay(spark, sf_dir, "past_predictions")
    phones = read_table(spark, sf_dir, "phones")
    job = DailyMetricsJob(
        spark,
        replay.folder,
        labels=phones,
        on="phone_id",
        actual=PHONE_LAYOUT.target,
        predicted="predicted",
        model="model_name",
        time="predicted_at",
    )
    return replay.through(job).withColumnRenamed("day", "predicted_day")


def stream_retrain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrain and publish a logistic regression per batch of revisions, then score usable phones with the latest."""
    replay = _create_replay(spark, sf_dir, "phone_revisions")
    table = create_phones_table(
        read_table(spark, sf_dir, "phones"), replay.stream, replay.folder
    )
    scored = replay.through(
        RetrainingJob(spark, replay.folder, table, PHONE_LAYOUT, MULTINOMIAL)
    )
    return scored.selectExpr(
        *PHONE_KEY, f"{PHONE_LAYOUT.target} AS actual", "predicted"
    )


def _create_replay(spark: SparkSession, sf_dir: str, table_name: str) -> Replay:
    return Replay.of_table(
        read_table(spark, sf_dir, table_name), new_temp_path(spark, "stream")
    )
