"""Check that jobs neither lose nor duplicate data after a stop, or a crash between writing output and checkpointing."""

import dataclasses
from datetime import datetime
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from tests.helpers import assert_rows_equal, get_physical_plan, collect_sorted_rows
from tiercast.layout import Layout
from tiercast.models import (
    Artifact,
    LinearModel,
    LogisticRegression,
    NearestMean,
    Signature,
    load_artifact,
)
from tiercast.models.spark_ml import SparkMLClassifier
from tiercast.plans import daily_scoring
from tiercast.plans.daily_scoring import read_daily_predictions, score_by_day
from tiercast.plans.resumable_flow import ResumableFlow
from tiercast.sources.keyed_table import KeyedTable
from tiercast.streaming.folders import read_parquet_stream, read_text_stream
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

LAYOUT = Layout(("x",), "tier", (0, 1))
SIGN_MODEL = LinearModel(
    Signature(("x",), (0, 1)),
    np.zeros(1),
    np.ones(1),
    np.array([[-1.0], [1.0]]),
    np.zeros(2),
)
SIGN_ARTIFACT = Artifact(SIGN_MODEL, "class 1 where x is positive", "tier")
OLD = datetime(2020, 1, 1, 5, 30)
NEW = datetime(2025, 6, 1, 9, 59)
REQUEST_SCHEMA = "id long, at timestamp_ntz, x double"
MICRO_BATCHES = [
    [(1, NEW, -1.0), (2, None, 1.0), (3, NEW, None)],
    [(1, OLD, 1.0), (2, OLD, -1.0), (3, NEW, float("nan"))],
    [(1, NEW, -1.0), (2, OLD, 4.0)],
]


def run_and_replay_batch(job, stream_df, job_dir):
    """Process available input, then replay the last micro-batch to simulate a crash just before its commit."""
    job.start(stream_df).awaitTermination()
    last_commit = max((job_dir / "progress/commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()
    job.start(stream_df).awaitTermination()


def run_micro_batches(
    spark, job_dir, job, batches=MICRO_BATCHES, schema=REQUEST_SCHEMA
):
    for batch_id, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.parquet(
            str(job_dir / f"inbox/{batch_id}")
        )
        run_and_replay_batch(
            job, read_parquet_stream(spark, str(job_dir / "inbox"), schema), job_dir
        )
    return job.result()


def test_append_predictions_is_idempotent_on_replay(spark, tmp_path):
    job = AppendPredictionsJob(
        spark,
        str(tmp_path),
        SIGN_ARTIFACT,
        spark.createDataFrame([], REQUEST_SCHEMA).schema,
        ["id"],
    )
    assert_rows_equal(
        run_micro_batches(spark, tmp_path, job),
        [(1, 0), (2, 1), (1, 1), (2, 0), (1, 0), (2, 1)],
    )
    assert_rows_equal(job.quarantined(), [(3, NEW, None), (3, NEW, float("nan"))])


def test_latest_predictions_is_idempotent_on_replay(spark, tmp_path):
    job = LatestPredictionsJob(spark, str(tmp_path), SIGN_ARTIFACT, "id", "at")
    assert_rows_equal(
        run_micro_batches(spark, tmp_path, job), [(1, NEW, 0), (2, OLD, 1)]
    )


def test_hourly_counts_include_late_arriving_rows(spark, tmp_path):
    old_hour = OLD.replace(minute=0)
    new_hour = NEW.replace(minute=0)
    with patch.object(
        spark.conf,
        "set",
        side_effect=AssertionError("The shared session must stay as it is"),
    ):
        counts_df = run_micro_batches(
            spark,
            tmp_path,
            HourlyClassCountsJob(spark, str(tmp_path), SIGN_ARTIFACT, "at"),
        )
    assert_rows_equal(counts_df, [(new_hour, 0, 2), (old_hour, 0, 1), (old_hour, 1, 2)])
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert len(list(tmp_path.glob("progress/state/0/[0-9]*"))) == 4


def test_column_profile_is_idempotent_on_replay(spark, tmp_path):
    profile_df = run_micro_batches(
        spark, tmp_path, ColumnProfileJob(spark, str(tmp_path), ["x"])
    )
    assert_rows_equal(
        profile_df, [("x", 6, 2, 0.5, np.std([-1, 1, 1, -1, -1, 4], ddof=1), -1, 4)]
    )


def test_counts_duplicates_across_batches(spark, tmp_path):
    counts_df = run_micro_batches(
        spark, tmp_path, DuplicateCountJob(spark, str(tmp_path), "at")
    )
    assert_rows_equal(counts_df, [(NEW.date(), 4, 2), (OLD.date(), 3, 0), (None, 1, 0)])


def test_daily_metrics_is_idempotent_on_replay(spark, tmp_path):
    labels_df = spark.createDataFrame([(1, 0), (2, 1), (3, None)], "id long, tier long")
    batches = [
        [(1, "m", 0, NEW), (3, "m", 0, NEW)],
        [(2, "m", 0, NEW), (2, "m", 1, OLD), (9, "m", 1, OLD), (1, "m", 1, None)],
    ]
    job = DailyMetricsJob(
        spark, str(tmp_path), labels_df, "id", "tier", "guess", "model", "at"
    )
    metrics_df = run_micro_batches(
        spark,
        tmp_path,
        job,
        batches,
        "id long, model string, guess long, at timestamp_ntz",
    )
    assert_rows_equal(
        metrics_df,
        [("m", NEW.date(), 2, 0.5, 0.25, 0.5, 1 / 3), ("m", OLD.date(), 1, 1, 1, 1, 1)],
    )


def test_retraining_publishes_after_each_batch_and_excludes_superseded_rows(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path / "table"), ["id"], ["at"])
    job = RetrainingJob(spark, str(tmp_path), table, LAYOUT, NearestMean())
    batches = [
        [(4, OLD, None, 0)],
        [(1, OLD, 50.0, 0), (2, NEW, 9.0, 1)],
        [(1, NEW, 1.0, 0), (2, OLD, 70.0, 1), (3, OLD, 3.0, 0)],
    ]
    run_micro_batches(spark, tmp_path, job, batches, f"{REQUEST_SCHEMA}, tier long")
    published_means = [
        load_artifact(spark, job.model_path, version=n).model.class_means.tolist()
        for n in (1, None)
    ]
    assert published_means == [[[50.0], [9.0]], [[2.0], [9.0]]]


def test_csv_scoring_is_idempotent_on_replay(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = CsvScoringJob(
        spark, str(tmp_path), SIGN_ARTIFACT, str(tmp_path / "inbox"), [0, 1]
    )
    for batch in (
        {"a.csv": "id,x\n7,1\n8,NA\n"},
        {"b.csv": "x\n-1\n1,2\n3\n", "c.csv": "X\n1\n"},
    ):
        for name, text in batch.items():
            (tmp_path / "inbox" / name).write_text(text)
        run_and_replay_batch(job, read_text_stream(spark, job.inbox), tmp_path)
    assert_rows_equal(
        job.result(),
        [
            ("a.csv", True, 2, 1, 0, 1),
            ("b.csv", True, 3, 1, 1, 1),
            ("c.csv", False, 1, 1, 0, 0),
        ],
    )
    predictions_df = spark.read.csv(
        job.prediction_folders(), header=True, inferSchema=True
    )
    assert_rows_equal(
        predictions_df,
        [
            ("a.csv", 1, 7, 1),
            ("a.csv", 2, 8, None),
            ("b.csv", 1, 1, 0),
            ("b.csv", 2, 2, 1),
        ],
    )


def test_daily_scoring_skips_committed_partitions_and_replaces_partial_writes(
    spark, tmp_path
):
    requests = [row for batch in MICRO_BATCHES for row in batch]

    def run_scoring(records, max_days=None):
        return score_by_day(
            spark.createDataFrame(records, REQUEST_SCHEMA),
            SIGN_ARTIFACT,
            "at",
            ["id"],
            str(tmp_path),
            max_days,
        )

    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}

    assert run_scoring(requests, max_days=1) == ["2025-06-01", "undated"]
    first_run_mtimes = get_file_mtimes()
    uncommitted_df = spark.createDataFrame(
        [(1, NEW, 0)], "id long, at timestamp_ntz, tier long"
    )
    uncommitted_df.write.parquet(str(tmp_path / "v00000002/day=2025-06-01"))
    assert {
        row.at for row in read_daily_predictions(spark, str(tmp_path)).collect()
    } == {OLD}

    assert (
        run_scoring(requests) == []
        and first_run_mtimes.items() < get_file_mtimes().items()
    )
    assert len(list(tmp_path.glob("*/day=2020-01-01"))) == 1
    expected_tiers = [0, 1, None, 1, 0, None, 0, 1]
    expected = [
        (request_id, event_time, tier)
        for (request_id, event_time, _), tier in zip(
            requests, expected_tiers, strict=True
        )
    ]
    assert_rows_equal(read_daily_predictions(spark, str(tmp_path)), expected)
    full_run_mtimes = get_file_mtimes()
    assert run_scoring(requests) == [] and get_file_mtimes() == full_run_mtimes

    run_scoring([*requests, (9, OLD, 1.0)])
    assert_rows_equal(
        read_daily_predictions(spark, str(tmp_path)), [*expected, (9, OLD, 1)]
    )


def test_daily_scoring_never_mixes_models_and_pushes_down_pending_days_filter(
    spark, tmp_path
):
    requests = [(1, OLD, 1.0), (2, NEW, 1.0), (3, None, 1.0)]
    spark.createDataFrame(requests, REQUEST_SCHEMA).write.parquet(f"{tmp_path}/in")
    df = spark.read.parquet(f"{tmp_path}/in")
    output_dir = f"{tmp_path}/out"
    inverted_artifact = dataclasses.replace(
        SIGN_ARTIFACT,
        model=dataclasses.replace(SIGN_MODEL, weights=-SIGN_MODEL.weights),
    )
    assert score_by_day(df, SIGN_ARTIFACT, "at", ["id"], output_dir, max_days=2) == [
        "undated"
    ]
    assert score_by_day(
        df, inverted_artifact, "at", ["id"], output_dir, max_days=1
    ) == ["2025-06-01", "undated"]
    assert_rows_equal(read_daily_predictions(spark, output_dir), [(1, OLD, 0)])
    with patch.object(
        daily_scoring, "score_table", wraps=daily_scoring.score_table
    ) as score_spy:
        score_by_day(df, inverted_artifact, "at", ["id"], output_dir)
    assert (
        "PushedFilters: [Or(IsNull(at),And(GreaterThanOrEqual(at,2025-06"
        in get_physical_plan(score_spy.call_args.args[0])
    )
    assert_rows_equal(
        read_daily_predictions(spark, output_dir),
        [(1, OLD, 0), (2, NEW, 0), (3, None, 0)],
    )


def test_resumable_flow_compares_mllib_estimators_by_params(spark, tmp_path):
    spark.range(40).selectExpr(
        "id", "double(id) AS x", "bigint(id >= 20) AS tier"
    ).write.parquet(f"{tmp_path}/rows")

    def run_flow(estimator):
        paths = (f"{tmp_path}/{name}" for name in ("rows", "rows", "model", "stages"))
        options = {"candidates": [SparkMLClassifier("tree", estimator)]}
        return ResumableFlow(spark, *paths, LAYOUT, key=["id"], options=options).run(
            stop_after="train"
        )

    tree = DecisionTreeClassifier(maxDepth=2)
    assert (
        run_flow(tree) == ["validate", "train"]
        and run_flow(DecisionTreeClassifier(maxDepth=2)) == []
    )
    assert run_flow(tree.setMaxDepth(9)) == ["train"]


def test_resumable_flow_reruns_only_stale_or_interrupted_stages(spark, tmp_path):
    def write_input(name, n_rows):
        df = spark.range(n_rows).selectExpr(
            "id", "double(id) AS x", "if(id = 3, 9, bigint(id >= 20)) AS tier"
        )
        df.write.parquet(str(tmp_path / name), mode="overwrite")
        return str(tmp_path / name)

    paths = [
        write_input("train", 40),
        write_input("score", 30),
        str(tmp_path / "model"),
        str(tmp_path / "stages"),
    ]
    options = {"candidates": [LogisticRegression()]}
    flow = ResumableFlow(
        spark, *paths, LAYOUT, key=["id"], keep=["id"], options=options
    )
    assert flow.run(stop_after="train") == ["validate", "train"]
    (tmp_path / "model/v00000001/model").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        load_artifact(spark, flow.model_path)
    assert flow.run(stop_after="save") == ["save"]
    assert flow.run() == ["predict"] and flow.run() == []

    uninterrupted_flow = dataclasses.replace(
        flow, model_path=str(tmp_path / "other model"), folder=str(tmp_path / "other")
    )
    assert uninterrupted_flow.run() == ["validate", "train", "save", "predict"]
    assert collect_sorted_rows(flow.predictions()) == collect_sorted_rows(
        uninterrupted_flow.predictions()
    )

    write_input("score", 5)
    assert flow.run() == ["predict"] and flow.predictions().count() == 5
    assert dataclasses.replace(flow, options=options | {"seed": 1}).run() == [
        "train",
        "save",
        "predict",
    ]
    write_input("train", 50)
    assert flow.run() == ["validate", "train", "save", "predict"]
