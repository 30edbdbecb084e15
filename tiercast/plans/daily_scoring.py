"""Incremental, resumable scoring of a large table into daily partitions."""

from collections.abc import Collection, Sequence
from datetime import date, timedelta
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tiercast.functions.values import column, name_sql
from tiercast.models import Artifact
from tiercast.plans.scoring import score_table
from tiercast.storage.tables import collect_bounded, get_version_schema
from tiercast.storage.versions import VersionStore

MAX_DAYS = 100_000
UNDATED_PARTITION = "undated"

_DAY_PARTITION_SQL = f"coalesce(string(day), '{UNDATED_PARTITION}')"


def score_by_day(
    df: DataFrame,
    artifact: Artifact,
    time: str,
    keep: Sequence[str],
    folder: str,
    max_days: int | None = None,
) -> list[str]:
    """Score up to ``max_days`` pending days and return the days that remain.

    Each run writes ``day=<date>`` partitions to a new version and reconciles their row counts with the input before
    committing their paths to the manifest. Days that are missing, partially written or whose row count has changed are
    rewritten by the next run. Rows with a null timestamp get a separate partition. Changing the model triggers a full
    rescore, so completed partitions never mix predictions from different models.
    """
    spark = df.sparkSession
    store = VersionStore(df.sparkSession, folder)
    last_run = store.latest()
    run_signature = [artifact.model.fingerprint(), artifact.target, time, *keep]
    can_resume = (
        last_run is not None and last_run.manifest.get("made_by") == run_signature
    )
    completed = last_run.manifest["days"] if can_resume else {}
    row_counts = _count_rows_by_day(df, time)
    pending = sorted(
        day
        for day, n_rows in row_counts.items()
        if completed.get(day, {}).get("n_rows") != n_rows
    )
    batch = {day: row_counts[day] for day in pending[:max_days]}

    def write_partitions(run_dir: str) -> dict[str, Any]:
        batch_df = df.filter(_day_filter_sql(df, time, row_counts, batch)).withColumn(
            "day", column(time).cast("date")
        )
        scored_df = score_table(batch_df, artifact, [*keep, time, "day"])
        # Rebalance so that small partitions produce a single file and skewed ones are split across tasks.
        rebalanced_df = scored_df.hint("rebalance", "day")
        rebalanced_df.withColumn("day", expr(_DAY_PARTITION_SQL)).write.parquet(
            run_dir, partitionBy="day"
        )
        schema = scored_df.drop("day").schema
        if (
            _count_rows_by_day(
                spark.read.schema(schema).parquet(run_dir, recursiveFileLookup=True),
                time,
            )
            != batch
        ):
            raise RuntimeError(f"{run_dir} does not hold one row per input row")
        run_name = run_dir.rpartition("/")[2]
        written = {
            day: {"n_rows": n_rows, "folder": f"{run_name}/day={day}"}
            for day, n_rows in batch.items()
        }
        return {
            "days": completed | written,
            "schema": schema.jsonValue(),
            "made_by": run_signature,
        }

    if batch or not can_resume:
        store.publish(write_partitions)
    return pending[len(batch) :]


def read_daily_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the predictions from all completed daily partitions."""
    last_run = VersionStore(spark, folder).current("run")
    paths = [
        f"{folder}/{partition['folder']}"
        for partition in last_run.manifest["days"].values()
    ]
    return spark.read.schema(get_version_schema(last_run)).parquet(*paths)


def _day_filter_sql(
    df: DataFrame, time: str, days: Collection[str], batch_days: Collection[str]
) -> str:
    """Build a filter for ``batch_days`` with one time range per consecutive run of days, for predicate pushdown."""
    dtype = dict(df.dtypes)[time]
    time_sql, dtype = (
        (name_sql(time), dtype)
        if dtype.startswith("timestamp")
        else (f"date({name_sql(time)})", "date")
    )
    predicates = [f"{time_sql} IS NULL" if UNDATED_PARTITION in batch_days else "false"]
    for in_batch, day_group in groupby(
        sorted(set(days) - {UNDATED_PARTITION}), batch_days.__contains__
    ):
        if in_batch:
            dates = list(map(date.fromisoformat, day_group))
            start, end = (
                f"CAST('{day}' AS {dtype})"
                for day in (dates[0], dates[-1] + timedelta(days=1))
            )
            predicates.append(f"({time_sql} >= {start} AND {time_sql} < {end})")
    return " OR ".join(predicates)


def _count_rows_by_day(df: DataFrame, time: str) -> dict[str, int]:
    counts_df = (
        df.groupBy(column(time).cast("date").alias("day"))
        .count()
        .selectExpr(_DAY_PARTITION_SQL, "count")
    )
    return dict(collect_bounded(counts_df, MAX_DAYS, "days"))
