"""Fit several classifiers on the same training split and rank them on the validation set."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, broadcast, col, lit

from tiercast.layout import DEFAULT_SEED, DEFAULT_VALIDATION_FRACTION
from tiercast.models import (
    Artifact,
    Classifier,
    ForestModel,
    KernelSvm,
    LogisticRegression,
    Model,
    RandomForest,
)
from tiercast.models.artifact import save_artifact
from tiercast.models.base import predict_per_model
from tiercast.models.forest_model import importance_rank
from tiercast.models.logistic import fit_together
from tiercast.models.training import TrainingSet, training_set
from tiercast.operators import metrics
from tiercast.operators.columns import (
    get_feature_names,
    require_columns_absent,
    select_columns,
)
from tiercast.operators.split import IS_TRAINING, IS_VALIDATION, stratified_split
from tiercast.session import run_concurrently
from tiercast.storage.scratch import checkpoint
from tiercast.storage.tables import create_local_df, write_report
from tiercast.storage.versions import Version

LEADERBOARD_COLUMNS = {
    "model_name": "string",
    "model_rank": "int",
    **dict.fromkeys(metrics.METRIC_COLUMNS.values(), "double"),
    "n_train": "bigint",
    "n_validation": "bigint",
}


@dataclass(frozen=True)
class ModelComparison:
    """The fitted models, the split rows, the validation confusion counts (``cells``) and the ``ranking``, best first.

    The validation set is used both to select and to evaluate the best model, so its scores are slightly optimistic.
    """

    rows: DataFrame
    target: str
    metric: str
    models: dict[str, Model]
    cells: DataFrame
    ranking: list[dict[str, Any]]

    @property
    def winner(self) -> str:
        return self.ranking[0]["model_name"]

    def leaderboard(self) -> DataFrame:
        records = [
            [entry[name] for name in LEADERBOARD_COLUMNS] for entry in self.ranking
        ]
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in LEADERBOARD_COLUMNS.items()
        )
        return create_local_df(self.rows.sparkSession, records, schema)

    def predictions(self) -> DataFrame:
        """Return one row per input row and model, with ``predicted`` and the model's leaderboard columns."""
        require_columns_absent(self.rows, LEADERBOARD_COLUMNS)
        return predict_per_model(self.rows, self.models).join(
            broadcast(self.leaderboard()), "model_name"
        )

    def artifact(self, name: str | None = None) -> Artifact:
        """Return an artifact for the named model (default: the best model), as fitted on the training split."""
        name = name or self.winner
        return Artifact(self.models[name], name, self.target, self.metric, self.ranking)

    def save_winner(self, path: str) -> Version:
        return save_artifact(self.rows.sparkSession, self.artifact(), path)

    def write_reports(self, output_dir: str) -> None:
        """Write the leaderboard, per-model diagnostics, and feature importances for every forest model."""
        spark = self.rows.sparkSession
        reports = {
            "leaderboard": self.leaderboard(),
            "confusion_matrix": metrics.confusion_matrix(self.cells),
            "classification_report": metrics.classification_report(self.cells),
        }
        for name, model in self.models.items():
            if isinstance(model, ForestModel):
                reports[f"importances/{name}"] = importance_rank(spark, model)
        run_concurrently(
            spark,
            [
                partial(write_report, df, f"{output_dir}/{name}")
                for name, df in reports.items()
            ],
        )


def default_candidates(seed: int = DEFAULT_SEED) -> list[Classifier]:
    return [LogisticRegression(), RandomForest(seed=seed), KernelSvm(seed=seed)]


def compare_models(
    df: DataFrame,
    target: str,
    *,
    features: Sequence[str] | None = None,
    key: Sequence[str] = (),
    candidates: Sequence[Classifier] | None = None,
    metric: str = "accuracy",
    validation_fraction: float = DEFAULT_VALIDATION_FRACTION,
    seed: int = DEFAULT_SEED,
) -> ModelComparison:
    """Split the data once, fit every candidate on the training set and rank them by ``metric``.

    Ties go to the earlier candidate. ``features`` defaults to all columns except the target and ``key``.
    ``candidates`` defaults to a logistic regression, a random forest and a kernel support vector machine.
    """
    metrics.get_metric_column(metric)
    default_features = get_feature_names(df, target, exclude=key)
    features = list(features or default_features)
    candidates = list(candidates or default_candidates(seed))
    if len({candidate.name for candidate in candidates}) < len(candidates):
        raise ValueError("Every candidate needs a name of its own")
    split_df = stratified_split(
        select_columns(df, [*key, *features, target]),
        target,
        key,
        validation_fraction,
        seed,
    )
    return compare_on_split(split_df, target, features, candidates, metric)


def compare_on_split(
    split_df: DataFrame,
    target: str,
    features: Sequence[str],
    candidates: Sequence[Classifier],
    metric: str = "accuracy",
    *,
    incumbents: Mapping[str, Model] | None = None,
    part: str | None = None,
) -> ModelComparison:
    """Compare models on an existing ``split`` column. Pre-fitted ``incumbents`` are also ranked and win ties."""
    require_columns_absent(split_df, ["predicted", "model_name"])
    with training_set(
        split_df.filter(IS_TRAINING), features, target, part
    ) as train_set:
        models = {**(incumbents or {}), **fit_candidates(train_set, candidates)}
    confusion_df = checkpoint(
        evaluate_models(split_df.filter(IS_VALIDATION), target, models)
    )
    tiebreaker = array_position(lit(list(models)), col("model_name"))
    ranked_df = metrics.rank_models(
        metrics.weighted_metrics(confusion_df), metric, tiebreaker
    )
    results_df = ranked_df.withColumnRenamed("n_pairs", "n_validation").withColumn(
        "n_train", lit(train_set.n_rows)
    )
    ranking = sorted(
        (row.asDict() for row in results_df.collect()),
        key=lambda entry: entry["model_rank"],
    )
    return ModelComparison(split_df, target, metric, models, confusion_df, ranking)


def fit_candidates(
    train_set: TrainingSet, candidates: Sequence[Classifier]
) -> dict[str, Model]:
    """Fit candidates concurrently. Logistic regressions also share their passes over the data."""
    regressions = [
        candidate for candidate in candidates if type(candidate) is LogisticRegression
    ]
    others = [
        candidate
        for candidate in candidates
        if type(candidate) is not LogisticRegression
    ]
    jobs = [
        partial(fit_together, train_set, regressions),
        *(partial(other.learn, train_set) for other in others),
    ]
    fits, *models = run_concurrently(train_set.rows.sparkSession, jobs)
    fitted = dict(
        zip(
            (c.name for c in regressions + others),
            [fit.model for fit in fits] + models,
            strict=True,
        )
    )
    return {candidate.name: fitted[candidate.name] for candidate in candidates}


def evaluate_models(
    df: DataFrame, target: str, models: Mapping[str, Model]
) -> DataFrame:
    """Compute confusion counts per ``model_name`` in a single pass over labelled rows."""
    return metrics.confusion_counts(
        predict_per_model(df, models), target, "predicted", ["model_name"]
    )
