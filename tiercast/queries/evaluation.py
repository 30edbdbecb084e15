"""Evaluation of external classifier predictions and saved model artifacts."""

from pyspark.sql import DataFrame, SparkSession

from tiercast.layout import PHONE_LAYOUT
from tiercast.models import load_catalogue
from tiercast.operators import checks, metrics
from tiercast.plans import model_insight
from tiercast.queries.inputs import PHONE_KEY, load_saved_artifact, read_usable_phones
from tiercast.storage.tables import read_table, table_path


def check_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each external classifier predicted exactly one valid price range for every phone."""
    predictions = read_table(spark, sf_dir, "past_predictions")
    phones = read_table(spark, sf_dir, "phones")
    return checks.check_predictions(
        predictions, phones, "phone_id", "model_name", "predicted", PHONE_LAYOUT.classes
    )


def weighted_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 for each external classifier."""
    return metrics.weighted_metrics(_delivered_confusion_counts(spark, sf_dir))


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the full confusion matrix for each external classifier."""
    return metrics.confusion_matrix(_delivered_confusion_counts(spark, sf_dir))


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-class metrics and their macro and weighted averages for each external classifier."""
    return metrics.classification_report(_delivered_confusion_counts(spark, sf_dir))


def leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the external classifiers by weighted F1, breaking ties by name."""
    return metrics.rank_models(weighted_metrics(spark, sf_dir), "f1", "model_name")


def best_model_per_metric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the best external classifier for each of the four selection metrics."""
    return metrics.best_model_per_metric(weighted_metrics(spark, sf_dir), "model_name")


def saved_model_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all saved artifacts by their accuracy on the current usable phones."""
    catalogue = load_catalogue(spark, table_path(sf_dir, "saved_models"))
    ranked = model_insight.rank_artifacts(
        read_usable_phones(spark, sf_dir), PHONE_LAYOUT.target, catalogue
    )
    metric_columns = metrics.METRIC_COLUMNS.values()
    return ranked.selectExpr(
        "model_name AS artifact", "model_rank", "n_pairs AS n_rows", *metric_columns
    )


def metrics_by_maker(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the current model's metrics for each phone maker."""
    phones = read_usable_phones(spark, sf_dir)
    artifact = load_saved_artifact(spark, sf_dir)
    maker_metrics = model_insight.metrics_per_group(
        phones, PHONE_LAYOUT.target, artifact, "maker"
    )
    return maker_metrics.withColumnRenamed("n_pairs", "n_rows")


def misclassified_phones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the phones that the current model misclassifies. A large score gap suggests an incorrect label."""
    model = load_saved_artifact(spark, sf_dir).model
    return model_insight.misclassified(
        read_usable_phones(spark, sf_dir),
        PHONE_LAYOUT.target,
        model,
        [*PHONE_KEY, "maker"],
    )


def _delivered_confusion_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    predictions = read_table(spark, sf_dir, "past_predictions")
    phones = read_table(spark, sf_dir, "phones")
    return metrics.confusion_counts_with_labels(
        predictions,
        phones,
        "phone_id",
        PHONE_LAYOUT.target,
        "predicted",
        ["model_name"],
    )


def saved_model_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the current model's permutation importance (accuracy drop per shuffled feature) without retraining."""
    model = load_saved_artifact(spark, sf_dir).model
    return model_insight.permutation_importance(
        read_usable_phones(spark, sf_dir), PHONE_LAYOUT.target, model, PHONE_KEY
    )
