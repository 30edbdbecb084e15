"""Classification metrics.

All metrics derive from confusion counts: ``n_pairs`` per ``actual`` and ``predicted`` class. Any other column in the
counts is a grouping key, such as the model or the day. Only ``confusion_counts`` and ``confusion_counts_with_labels``
read the raw predictions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, min_by

from tiercast.functions.values import name_sql, safe_divide
from tiercast.operators.columns import require_columns_absent, select_columns
from tiercast.operators.ordering import global_row_number
from tiercast.storage.scratch import checkpoint

# Maps each model selection metric to its column name.
METRIC_COLUMNS = {
    "accuracy": "accuracy",
    "precision": "weighted_precision",
    "recall": "weighted_recall",
    "f1": "weighted_f1",
}
# Scores are rounded to this many decimals for ranking, so that summation order cannot affect model selection.
TIE_PRECISION = 9

_CONFUSION_COLUMNS = ("actual", "predicted", "n_pairs")
_CLASS_METRICS = ("precision", "recall", "f1")


def get_metric_column(metric: str) -> str:
    if metric not in METRIC_COLUMNS:
        raise ValueError(
            f"Unknown metric {metric!r}; choose one of {', '.join(METRIC_COLUMNS)}"
        )
    return METRIC_COLUMNS[metric]


def confusion_counts(
    df: DataFrame, label_col: str, prediction_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Count rows per group, actual class and predicted class, ignoring rows where either class is null."""
    if label_col == prediction_col:
        raise ValueError(
            f"The actual and the predicted class cannot both be the column {label_col}"
        )
    require_columns_absent(select_columns(df, keys), _CONFUSION_COLUMNS)
    pairs = select_columns(df, [*keys, label_col, prediction_col]).toDF(
        *keys, "actual", "predicted"
    )
    # Filter after aggregating so that a computed prediction column is not evaluated a second time in the filter.
    non_null_count = expr(
        "count_if(actual IS NOT NULL AND predicted IS NOT NULL) AS n_pairs"
    )
    return (
        pairs.groupBy(*map(name_sql, pairs.columns))
        .agg(non_null_count)
        .filter("n_pairs > 0")
    )


def confusion_counts_with_labels(
    predictions: DataFrame,
    labels: DataFrame,
    join_key: str,
    label_col: str,
    prediction_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute confusion counts against a separate labels table, which must be unique on ``join_key``.

    Predictions are aggregated before the join, so a frequently predicted item does not cause skew.
    """
    require_columns_absent(select_columns(predictions, keys), _CONFUSION_COLUMNS)
    group_cols = [name_sql(key) for key in keys]
    predicted_df = select_columns(predictions, [*keys, join_key, prediction_col]).toDF(
        *keys, "_item", "predicted"
    )
    counts = (
        predicted_df.filter("predicted IS NOT NULL")
        .groupBy(*group_cols, "_item", "predicted")
        .count()
    )
    actual_df = (
        select_columns(labels, [join_key, label_col])
        .toDF("_item", "actual")
        .filter("actual IS NOT NULL")
    )
    return (
        counts.join(actual_df, "_item")
        .groupBy(*group_cols, "actual", "predicted")
        .agg(F.sum("count").alias("n_pairs"))
    )


def weighted_metrics(counts: DataFrame) -> DataFrame:
    """Return ``n_pairs``, accuracy, and support-weighted precision, recall and F1 for each group."""
    metrics = (
        _per_class_metrics(counts)
        .groupBy(*_keys(counts))
        .agg(F.sum("support").alias("n_pairs"), *_weighted_metric_exprs())
    )
    return metrics.filter("n_pairs > 0")


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Zero-fill the confusion counts for every pair of classes that occur in the group, as actual or predicted."""
    keys, counts = _keys(counts), checkpoint(counts)
    classes = counts.groupBy(*keys).agg(
        expr("array_union(collect_set(actual), collect_set(predicted)) AS classes")
    )
    zeros = classes.selectExpr("*", "explode(classes) AS actual").selectExpr(
        *keys, "actual", "explode(classes) AS predicted", "0L AS n_pairs"
    )
    return (
        counts.unionByName(zeros)
        .groupBy(*keys, "actual", "predicted")
        .agg(F.sum("n_pairs").alias("n_pairs"))
    )


def classification_report(counts: DataFrame) -> DataFrame:
    """Return precision, recall, F1 and support per class, plus 'accuracy', 'macro avg' and 'weighted avg' entries."""
    keys = _keys(counts)
    grouped = _per_class_metrics(counts).groupingSets(
        [[*keys, "label"], keys], *keys, "label"
    )
    scores = grouped.agg(
        F.sum("support").alias("support"),
        *_weighted_metric_exprs(),
        *(avg(name).alias(name) for name in _CLASS_METRICS),
    )

    def entry_sql(name: str, source_cols: Sequence[str]) -> str:
        fields = ", ".join(
            f"{source} AS class_{metric}"
            for source, metric in zip(source_cols, _CLASS_METRICS, strict=True)
        )
        return f"struct({name} AS entry, {fields})"

    summaries = [
        entry_sql("'accuracy'", ["accuracy"] * 3),
        entry_sql("'macro avg'", _CLASS_METRICS),
        entry_sql(
            "'weighted avg'", [METRIC_COLUMNS[metric] for metric in _CLASS_METRICS]
        ),
    ]
    entries = f"if(label IS NULL, array({', '.join(summaries)}), array({entry_sql('string(label)', _CLASS_METRICS)}))"
    return scores.selectExpr(*keys, f"inline({entries})", "support")


def rank_models(
    metrics: DataFrame, metric: str, tie_breaker: Column | str
) -> DataFrame:
    """Add ``model_rank`` (1 is best) to a DataFrame with one row of ``weighted_metrics`` per model."""
    score = col(get_metric_column(metric))
    is_exact = metric in ("accuracy", "recall")
    return metrics.withColumn(
        "model_rank",
        global_row_number(
            -(score if is_exact else F.round(score, TIE_PRECISION)), tie_breaker
        ),
    )


def best_model_per_metric(metrics: DataFrame, model_col: str) -> DataFrame:
    """Return each selection metric's best model (ties broken by name), its score and the number of tied models."""
    wide_df = metrics.select(
        name_sql(model_col),
        *(col(source).alias(name) for name, source in METRIC_COLUMNS.items()),
    )
    scores = wide_df.unpivot([name_sql(model_col)], None, "metric", "score")
    rank = F.rank().over(
        Window.partitionBy("metric").orderBy(F.round("score", TIE_PRECISION).desc())
    )
    best_models = scores.withColumn("place", rank).filter("place = 1")
    return best_models.groupBy("metric").agg(
        F.min(name_sql(model_col)).alias(model_col),
        min_by("score", name_sql(model_col)).alias("score"),
        count("*").alias("n_tied"),
    )


def _keys(counts: DataFrame) -> list[str]:
    return [name_sql(name) for name in counts.columns if name not in _CONFUSION_COLUMNS]


def _per_class_metrics(counts: DataFrame) -> DataFrame:
    """Return metrics per group and class. Each count contributes to both its actual and its predicted class."""
    keys = _keys(counts)
    stacked = counts.selectExpr(
        *keys,
        "stack(2, actual, n_pairs, 0L, if(actual = predicted, n_pairs, 0L), predicted, 0L, n_pairs, 0L) "
        "AS (label, support, guesses, hits)",
    )
    totals = stacked.groupBy(*keys, "label").agg(
        *(F.sum(name).alias(name) for name in ("support", "guesses", "hits"))
    )
    return totals.withColumns(
        {
            "precision": safe_divide("hits", "guesses"),
            "recall": safe_divide("hits", "support"),
            "f1": safe_divide(expr("2 * hits"), expr("support + guesses")),
        }
    )


def _weighted_metric_exprs() -> list[Column]:
    # Support-weighted recall equals accuracy; computing both from true positives keeps them exactly equal.
    numerators = {
        "accuracy": "hits",
        "precision": "precision * support",
        "recall": "hits",
        "f1": "f1 * support",
    }
    return [
        expr(f"try_divide(sum({term}), sum(support)) AS {METRIC_COLUMNS[name]}")
        for name, term in numerators.items()
    ]
