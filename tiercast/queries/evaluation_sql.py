"""DuckDB reference queries for the ``evaluation`` jobs."""

from tiercast.queries.inputs_sql import (
    DELIVERED_PAIRS,
    USABLE_PHONES,
    class_metrics_sql,
    format_each,
    predictions_sql,
    weighted_metrics_sql,
)

_CLASS_METRIC_COLUMNS = ("class_precision", "class_recall", "class_f1")
_LABELLED_PHONES = f"(SELECT *, price_range AS actual FROM {USABLE_PHONES})"

CHECK_PREDICTIONS = """
    WITH marked AS (
        SELECT *, phone_id IN (SELECT phone_id FROM phones) AS known,
            count(*) OVER (PARTITION BY model_name, phone_id) AS times
        FROM past_predictions)
    SELECT *, greatest(n_unpredicted, n_repeated, n_unknown, n_bad_class) = 0 AS passed FROM (
        SELECT model_name, count(*) AS n_predictions,
            (SELECT count(*) FROM phones) - count(DISTINCT phone_id) FILTER (known) AS n_unpredicted,
            count(DISTINCT phone_id) FILTER (known AND times > 1) AS n_repeated,
            count(*) FILTER (NOT known) AS n_unknown,
            count(*) FILTER (predicted IS NULL OR predicted NOT BETWEEN 0 AND 3) AS n_bad_class
        FROM marked GROUP BY model_name)"""

WEIGHTED_METRICS = weighted_metrics_sql(DELIVERED_PAIRS, "model_name")

CONFUSION_MATRIX = f"""
    WITH classes AS (SELECT DISTINCT model_name, unnest([actual, predicted]) FROM {DELIVERED_PAIRS}),
    counts AS (SELECT model_name, actual, predicted, count(*) AS n FROM {DELIVERED_PAIRS} GROUP BY ALL)
    SELECT model_name, actual, predicted, coalesce(n, 0) AS n_pairs
    FROM classes a(model_name, actual) JOIN classes p(model_name, predicted) USING (model_name)
        LEFT JOIN counts USING (model_name, actual, predicted)"""

CLASSIFICATION_REPORT = f"""
    WITH scores AS {class_metrics_sql(DELIVERED_PAIRS, "model_name")}
    SELECT * REPLACE (support::BIGINT AS support) FROM (
        SELECT model_name, label::VARCHAR AS entry, {", ".join(_CLASS_METRIC_COLUMNS)}, support FROM scores
        UNION ALL
        SELECT model_name, 'accuracy', {format_each("sum(hits) / sum(support)", _CLASS_METRIC_COLUMNS)}, sum(support)
        FROM scores GROUP BY model_name
        UNION ALL
        SELECT model_name, 'macro avg', {format_each("avg({})", _CLASS_METRIC_COLUMNS)}, sum(support) FROM scores GROUP BY model_name
        UNION ALL
        SELECT model_name, 'weighted avg', {format_each("sum({} * support) / sum(support)", _CLASS_METRIC_COLUMNS)}, sum(support)
        FROM scores GROUP BY model_name)"""

LEADERBOARD = f"""
    SELECT *, (row_number() OVER (ORDER BY round(weighted_f1, 9) DESC, model_name))::INT AS model_rank
    FROM ({WEIGHTED_METRICS})"""

BEST_MODEL_PER_METRIC = f"""
    WITH scores AS (
        SELECT model_name, unnest(['accuracy', 'precision', 'recall', 'f1']) AS metric,
            unnest([accuracy, weighted_precision, weighted_recall, weighted_f1]) AS score
        FROM ({WEIGHTED_METRICS}))
    SELECT metric, model_name, score, count(*) OVER (PARTITION BY metric, round(score, 9)) AS n_tied
    FROM scores QUALIFY row_number() OVER (PARTITION BY metric ORDER BY round(score, 9) DESC, model_name) = 1"""

SAVED_MODEL_LEADERBOARD = f"""
    SELECT artifact, (row_number() OVER (ORDER BY accuracy DESC, artifact))::INT AS model_rank, * EXCLUDE artifact
    FROM ({weighted_metrics_sql(predictions_sql(_LABELLED_PHONES, "artifact IS NOT NULL"), "artifact", "n_rows")})"""

METRICS_BY_MAKER = weighted_metrics_sql(
    predictions_sql(_LABELLED_PHONES), "maker", "n_rows"
)

MISCLASSIFIED_PHONES = f"""
    SELECT phone_id, maker, actual, predicted, list_max(scores) - scores[list_position(classes, actual)] AS score_gap
    FROM {predictions_sql(_LABELLED_PHONES)} WHERE predicted != actual"""
