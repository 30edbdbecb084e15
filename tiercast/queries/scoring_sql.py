"""DuckDB SQL equivalents of the ``scoring`` queries."""

from tiercast.layout import PHONE_LAYOUT
from tiercast.queries.inputs_sql import (
    CLASS_COUNTS,
    FEATURE_COLUMNS_SQL,
    csv_ctes_sql,
    field,
    numeric_columns_sql,
    predictions_sql,
    parse_integer_sql,
)

HAS_CURRENT_FEATURES = "list_has_all(header, (SELECT features FROM saved_models WHERE artifact = 'current'))"

SCORE_TABLE = f"SELECT id, sent_at, predicted AS price_range FROM {predictions_sql('phone_requests')}"

PREDICTION_TABLE = f"""
    SELECT row_number() OVER (ORDER BY phone_id) AS id, predicted AS price_range FROM {predictions_sql("phones")}"""

SCORE_CSV_FILES = f"""
    WITH {csv_ctes_sql("score_lines")},
    typed AS (
        SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS row_no,
            CASE WHEN list_contains(header, 'id') THEN {parse_integer_sql(field("'id'"))} ELSE row_no END AS id,
            {numeric_columns_sql(PHONE_LAYOUT.features)}
        FROM records WHERE NOT malformed AND {HAS_CURRENT_FEATURES})
    SELECT file_name, row_no, id, predicted AS price_range FROM {predictions_sql("typed")}"""

CSV_WRITE_PREDICTIONS = f"""
    SELECT id, nullif(maker, '') AS maker, nullif(remarks, '') AS remarks, predicted AS price_range
    FROM {predictions_sql("phone_requests")}"""

RESUME_SCORING_AFTER_STOP = f"""
    SELECT sent_at::DATE AS sent_day, count(*) AS n_rows, count(*) - count(price_range) AS n_unscored, {CLASS_COUNTS}
    FROM ({SCORE_TABLE}) GROUP BY sent_day"""

_PREVIOUS_MODEL_PREDICTIONS = f"""(
    SELECT predicted AS previous_class, {FEATURE_COLUMNS_SQL} FROM {predictions_sql("phone_requests", "artifact = 'previous'")})"""
MODEL_DISAGREEMENT = f"""
    WITH grid AS (
        SELECT previous_class, unnest((SELECT classes FROM saved_models WHERE artifact = 'current')) AS current_class
        FROM (SELECT unnest(classes) AS previous_class FROM saved_models WHERE artifact = 'previous')),
    counts AS (
        SELECT previous_class, predicted AS current_class, count(*) AS n FROM {predictions_sql(_PREVIOUS_MODEL_PREDICTIONS)} GROUP BY ALL)
    SELECT previous_class, current_class, coalesce(n, 0) AS n_rows
    FROM grid LEFT JOIN counts USING (previous_class, current_class)"""

PREDICTED_MIX_BY_MAKER = f"""
    SELECT maker, price_range, count(*) FILTER (predicted = price_range) AS n_rows, n_rows / count(*) AS share
    FROM (SELECT maker, predicted, unnest(classes) AS price_range FROM {predictions_sql("phone_requests")})
    WHERE predicted IS NOT NULL GROUP BY maker, price_range"""
