"""DuckDB SQL equivalents of the final output of the ``streams`` queries."""

from tiercast.layout import PHONE_LAYOUT
from tiercast.queries.inputs_sql import (
    CLASS_COUNTS,
    NORMALIZED_FEATURES_SQL,
    DELIVERED_PAIRS,
    cells,
    csv_ctes_sql,
    weighted_metrics_sql,
)
from tiercast.queries.scoring_sql import (
    HAS_CURRENT_FEATURES,
    SCORE_CSV_FILES,
    SCORE_TABLE,
)

STREAM_SCORE = f"SELECT * FROM ({SCORE_TABLE}) WHERE price_range IS NOT NULL"

STREAM_SCORE_CSV_FOLDER = f"""
    WITH files AS (WITH {csv_ctes_sql("score_lines")} SELECT *, {HAS_CURRENT_FEATURES} AS accepted FROM headers)
    SELECT file_name, accepted, n_lines, n_lines - count(price_range) AS n_rejected, {CLASS_COUNTS}
    FROM files LEFT JOIN ({SCORE_CSV_FILES}) USING (file_name) GROUP BY file_name, accepted, n_lines"""

STREAM_LATEST_PREDICTIONS = f"""
    SELECT * FROM ({STREAM_SCORE})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC NULLS LAST, price_range DESC) = 1"""

STREAM_HOURLY_CLASS_MIX = f"""
    SELECT date_trunc('hour', sent_at) AS hour_start, price_range, count(*) AS n_rows
    FROM ({STREAM_SCORE}) WHERE sent_at IS NOT NULL GROUP BY ALL"""

STREAM_COLUMN_PROFILE = f"""
    SELECT column_name, count(value) AS n_values, count(is_row) - count(value) AS n_other, avg(value) AS mean,
        stddev_samp(value) AS std, min(value) AS min_value, max(value) AS max_value
    FROM {cells("phone_requests", PHONE_LAYOUT.features)} GROUP BY column_name"""

STREAM_DUPLICATE_COUNT = f"""
    SELECT sent_at::DATE AS sent_day, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS n_duplicates
    FROM (SELECT id, maker, sent_at, remarks, {NORMALIZED_FEATURES_SQL}, count(*) AS copies
          FROM phone_requests GROUP BY ALL)
    GROUP BY sent_day"""

STREAM_DAILY_METRICS = weighted_metrics_sql(
    f"(SELECT * FROM {DELIVERED_PAIRS} WHERE predicted_day IS NOT NULL)",
    "model_name, predicted_day",
)
