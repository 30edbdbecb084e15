"""DuckDB SQL equivalents of the ``profiling`` queries."""

from tiercast.layout import MAIN_FEATURES, PHONE_LAYOUT
from tiercast.queries.inputs_sql import (
    NORMALIZED_FEATURES_SQL,
    FEATURE_COLUMNS_SQL,
    REQUEST_COLUMNS,
    cells,
    format_each,
)

SUMMARY_AGGREGATES = """avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value"""
PEARSON = """CASE WHEN min(x) FILTER (y IS NOT NULL) < max(x) FILTER (y IS NOT NULL)
    AND min(y) FILTER (x IS NOT NULL) < max(y) FILTER (x IS NOT NULL) THEN corr(x, y) END"""

_IS_PRESENT = "{0} IS NOT NULL AND NOT (typeof({0}) = 'DOUBLE' AND {0}::VARCHAR IN ('nan', '-nan'))"
_VALUES_WITH_QUARTILES = f"""(
    SELECT *, quantile_cont(value, 0.25) OVER box AS q1, quantile_cont(value, 0.5) OVER box AS median,
        quantile_cont(value, 0.75) OVER box AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM {cells("phones", MAIN_FEATURES, "phone_id, price_range,")}
    WHERE value IS NOT NULL AND price_range IS NOT NULL
    WINDOW box AS (PARTITION BY column_name, price_range))"""

PREVIEW_ROWS = "SELECT (row_number() OVER (ORDER BY phone_id))::INT AS row_no, * FROM phones ORDER BY phone_id LIMIT 5"

SHAPE_AND_DUPLICATES = f"""
    SELECT 'phones' AS table_name, count(*) AS n_rows, (SELECT count(*)::INT FROM (DESCRIBE phones)) AS n_columns,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT {NORMALIZED_FEATURES_SQL}, price_range FROM phones))
            AS n_duplicates
    FROM phones
    UNION ALL
    SELECT 'phone_requests', count(*), (SELECT count(*)::INT FROM (DESCRIBE phone_requests)),
        count(*) - (SELECT count(*)
                    FROM (SELECT DISTINCT id, maker, sent_at, remarks, {NORMALIZED_FEATURES_SQL} FROM phone_requests))
    FROM phone_requests"""

DUPLICATE_GROUPS = f"""
    SELECT min(phone_id) AS first_phone_id, count(*) AS n_phones, count(DISTINCT price_range) AS n_labels,
        min(price_range) AS min_label, max(price_range) AS max_label
    FROM (SELECT phone_id, price_range, {NORMALIZED_FEATURES_SQL} FROM phones)
    GROUP BY {FEATURE_COLUMNS_SQL} HAVING count(*) > 1"""

NULL_COUNTS = format_each(
    f"SELECT '{{0}}' AS column_name, count(*) FILTER (NOT ({_IS_PRESENT})) AS n_missing FROM phone_requests",
    REQUEST_COLUMNS,
    " UNION ALL ",
)

_PHONE_NON_NULL_COUNTS = format_each(
    f"SELECT '{{0}}' AS name, count(*) FILTER ({_IS_PRESENT}) AS n_present FROM phones",
    ["phone_id", "maker", *PHONE_LAYOUT.columns],
    " UNION ALL ",
)
SCHEMA_SUMMARY = f"""
    SELECT name AS column_name, cid::INT AS column_no, replace(lower(type), 'varchar', 'string') AS data_type,
        type IN ('BIGINT', 'DOUBLE') AS is_numeric, n_present
    FROM pragma_table_info('phones') JOIN ({_PHONE_NON_NULL_COUNTS}) USING (name)"""

CLASS_DISTRIBUTION = """
    SELECT origin, class_label, (row_number() OVER (PARTITION BY origin ORDER BY class_label))::INT AS class_no,
        count(*) AS n_rows
    FROM (SELECT 'labels' AS origin, price_range AS class_label FROM phones
          UNION ALL SELECT 'predictions', predicted FROM past_predictions)
    WHERE class_label IS NOT NULL GROUP BY origin, class_label"""

CHECK_TRAINING_TABLE = """
    SELECT *, violations = 0 AS passed FROM (
        SELECT 'feature_count' AS check_name, abs(count(*) - 20) AS violations, 0::BIGINT AS n_rows
        FROM (DESCRIBE phones) WHERE column_name NOT IN ('phone_id', 'maker', 'price_range')
        UNION ALL
        SELECT 'missing_classes', 4 - count(DISTINCT price_range), 0 FROM phones WHERE price_range IN (0, 1, 2, 3)
        UNION ALL
        SELECT 'unexpected_classes', count(DISTINCT [price_range]), count(*)
        FROM phones WHERE price_range IS NULL OR price_range NOT IN (0, 1, 2, 3))"""

DESCRIBE_NUMERIC = f"""
    SELECT column_name, count(value) AS n_values, {SUMMARY_AGGREGATES}
    FROM {cells("phone_requests", PHONE_LAYOUT.features)} GROUP BY column_name"""

DESCRIBE_BY_MAKER = f"""
    SELECT maker, column_name, count(value) AS n_values, {SUMMARY_AGGREGATES}
    FROM {cells("phone_requests", MAIN_FEATURES, "maker,")} WHERE value IS NOT NULL GROUP BY maker, column_name"""

HISTOGRAM = f"""
    WITH finite AS (SELECT * FROM {cells("phones", MAIN_FEATURES)} WHERE value IS NOT NULL),
    ranges AS (
        SELECT column_name, CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS pad,
            min(value) - pad AS low, max(value) + pad AS high
        FROM finite GROUP BY column_name),
    bins AS (
        SELECT column_name, bin_no::INT AS bin_no, bin_no * ((high - low) / 25) + low AS lower_edge,
            CASE WHEN bin_no = 24 THEN high ELSE (bin_no + 1) * ((high - low) / 25) + low END AS upper_edge
        FROM (SELECT *, unnest(range(25)) AS bin_no FROM ranges))
    SELECT bins.*, count(value) AS n_values
    FROM bins LEFT JOIN finite
        ON bins.column_name = finite.column_name AND value >= lower_edge AND (value < upper_edge OR bin_no = 24)
    GROUP BY ALL"""

BOX_STATS_BY_CLASS = f"""
    SELECT column_name, price_range, count(*) AS n_values, q1, median, q3,
        least(min(value) FILTER (value >= low), q1) AS whisker_low,
        greatest(max(value) FILTER (value <= high), q3) AS whisker_high,
        count(*) FILTER (value NOT BETWEEN low AND high) AS n_outliers
    FROM {_VALUES_WITH_QUARTILES} GROUP BY column_name, price_range, q1, median, q3"""

BOX_OUTLIERS_BY_CLASS = f"""
    SELECT phone_id, column_name, price_range, value AS feature_value,
        CASE WHEN value < low THEN 'low' ELSE 'high' END AS side
    FROM {_VALUES_WITH_QUARTILES} WHERE value NOT BETWEEN low AND high"""

TRAINING_SCORING_SHIFT = f"""
    WITH sides AS (
        SELECT column_name, value, value AS train, NULL AS score FROM {cells("phones", PHONE_LAYOUT.features)}
        UNION ALL SELECT column_name, value, NULL, value FROM {cells("phone_requests", PHONE_LAYOUT.features)}),
    shares AS (
        SELECT *, score NOT BETWEEN min(train) OVER whole AND max(train) OVER whole AS outside,
            count(train) OVER below / nullif(count(train) OVER whole, 0)
                - count(score) OVER below / nullif(count(score) OVER whole, 0) AS gap
        FROM sides WINDOW whole AS (PARTITION BY column_name), below AS (PARTITION BY column_name ORDER BY value))
    SELECT column_name AS feature, count(train) AS n_train, count(score) AS n_score, avg(train) AS train_mean,
        avg(score) AS score_mean, sum(outside::INT)::BIGINT AS n_outside, max(abs(gap)) AS max_gap
    FROM shares GROUP BY column_name"""

CORRELATION_MATRIX = f"""
    WITH long AS {cells("phones", PHONE_LAYOUT.columns, "phone_id,")}
    SELECT column_a, column_b, count(x + y) AS n_pairs, {PEARSON} AS correlation
    FROM long a(id, is_row, column_a, x) JOIN long b(id, is_row, column_b, y) ON a.id IS NOT DISTINCT FROM b.id
    GROUP BY column_a, column_b"""

TARGET_CORRELATION_RANK = f"""
    WITH pairs AS (
        SELECT column_name AS feature, value AS x, price_range::DOUBLE AS y
        FROM {cells("phones", PHONE_LAYOUT.features, "price_range,")})
    SELECT feature,
        (row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature))::INT AS feature_rank,
        correlation, n_pairs
    FROM (SELECT feature, {PEARSON} AS correlation, count(x + y) AS n_pairs FROM pairs GROUP BY feature)"""

WIDE_CORRELATION_MATRIX = f"""
    WITH long AS (
        SELECT vec_id, place::INT, CASE WHEN isfinite(embedding[place + 1]) THEN embedding[place + 1]::DOUBLE END
        FROM (SELECT *, unnest(range((SELECT max(len(embedding)) FROM embeddings))) AS place FROM embeddings))
    SELECT position_a, position_b, count(x + y) AS n_pairs, {PEARSON} AS correlation
    FROM long a(vec_id, position_a, x) JOIN long b(vec_id, position_b, y) USING (vec_id)
    WHERE position_a < position_b GROUP BY position_a, position_b"""
