"""DuckDB reference queries for the ``preparation`` jobs."""

from tiercast.layout import PHONE_LAYOUT
from tiercast.queries.inputs_sql import (
    IS_USABLE,
    FEATURE_COLUMNS_SQL,
    USABLE_PHONES,
    format_each,
    predictions_sql,
)

_PHONE_HISTORY = f"""(
    SELECT phone_id, revision_id, revised_at, maker, {FEATURE_COLUMNS_SQL}, price_range FROM phone_revisions
    UNION ALL SELECT phone_id, NULL, NULL, maker, {FEATURE_COLUMNS_SQL}, price_range FROM phones)"""
_ORDER_BY_LATEST = "ORDER BY revised_at DESC NULLS LAST, revision_id DESC"
_SCALE_TEMPLATE = """CASE WHEN isfinite({0}::DOUBLE) THEN ({0} - (SELECT avg({0}) FROM usable))
    / (SELECT CASE WHEN min({0}) = max({0}) THEN 1 ELSE stddev_pop({0}) END FROM usable) END AS {0}"""

FEATURE_TABLE = "SELECT * EXCLUDE price_range FROM phones"

ALIGN_FEATURES = f"""
    SELECT id, sent_at, list_transform(feature_values, lambda x: CASE WHEN NOT isnan(x) THEN x END) AS feature_values
    FROM {predictions_sql("phone_requests")}"""

STANDARD_SCALE = f"WITH usable AS {USABLE_PHONES} SELECT id, {format_each(_SCALE_TEMPLATE, PHONE_LAYOUT.features)} FROM phone_requests"

MERGE_PHONE_REVISIONS = f"""
    SELECT * EXCLUDE revised_at FROM {_PHONE_HISTORY} QUALIFY row_number() OVER (PARTITION BY phone_id {_ORDER_BY_LATEST}) = 1"""

RESTORE_DATASET_VERSIONS = f"""
    WITH months AS (SELECT '' AS month UNION SELECT strftime(revised_at, '%Y-%m') FROM phone_revisions),
    versions AS (
        SELECT month, phone_id, price_range, {IS_USABLE} AS usable
        FROM months JOIN {_PHONE_HISTORY} ON coalesce(strftime(revised_at, '%Y-%m'), '') <= month
        QUALIFY row_number() OVER (PARTITION BY month, phone_id {_ORDER_BY_LATEST}) = 1),
    compared AS (SELECT *, lag([price_range]) OVER (PARTITION BY phone_id ORDER BY month) AS earlier FROM versions)
    SELECT coalesce(nullif(month, ''), 'base') AS version_name, count(phone_id) AS n_rows,
        count(*) FILTER (usable) AS n_usable, count(*) FILTER (month != '' AND earlier IS NULL) AS n_added,
        count(*) FILTER (earlier IS NOT NULL AND earlier[1] IS DISTINCT FROM price_range) AS n_relabelled
    FROM months LEFT JOIN compared USING (month) GROUP BY month"""
