"""DuckDB reference queries for the ``files`` jobs."""

from tiercast.layout import PHONE_LAYOUT
from tiercast.queries.inputs_sql import (
    missing_columns_sql,
    cells,
    csv_ctes_sql,
    field,
    is_missing_sql,
    number,
    numeric_columns_sql,
    parse_integer_sql,
)
from tiercast.queries.profiling_sql import PEARSON, SUMMARY_AGGREGATES

CSV_READ_TYPED = f"""
    WITH {csv_ctes_sql("train_lines")} SELECT file_name, {numeric_columns_sql(PHONE_LAYOUT.columns)} FROM records WHERE NOT malformed"""

_CATALOGUE_TYPES = {
    **dict.fromkeys(PHONE_LAYOUT.features, "BIGINT"),
    **dict.fromkeys(
        ["clock_ghz", "front_cam", "depth_mm", "ram", "screen_h", "screen_w"], "DOUBLE"
    ),
    "segment": "VARCHAR",
    "listing_id": "BIGINT",
    "maker": "VARCHAR",
    "refurbished": "BOOLEAN",
    "launch_day": "VARCHAR",
    "shop_code": "VARCHAR",
    "spare": "DOUBLE",
}
_CATALOGUE_COLUMNS = ", ".join(
    f"(CASE WHEN NOT {is_missing_sql(field(repr(name)))} THEN {field(repr(name))} END)::{sql_type} AS {name}"
    for name, sql_type in _CATALOGUE_TYPES.items()
)
TYPED_CATALOGUE_LINES = f"""
    WITH {csv_ctes_sql("catalog_lines")} SELECT file_name, {_CATALOGUE_COLUMNS} FROM records WHERE NOT malformed"""

CSV_INFER_TYPES = f"""
    WITH {csv_ctes_sql("score_lines")},
    names AS (
        SELECT file_name, generate_subscripts(header, 1) AS column_no, unnest(header) AS column_name FROM headers),
    texts AS (
        SELECT names.*, line_no, CASE WHEN NOT {is_missing_sql("fields[column_no]")} THEN fields[column_no] END AS text
        FROM names LEFT JOIN records ON names.file_name = records.file_name AND NOT malformed)
    SELECT file_name, column_no::INT AS column_no, column_name,
        CASE count(text)
            WHEN 0 THEN 'double'
            WHEN count({parse_integer_sql("text")}) THEN 'bigint'
            WHEN count({number("text")}) THEN 'double'
            WHEN count(*) FILTER (regexp_full_match(text, '[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
        count(text) AS n_present, count(line_no) - count(text) AS n_missing
    FROM texts GROUP BY file_name, column_no, column_name"""

CSV_QUARANTINE = f"""
    WITH {csv_ctes_sql("train_lines")},
    faults AS (
        SELECT *,
            list_filter({list(PHONE_LAYOUT.columns)},
                lambda c: NOT {is_missing_sql(field("c"))} AND {number(field("c"))} IS NULL)[1] AS text_in,
            list_filter({list(PHONE_LAYOUT.columns)}, lambda c: {is_missing_sql(field("c"))})[1] AS gap_in
        FROM records)
    SELECT file_name, line_no,
        CASE WHEN malformed THEN 'malformed'
            WHEN text_in IS NOT NULL THEN 'not_a_number'
            WHEN gap_in IS NOT NULL THEN 'missing_value'
            WHEN {number(field("'price_range'"))} NOT IN (0, 1, 2, 3) THEN 'bad_class' END AS reason,
        CASE WHEN NOT malformed THEN coalesce(text_in, gap_in, 'price_range') END AS column_name, line
    FROM faults WHERE reason IS NOT NULL"""

NUMBER_ROWS_IN_FILE_ORDER = f"""
    WITH {csv_ctes_sql("train_lines")}
    SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) AS id FROM records"""

MISSING_SCORING_COLUMNS = f"""
    WITH {csv_ctes_sql("score_lines")}, needs AS (SELECT artifact, features FROM saved_models)
    SELECT file_name, artifact, list_has_all(header, features) AS scorable,
        {missing_columns_sql("features")} AS missing_columns,
        coalesce(array_to_string(list_sort(list_distinct(
            list_filter(header, lambda n: n != 'id' AND NOT list_contains(features, n)))), ','), '') AS ignored_columns,
        n_lines
    FROM (SELECT *, unnest((SELECT list(needs) FROM needs), max_depth := 2) FROM headers)"""


def _file_report_sql(
    kind: str, required_columns: tuple[str, ...], class_predicate: str
) -> str:
    not_null_predicate = " AND ".join(
        f"{name} IS NOT NULL" for name in required_columns
    )
    return f"""(
        WITH {csv_ctes_sql(f"{kind}_lines")},
        judged AS (
            SELECT file_name, malformed, NOT malformed AND {not_null_predicate} AND {class_predicate} AS good
            FROM (SELECT file_name, malformed, {numeric_columns_sql(required_columns)} FROM records))
        SELECT '{kind}' AS kind, file_name, {missing_columns_sql(str(list(required_columns)))} AS missing_columns, n_lines,
            count(*) FILTER (malformed) AS n_malformed, count(*) FILTER (NOT malformed AND NOT good) AS n_bad_values,
            count(*) FILTER (good) AS n_good, n_lines > 0 AND n_lines = n_good AS passed
        FROM headers LEFT JOIN judged USING (file_name) GROUP BY file_name, header, n_lines)"""


VALIDATE_INPUT_FILES = f"""
    {_file_report_sql("train", PHONE_LAYOUT.columns, "price_range IN (0, 1, 2, 3)")}
    UNION ALL {_file_report_sql("score", PHONE_LAYOUT.features, "true")}"""

EXPLORE_TRAINING_FILES = f"""
    WITH typed AS MATERIALIZED (SELECT * EXCLUDE file_name FROM ({CSV_READ_TYPED}))
    SELECT column_name, count(is_row) AS n_rows,
        count(is_row) - (SELECT count(*) FROM (SELECT DISTINCT * FROM typed)) AS n_duplicates,
        count(is_row) - count(value) AS n_missing, {SUMMARY_AGGREGATES}, {PEARSON} AS target_correlation
    FROM (SELECT *, value AS x FROM {cells("typed", PHONE_LAYOUT.columns, "price_range AS y,")}) GROUP BY column_name"""
