"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Iterable

from tiercast.functions.csv_text import NA_VALUES
from tiercast.layout import PHONE_LAYOUT


def format_each(template: str, names: Iterable, separator: str = ", ") -> str:
    return separator.join(template.format(name) for name in names)


FEATURE_COLUMNS_SQL = ", ".join(PHONE_LAYOUT.features)
IS_USABLE = (
    format_each("isfinite({}::DOUBLE)", PHONE_LAYOUT.features, " AND ")
    + " AND price_range IN (0, 1, 2, 3)"
)
USABLE_PHONES = f"(SELECT * FROM phones WHERE {IS_USABLE})"
REQUEST_COLUMNS = ("id", "maker", "sent_at", *PHONE_LAYOUT.features, "remarks")
NORMALIZED_FEATURES_SQL = format_each(
    "CASE WHEN NOT isnan({0}::DOUBLE) THEN {0} + 0 END AS {0}", PHONE_LAYOUT.features
)
CLASS_COUNTS = format_each(
    "count(*) FILTER (price_range = {0}) AS n_class_{0}", PHONE_LAYOUT.classes
)
DELIVERED_PAIRS = """(
    SELECT model_name, predicted_at::DATE AS predicted_day, price_range AS actual, predicted
    FROM past_predictions JOIN phones USING (phone_id)
    WHERE price_range IS NOT NULL AND predicted IS NOT NULL)"""

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^,"][^,]*|'


def cells(table: str, columns: Iterable[str], passthrough_sql: str = "") -> str:
    """Build a subquery that unpivots ``columns`` to one row per cell, with a ``value`` that is null unless finite.

    An empty table yields one placeholder row with a null ``value`` for each column.
    """
    select_template = f"""
        SELECT {passthrough_sql} is_row, '{{0}}' AS column_name, CASE WHEN isfinite({{0}}::DOUBLE) THEN {{0}}::DOUBLE END AS value
        FROM (SELECT 1) LEFT JOIN (SELECT *, true AS is_row FROM {table}) ON true"""
    return f"({format_each(select_template, columns, ' UNION ALL ')})"


def predictions_sql(
    table: str, artifact_predicate: str = "artifact = 'current'"
) -> str:
    """Build a subquery that adds ``feature_values``, ``scores`` and ``predicted`` per row and matching artifact."""
    return f"""(
        SELECT t.*, artifact, classes,
            [{format_each('{}::DOUBLE', PHONE_LAYOUT.features)}] AS all_values,
            list_transform(features, lambda f: all_values[list_position({list(PHONE_LAYOUT.features)}, f)]) AS feature_values,
            list_transform(classes, lambda c, k: intercepts[k]
                + list_sum(list_transform(feature_values, lambda x, j: weights[k][j] * (x - means[j]) / scales[j]))
            ) AS scores,
            CASE WHEN list_bool_and(list_transform(feature_values, lambda x: coalesce(isfinite(x), false)))
                THEN classes[list_position(scores, list_max(scores))] END AS predicted
        FROM {table} t JOIN saved_models ON {artifact_predicate})"""


def class_metrics_sql(predictions: str, group_keys: str) -> str:
    """Build a subquery for precision, recall and F1 per group and class from ``actual`` and ``predicted``."""
    return f"""(
        SELECT {group_keys}, label, sum(is_actual) AS support, sum(is_hit) AS hits,
            coalesce(hits / nullif(sum(1 - is_actual), 0), 0) AS class_precision,
            coalesce(hits / nullif(support, 0), 0) AS class_recall,
            2 * hits / count(*) AS class_f1
        FROM (SELECT {group_keys}, unnest([actual, predicted]) AS label, unnest([1, 0]) AS is_actual,
                unnest([(actual = predicted)::INT, 0]) AS is_hit
              FROM {predictions})
        GROUP BY {group_keys}, label)"""


def weighted_metrics_sql(
    predictions: str, group_keys: str, count_alias: str = "n_pairs"
) -> str:
    weighted_averages = format_each(
        "sum(class_{0} * support) / sum(support) AS weighted_{0}",
        ["precision", "recall", "f1"],
    )
    return f"""
        SELECT {group_keys}, sum(support)::BIGINT AS {count_alias}, sum(hits) / sum(support) AS accuracy, {weighted_averages}
        FROM {class_metrics_sql(predictions, group_keys)} GROUP BY {group_keys}"""


def csv_ctes_sql(lines_table: str) -> str:
    """Build the CTEs ``headers`` (one row per file) and ``records`` (one row per data line)."""
    return f"""
        split AS (
            SELECT *, regexp_full_match(line, '(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*') AS closed,
                list_transform(regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1),
                    lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields,
                row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place
            FROM {lines_table} WHERE NOT regexp_full_match(line, ' *')),
        headers AS (
            SELECT file_name, coalesce(any_value(fields) FILTER (place = 1), []) AS header,
                count(*) FILTER (place > 1) AS n_lines
            FROM (SELECT DISTINCT file_name FROM {lines_table}) LEFT JOIN split USING (file_name) GROUP BY file_name),
        records AS (
            SELECT file_name, line_no, line, header, fields, NOT closed OR len(fields) > len(header) AS malformed
            FROM split JOIN headers USING (file_name) WHERE place > 1)"""


def field(name_expr: str) -> str:
    return f"fields[list_position(header, {name_expr})]"


def is_missing_sql(text_expr: str) -> str:
    return f"({text_expr} IS NULL OR {text_expr} IN {NA_VALUES})"


def number(text_expr: str) -> str:
    is_numeric = f"regexp_full_match({text_expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"CASE WHEN {is_numeric} AND isfinite(try_cast({text_expr} AS DOUBLE)) THEN try_cast({text_expr} AS DOUBLE) END"


def parse_integer_sql(text_expr: str) -> str:
    return f"CASE WHEN regexp_full_match({text_expr}, ' *[+-]?[0-9]+ *') THEN try_cast({text_expr} AS BIGINT) END"


def numeric_columns_sql(columns: Iterable[str]) -> str:
    """Build a select list over ``records`` that parses the given columns as doubles."""
    return ", ".join(f"{number(field(repr(name)))} AS {name}" for name in columns)


def missing_columns_sql(required_columns_expr: str) -> str:
    """Build an expression listing the required columns missing from ``header``, sorted and comma-separated."""
    missing_columns = (
        f"list_filter({required_columns_expr}, lambda n: NOT list_contains(header, n))"
    )
    return f"coalesce(array_to_string(list_sort({missing_columns}), ','), '')"
