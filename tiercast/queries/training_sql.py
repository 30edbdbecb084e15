"""DuckDB SQL equivalent of the only ``training`` query that needs no iterative fitting."""

from tiercast.layout import PHONE_LAYOUT
from tiercast.queries.inputs_sql import USABLE_PHONES, format_each

NEAREST_MEAN_CLASSES = f"""
    WITH centres AS (SELECT price_range, {format_each("avg({0}) AS {0}", PHONE_LAYOUT.features)} FROM {USABLE_PHONES} GROUP BY ALL),
    nearest AS (
        SELECT id, list_min(list_transform(all_centres, lambda c:
            {{'distance': {format_each("({0} - c.{0}) ** 2", PHONE_LAYOUT.features, " + ")}, 'class': c.price_range}})) AS best
        FROM (SELECT *, (SELECT list(centres) FROM centres) AS all_centres FROM phone_requests))
    SELECT id, 'nearest_mean' AS model_name, CASE WHEN isfinite(best.distance) THEN best.class END AS price_range
    FROM nearest"""
