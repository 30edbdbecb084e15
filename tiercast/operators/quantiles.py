"""Exact quantiles for groups of any size.

Spark's ``percentile`` keeps all distinct values of a group in one buffer. Here values are counted first, which
collapses duplicates before the shuffle, and the distinct values are then ranked in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from tiercast.functions.values import double_sql, name_sql
from tiercast.operators.ordering import add_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct non-null ``value``, with its count ``n``."""
    return (
        df.filter("value IS NOT NULL")
        .groupBy(*map(name_sql, keys), "value")
        .agg(count("*").alias("n"))
    )


def cumulative_value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``value_counts`` with ``mass`` (``n * value``) and the running totals of ``n`` and ``mass``."""
    counts = value_counts(df, keys).withColumn("mass", expr("n * value"))
    return add_running_totals(counts, keys, "value", ["n", "mass"])


def quantile_sql(probability: float) -> str:
    """Build a SQL aggregate over ``cumulative_value_counts``: linear interpolation at 0-based position p * (n - 1)."""
    position = f"({double_sql(probability)} * (n_total - 1))"
    lower = f"min(if(n_through > floor({position}), value, NULL))"
    upper = f"min(if(n_through > ceil({position}), value, NULL))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"


def select_grid_values(df: DataFrame, keys: Sequence[str], grid_size: int) -> DataFrame:
    """Return up to ``grid_size`` distinct values per group, as ``keys`` and ``value``; all of them if they fit.

    Values are selected by dense rank, so duplicates have no effect. Three quarters are evenly spaced, and the rest are
    spaced geometrically towards both tails, where a few extreme values would otherwise fall into one interval.
    """
    distinct_df = value_counts(df, keys).withColumn("n", lit(1))
    points_per_tail = grid_size // 8

    def grid_index_sql(rank: str) -> str:
        low, high = (
            f"floor({points_per_tail} * (log1p({n}) / log1p(n_total)))"
            for n in (rank, f"n_total - {rank}")
        )
        return (
            f"{rank} * {grid_size - 2 * points_per_tail} div n_total + {low} - {high}"
        )

    is_grid_point = f"n_total <= {grid_size} OR {grid_index_sql('n_through')} > {grid_index_sql('(n_through - 1)')}"
    return (
        add_running_totals(distinct_df, keys, "value", ["n"])
        .filter(is_grid_point)
        .select(*map(name_sql, keys), "value")
    )
