"""Deduplication and upserts that keep the latest record for each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tiercast.functions.values import name_sql


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key, treating null as less than any value.

    Uses an aggregate rather than a window, so each task shuffles only one row per key regardless of duplicates.
    """
    value_cols_sql = ", ".join(
        name_sql(name) for name in df.columns if name not in keys
    )
    latest = expr(
        f"max_by(struct({value_cols_sql}), struct({', '.join(map(name_sql, order_by))}))"
    )
    grouped = df.groupBy(*map(name_sql, keys)).agg(latest.alias("_latest"))
    return grouped.selectExpr(
        *(("" if name in keys else "_latest.") + name_sql(name) for name in df.columns)
    )


def upsert_revisions(
    df: DataFrame, revisions: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Upsert the latest revision of each key, replacing existing rows in full."""
    latest = latest_per_key(revisions, keys, order_by).select(
        *map(name_sql, df.columns)
    )
    return df.join(
        latest.select(*map(name_sql, keys)), list(keys), "left_anti"
    ).unionByName(latest)


def align_to_revision_schema(df: DataFrame, revisions: DataFrame) -> DataFrame:
    """Project ``df`` onto the columns of ``revisions``. Missing columns are null, so any revision takes precedence."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            (
                name_sql(name)
                if name in existing_cols
                else f"CAST(NULL AS {dtype}) AS {name_sql(name)}"
            )
            for name, dtype in revisions.dtypes
        )
    )
