"""Column selection and ordering helpers. Unlike Spark's, column lookups here are case-sensitive."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, get, lit
from pyspark.sql.types import NumericType

from tiercast.functions.values import finite_sql, name_sql


def require_columns(
    df: DataFrame, names: Iterable[str], description: str = "columns"
) -> None:
    """Raise a ``ValueError`` if any of the columns are missing, listing them all in sorted order."""
    if missing := sorted(set(names) - set(df.columns)):
        raise ValueError(f"The table lacks the {description}: {', '.join(missing)}")


def require_columns_absent(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ``ValueError`` if any of the names collides with an existing column, ignoring case."""
    reserved = {name.lower() for name in names}
    if conflicts := sorted(name for name in df.columns if name.lower() in reserved):
        raise ValueError(
            f"This step needs these column names for its own results; rename: {', '.join(conflicts)}"
        )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing = {name.lower() for name in df.columns}
    while candidate.lower() in existing:
        candidate += "_"
    return candidate


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order, even if some column names differ only in case."""
    require_columns(df, names)
    columns = df.columns
    return rename_by_position(df).selectExpr(
        *(f"c{columns.index(name)} AS {name_sql(name)}" for name in names)
    )


def rename_by_position(df: DataFrame) -> DataFrame:
    """Rename columns to ``c0``, ``c1``, ... for Spark APIs that mishandle dotted or case-ambiguous names."""
    return df.toDF(*(f"c{position}" for position in range(len(df.columns))))


def get_numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def get_feature_names(
    df: DataFrame, target: str, exclude: Sequence[str] = ()
) -> list[str]:
    """Return all column names except the target and ``exclude``, in schema order. The target column must exist."""
    require_columns(df, [target], "target column")
    return [name for name in df.columns if name != target and name not in exclude]


def drop_target(df: DataFrame, target: str) -> DataFrame:
    """Drop the target column if it is present."""
    return (
        select_columns(df, get_feature_names(df, target))
        if target in df.columns
        else df
    )


def align_features(
    df: DataFrame, features: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``passthrough_cols`` followed by the features in model order, dropping all other columns."""
    require_columns(df, features, "feature columns")
    return select_columns(
        df, [*(name for name in passthrough_cols if name not in features), *features]
    )


def melt(df: DataFrame, names: Sequence[str], id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot the named columns into ``id_cols``, a zero-based ``column_no`` and ``value`` (null unless finite).

    Grouping by index is twice as fast as grouping by name, so names are restored after the aggregation.
    """
    require_columns(df, [*id_cols, *names])
    id_exprs = [name_sql(name) for name in id_cols]
    value_exprs = ", ".join(f"double({name_sql(name)})" for name in names)
    long_df = df.selectExpr(
        *id_exprs, f"posexplode(array({value_exprs})) AS (column_no, value)"
    )
    return long_df.selectExpr(*id_exprs, "column_no", f"{finite_sql('value')} AS value")


def with_column_names(stats_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the ``column_no`` produced by ``melt`` with ``column_name``."""
    name_col = get(lit(list(names)), "column_no")
    return stats_df.withColumn("column_no", name_col).withColumnRenamed(
        "column_no", "column_name"
    )


def reindex_by_column(
    stats_df: DataFrame, names: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Apply ``with_column_names`` to at most one row per column. Missing columns get zero counts and nulls."""
    index_df = stats_df.sparkSession.range(len(names), numPartitions=1).selectExpr(
        "int(id) AS column_no"
    )
    return with_column_names(
        index_df.join(broadcast(stats_df), "column_no", "left").fillna(
            0, list(count_cols)
        ),
        names,
    )
