"""Null-safe joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
)

from tiercast.functions.values import name_sql
from tiercast.operators.columns import unique_column_name

BROADCAST_BYTES = 128 * 2**20
NUM_SALT_BUCKETS = 32


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality, keeping the left side's key columns."""
    aliases = {
        key: unique_column_name(left, f"_right_key_{index}")
        for index, key in enumerate(keys)
    }
    condition = " AND ".join(
        f"{name_sql(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


class LookupTable:
    """A stored or checkpointed lookup table with one row per join key.

    Its size is estimated up front. A small table is broadcast to avoid a shuffle. Otherwise the join is salted: the
    table is replicated once per salt bucket, so that the rows of a skewed key are spread across tasks.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = table
        self.keys = list(keys)
        size_bytes = table.selectExpr(
            "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
        ).first()[0]
        self.is_small = size_bytes <= BROADCAST_BYTES

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        if self.is_small:
            return null_safe_join(df, broadcast(self.table), self.keys, how)
        salt_col = unique_column_name(df, "_salt")
        salted_df = df.withColumn(salt_col, spark_partition_id() % NUM_SALT_BUCKETS)
        replicated_df = self.table.withColumn(
            salt_col, explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
        )
        return null_safe_join(
            salted_df, replicated_df.hint("merge"), [*self.keys, salt_col], how
        ).drop(salt_col)
