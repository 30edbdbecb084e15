"""Batch revisions for incremental updates to a training table, and summarise its version history."""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    broadcast,
    collect_list,
    expr,
    lit,
    struct,
    trunc,
)

from tiercast.functions.values import column, name_sql
from tiercast.layout import Layout
from tiercast.sources.keyed_table import KeyedTable, get_version_parts
from tiercast.storage.tables import collect_bounded, read_version, create_local_df
from tiercast.storage.versions import Version

MAX_MONTHS = 1_200


def batch_by_sequence(
    revisions_df: DataFrame, sequence_col: str, n_batches: int
) -> Iterator[DataFrame]:
    """Yield all revisions in batches of consecutive sequence number ranges."""
    min_seq, max_seq = revisions_df.select(
        F.min(column(sequence_col)), F.max(column(sequence_col))
    ).first()
    if min_seq is not None:
        step = (max_seq - min_seq) // n_batches + 1
        for start in range(min_seq, max_seq + 1, step):
            yield revisions_df.filter(
                column(sequence_col).between(start, min(start + step - 1, max_seq))
            )


def batch_by_month(
    revisions_df: DataFrame, time_col: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield a label such as '2025-03' and the revisions for each non-empty calendar month, oldest first."""
    month = trunc(column(time_col).cast("date"), "month")
    dtype = revisions_df.schema[time_col].dataType
    for (start,) in sorted(
        collect_bounded(revisions_df.select(month).distinct(), MAX_MONTHS, "months")
    ):
        lower = lit(start).cast(dtype)
        upper = add_months(lit(start), 1).cast(dtype)
        yield start.isoformat()[:7], revisions_df.filter(
            (column(time_col) >= lower) & (column(time_col) < upper)
        )


def summarise_versions(
    table: KeyedTable, versions: Sequence[Version], layout: Layout
) -> DataFrame:
    """Count each version's total and usable rows, and the rows added or relabelled since the previous version.

    Each stored part is scanned once, even if several versions share it, and only keys, ordering columns and labels are
    shuffled. Keys are unique within a part.
    """
    keys = [name_sql(key) for key in table.keys]

    def read_states(part: int) -> DataFrame:
        df = read_version(table.spark, table.versions.get(part))
        order = struct(*map(column, table.order))
        label = column(layout.target).alias("label")
        state = struct(
            order, lit(part).alias("part"), label, layout.is_usable(df).alias("usable")
        )
        return df.select(*keys, state.alias("_state"))

    def get_state_as_of(version: Version) -> Column:
        return array_max(
            F.filter(
                "_states", lambda state: state.part.isin(get_version_parts(version))
            )
        )

    states_df = reduce(
        DataFrame.union,
        map(
            read_states,
            sorted({part for v in versions for part in get_version_parts(v)}),
        ),
    )
    grouped_df = states_df.groupBy(*keys).agg(collect_list("_state").alias("_states"))
    history_df = grouped_df.select(
        array(*map(get_state_as_of, versions)).alias("history")
    )
    exploded_df = history_df.selectExpr(
        "history", "posexplode_outer(history) AS (position, now)"
    )
    counts_df = (
        exploded_df.withColumn("before", expr("get(history, position - 1)"))
        .groupBy("position")
        .agg(
            expr("count(now) AS n_rows"),
            expr("count_if(now.usable) AS n_usable"),
            expr(
                "count_if(position > 0 AND now IS NOT NULL AND before IS NULL) AS n_added"
            ),
            expr(
                "count_if(now.part != before.part AND now.label IS DISTINCT FROM before.label) AS n_relabelled"
            ),
        )
    )
    version_labels = enumerate(version.manifest["label"] for version in versions)
    names_df = create_local_df(
        table.spark, version_labels, "position int, version_name string"
    )
    return (
        names_df.join(broadcast(counts_df), "position", "left")
        .drop("position")
        .fillna(0)
    )
