"""Size-bounded, class-balanced sampling of labelled texts for classifiers that train sequentially."""

from collections import defaultdict
from dataclasses import dataclass
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, count, lit, octet_length, xxhash64

from tiercast.storage.scratch import materialize_to_parquet
from tiercast.storage.tables import collect_bounded, create_local_df

MAX_CLASSES = 1000


@dataclass(frozen=True)
class LabelledSample:
    """Sampled texts, their labels, and the sampling rate of each class's distinct texts."""

    texts: pa.Array
    labels: list
    rates: dict[Any, float]


def draw_labelled_sample(
    texts_df: DataFrame,
    max_rows: int,
    max_bytes: int,
    seed: int,
    labels: DataFrame | None = None,
) -> LabelledSample:
    """Sample distinct ``(label, text)`` pairs, ordered by a seeded hash. Null labels are excluded.

    Labels come from a column of ``texts_df``, or from the ``labels`` DataFrame joined on ``key``. The row and byte
    budgets are split evenly across classes, and any budget a small class does not use goes to the larger ones. Rows
    are selected by hash and size only, so no text is shuffled or collected until it is known to fit the budget.
    """
    texts_df = texts_df.withColumn("draw", xxhash64("text", lit(seed)))
    hashes_df = texts_df.withColumn("size", octet_length("text")).drop("text")
    hashes_df = (
        hashes_df if labels is None else hashes_df.join(labels.distinct(), "key")
    )
    hashes_df = materialize_to_parquet(
        hashes_df.select("label", "draw", "size").filter("label IS NOT NULL").distinct()
    )
    candidates = sorted(
        _sample_per_class(hashes_df, max_rows),
        key=lambda row: (row.class_size, row.label, row.draw),
    )
    rows_by_class = [
        list(rows) for _, rows in groupby(candidates, lambda row: row.label)
    ]

    selected = []
    rates = defaultdict(float)
    remaining_bytes = max_bytes
    for class_index, rows in enumerate(rows_by_class):
        class_budget = remaining_bytes // (len(rows_by_class) - class_index)
        for row in rows:
            if row.size <= class_budget:
                selected.append((row.label, row.draw))
                rates[row.label] += 1 / row.class_size
                class_budget = class_budget - row.size
                remaining_bytes = remaining_bytes - row.size

    selected_df = broadcast(
        create_local_df(texts_df.sparkSession, selected, hashes_df.drop("size").schema)
    )
    table = (
        texts_df.select("draw", "text").join(selected_df, "draw").distinct().toArrow()
    )
    table = table.sort_by([("draw", "ascending"), ("label", "ascending")])
    return LabelledSample(
        table["text"].combine_chunks(), table["label"].to_pylist(), dict(rates)
    )


def _sample_per_class(hashes_df: DataFrame, max_rows: int) -> list[Row]:
    """Collect up to ``max_rows`` rows with ``class_size``, roughly balanced by ``label``, lowest ``draw`` first."""
    counts_df = hashes_df.groupBy("label").agg(count("*").alias("class_size"))
    class_sizes_df = create_local_df(
        hashes_df.sparkSession,
        collect_bounded(counts_df, MAX_CLASSES, "classes"),
        counts_df.schema,
    )
    # A uniform hash scaled by the class size approximates the row's rank within its class.
    approx_rank = (col("draw") / 2.0**64 + 0.5) * col("class_size")
    # This pre-filter is much looser than the limit. It only stops every task from returning a full ``max_rows`` rows.
    candidates_df = hashes_df.join(broadcast(class_sizes_df), "label").filter(
        approx_rank <= 2 * max_rows + 100
    )
    return candidates_df.orderBy(approx_rank, "draw", "label").limit(max_rows).collect()
