"""Exact-size stratified splits that depend on the seed and the data, but not on partitioning or row order.

Rows are ranked within each class by a seeded hash of their key. Once the hash at each cutoff rank is known, rows are
assigned to a split by comparing against that threshold, so a table with a key is split without sorting or shuffling
it.
"""

import math
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, broadcast, col, count, expr

from tiercast.functions.values import column, hash_sql, name_sql
from tiercast.layout import DEFAULT_SEED, DEFAULT_VALIDATION_FRACTION
from tiercast.operators.columns import require_columns, require_columns_absent
from tiercast.operators.partitions import get_shuffle_partitions
from tiercast.storage.scratch import checkpoint
from tiercast.storage.tables import collect_bounded, create_local_df

IS_TRAINING = "split = 'train'"
IS_VALIDATION = "split = 'validation'"

MAX_CLASSES = 100_000
COPIES_PER_CHUNK = 50_000
# Hashes are uniform, so the r-th smallest of n lies within SEARCH_MARGIN / sqrt(n) of r / n, as a fraction of the hash
# range. By Hoeffding's inequality, the probability of falling outside this margin is below 1e-21.
SEARCH_MARGIN = 5

_RESERVED_COLUMNS = (
    "cut_ranks",
    "_draw",
    "_label",
    "_cuts",
    "_rank",
    "_low",
    "_high",
    "_copy",
    "_copies",
    "_first",
)


def stratified_split(
    df: DataFrame,
    target: str,
    key: Sequence[str] = (),
    validation_fraction: float = DEFAULT_VALIDATION_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split`` ('train' or 'validation') and ``class_train_rows``, the training row count of the row's class.

    The validation set gets ``ceil(validation_fraction * n)`` rows, and class proportions are preserved to within one
    row. ``key`` must be unique. Without a key, duplicate rows are distinguished by an index, which requires a shuffle.
    """
    validate_fraction(validation_fraction)
    stratifier = Stratifier(df, target, key, seed)
    train_counts = allocate_train_counts(stratifier.sizes, validation_fraction)
    require_splittable(stratifier.sizes, train_counts)
    return stratifier.split(train_counts)


def stratified_folds(
    df: DataFrame,
    target: str,
    key: Sequence[str] = (),
    folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a zero-based ``fold`` column. Within each class, fold sizes differ by at most one."""
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    stratifier = Stratifier(df, target, key, seed)
    cutoffs = {
        label: [size * fold // folds for fold in range(1, folds)]
        for label, size in stratifier.sizes.items()
    }
    return stratifier.cut(cutoffs, "fold").drop("cut_ranks")


def nested_training_samples(
    df: DataFrame,
    target: str,
    percents: Sequence[int],
    key: Sequence[str] = (),
    validation_fraction: float = DEFAULT_VALIDATION_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split`` as in ``stratified_split``, and ``sample_no``, the index of the smallest sample containing the row.

    Each of the ascending ``percents`` samples that percentage of every class's training rows, rounded up. Rows outside
    all samples get a higher index.
    """
    validate_fraction(validation_fraction)
    require_columns_absent(df, ["split"])
    if list(percents) != sorted(set(percents)) or not all(
        0 < percent <= 100 for percent in percents
    ):
        raise ValueError("Percents must ascend and lie above 0 and at most at 100")
    stratifier = Stratifier(df, target, key, seed)
    train_counts = allocate_train_counts(stratifier.sizes, validation_fraction)
    require_splittable(stratifier.sizes, train_counts)
    cutoffs = {
        label: [*((n * percent + 99) // 100 for percent in percents), n]
        for label, n in train_counts.items()
    }
    split_col = expr(f"if(sample_no <= {len(percents)}, 'train', 'validation')")
    return (
        stratifier.cut(cutoffs, "sample_no")
        .withColumn("split", split_col)
        .drop("cut_ranks")
    )


def drop_singleton_classes(df: DataFrame, target: str) -> DataFrame:
    """Drop rows that cannot be stratified because their class is null or occurs only once."""
    labelled_df = df.filter(column(target).isNotNull())
    singletons = [
        label for label, size in class_sizes(labelled_df, target).items() if size < 2
    ]
    return (
        labelled_df.filter(~column(target).isin(singletons))
        if singletons
        else labelled_df
    )


def class_sizes(df: DataFrame, target: str) -> dict[Any, int]:
    """Return the row count per class, sorted by label."""
    sizes = dict(
        collect_bounded(
            df.groupBy(column(target)).count(), MAX_CLASSES, f"classes in {target}"
        )
    )
    if any(label is None or label != label for label in sizes):
        raise ValueError(f"Some rows have no value in {target}")
    return dict(sorted(sizes.items()))


def validate_fraction(validation_fraction: float) -> None:
    if not 0 < validation_fraction < 1:
        raise ValueError(
            f"The validation fraction must lie strictly between 0 and 1, not {validation_fraction}"
        )


def allocate_train_counts(
    sizes: Mapping[Any, int], validation_fraction: float
) -> dict[Any, int]:
    """Allocate training rows to classes using the largest remainder method. Ties go to the lower label."""
    total = sum(sizes.values())
    n_train = total - math.ceil(validation_fraction * total)
    train_counts = {label: size * n_train // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(sizes[label] * n_train % total), label)
    )
    for label in by_remainder[: n_train - sum(train_counts.values())]:
        train_counts[label] += 1
    return train_counts


def require_splittable(
    sizes: Mapping[Any, int], train_counts: Mapping[Any, int]
) -> None:
    if not sizes:
        raise ValueError("There are no rows to split")
    if singletons := [label for label, size in sizes.items() if size < 2]:
        raise ValueError(
            f"A class needs at least two rows to be split, but these have one: {singletons}"
        )
    n_train = sum(train_counts.values())
    if min(n_train, sum(sizes.values()) - n_train) < len(sizes):
        raise ValueError(
            f"Each side of the split needs at least one row for each of the {len(sizes)} classes"
        )


class Stratifier:
    """Splits each class of a table at exact ranks in a seeded pseudo-random order."""

    def __init__(
        self,
        df: DataFrame,
        target: str,
        key: Sequence[str] = (),
        seed: int = DEFAULT_SEED,
    ):
        require_columns(df, [target], "target column")
        require_columns(df, key, "key columns")
        require_columns_absent(df, _RESERVED_COLUMNS)
        self.sizes = class_sizes(df, target)
        self._label = column(target)
        self._label_type = df.schema[target].dataType.simpleString()
        if not key:
            df = _add_duplicate_index(df)
            key = df.columns
        self._rows = df.withColumn(
            "_draw", expr(hash_sql(map(name_sql, key), seed))
        ).drop("_copy")

    def split(self, train_counts: Mapping[Any, int]) -> DataFrame:
        """Assign the first ``train_counts[label]`` rows of each class to training and the rest to validation."""
        require_columns_absent(self._rows, ["split", "class_train_rows"])
        binned_df = self.cut(
            {label: [n_train] for label, n_train in train_counts.items()}, "_part"
        )
        cols = {
            "split": expr("if(_part = 0, 'train', 'validation')"),
            "class_train_rows": expr("cut_ranks[0]"),
        }
        return binned_df.withColumns(cols).drop("_part", "cut_ranks")

    def cut(self, ranks: Mapping[Any, Sequence[int]], output: str) -> DataFrame:
        """Add the class's ``cut_ranks`` and ``output``, the number of those cutoffs below the row's one-based rank."""
        require_columns_absent(self._rows, [output])
        thresholds = self._draws_at(
            {(label, rank) for label in ranks for rank in ranks[label] if rank > 0}
        )
        joined_df = self._per_class(
            [
                (label, cutoffs, [thresholds.get((label, rank)) for rank in cutoffs])
                for label, cutoffs in ranks.items()
            ],
            "cut_ranks array<bigint>, _cuts array<bigint>",
        )
        n_cutoffs = max(map(len, ranks.values()), default=1)
        bin_sql = " + ".join(
            f"int(coalesce(_draw > _cuts[{index}], true))" for index in range(n_cutoffs)
        )
        return joined_df.withColumn(output, expr(bin_sql)).drop(
            "_label", "_cuts", "_draw"
        )

    def _draws_at(
        self, label_ranks: set[tuple[Any, int]]
    ) -> dict[tuple[Any, int], int]:
        """Return the hash at each (label, rank). Only hashes in the estimated range are sorted; lower ones are counted."""
        hash_ranges = [
            (label, rank, *_estimate_hash_range(rank, self.sizes[label]))
            for label, rank in label_ranks
        ]
        candidates_df = self._per_class(
            hash_ranges, "_rank bigint, _low bigint, _high bigint"
        ).filter("_draw <= _high")
        counts_df = candidates_df.groupBy(
            "_label", "_rank", expr("if(_draw < _low, NULL, _draw) AS _draw")
        ).count()
        cumulative_window = Window.partitionBy("_label", "_rank").orderBy(
            asc_nulls_first("_draw")
        )
        matched_df = counts_df.withColumn(
            "_through", F.sum("count").over(cumulative_window)
        ).filter("_through = _rank")
        thresholds = {
            (label, rank): value
            for label, rank, value, *_ in matched_df.collect()
            if value is not None
        }
        if len(thresholds) < len(label_ranks):
            raise ValueError(
                "The rows cannot be cut at exact sizes because their key is not unique"
            )
        return thresholds

    def _per_class(self, records: list[tuple], schema: str) -> DataFrame:
        """Broadcast join per-class records to the rows. ``MAX_CLASSES`` bounds the broadcast size."""
        lookup_df = create_local_df(
            self._rows.sparkSession, records, f"_label {self._label_type}, {schema}"
        )
        return self._rows.join(broadcast(lookup_df), self._label == col("_label"))


def _estimate_hash_range(rank: int, size: int) -> list[int]:
    margin = SEARCH_MARGIN * (math.isqrt(size) + 2)
    return [
        min(max(bound * 2**64 // size, 0), 2**64 - 1) - 2**63
        for bound in (rank - margin, rank + margin)
    ]


def _add_duplicate_index(df: DataFrame) -> DataFrame:
    """Add a ``_copy`` index to distinguish duplicate rows. Large groups are re-expanded across tasks to avoid skew."""
    cols = [name_sql(name) for name in df.columns]
    counts_df = df.groupBy(*cols).agg(count("*").alias("_copies"))
    chunks_df = counts_df.withColumn(
        "_first", expr(f"explode(sequence(1L, _copies, {COPIES_PER_CHUNK}L))")
    )
    repartitioned_df = checkpoint(
        chunks_df.repartition(get_shuffle_partitions(df.sparkSession), *cols, "_first")
    )
    chunk_end_sql = f"least(_copies, _first + {COPIES_PER_CHUNK - 1})"
    return repartitioned_df.selectExpr(
        *cols, f"explode(sequence(_first, {chunk_end_sql})) AS _copy"
    )
