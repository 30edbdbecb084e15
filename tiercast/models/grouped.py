"""Per-group logistic regression that scales to any number of groups of any size.

Group sizes are computed first. Each small group is shuffled to a single task and fitted there. Large groups are packed
into blocks once and fitted together with distributed Newton's method: a state table holds each group's optimiser
state, and every iteration joins it to the blocks and aggregates the loss terms by group. Group keys and models are
never collected to the driver.
"""

import math
import pickle
from collections.abc import Iterator, Sequence
from functools import reduce
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiercast.functions.matrices import to_matrix
from tiercast.models.logistic import LogisticRegression, with_intercept
from tiercast.models.newton import NewtonSearch, local_warm_start, minimise_in_task
from tiercast.models.partials import (
    PARTIALS_SCHEMA,
    make_partial_row,
    tree_reduce_partials,
    sum_of,
)
from tiercast.operators.columns import rename_by_position, select_columns
from tiercast.operators.joins import LookupTable
from tiercast.operators.partitions import get_num_cores
from tiercast.storage.scratch import cached, checkpoint

MAX_ROWS_IN_TASK = 50_000
BLOCK_ROWS = 50_000
ROWS_PER_TASK = 200_000

_FIT_SCHEMA = (
    "n_rows bigint, objective double, train_accuracy double, means array<double>, scales array<double>, "
    "weights array<array<double>>, intercepts array<double>"
)


def fit_per_group(
    df: DataFrame,
    group: str,
    features: Sequence[str],
    target: str,
    settings: LogisticRegression | None = None,
    max_rows_in_task: int = MAX_ROWS_IN_TASK,
) -> DataFrame:
    """Fit an independent model for each value of ``group``, including null, and return one row per model.

    Each row has ``n_rows``, the minimised ``objective``, ``train_accuracy`` and the linear model parameters:
    ``features``, ``classes``, ``means``, ``scales``, ``weights`` and ``intercepts``. Binary models have a single weight
    vector and intercept, for the higher class, unless ``settings.multinomial`` is set.
    """
    settings = settings or LogisticRegression()
    df = rename_by_position(select_columns(df, [group, target, *features]))
    group_sizes = checkpoint(df.groupBy("c0").agg(count("*").alias("n_rows")))
    is_large = col("n_rows") > max_rows_in_task
    n_large_rows, n_rows, max_size = group_sizes.select(
        F.sum(when(is_large, col("n_rows"))), F.sum("n_rows"), F.max("n_rows")
    ).first()
    if n_large_rows:
        large_groups = LookupTable(group_sizes.where(is_large), ["c0"])
        models = _fit_large_groups(
            large_groups.attach(df),
            n_large_rows,
            math.ceil(max_size / BLOCK_ROWS),
            settings,
        )
        if n_rows > n_large_rows:
            models = models.union(
                _fit_small_groups(
                    large_groups.attach(df, "left_anti"),
                    n_rows - n_large_rows,
                    settings,
                )
            )
    else:
        models = _fit_small_groups(df, n_rows or 0, settings)
    return models.withColumnRenamed("c0", group).withColumn(
        "features", lit(list(features))
    )


def _fit_small_groups(
    df: DataFrame, n_rows: int, settings: LogisticRegression
) -> DataFrame:
    def fit_group(table: pa.Table) -> pa.Table:
        keys, targets, *feature_cols = table.columns
        matrix = to_matrix(feature_cols)
        _require_complete(keys[0], matrix, targets)
        classes, labels = np.unique(targets.to_numpy(), return_inverse=True)
        means, scales = _compute_scaling(matrix[0], _compute_moments(matrix, matrix[0]))
        design = with_intercept((matrix - means) / scales)
        solution = minimise_in_task(
            settings.problem(len(labels), len(classes), len(feature_cols)),
            design,
            labels,
        )
        record = _build_fit_record(
            solution,
            _count_correct(design, labels, solution.theta),
            means,
            scales,
            settings,
        )
        group_cols = {
            "c0": keys[:1],
            "classes": pa.array([classes.tolist()], pa.list_(targets.type)),
        }
        return pa.table(group_cols | {name: [value] for name, value in record.items()})

    dtypes = dict(df.dtypes)
    schema = f"c0 {dtypes['c0']}, classes array<{dtypes['c1']}>, {_FIT_SCHEMA}"
    return (
        df.repartition(_n_tasks(df, n_rows), "c0")
        .groupBy("c0")
        .applyInArrow(fit_group, schema)
    )


def _fit_large_groups(
    df: DataFrame, n_rows: int, max_blocks: int, settings: LogisticRegression
) -> DataFrame:
    values_expr = (
        f"array({', '.join(f'double({name})' for name in df.columns[2:-1])}) AS values"
    )
    df, n_tasks = df.selectExpr("c0", "c1", "n_rows", values_expr), _n_tasks(df, n_rows)
    groups = df.groupBy("c0", "n_rows").agg(
        sort_array(collect_set("c1")).alias("classes"), F.min("values").alias("origin")
    )
    blocking_cols = {
        "key": monotonically_increasing_id(),
        "n_blocks": expr(f"int(ceil(n_rows / {BLOCK_ROWS}))"),
    }
    groups = checkpoint(groups.withColumns(blocking_cols))

    # Include the partition ID in the salt so that duplicate rows are also spread across blocks.
    salted_df = (
        LookupTable(groups.select("c0", "key", "classes", "n_blocks"), ["c0"])
        .attach(df)
        .selectExpr(
            "key",
            "int(pmod(xxhash64(values, spark_partition_id()), n_blocks)) AS source",
            "array_append(values, double(array_position(classes, c1) - 1)) AS example",
        )
    )
    blocks = salted_df.repartition(n_tasks, "key", "source").groupBy("key", "source")
    blocks = blocks.agg(flatten(collect_list("example")).alias("examples"))

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for examples, row in zip(
                batch["examples"],
                batch.drop_columns("examples").to_pylist(),
                strict=True,
            ):
                matrix = examples.values.to_numpy(zero_copy_only=False).reshape(
                    -1, len(row["origin"]) + 1
                )
                yield make_partial_row(
                    row["key"],
                    row["source"],
                    _GroupFitState(row, settings).summarise(matrix),
                )

    active_df = groups.withColumn("state", lit(None).cast("binary"))
    finished_dfs = []
    schema = active_df.schema.toNullable().add("fit", StructType.fromDDL(_FIT_SCHEMA))

    def update_state(state_table: pa.Table, partials: pa.Table) -> pa.Table:
        (row,) = state_table.to_pylist()
        fit_state = _GroupFitState(row, settings)
        updates = {
            "fit": fit_state.advance(sum_of(partials)),
            "state": fit_state.saved(),
        }
        return pa.Table.from_pylist([row | updates], to_arrow_schema(schema))

    with cached(blocks):
        while not active_df.isEmpty():
            block_states = active_df.withColumn(
                "source", expr("explode(sequence(0, n_blocks - 1))")
            )
            block_states = block_states.repartition(n_tasks, "key", "source").hint(
                "shuffle_hash"
            )
            partials = blocks.join(block_states, ["key", "source"]).mapInArrow(
                compute_partials, PARTIALS_SCHEMA
            )
            sums = (
                tree_reduce_partials(partials, max_blocks)
                .repartition(n_tasks, "key")
                .groupBy("key")
            )
            cogrouped = (
                active_df.repartition(n_tasks, "key").groupBy("key").cogroup(sums)
            )
            updated_df = checkpoint(cogrouped.applyInArrow(update_state, schema))
            finished_dfs.append(
                updated_df.where("fit IS NOT NULL").select("c0", "classes", "fit.*")
            )
            active_df = updated_df.where("fit IS NULL").drop("fit")
    return reduce(DataFrame.union, finished_dfs)


class _GroupFitState:
    """Optimiser state of one large group between passes over the data.

    The first pass computes the feature scaling, the second computes a warm start, and later passes take Newton steps.
    """

    def __init__(self, row: dict[str, Any], settings: LogisticRegression):
        self.key = row["c0"]
        self.origin = np.array(row["origin"], np.float64)
        self.settings = settings
        self.problem = settings.problem(
            row["n_rows"], len(row["classes"]), len(self.origin)
        )
        self.state = (
            pickle.loads(row["state"])
            if row["state"]
            else SimpleNamespace(scaling=None, search=None)
        )

    def saved(self) -> bytes:
        return pickle.dumps(self.state)

    def summarise(self, examples: np.ndarray) -> np.ndarray:
        """Compute one block's partial sums for the current pass. The last column of ``examples`` is the class index."""
        _require_complete(self.key, examples)
        matrix = examples[:, :-1]
        labels = examples[:, -1].astype(np.intp)
        if self.state.scaling is None:
            return _compute_moments(matrix, self.origin)
        means, scales = self.state.scaling
        design = with_intercept((matrix - means) / scales)
        if self.state.search is None:
            return local_warm_start(self.problem, design, labels)
        trial_theta = self.state.search["trial"]
        return np.append(
            self.problem.terms(design, labels, trial_theta),
            _count_correct(design, labels, trial_theta),
        )

    def advance(self, sums: np.ndarray) -> dict[str, Any] | None:
        """Update the state from the sums over all blocks. Return the fit record once finished, otherwise None."""
        state = self.state
        if state.scaling is None:
            state.scaling = _compute_scaling(self.origin, sums)
        elif state.search is None:
            state.search = {"trial": sums[1:] / max(sums[0], 1)}
        else:
            search = NewtonSearch(self.problem, **state.search)
            search.advance(sums[:-1])
            if search.theta is state.search["trial"]:
                state.hits = sums[-1]
            state.search = {
                name: value for name, value in vars(search).items() if name != "problem"
            }
            if search.done:
                return _build_fit_record(
                    search, state.hits, *state.scaling, self.settings
                )
        return None


def _n_tasks(df: DataFrame, n_rows: int) -> int:
    return max(get_num_cores(df.sparkSession), math.ceil(n_rows / ROWS_PER_TASK))


def _require_complete(
    key: Any, matrix: np.ndarray, targets: pa.ChunkedArray | None = None
) -> None:
    if (targets and targets.null_count) or not np.isfinite(matrix).all():
        raise ValueError(
            f"The group {key} has a missing label or a feature that is not finite"
        )


def _compute_moments(matrix: np.ndarray, origin: np.ndarray) -> np.ndarray:
    """Return the count, sums and sums of squares of ``matrix - origin``.

    ``origin`` is one of the group's rows, so the sums of a constant feature are exactly 0.
    """
    return np.concatenate(
        [
            [len(matrix)],
            (matrix - origin).sum(axis=0),
            ((matrix - origin) ** 2).sum(axis=0),
        ]
    )


def _compute_scaling(
    origin: np.ndarray, moments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    shifts, mean_squares = moments[1:].reshape(2, -1) / moments[0]
    return origin + shifts, np.sqrt(
        np.where(mean_squares > shifts**2, mean_squares - shifts**2, 1.0)
    )


def _count_correct(design: np.ndarray, labels: np.ndarray, theta: np.ndarray) -> int:
    return np.count_nonzero(
        (design @ theta.reshape(-1, design.shape[1]).T).argmax(axis=1) == labels
    )


def _build_fit_record(
    solution: NewtonSearch,
    n_correct: float,
    means: np.ndarray,
    scales: np.ndarray,
    settings: LogisticRegression,
) -> dict[str, Any]:
    weights, intercepts = settings.parameters(solution.theta, solution.problem.n_labels)
    return {
        "n_rows": solution.problem.n_rows,
        "objective": solution.objective,
        "train_accuracy": n_correct / solution.problem.n_rows,
        "means": means.tolist(),
        "scales": scales.tolist(),
        "weights": weights.tolist(),
        "intercepts": intercepts.tolist(),
    }
