"""Distributed Newton's method.

In each pass, every task sums the loss, gradient and Hessian over its partition and sends only those sums. A fit takes a
few passes where a first-order solver takes a hundred, and multiple fits can share the same passes.
"""

import math
import warnings
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tiercast.functions.matrices import to_matrix
from tiercast.models.partials import (
    FAN_IN,
    PARTIALS_SCHEMA,
    make_partial_row,
    tree_reduce_partials,
    sum_of,
)
from tiercast.models.training import TrainingSet
from tiercast.operators.columns import rename_by_position

# Below this row count, task startup overhead exceeds the compute time.
MIN_ROWS_PER_TASK = 4_000
# Size limit for the partial sums held per task and collected per pass. Problems that do not fit run in separate passes.
MAX_BYTES_PER_PASS = 64 * 2**20
# Accept a step if it achieves at least this fraction of the decrease predicted by the quadratic model.
SUFFICIENT_DECREASE = 1e-4
# Added to the Hessian's diagonal, relative to its scale, so floating-point error cannot produce an ascent direction.
DAMPING = 1e-11


class Block(NamedTuple):
    """A batch of rows from a ``TrainingSet``."""

    features: np.ndarray
    classes: np.ndarray
    parts: np.ndarray


FeatureMap = Callable[[np.ndarray], np.ndarray]
LossTerms = tuple[float, np.ndarray, np.ndarray]
PartialSums = dict[int, np.ndarray]
BlockAggregator = Callable[[Iterator[Block]], PartialSums]


class OptimisationProblem(NamedTuple):
    """Minimise ``c * loss(theta) + theta @ penalty @ theta / 2`` to a relative ``tolerance``.

    ``examples`` extracts the problem's design matrix and labels (0 to ``n_labels - 1``) from a block. ``loss``
    maps those and ``theta`` to the summed loss, its gradient and its Hessian.
    """

    examples: Callable[[Block], tuple[np.ndarray, np.ndarray]]
    loss: Callable[[np.ndarray, np.ndarray, np.ndarray], LossTerms]
    penalty: np.ndarray
    c: float
    n_rows: int
    n_labels: int
    tolerance: float
    max_iterations: int

    def terms(
        self, design: np.ndarray, labels: np.ndarray, theta: np.ndarray
    ) -> np.ndarray:
        """Return the loss, gradient and Hessian as one flat array that can be summed across batches."""
        loss, gradient, hessian = self.loss(design, labels, theta)
        return np.concatenate([[loss], gradient.ravel(), hessian.ravel()])

    def guessing_objective(self) -> float:
        """Return the scaled log loss of uniform predictions, an upper bound for a model with zero weights."""
        return self.c * self.n_rows * math.log(self.n_labels)


@dataclass
class NewtonSearch:
    """State of a damped Newton search: the best point so far and the ``trial`` point to evaluate next."""

    problem: OptimisationProblem
    trial: np.ndarray
    theta: np.ndarray | None = None
    objective: float = math.inf
    promised: float = 0.0
    iterations: int = 0

    @property
    def converged(self) -> bool:
        return (
            self.theta is not None
            and self.promised <= self.problem.tolerance * self.objective
        )

    @property
    def done(self) -> bool:
        return self.converged or self.iterations >= self.problem.max_iterations

    def advance(self, sums: np.ndarray) -> None:
        """Update the state with the summed loss terms at ``trial`` and choose the next trial point."""
        size = len(self.trial)
        penalty = self.problem.penalty
        terms = self.problem.c * sums
        if not np.isfinite(terms).all():
            raise ValueError(
                "The loss is not finite; some feature values are too large to train on"
            )
        objective = float(terms[0] + self.trial @ penalty @ self.trial / 2)
        self.iterations += 1
        if (
            self.theta is None
            and self.trial.any()
            and objective > self.problem.guessing_objective()
            and not self.done
        ):
            # If partitions have different distributions, the warm start can be worse than starting from zero.
            self.trial = np.zeros(size)
        elif objective <= self.objective - SUFFICIENT_DECREASE * self.promised:
            gradient = terms[1 : size + 1] + penalty @ self.trial
            hessian = terms[size + 1 :].reshape(size, size)
            step = np.linalg.solve(
                hessian
                + penalty
                + DAMPING * (hessian.max() + objective) * np.eye(size),
                gradient,
            )
            self.theta, self.objective, self.promised = (
                self.trial,
                objective,
                float(gradient @ step / 2),
            )
            self.trial = self.theta - step
        else:
            # Backtrack by quadratic interpolation, clipped to between 0.1 and 0.5 of the rejected step.
            scale = np.clip(
                self.promised / (objective - self.objective + 2 * self.promised),
                0.1,
                0.5,
            )
            self.trial, self.promised = (
                self.theta + scale * (self.trial - self.theta),
                scale * self.promised,
            )


def minimise_in_task(
    problem: OptimisationProblem, design: np.ndarray, labels: np.ndarray
) -> NewtonSearch:
    """Solve a problem on in-memory data within a single task."""
    search = NewtonSearch(problem, np.zeros(len(problem.penalty)))
    while not search.done:
        search.advance(problem.terms(design, labels, search.trial))
    return search


def local_warm_start(
    problem: OptimisationProblem, design: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the row count followed by the local solution weighted by that count, or zeros if a class is missing."""
    if len(np.unique(labels)) < problem.n_labels:
        return np.zeros(1 + len(problem.penalty))
    # The penalty regularises a single block more strongly than the full dataset; scale up c to partly compensate.
    local_problem = problem._replace(
        c=problem.c * min(problem.n_rows / len(labels), 100) ** 0.5
    )
    return len(labels) * np.append(
        1.0, minimise_in_task(local_problem, design, labels).theta
    )


def minimise(
    training: TrainingSet,
    problems: Sequence[OptimisationProblem],
    expand: FeatureMap | None = None,
) -> list[NewtonSearch]:
    """Solve problems over a training set. ``expand`` transforms each block's features once for all problems."""
    if not problems:
        return []
    rows = rename_by_position(training.rows).coalesce(
        math.ceil(training.n_rows / MIN_ROWS_PER_TASK)
    )
    max_sums_per_pass = max(
        MAX_BYTES_PER_PASS // max(problem.penalty.nbytes for problem in problems), 1
    )
    fetched_per_problem = min(max(max_sums_per_pass // len(problems), 1), FAN_IN)
    total = partial(
        _total, rows, rows.rdd.getNumPartitions(), fetched_per_problem, expand
    )
    searches = [
        search
        for group in batched(problems, max_sums_per_pass)
        for search in _run_joint_search(group, total)
    ]
    if not all(search.converged for search in searches):
        warnings.warn(
            "A fit reached its iteration limit before it converged",
            RuntimeWarning,
            stacklevel=2,
        )
    return searches


def _run_joint_search(
    problems: Sequence[OptimisationProblem],
    total: Callable[[BlockAggregator], PartialSums],
) -> list[NewtonSearch]:
    searches = [
        NewtonSearch(problem, np.zeros(len(problem.penalty))) for problem in problems
    ]
    for key, weighted_sum in total(_local_solutions(problems)).items():
        searches[key].trial = weighted_sum[1:] / weighted_sum[0]
    while trials := {
        key: search.trial for key, search in enumerate(searches) if not search.done
    }:
        for key, sums in total(_terms_at(problems, trials)).items():
            searches[key].advance(sums)
    return searches


def _total(
    rows: DataFrame,
    n_tasks: int,
    fetched_per_key: int,
    expand: FeatureMap | None,
    summarise: BlockAggregator,
) -> PartialSums:
    """Run one pass over the data: aggregate each partition, then sum the partial results by problem."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = summarise(_to_block(batch, expand) for batch in batches)
        # Drain the iterator: Spark reuses a Python worker only if it has consumed all of its input.
        deque(batches, maxlen=0)
        return (
            make_partial_row(key, TaskContext.get().partitionId(), content)
            for key, content in sums.items()
        )

    partials = tree_reduce_partials(
        rows.mapInArrow(aggregate_partition, PARTIALS_SCHEMA), n_tasks, fetched_per_key
    ).toArrow()
    return {
        key: sum_of(partials.filter(pc.field("key") == key))
        for key in partials["key"].unique().to_pylist()
    }


def _local_solutions(problems: Sequence[OptimisationProblem]) -> BlockAggregator:
    """Build an aggregator that solves the problems on each task's first block, giving a warm start to save passes."""

    def summarise(blocks: Iterator[Block]) -> PartialSums:
        block = next(blocks, None)
        warm_starts = [
            local_warm_start(problem, *problem.examples(block))
            for problem in (problems if block else ())
        ]
        return {
            key: warm_start
            for key, warm_start in enumerate(warm_starts)
            if warm_start[0]
        }

    return summarise


def _terms_at(
    problems: Sequence[OptimisationProblem], trials: dict[int, np.ndarray]
) -> BlockAggregator:
    def summarise(blocks: Iterator[Block]) -> PartialSums:
        sums = {}
        for block in blocks:
            for key, trial in trials.items():
                sums[key] = sums.get(key, 0.0) + problems[key].terms(
                    *problems[key].examples(block), trial
                )
        return sums

    return summarise


def _to_block(batch: pa.RecordBatch, expand: FeatureMap | None) -> Block:
    *features, classes, parts = batch.columns
    matrix = to_matrix(features)
    return Block(
        expand(matrix) if expand else matrix, classes.to_numpy(), parts.to_numpy()
    )
