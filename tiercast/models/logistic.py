"""L2-regularised logistic regression on standardised features.

The objective is ``c`` times the total log loss plus half the squared L2 norm of the weights; intercepts are not
penalised. Multiclass models have one weight vector per class and intercepts that sum to 0. Binary models have a single
weight vector and intercept that give the log odds of the higher class, so the lower class always scores 0.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml import classification
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, array_position, col, lit

from tiercast.functions.values import column
from tiercast.models.base import Classifier, Signature
from tiercast.models.linear import LinearModel
from tiercast.models.newton import Block, LossTerms, OptimisationProblem, minimise
from tiercast.models.training import TrainingSet

# Above this many parameters the Hessian is too large to send from every task, so fall back to MLlib's L-BFGS.
MAX_NEWTON_PARAMETERS = 1_000
TOLERANCE = 1e-8


class LogisticFit(NamedTuple):
    model: LinearModel
    objective: float


@dataclass(frozen=True)
class LogisticRegression(Classifier):
    """Logistic regression estimator. ``c`` is the inverse regularisation strength.

    ``features`` and ``parts`` restrict training to a subset of the training set's columns and rows. With
    ``multinomial``, binary models also get one weight vector per class, which halves the penalty on their difference.
    """

    name: str = "logistic_regression"
    c: float = 1.0
    max_iterations: int = 2_000
    features: tuple[str, ...] | None = None
    parts: tuple[int, ...] | None = None
    multinomial: bool = False

    def __post_init__(self) -> None:
        if self.c <= 0 or self.max_iterations < 1:
            raise ValueError("c and max_iterations must be positive")

    def learn(self, training: TrainingSet) -> LinearModel:
        return fit_together(training, [self])[0].model

    def shares_weights(self, n_classes: int) -> bool:
        return n_classes == 2 and not self.multinomial

    def problem(
        self,
        n_rows: int,
        n_classes: int,
        n_features: int,
        examples_fn: Callable | None = None,
    ) -> OptimisationProblem:
        # The binary softmax optimum is (-w/2, w/2), whose squared norm is half that of w, so double the penalty.
        penalty = softmax_penalty(n_classes, n_features) * (
            2 if self.shares_weights(n_classes) else 1
        )
        return OptimisationProblem(
            examples_fn,
            softmax_loss,
            penalty,
            self.c,
            n_rows,
            n_classes,
            TOLERANCE,
            self.max_iterations,
        )

    def parameters(
        self, theta: np.ndarray, n_classes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Unpack a solution of ``problem`` into weight vectors and intercepts: one per class, or one if shared."""
        coefficients = theta.reshape(n_classes, -1)
        if self.shares_weights(n_classes):
            return np.diff(coefficients[:, :-1], axis=0), np.diff(coefficients[:, -1])
        return coefficients[:, :-1], coefficients[:, -1] - coefficients[:, -1].mean()


MULTINOMIAL = LogisticRegression(multinomial=True)


def fit_together(
    training: TrainingSet, variants: Sequence[LogisticRegression]
) -> list[LogisticFit]:
    """Fit several variants in shared passes over the data. Each is standardised using only its own training rows."""
    regressions = [_RegressionVariant(training, variant) for variant in variants]
    eligible = [
        regression
        for regression in regressions
        if regression.n_parameters <= MAX_NEWTON_PARAMETERS
    ]
    solutions = zip(
        eligible,
        minimise(training, [regression.problem() for regression in eligible]),
        strict=True,
    )
    fits = {
        regression: regression.result(solution.theta, solution.objective)
        for regression, solution in solutions
    }
    return [
        fits.get(regression) or regression.fit_with_mllib()
        for regression in regressions
    ]


def softmax_loss(
    design: np.ndarray, labels: np.ndarray, theta: np.ndarray
) -> LossTerms:
    """Return the total log loss, gradient and Hessian. ``theta`` is a flattened (classes, design columns) matrix."""
    n, width = design.shape
    design_t = np.ascontiguousarray(design.T)
    logits = theta.reshape(-1, width) @ design_t
    logits -= logits.max(axis=0)
    probs = np.exp(logits)
    normalisers = probs.sum(axis=0)
    probs /= normalisers
    loss = np.log(normalisers).sum() - logits[labels, np.arange(n)].sum()

    weighted = (probs[:, None, :] * design_t).reshape(len(theta), n)
    hessian = -(weighted @ weighted.T)
    diagonal_blocks = weighted @ design
    for start in range(0, len(theta), width):
        hessian[start : start + width, start : start + width] += diagonal_blocks[
            start : start + width
        ]
    probs[labels, np.arange(n)] -= 1
    return loss, probs @ design, hessian


def softmax_penalty(n_classes: int, n_features: int) -> np.ndarray:
    """Build the L2 penalty matrix for the weights and the sum of the intercepts.

    The loss is invariant to that sum, so penalising it only constrains it to 0.
    """
    is_intercept = np.tile(np.arange(n_features + 1) == n_features, n_classes).astype(
        np.float64
    )
    return np.diag(1 - is_intercept) + np.outer(is_intercept, is_intercept)


def with_intercept(standardised: np.ndarray) -> np.ndarray:
    return np.vstack([standardised.T, np.ones(len(standardised))]).T


class _RegressionVariant:
    """One variant bound to a training set, with the class counts and feature scaling of its training rows."""

    def __init__(self, training: TrainingSet, settings: LogisticRegression):
        self.training, self.settings = training, settings
        self.sizes = training.class_sizes(settings.parts)
        if not self.sizes:
            raise ValueError(f"There are no rows to train {settings.name} on")
        self.n_rows = sum(self.sizes.values())
        self.scaling = training.scaling(settings.features, settings.parts)
        self.n_parameters = len(self.sizes) * (len(self.scaling.features) + 1)

    def problem(self) -> OptimisationProblem:
        feature_indices = [
            self.training.features.index(name) for name in self.scaling.features
        ]
        means = np.array(self.scaling.means)
        scales = np.array(self.scaling.scales)
        observed_classes = np.array(list(self.sizes))
        parts = self.settings.parts

        def extract_examples(block: Block) -> tuple[np.ndarray, np.ndarray]:
            row_filter = slice(None) if parts is None else np.isin(block.parts, parts)
            design = with_intercept(
                (block.features[row_filter][:, feature_indices] - means) / scales
            )
            return design, np.searchsorted(observed_classes, block.classes[row_filter])

        return self.settings.problem(
            self.n_rows, len(observed_classes), len(feature_indices), extract_examples
        )

    def fit_with_mllib(self) -> LogisticFit:
        df = self.training.rows
        parts = self.settings.parts
        train_df = self.scaling.apply(
            df if parts is None else df.filter(col("_part").isin(*parts))
        ).select(
            array_to_vector(array(*map(column, self.scaling.features))).alias(
                "features"
            ),
            (array_position(lit(list(self.sizes)), col("_class")) - 1).alias("label"),
        )
        # MLlib minimises the mean loss, so its objective is ours divided by c * n.
        objective_scale = self.settings.c * self.n_rows
        mllib_model = classification.LogisticRegression(
            family="multinomial",
            regParam=(2 if self.settings.shares_weights(len(self.sizes)) else 1)
            / objective_scale,
            standardization=False,
            maxIter=self.settings.max_iterations,
            tol=TOLERANCE,
        ).fit(train_df)
        theta = np.column_stack(
            [
                mllib_model.coefficientMatrix.toArray(),
                mllib_model.interceptVector.toArray(),
            ]
        )
        return self.result(
            theta, objective_scale * mllib_model.summary.objectiveHistory[-1]
        )

    def result(self, theta: np.ndarray, objective: float) -> LogisticFit:
        weights, intercepts = self.settings.parameters(theta, len(self.sizes))
        n_reference_classes = len(self.sizes) - len(weights)
        classes = tuple(
            self.training.classes[class_index] for class_index in self.sizes
        )
        model = LinearModel(
            Signature(self.scaling.features, classes, self.training.label_type),
            np.array(self.scaling.means),
            np.array(self.scaling.scales),
            weights=np.pad(weights, [(n_reference_classes, 0), (0, 0)]),
            intercepts=np.pad(intercepts, (n_reference_classes, 0)),
        )
        return LogisticFit(model, objective)
