"""Naive single-machine reference implementations of the models and metrics, used to validate the Spark jobs."""

from itertools import combinations

import numpy as np
import pandas as pd

from tiercast.layout import PHONE_LAYOUT

FEATURES = list(PHONE_LAYOUT.features)


def usable(phones):
    finite = np.isfinite(phones[FEATURES].astype(float)).all(axis=1)
    return phones[finite & phones.price_range.isin(PHONE_LAYOUT.classes)].set_index(
        "phone_id"
    )


def load_latest_phones(data_dir):
    revisions = pd.read_parquet(f"{data_dir}/phone_revisions.parquet").sort_values(
        ["revised_at", "revision_id"]
    )
    return pd.concat(
        [pd.read_parquet(f"{data_dir}/phones.parquet"), revisions]
    ).drop_duplicates("phone_id", keep="last")


def weighted_f1(actual, predicted):
    actual, predicted = np.asarray(actual), np.asarray(predicted)
    correct = actual[actual == predicted]
    f1_by_class = {
        c: 2 * np.sum(correct == c) / np.sum([actual == c, predicted == c])
        for c in set(actual)
    }
    return np.mean([f1_by_class[c] for c in actual])


class StandardisedModel:
    def __init__(self, x, y):
        x = np.asarray(x, float)
        self.varies = np.ptp(x, axis=0) > 0
        self.mean, self.scale = x.mean(axis=0), np.where(self.varies, x.std(axis=0), 1)
        self.classes, self.y = np.unique(np.asarray(y), return_inverse=True)
        self.z = self.scaled(x)

    def scaled(self, x):
        return (np.asarray(x, float) - self.mean) / self.scale


class ExactLogistic(StandardisedModel):
    """Multinomial logistic regression that minimises ``c * sum(log loss) + ||weights||^2 / 2`` by Newton's method."""

    def __init__(self, x, y, c=1.0):
        super().__init__(x, y)
        self.c = c
        design = np.column_stack([self.z, np.ones(len(self.z))])
        k, n_cols = len(self.classes), design.shape[1]
        penalty_mask = np.append(np.ones(n_cols - 1), 0)
        theta = np.zeros((k, n_cols))
        for _ in range(200):
            p = self._chances(theta[:, :-1], theta[:, -1])
            gradient = c * (p - np.eye(k)[self.y]).T @ design + theta * penalty_mask
            if np.abs(gradient).max() < 1e-5 * c:
                break
            blocks = [
                [
                    c * (design.T * p[:, a] * ((a == b) - p[:, b])) @ design
                    for b in range(k)
                ]
                for a in range(k)
            ]
            hessian = np.block(blocks) + np.diag(np.tile(penalty_mask, k) + 1e-9)
            step = np.linalg.solve(hessian, gradient.ravel()).reshape(k, n_cols)
            while self._value(theta - step) > self._value(theta) + 1e-9:
                step /= 2
            theta -= step
        else:
            raise AssertionError("The exact solver did not converge")
        self.weights, self.intercepts, self.objective = (
            theta[:, :-1],
            theta[:, -1],
            self._value(theta),
        )

    def objective_at(self, weights, intercepts):
        true_class_probs = self._chances(weights, intercepts)[
            np.arange(len(self.y)), self.y
        ]
        return (
            -self.c * np.log(np.maximum(true_class_probs, 1e-300)).sum()
            + (np.asarray(weights) ** 2).sum() / 2
        )

    def predict(self, x):
        return self.classes[
            (self.scaled(x) @ self.weights.T + self.intercepts).argmax(axis=1)
        ]

    def _value(self, theta):
        return self.objective_at(theta[:, :-1], theta[:, -1])

    def _chances(self, weights, intercepts):
        logits = self.z @ np.asarray(weights).T + intercepts
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class ExactTwoClassLogistic(ExactLogistic):
    """Binary variant with the same objective. One weight vector and intercept give the log odds of the higher class."""

    def __init__(self, x, y, c=1.0):
        StandardisedModel.__init__(self, x, y)
        self.c = c
        design = np.column_stack([self.z, np.ones(len(self.z))])
        penalty_mask = np.append(np.ones(self.z.shape[1]), 0)
        theta = np.zeros((1, design.shape[1]))
        for _ in range(60):
            p = np.exp(-np.logaddexp(0, -design @ theta[0]))
            hessian = c * (design.T * p * (1 - p)) @ design + np.diag(
                penalty_mask + 1e-12
            )
            step = np.linalg.solve(
                hessian, c * (p - self.y) @ design + theta[0] * penalty_mask
            )
            while self._value(theta - step) > self._value(theta) + 1e-9:
                step /= 2
            theta -= step
        self.weights, self.intercepts, self.objective = (
            theta[:, :-1],
            theta[:, -1],
            self._value(theta),
        )

    def predict(self, x):
        return self.classes[
            (self.scaled(x) @ self.weights[0] + self.intercepts[0] > 0).astype(int)
        ]

    def _chances(self, weights, intercepts):
        return super()._chances(
            np.pad(weights, [(1, 0), (0, 0)]), np.pad(intercepts, (1, 0))
        )


def fit_exact_logistic(x, y):
    return (ExactTwoClassLogistic if len(set(y)) == 2 else ExactLogistic)(x, y)


class ExactSvm(StandardisedModel):
    """One-vs-one RBF kernel SVM, solved in the dual by sequential minimal optimisation (SMO)."""

    def __init__(self, x, y, c=10.0):
        super().__init__(x, y)
        self.machines = {}
        for pair in combinations(range(len(self.classes)), 2):
            mask = np.isin(self.y, pair)
            self.machines[pair] = self.z[mask], *self._solve(
                self.z[mask], np.where(self.y[mask] == pair[1], 1.0, -1.0), c
            )

    def predict(self, x):
        z = self.scaled(x)
        votes = np.zeros((len(z), len(self.classes)))
        for (negative_class, positive_class), (
            support,
            dual_coef,
            intercept,
        ) in self.machines.items():
            winner = np.where(
                self._kernel(z, support) @ dual_coef + intercept > 0,
                positive_class,
                negative_class,
            )
            votes[np.arange(len(z)), winner] += 1
        return self.classes[votes.argmax(axis=1)]

    def _kernel(self, a, b):
        return np.exp(
            (2 * a @ b.T - (a**2).sum(axis=1)[:, None] - (b**2).sum(axis=1))
            / self.varies.sum()
        )

    def _solve(self, z, signs, c):
        kernel = self._kernel(z, z)
        dual_coef = np.zeros(len(z))
        gradient = signs.copy()
        lower = np.minimum(c * signs, 0)
        upper = np.maximum(c * signs, 0)
        while True:
            i = np.where(dual_coef < upper, gradient, -np.inf).argmax()
            j = np.where(dual_coef > lower, gradient, np.inf).argmin()
            if gradient[i] - gradient[j] < 1e-3:
                return dual_coef, (gradient[i] + gradient[j]) / 2
            unclipped_step = (gradient[i] - gradient[j]) / max(
                2 - 2 * kernel[i, j], 1e-12
            )
            step = min(unclipped_step, upper[i] - dual_coef[i], dual_coef[j] - lower[j])
            dual_coef[[i, j]] += step, -step
            gradient -= step * (kernel[i] - kernel[j])
