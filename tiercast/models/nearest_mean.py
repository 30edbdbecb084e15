"""Nearest class mean classifier: a cheap baseline and a minimal example of a custom classifier."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tiercast.models.base import ArrayModel, Classifier, Signature
from tiercast.models.training import TrainingSet


@dataclass(frozen=True, eq=False)
class NearestMeanModel(ArrayModel):
    """Predicts the class with the nearest unscaled mean by Euclidean distance. Ties go to the lowest class index."""

    kind = "nearest_mean"

    class_means: np.ndarray

    def batch_classifier(self) -> Callable[[np.ndarray], np.ndarray]:
        class_means = self.class_means
        return lambda matrix: np.argmin(
            [((matrix - means) ** 2).sum(axis=1) for means in class_means], axis=0
        )


@dataclass(frozen=True)
class NearestMean(Classifier):
    name: str = "nearest_mean"

    def learn(self, training: TrainingSet) -> NearestMeanModel:
        moments = training.moments.assign(total=lambda pdf: pdf.n * pdf.average)
        sums = moments.groupby(["_class", "column_name"])[["total", "n"]].sum()
        class_means = (sums.total / sums.n).unstack()[list(training.features)]
        return NearestMeanModel(Signature.of(training), class_means.to_numpy())
