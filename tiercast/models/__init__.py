"""Classifiers with a common fit/predict interface, and artifacts for persisting fitted models."""

from tiercast.models.artifact import (
    Artifact,
    load_artifact,
    load_catalogue,
    save_artifact,
)
from tiercast.models.base import ArrayModel, Classifier, Model, Signature
from tiercast.models.linear import LinearModel
from tiercast.models.logistic import LogisticRegression
from tiercast.models.nearest_mean import NearestMean
from tiercast.models.spark_ml import SparkMLClassifier
from tiercast.models.training import TrainingSet

__all__ = [
    "ArrayModel",
    "Artifact",
    "Classifier",
    "LinearModel",
    "LogisticRegression",
    "Model",
    "NearestMean",
    "Signature",
    "SparkMLClassifier",
    "TrainingSet",
    "load_artifact",
    "load_catalogue",
    "save_artifact",
]
