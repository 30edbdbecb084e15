"""Base classifier interfaces: a ``Classifier`` holds hyperparameters, and fitting it returns an immutable ``Model``."""

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, fields
from typing import Any, ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, posexplode_outer, when

from tiercast.functions.matrices import compute_row_indices
from tiercast.functions.values import all_finite
from tiercast.models.training import TrainingSet, training_set
from tiercast.operators.columns import require_columns, require_columns_absent


@dataclass(frozen=True)
class Signature:
    """A model's input and output schema: ordered feature columns, class labels and the labels' Spark type."""

    features: tuple[str, ...]
    classes: tuple[Any, ...]
    label_type: str = "bigint"

    @classmethod
    def of(cls, training: TrainingSet) -> "Signature":
        return cls(training.features, training.classes, training.label_type)

    def labels(self) -> Column:
        return lit(list(self.classes)).cast(f"array<{self.label_type}>")


@dataclass(frozen=True, eq=False)
class Model(ABC):
    """A fitted classifier. Subclasses are dataclasses, registered for serialisation under a unique ``kind``."""

    kind: ClassVar[str]
    kinds: ClassVar[dict[str, type["Model"]]] = {}

    signature: Signature

    def __init_subclass__(cls) -> None:
        if "kind" in vars(cls):
            Model.kinds[cls.kind] = cls

    @abstractmethod
    def with_class_index(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted index into ``signature.classes``. The value is unspecified if any feature is not finite."""

    def predict(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add the predicted label, or null if any feature is not finite. Feature columns are resolved by name."""
        require_columns(df, self.signature.features, "feature columns")
        require_columns_absent(df, [output_col, "_index"])
        indexed_df = self.with_class_index(df, "_index")
        return indexed_df.withColumn(output_col, self.label(df, col("_index"))).drop(
            "_index"
        )

    def label(self, df: DataFrame, class_index: Column) -> Column:
        """Return the label at ``class_index``. Null propagation makes it null if any feature is not finite."""
        return get(
            self.signature.labels(),
            class_index + when(all_finite(df, self.signature.features), 0),
        )

    def fingerprint(self) -> str:
        """Return a hash of the model's kind, signature and parameters that is stable across save and load."""
        digest = hashlib.sha256(f"{self.kind} {self.signature}".encode())
        for value in (getattr(self, field.name) for field in fields(self)[1:]):
            for array in value if isinstance(value, list) else [value]:
                digest.update(np.asarray(array).tobytes())
        return digest.hexdigest()

    def save(self, spark: SparkSession, model_dir: str) -> dict[str, Any]:
        """Return the parameters as JSON-serialisable values. Larger models override this to write to ``model_dir``."""
        return {
            field.name: np.asarray(getattr(self, field.name)).tolist()
            for field in fields(self)[1:]
        }

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        model_dir: str,
        signature: Signature,
        parameters: dict[str, Any],
    ) -> "Model":
        return cls(
            signature,
            **{
                name: np.asarray(value, np.float64)
                for name, value in parameters.items()
            },
        )


class ArrayModel(Model):
    """A model that runs vectorised batch inference with NumPy."""

    @abstractmethod
    def batch_classifier(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps a feature matrix to class indices.

        The function is serialised to executors, so it should not capture ``self``.
        """

    def with_class_index(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(
            output_col,
            compute_row_indices(self.batch_classifier(), self.signature.features),
        )


class Classifier(ABC):
    """A named estimator. Subclass it and implement ``learn`` to add a custom candidate for model selection."""

    name: str

    @abstractmethod
    def learn(self, training: TrainingSet) -> Model:
        """Fit a model on a prepared training set."""

    def settings(self) -> dict[str, Any]:
        """Return the class name and hyperparameters. Resumable jobs compare these to decide whether to retrain."""
        return {
            "class": f"{type(self).__module__}.{type(self).__qualname__}",
            **vars(self),
        }

    def fit(self, df: DataFrame, features: Sequence[str], target: str) -> Model:
        with training_set(df, features, target) as training:
            return self.learn(training)


def require_fitted(model: Model | Classifier, action: str) -> None:
    if not isinstance(model, Model):
        raise RuntimeError(
            f"Fit the classifier first: only a fitted model can {action}"
        )


def predict_all(df: DataFrame, models: Sequence[Model], output_col: str) -> DataFrame:
    """Add an array column with each model's prediction. The input is scanned once; Python models share one task."""
    require_columns(
        df,
        {name for model in models for name in model.signature.features},
        "feature columns",
    )
    models_by_col = {f"_index_{i}": model for i, model in enumerate(models)}
    require_columns_absent(df, [output_col, *models_by_col])
    labels = F.array(
        *(model.label(df, col(index_col)) for index_col, model in models_by_col.items())
    )
    for index_col, model in models_by_col.items():
        df = model.with_class_index(df, index_col)
    return df.withColumn(output_col, labels).drop(*models_by_col)


def predict_per_model(
    df: DataFrame, models: Mapping[Any, Model], name_col: str = "model_name"
) -> DataFrame:
    """Return one row per input row and model, with the model's key in ``name_col`` and its label in ``predicted``."""
    require_columns_absent(df, [name_col, "predicted", "_at"])
    wide_df = predict_all(df, list(models.values()), "_all")
    # With a non-outer explode, Spark would infer a filter on empty arrays and recompute the predictions to evaluate it.
    long_df = wide_df.select("*", posexplode_outer("_all").alias("_at", "predicted"))
    return long_df.withColumn(name_col, get(lit(list(models)), "_at")).drop(
        "_all", "_at"
    )
