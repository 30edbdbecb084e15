"""Adapter for using any MLlib classifier as a candidate model."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Params
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from tiercast.functions.values import finite_sql
from tiercast.models.base import Classifier, Model, Signature
from tiercast.models.training import TrainingSet


@dataclass(frozen=True, eq=False)
class SparkMLModel(Model):
    kind = "spark_ml"

    fitted: PipelineModel

    def with_class_index(self, df: DataFrame, output_col: str) -> DataFrame:
        # Nest the input columns in a struct to avoid name collisions with the columns that MLlib adds.
        input_df = df.select(
            struct("*").alias("_row"), _feature_vector(self.signature.features)
        )
        return self.fitted.transform(input_df).select(
            "_row.*", col("prediction").cast("int").alias(output_col)
        )

    def fingerprint(self) -> str:
        """Return the UID that MLlib assigns to each fitted pipeline and saves with the model."""
        return self.fitted.uid

    def save(self, spark: SparkSession, path: str) -> dict[str, Any]:
        self.fitted.save(path)
        return {}

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        signature: Signature,
        parameters: dict[str, Any],
    ) -> "SparkMLModel":
        return cls(signature, PipelineModel.load(path))


@dataclass(frozen=True)
class SparkMLClassifier(Classifier):
    """Wraps an estimator that uses MLlib's default columns ``features``, ``label`` and ``prediction``."""

    name: str
    estimator: Estimator

    def settings(self) -> dict[str, Any]:
        return super().settings() | {"estimator": _describe_params(self.estimator)}

    def learn(self, training: TrainingSet) -> SparkMLModel:
        train_df = training.rows.select(
            _feature_vector(training.features), expr("double(_class) AS label")
        )
        return SparkMLModel(
            Signature.of(training), Pipeline(stages=[self.estimator]).fit(train_df)
        )


def _describe_params(value: Any) -> Any:
    """Recursively describe an MLlib object by its class and parameters, omitting its random UID."""
    if isinstance(value, Params):
        param_map = value.extractParamMap()
        # These defaults are derived from the object's UID or from a hash that differs between Python processes.
        unstable_params = [
            value.getParam(name)
            for name in ("seed", "outputCol")
            if value.hasParam(name)
        ]
        stable_params = {
            param: setting
            for param, setting in param_map.items()
            if param not in unstable_params or value.isSet(param)
        }
        return {"class": type(value).__qualname__, **_describe_params(stable_params)}
    if isinstance(value, dict):
        return {
            getattr(key, "name", key): _describe_params(item)
            for key, item in value.items()
        }
    return list(map(_describe_params, value)) if isinstance(value, list) else value


def _feature_vector(features: Sequence[str]) -> Column:
    feature_exprs = ", ".join(f"coalesce({finite_sql(name)}, 0)" for name in features)
    return array_to_vector(expr(f"array({feature_exprs})")).alias("features")
