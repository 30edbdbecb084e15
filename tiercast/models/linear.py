"""Linear models over standardised features."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, when

from tiercast.functions.matrices import compute_row_indices
from tiercast.functions.values import all_finite, column, double_sql, name_sql
from tiercast.models.base import ArrayModel
from tiercast.operators.columns import require_columns, require_columns_absent
from tiercast.storage.tables import create_local_df

# Above this many weights, query planning and codegen for the scoring expression cost more than scoring with NumPy.
MAX_WEIGHTS_IN_SQL = 128


@dataclass(frozen=True, eq=False)
class LinearModel(ArrayModel):
    """Predicts the argmax of ``intercept + sum(weight * (value - mean) / scale)``. Ties go to the first class."""

    kind = "linear"

    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray

    def __post_init__(self) -> None:
        k = len(self.signature.classes)
        d = len(self.signature.features)
        arrays = (self.means, self.scales, self.weights, self.intercepts)
        if [array.shape for array in arrays] != [(d,), (d,), (k, d), (k,)]:
            raise ValueError(
                f"The parameters do not fit a linear model of {d} features and {k} classes"
            )
        if (
            not all(np.isfinite(array).all() for array in arrays)
            or (self.scales <= 0).any()
        ):
            raise ValueError(
                "A linear model needs finite parameters and positive scales"
            )

    def with_class_index(self, df: DataFrame, output_col: str) -> DataFrame:
        if self.weights.size > MAX_WEIGHTS_IN_SQL:
            return super().with_class_index(df, output_col)
        return df.withColumn(output_col, _argmax(_scores_sql([self])))

    def prediction(self, df: DataFrame) -> Column:
        """Return the predicted label as a native Spark SQL expression."""
        require_columns(df, self.signature.features, "feature columns")
        return self.label(df, _argmax(_scores_sql([self])))

    def scores(self) -> Column:
        """Return an array column of per-class scores. The values are undefined if any feature is not finite."""
        return expr(f"array({_scores_sql([self])})")

    def batch_classifier(self) -> Callable[[np.ndarray], np.ndarray]:
        means = self.means
        slopes = self.weights / self.scales
        intercepts = self.intercepts
        return lambda matrix: ((matrix - means) @ slopes.T + intercepts).argmax(axis=1)

    def coefficients(self, spark: SparkSession, target: str) -> DataFrame:
        """Return one row per class and feature with the feature's mean, scale and weight, and the class intercept."""
        records = [
            (
                label,
                feature,
                self.means[j],
                self.scales[j],
                self.weights[i, j],
                self.intercepts[i],
            )
            for i, label in enumerate(self.signature.classes)
            for j, feature in enumerate(self.signature.features)
        ]
        columns_ddl = "feature string, feature_mean double, feature_scale double, weight double, intercept double"
        return create_local_df(
            spark,
            records,
            f"{name_sql(target)} {self.signature.label_type}, {columns_ddl}",
        )


def predict_by_partition(
    df: DataFrame,
    models: Sequence[LinearModel],
    part_col: str,
    output_col: str = "predicted",
) -> DataFrame:
    """Score each row with the model whose index is in ``part_col``. All models must use the same features."""
    features = models[0].signature.features
    require_columns(df, features, "feature columns")
    require_columns_absent(df, [output_col])
    if (
        len({model.weights.shape for model in models}) == 1
        and models[0].weights.size <= MAX_WEIGHTS_IN_SQL
    ):
        index = _argmax(_scores_sql(models, part_col))
    else:
        index = compute_row_indices(
            _dispatch_by_last_column([model.batch_classifier() for model in models]),
            [*features, part_col],
        )
    labels = get(
        F.array(*(model.signature.labels() for model in models)), column(part_col)
    )
    return df.withColumn(
        output_col, get(labels, index + when(all_finite(df, features), 0))
    )


def _argmax(scores_sql: str) -> Column:
    # Referencing each score twice triggers subexpression elimination, so Spark computes it once in a separate method.
    # If inlined, the scores would make the generated method too large for the JVM to JIT-compile, and ten times slower.
    return expr(
        f"int(array_position(array({scores_sql}), greatest({scores_sql}, NULL))) - 1"
    )


def _scores_sql(models: Sequence[LinearModel], part_col: str | None = None) -> str:
    """Build comma-separated SQL expressions for the class scores. ``part_col``, if given, selects each row's model."""

    def param_sql(values: np.ndarray) -> str:
        return (
            f"get(array({', '.join(map(double_sql, values))}), {name_sql(part_col)})"
            if part_col
            else double_sql(values[0])
        )

    means, slopes, intercepts = (
        np.stack(arrays, axis=-1)
        for arrays in zip(
            *((m.means, m.weights / m.scales, m.intercepts) for m in models),
            strict=True,
        )
    )
    feature_means = zip(models[0].signature.features, means, strict=True)
    centred = [
        f"(coalesce(double({name_sql(name)}), 0D) - {param_sql(mean)})"
        for name, mean in feature_means
    ]
    score_exprs = []
    for class_slopes, intercept in zip(slopes, intercepts, strict=True):
        terms = [
            f"{param_sql(slope)} * {value}"
            for slope, value in zip(class_slopes, centred, strict=True)
        ]
        score_exprs.append(" + ".join([*terms, param_sql(intercept)]))
    return ", ".join(score_exprs)


def _dispatch_by_last_column(
    classifiers: Sequence[Callable[[np.ndarray], np.ndarray]],
) -> Callable[[np.ndarray], np.ndarray]:
    def classify(matrix: np.ndarray) -> np.ndarray:
        class_indices = np.zeros(len(matrix), np.int32)
        for part, classifier in enumerate(classifiers):
            mask = matrix[:, -1] == part
            class_indices[mask] = classifier(matrix[mask, :-1])
        return class_indices

    return classify
