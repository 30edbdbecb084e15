"""Training data that is validated, summarised and cached once, then shared across models."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit
from pyspark.sql.types import BooleanType, NumericType

from tiercast.functions.values import name_sql
from tiercast.operators.columns import (
    require_columns,
    require_columns_absent,
    select_columns,
)
from tiercast.operators.partitions import repartition_small_input
from tiercast.operators.scaling import Scaling, feature_moments
from tiercast.storage.scratch import cached
from tiercast.storage.tables import collect_bounded

MAX_CLASSES = 1_000
MAX_SUMMARY_ROWS = 1_000_000


class NoTrainingRows(ValueError):
    """Raised when the training data is empty."""


@dataclass(frozen=True)
class TrainingSet:
    """``rows`` holds the features as doubles, then ``_class`` (an index into ``classes``), then ``_part``.

    A *part* is a numbered subset of the rows, such as a fold. Models trained on different parts can share every
    pass over the data. ``moments`` summarises each feature by ``_part`` and ``_class``.
    """

    rows: DataFrame
    features: tuple[str, ...]
    classes: tuple[Any, ...]
    label_type: str
    moments: pd.DataFrame

    @property
    def n_rows(self) -> int:
        return sum(self.class_sizes().values())

    def class_sizes(self, parts: Collection[int] | None = None) -> dict[int, int]:
        """Return row counts by ascending class index for the classes present in ``parts`` (default: all parts)."""
        moments = self._moments_of(parts)
        return (
            moments[moments.column_name == self.features[0]]
            .groupby("_class")
            .n.sum()
            .to_dict()
        )

    def scaling(
        self,
        features: Sequence[str] | None = None,
        parts: Collection[int] | None = None,
    ) -> Scaling:
        return Scaling.from_moments(self._moments_of(parts), features or self.features)

    def _moments_of(self, parts: Collection[int] | None) -> pd.DataFrame:
        return (
            self.moments
            if parts is None
            else self.moments[self.moments["_part"].isin(parts)]
        )


@contextmanager
def training_set(
    rows: DataFrame, features: Sequence[str], target: str, part: str | None = None
) -> Iterator[TrainingSet]:
    """Prepare rows for training. Missing labels or feature values raise an error; nothing is imputed or dropped."""
    _validate_column_types(rows, features, target)
    projected_df = rows.selectExpr(
        *(f"double({name_sql(name)}) AS {name_sql(name)}" for name in features),
        f"{name_sql(target)} AS _class",
        f"int({name_sql(part) if part else 0}) AS _part",
    )
    with cached(repartition_small_input(projected_df)) as cached_df:
        summary_df = feature_moments(cached_df, features, ["_part", "_class"])
        records = collect_bounded(
            summary_df, MAX_SUMMARY_ROWS, "combinations of class and feature"
        )
        moments = pd.DataFrame(records, columns=summary_df.columns)
        _validate_feature_values(moments, target)
        classes = sorted({record["_class"] for record in records})
        moments["_class"] = moments["_class"].map(
            {label: index for index, label in enumerate(classes)}
        )
        moments = moments.sort_values(["_part", "_class"])
        indexed_df = cached_df.withColumn(
            "_class", (array_position(lit(classes), col("_class")) - 1).cast("int")
        )
        label_type = rows.schema[target].dataType.simpleString()
        yield TrainingSet(
            indexed_df, tuple(features), tuple(classes), label_type, moments
        )


def _validate_column_types(
    rows: DataFrame, features: Sequence[str], target: str
) -> None:
    require_columns(rows, [target], "target column")
    require_columns(rows, features, "feature columns")
    if not features or target in features:
        raise ValueError(
            "A model needs at least one feature, and the target cannot be one"
        )
    require_columns_absent(
        select_columns(rows, features),
        ["_class", "_part", "_copies", "_block", "_draw"],
    )
    schema = rows.schema
    if non_numeric := [
        name
        for name in features
        if not isinstance(schema[name].dataType, (NumericType, BooleanType))
    ]:
        raise ValueError(f"These features are not numeric: {', '.join(non_numeric)}")


def _validate_feature_values(moments: pd.DataFrame, target: str) -> None:
    if moments.empty:
        raise NoTrainingRows("There are no rows to train on")
    if moments["_class"].isna().any():
        raise ValueError(f"Some rows have no value in {target}")
    if moments["_class"].nunique() > MAX_CLASSES:
        raise ValueError(f"Found more than {MAX_CLASSES} classes in {target}")
    if invalid_features := sorted(set(moments.column_name[moments.n < moments.n_rows])):
        raise ValueError(
            f"These features have null, NaN or infinite values: {', '.join(invalid_features)}"
        )
