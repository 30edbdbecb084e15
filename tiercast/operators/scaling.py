"""Feature standardisation, fitted on training data and applicable to any DataFrame."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, var_pop

from tiercast.functions.values import double_sql, finite_sql, name_sql
from tiercast.operators.columns import melt, require_columns, with_column_names
from tiercast.storage.tables import create_local_df


def feature_moments(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count and the count, mean, variance, min and max of finite values per group and feature."""
    moments = (
        melt(df, features, by)
        .groupBy(*map(name_sql, by), "column_no")
        .agg(
            count("*").alias("n_rows"),
            count("value").alias("n"),
            avg("value").alias("average"),
            var_pop("value").alias("variance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    return with_column_names(moments, features)


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and scale. The scale is the population standard deviation, or 1 for a constant feature.

    Unlike MLlib's ``StandardScaler``, which uses the sample standard deviation on vectors, this keeps plain columns.
    A feature with no values has a NaN mean and scale, and is scaled to null.
    """

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaling":
        moments = feature_moments(df, features)
        return cls.from_moments(
            pd.DataFrame(moments.collect(), columns=moments.columns), features
        )

    @classmethod
    def from_moments(cls, moments: pd.DataFrame, features: Sequence[str]) -> "Scaling":
        """Build a ``Scaling`` from collected ``feature_moments``, pooling them across all groups."""
        pooled = {
            name: _pool(group_moments)
            for name, group_moments in moments[moments.n > 0].groupby("column_name")
        }
        means, scales = zip(
            *(pooled.get(name, (np.nan, np.nan)) for name in features), strict=True
        )
        return cls(tuple(features), means, scales)

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each feature with ``(value - mean) / scale``, or with null if it is not finite."""
        require_columns(df, self.features, "feature columns")
        scaled_exprs = dict(
            zip(
                self.features,
                map(_standardize_sql, self.features, self.means, self.scales),
                strict=True,
            )
        )
        return df.selectExpr(
            *(
                f"{scaled_exprs.get(name, name_sql(name))} AS {name_sql(name)}"
                for name in df.columns
            )
        )

    def table(self, spark: SparkSession) -> DataFrame:
        records = zip(self.features, self.means, self.scales, strict=True)
        return create_local_df(
            spark, records, "feature string, feature_mean double, feature_scale double"
        )


def _standardize_sql(name: str, mean: float, scale: float) -> str:
    return (
        "double(NULL)"
        if np.isnan(mean)
        else f"({finite_sql(name)} - {double_sql(mean)}) / {double_sql(scale)}"
    )


def _pool(group_moments: pd.DataFrame) -> tuple[float, float]:
    n, average, variance, low, high = (
        group_moments[["n", "average", "variance", "low", "high"]]
        .to_numpy(np.float64)
        .T
    )
    if low.min() == high.max():
        return float(low[0]), 1.0
    mean = np.average(average, weights=n)
    return (
        float(mean),
        float(np.sqrt(np.average(variance + (average - mean) ** 2, weights=n))) or 1.0,
    )
