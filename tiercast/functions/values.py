"""Expressions for handling missing and non-finite values and normalising values for comparison.

Helpers ending in ``_sql`` return SQL strings. They are applied once per column of a wide table, where building the
same expression from ``Column`` operators would cost a JVM call for every expression node.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StructField


def name_sql(name: str) -> str:
    """Quote a column name as a SQL identifier, so dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    return col(name_sql(name))


def double_sql(value: float) -> str:
    """Format a double as a SQL literal that round-trips exactly."""
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"double('{float(value)}')"
    )


def finite_sql(name: str) -> str:
    """Cast the column to double, replacing NaN and infinities with null. Spark orders NaN above infinity."""
    value = f"double({name_sql(name)})"
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def present_sql(field: StructField) -> str:
    """Normalise NaN to null and -0.0 to 0.0, so that equivalent values have the same hash."""
    name = name_sql(field.name)
    return (
        f"if(isnan({name}), NULL, {name} + 0.0D)"
        if isinstance(field.dataType, (DoubleType, FloatType))
        else name
    )


def hash_sql(expressions: Iterable[str], seed: int) -> str:
    """Build a seeded 64-bit hash of SQL expressions. Spark's hash skips nulls, so null flags are hashed too."""
    return f"xxhash64({int(seed)}L, {', '.join(f'{expr} IS NULL, {expr}' for expr in expressions)})"


def all_finite(df: DataFrame, column_names: Iterable[str]) -> Column:
    """Return a predicate that is true where all the given columns are finite.

    The result is never null. The null checks can be pushed down to the file scan.
    """
    predicates = []
    schema = df.schema
    for name in column_names:
        predicates.append(f"{name_sql(name)} IS NOT NULL")
        if not isinstance(schema[name].dataType, IntegralType):
            predicates.append(f"abs(double({name_sql(name)})) < double('inf')")
    return F.expr(" AND ".join(predicates) or "true")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 where the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
