"""Exact distribution statistics for numeric columns: summaries, histograms, box plots and drift.

Every statistic is computed over a column's finite values. Results are in long format, with a ``column_name`` column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from tiercast.functions.values import name_sql
from tiercast.operators.columns import reindex_by_column, melt, with_column_names
from tiercast.operators.joins import LookupTable
from tiercast.operators.ordering import add_running_totals
from tiercast.operators.profile import where_present
from tiercast.operators.quantiles import (
    QUARTILES,
    quantile_sql,
    cumulative_value_counts,
    value_counts,
)
from tiercast.storage.scratch import checkpoint

HISTOGRAM_BINS = 25
# Whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5

_LOWER_FENCE = f"q1 - {WHISKER_IQR_MULTIPLIER}D * (q3 - q1)"
_UPPER_FENCE = f"q3 + {WHISKER_IQR_MULTIPLIER}D * (q3 - q1)"
_IS_OUTLIER = f"value < {_LOWER_FENCE} OR value > {_UPPER_FENCE}"


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles, overall or per group.

    Without ``by``, every column gets a row. With it, group and column combinations with no finite values are omitted.
    """
    keys = [*by, "column_no"]
    sum_of_squares = (
        "if(count(*) = 1, 0, sum(n * pow(value - mass_total / n_total, 2)))"
    )
    summary = (
        cumulative_value_counts(melt(df, columns, by), keys)
        .groupBy(*map(name_sql, keys))
        .agg(
            expr("sum(n) AS n_values"),
            expr("if(count(*) = 1, min(value), sum(mass) / sum(n)) AS mean"),
            expr(f"sqrt(try_divide({sum_of_squares}, sum(n) - 1)) AS std"),
            expr("min(value) AS min_value"),
            *_exact_quartile_exprs(),
            expr("max(value) AS max_value"),
        )
    )
    return (
        with_column_names(summary, columns)
        if by
        else reindex_by_column(summary, columns, ["n_values"])
    )


def histogram(
    df: DataFrame, columns: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count values in equal-width bins between each column's min and max, including empty bins.

    Bins include their lower edge; the last bin also includes its upper edge. A constant column gets a range of width 1.
    """
    if bins < 1:
        raise ValueError("A histogram needs at least one bin")
    values = melt(df, columns).filter("value IS NOT NULL")
    bounds = values.groupBy("column_no").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    padded_bounds = bounds.selectExpr(
        "column_no",
        "if(low = high, low - 0.5D, low) AS low",
        "if(low = high, high + 0.5D, high) AS high",
    )
    ranges = checkpoint(
        padded_bounds.withColumn("width", expr(f"(high - low) / {bins}"))
    )

    # Floating-point division can be off by one bin near an edge, so correct the estimate against the bin edges.
    estimated_bin = expr(
        f"int(least(floor(try_divide(value - low, width)), {bins - 1}))"
    )
    bin_no = expr(
        "CASE WHEN value < guess * width + low THEN guess - 1 "
        f"WHEN guess < {bins - 1} AND value >= (guess + 1) * width + low THEN guess + 1 ELSE guess END"
    )
    # Safe to broadcast: these tables have one row per column, or per column and bin, regardless of input size.
    binned_df = values.join(broadcast(ranges), "column_no").withColumn(
        "guess", estimated_bin
    )
    counts = binned_df.groupBy("column_no", bin_no.alias("bin_no")).count()
    all_bins = ranges.withColumn("bin_no", expr(f"explode(sequence(0, {bins - 1}))"))
    histogram_df = all_bins.join(
        broadcast(counts), ["column_no", "bin_no"], "left"
    ).selectExpr(
        "column_no",
        "bin_no",
        "bin_no * width + low AS lower_edge",
        f"if(bin_no = {bins - 1}, high, (bin_no + 1) * width + low) AS upper_edge",
        "coalesce(count, 0) AS n_values",
    )
    return with_column_names(histogram_df, columns)


class BoxPlots:
    """Box plot statistics per column and class, based on exact quartiles. Rows with a missing class are excluded."""

    def __init__(self, df: DataFrame, columns: Sequence[str], by: str):
        self._rows = where_present(df, by)
        self._names = columns
        self._by = by
        keys = ["column_no", by]
        self._ranked = cumulative_value_counts(melt(self._rows, columns, [by]), keys)
        self._quartiles = LookupTable(
            checkpoint(
                self._ranked.groupBy(*map(name_sql, keys)).agg(*_exact_quartile_exprs())
            ),
            keys,
        )

    def statistics(self) -> DataFrame:
        """Return the count, quartiles, whiskers and outlier count for each column and class."""
        counts = self._ranked.select("column_no", name_sql(self._by), "value", "n")
        return with_column_names(add_whiskers(self._quartiles, counts), self._names)

    def outliers(self, id_cols: Sequence[str]) -> DataFrame:
        """Return every ``value`` strictly outside the fences, with its row's ``id_cols`` and its ``side``."""
        outliers_df = self._quartiles.attach(
            melt(self._rows, self._names, [*id_cols, self._by])
        ).filter(_IS_OUTLIER)
        return with_column_names(outliers_df, self._names).selectExpr(
            *map(name_sql, id_cols),
            "column_name",
            name_sql(self._by),
            "value",
            "if(value < q1, 'low', 'high') AS side",
        )


def add_whiskers(quartiles: LookupTable, counts: DataFrame) -> DataFrame:
    """Compute each group's box plot statistics from its quartiles and its rows of ``value`` and count ``n``."""
    return (
        quartiles.attach(counts)
        .groupBy(*map(name_sql, quartiles.keys))
        .agg(
            expr("sum(n) AS n_values"),
            *(F.max(name).alias(name) for name in QUARTILES),
            expr(
                f"min(least(q1, if(value >= {_LOWER_FENCE}, value, NULL))) AS whisker_low"
            ),
            expr(
                f"max(greatest(q3, if(value <= {_UPPER_FENCE}, value, NULL))) AS whisker_high"
            ),
            expr(f"sum(if({_IS_OUTLIER}, n, 0)) AS n_outliers"),
        )
    )


def distribution_shift(
    training_df: DataFrame, scoring_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure each column's drift between the training and scoring data.

    ``n_outside`` counts scoring values outside the training range, and ``max_gap`` is the largest distance between the
    two cumulative distributions (the Kolmogorov-Smirnov statistic). Both are null if either table has no values.
    """
    train_counts, score_counts = (
        value_counts(melt(df, columns), ["column_no"])
        for df in (training_df, scoring_df)
    )
    combined = train_counts.selectExpr("*", "n AS train", "0L AS score").union(
        score_counts.selectExpr("*", "0L", "n")
    )
    counts = combined.groupBy("column_no", "value").agg(
        expr("sum(train) AS train"), expr("sum(score) AS score")
    )
    is_out_of_range = "train = 0 AND train_through IN (0, train_total)"
    cdf_distance = "abs(try_divide(train_through, train_total) - try_divide(score_through, score_total))"
    drift = (
        add_running_totals(counts, ["column_no"], "value", ["train", "score"])
        .groupBy("column_no")
        .agg(
            expr("sum(train) AS n_train"),
            expr("sum(score) AS n_score"),
            expr("try_divide(sum(train * value), sum(train)) AS train_mean"),
            expr("try_divide(sum(score * value), sum(score)) AS score_mean"),
            expr(
                f"if(sum(train) > 0 AND sum(score) > 0, sum(if({is_out_of_range}, score, 0)), NULL) AS n_outside"
            ),
            expr(f"max({cdf_distance}) AS max_gap"),
        )
    )
    return reindex_by_column(drift, columns, ["n_train", "n_score"])


def _exact_quartile_exprs() -> list[Column]:
    return [
        expr(quantile_sql(probability)).alias(name)
        for name, probability in QUARTILES.items()
    ]
