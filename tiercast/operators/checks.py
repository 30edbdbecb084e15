"""Data quality checks for training tables and predictions. Callers decide whether a failed check stops the job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from tiercast.functions.values import column
from tiercast.layout import Layout
from tiercast.operators.columns import get_feature_names, select_columns


def is_valid_class(label: Column, classes: Sequence) -> Column:
    """Return whether the label is in ``classes``; false for null."""
    return coalesce(label.isin(*classes), lit(False))


def check_training_table(
    df: DataFrame, layout: Layout, exclude: Sequence[str] = ()
) -> DataFrame:
    """Check that the table's feature count and set of classes match the layout.

    Returns ``(check_name, violations, n_rows, passed)``. ``exclude`` lists non-feature columns.
    """
    return check_training_labels(
        df, layout, len(get_feature_names(df, layout.target, exclude))
    )


def check_training_labels(df: DataFrame, layout: Layout, n_features: int) -> DataFrame:
    """Run the same checks as ``check_training_table`` with a precomputed feature count."""
    label_counts_df = df.groupBy(column(layout.target).alias("label")).count()
    totals_df = label_counts_df.withColumn(
        "expected", layout.allows(col("label"))
    ).selectExpr(
        f"greatest({len(layout.classes)} - count_if(expected), 0) AS n_absent",
        "count_if(NOT expected) AS n_unexpected",
        "coalesce(sum(if(expected, 0, count)), 0) AS n_affected",
    )
    checks_df = totals_df.selectExpr(
        f"stack(3, 'feature_count', {abs(n_features - len(layout.features))}L, 0L, "
        "'missing_classes', n_absent, 0L, "
        "'unexpected_classes', n_unexpected, n_affected) AS (check_name, violations, n_rows)"
    )
    return checks_df.withColumn("passed", expr("violations = 0"))


def check_predictions(
    predictions_df: DataFrame,
    inputs_df: DataFrame,
    join_key: str,
    model_col: str,
    prediction_col: str,
    classes: Sequence,
) -> DataFrame:
    """Check per model that every input, unique by ``join_key``, has exactly one prediction with a valid class.

    Predictions are aggregated per key before the join, so heavily duplicated keys do not cause skew.
    """
    per_item_df = (
        select_columns(predictions_df, [model_col, join_key, prediction_col])
        .toDF("model", "item", "label")
        .groupBy("model", "item")
        .agg(
            count("*").alias("n"),
            count_if(~is_valid_class(col("label"), classes)).alias("n_bad"),
        )
    )
    input_keys_df = inputs_df.select(
        column(join_key).alias("item"), lit(True).alias("known")
    )
    per_model_df = (
        per_item_df.join(input_keys_df, "item", "left")
        .groupBy(col("model").alias(model_col))
        .agg(
            expr("sum(n) AS n_predictions"),
            expr(f"{inputs_df.count()} - count(known) AS n_unpredicted"),
            expr("count_if(known AND n > 1) AS n_repeated"),
            expr("sum(if(known, 0, n)) AS n_unknown"),
            expr("sum(n_bad) AS n_bad_class"),
        )
    )
    return per_model_df.withColumn(
        "passed", expr("n_unpredicted + n_repeated + n_unknown + n_bad_class = 0")
    )
