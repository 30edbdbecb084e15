"""Exploratory data analysis of labelled CSV files, producing the summary tables for standard charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tiercast.layout import INFERRED_LAYOUT, Layout
from tiercast.operators import correlation, distributions, profile
from tiercast.operators.checks import check_training_labels
from tiercast.operators.ordering import preview
from tiercast.plans.validation import LINE_KEY
from tiercast.session import run_concurrently
from tiercast.sources.csv_files import CsvFiles
from tiercast.storage.scratch import materialize_to_parquet
from tiercast.storage.tables import overwrite_table


def explore_csv_files(
    spark: SparkSession,
    data_path: str,
    output_dir: str,
    layout: Layout = INFERRED_LAYOUT,
    plot_cols: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Write data quality, distribution and correlation reports, one table per topic, and return the tables by name.

    All well-formed lines are included, even those with invalid labels, and non-numeric values are treated as missing.
    Histograms and box plots cover ``plot_cols`` (default: all features). Failed checks are reported without raising.
    """
    files = CsvFiles.read(spark, data_path)
    target = layout.target
    inferred_layout = layout.with_features_among(files.column_names())
    layout = layout if layout.features else inferred_layout
    plot_cols = plot_cols or layout.features
    lines_df = materialize_to_parquet(
        files.table(dict.fromkeys(layout.columns, "double"), LINE_KEY)
    )
    values_df = lines_df.drop(*LINE_KEY)

    def write(**tables: DataFrame) -> dict[str, DataFrame]:
        return {
            name: overwrite_table(df, f"{output_dir}/{name}")
            for name, df in tables.items()
        }

    def write_box_plots() -> dict[str, DataFrame]:
        box_plots = distributions.BoxPlots(lines_df, plot_cols, target)
        return write(
            box_statistics=box_plots.statistics(),
            box_outliers=box_plots.outliers(LINE_KEY),
        )

    results = run_concurrently(
        spark,
        [
            write_box_plots,
            lambda: write(summary=distributions.describe(values_df, layout.columns)),
            lambda: write(column_types=files.column_types()),
            lambda: write(histograms=distributions.histogram(values_df, plot_cols)),
            lambda: write(
                correlations=correlation.correlation_matrix(values_df, layout.columns)
            ),
            lambda: write(
                target_correlations=correlation.target_correlations(
                    values_df, layout.features, target
                )
            ),
            lambda: write(shape=profile.shape_and_duplicates(values_df)),
            lambda: write(
                checks=check_training_labels(
                    values_df, layout, len(inferred_layout.features)
                )
            ),
            lambda: write(missing_values=profile.null_counts(values_df)),
            lambda: write(class_counts=profile.class_counts(values_df, target)),
            lambda: write(preview=preview(lines_df, LINE_KEY)),
        ],
    )
    return {name: df for result in results for name, df in result.items()}
