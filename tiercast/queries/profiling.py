"""Profiling of table schemas, data quality and distributions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from tiercast.layout import MAIN_FEATURES, PHONE_LAYOUT
from tiercast.operators import checks, correlation, distributions, profile, sketches
from tiercast.operators.columns import get_numeric_columns
from tiercast.operators.ordering import preview
from tiercast.queries.inputs import PHONE_KEY
from tiercast.storage.tables import read_table

ORDER_LINE_AMOUNTS = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def preview_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five phones with the lowest ids as a deterministic preview of the table."""
    return preview(read_table(spark, sf_dir, "phones"), PHONE_KEY)


def shape_and_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows, columns and duplicate rows in the phones and requests. Phones are compared without id and maker."""
    phone_stats = profile.shape_and_duplicates(
        read_table(spark, sf_dir, "phones"), PHONE_LAYOUT.columns
    )
    request_stats = profile.shape_and_duplicates(
        read_table(spark, sf_dir, "phone_requests")
    )
    return phone_stats.selectExpr("'phones' AS table_name", "*").union(
        request_stats.selectExpr("'phone_requests'", "*")
    )


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find groups of phones with identical features and report whether their labels also match."""
    groups = profile.duplicate_groups(
        read_table(spark, sf_dir, "phones"),
        PHONE_LAYOUT.features,
        "phone_id",
        PHONE_LAYOUT.target,
    )
    return groups.withColumnsRenamed(
        {"first_key": "first_phone_id", "n_rows": "n_phones"}
    )


def null_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the null and NaN values in each column of the requests."""
    return profile.null_counts(read_table(spark, sf_dir, "phone_requests"))


def schema_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position, type and non-missing value count of each column of the phones."""
    return profile.schema_summary(read_table(spark, sf_dir, "phones"))


def approx_distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cardinality of each request column to help identify constants, flags and keys."""
    return sketches.approx_distinct_counts(read_table(spark, sf_dir, "phone_requests"))


def class_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows per class in the labels and in past predictions, numbering the classes in ascending order."""
    labels = read_table(spark, sf_dir, "phones").selectExpr(
        "'labels' AS origin", PHONE_LAYOUT.target
    )
    predictions = read_table(spark, sf_dir, "past_predictions").selectExpr(
        "'predictions'", "predicted"
    )
    counts = profile.class_counts(
        labels.union(predictions), PHONE_LAYOUT.target, ["origin"]
    )
    class_no = row_number().over(Window.partitionBy("origin").orderBy("class_label"))
    return counts.select("origin", "class_label", class_no.alias("class_no"), "n_rows")


def check_training_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that the phones table has 20 features and exactly the price ranges 0 to 3."""
    return checks.check_training_table(
        read_table(spark, sf_dir, "phones"), PHONE_LAYOUT, exclude=[*PHONE_KEY, "maker"]
    )


def describe_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, range and exact quartiles of each numeric request feature."""
    requests = read_table(spark, sf_dir, "phone_requests")
    return distributions.describe(
        requests, get_numeric_columns(requests, exclude=["id"])
    )


def describe_by_maker(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact summary statistics of the main request features per maker, regardless of data skew."""
    return distributions.describe(
        read_table(spark, sf_dir, "phone_requests"), MAIN_FEATURES, by=["maker"]
    )


def approx_describe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise the line item amounts using approximate quartiles, since nearly every price is distinct."""
    return sketches.approx_describe(
        read_table(spark, sf_dir, "lineitem"), ORDER_LINE_AMOUNTS
    )


def histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a histogram with 25 equal-width bins for each main phone feature."""
    return distributions.histogram(read_table(spark, sf_dir, "phones"), MAIN_FEATURES)


def box_stats_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of the main features per price range."""
    return distributions.BoxPlots(
        read_table(spark, sf_dir, "phones"), MAIN_FEATURES, PHONE_LAYOUT.target
    ).statistics()


def box_outliers_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the phones with a main feature value that is an outlier for their price range."""
    box_plots = distributions.BoxPlots(
        read_table(spark, sf_dir, "phones"), MAIN_FEATURES, PHONE_LAYOUT.target
    )
    return box_plots.outliers(PHONE_KEY).withColumnRenamed("value", "feature_value")


def approx_box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute box plot statistics of the long-tailed event values per event type, using approximate quartiles."""
    events = read_table(spark, sf_dir, "events")
    return sketches.approx_box_statistics(events, ["value"], "event_type").drop(
        "column_name"
    )


def training_scoring_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each feature's distribution shift between the training phones and the scoring requests."""
    phones = read_table(spark, sf_dir, "phones")
    requests = read_table(spark, sf_dir, "phone_requests")
    shift = distributions.distribution_shift(phones, requests, PHONE_LAYOUT.features)
    return shift.withColumnRenamed("column_name", "feature")


def correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations among the phone features and the price range."""
    return correlation.correlation_matrix(
        read_table(spark, sf_dir, "phones"), PHONE_LAYOUT.columns
    )


def wide_correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute correlations for the thousands of embedding dimension pairs in a single scan."""
    return correlation.array_correlations(
        read_table(spark, sf_dir, "embeddings"), "embedding"
    )


def target_correlation_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the features by their absolute correlation with the price range."""
    return correlation.target_correlations(
        read_table(spark, sf_dir, "phones"), PHONE_LAYOUT.features, PHONE_LAYOUT.target
    )
