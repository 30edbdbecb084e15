"""Data preparation for models: features, train/validation splits, scaling and revision upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tiercast.functions.values import name_sql
from tiercast.layout import PHONE_LAYOUT
from tiercast.operators import columns, split
from tiercast.operators.scaling import Scaling
from tiercast.plans.dataset_versions import (
    batch_by_month,
    batch_by_sequence,
    summarise_versions,
)
from tiercast.queries.inputs import (
    PHONE_KEY,
    REQUEST_COLUMNS,
    load_saved_artifact,
    read_split_phones,
    create_phones_table,
    read_usable_phones,
)
from tiercast.storage.scratch import new_temp_path
from tiercast.storage.tables import read_table, write_report, overwrite_table

MERGE_BATCHES = 2


def feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the phones without the price range target column."""
    return columns.drop_target(read_table(spark, sf_dir, "phones"), PHONE_LAYOUT.target)


def align_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble each request's features into an array in the current model's order; null and NaN become null."""
    features = load_saved_artifact(spark, sf_dir).features
    aligned = columns.align_features(
        read_table(spark, sf_dir, "phone_requests"), features, REQUEST_COLUMNS
    )
    values_sql = ", ".join(
        f"nanvl(double({name_sql(name)}), NULL)" for name in features
    )
    return aligned.selectExpr(
        *REQUEST_COLUMNS, f"array({values_sql}) AS feature_values"
    )


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the labelled phones exactly 80/20, stratified by price range."""
    labelled = read_table(spark, sf_dir, "phones").filter(
        col(PHONE_LAYOUT.target).isin(*PHONE_LAYOUT.classes)
    )
    return split.stratified_split(
        labelled.select(*PHONE_KEY, PHONE_LAYOUT.target), PHONE_LAYOUT.target, PHONE_KEY
    )


def stratified_split_keyless(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the line items exactly 75/25, stratified by return flag, with no key to distinguish duplicate rows."""
    line_items = read_table(spark, sf_dir, "lineitem").select(
        "l_quantity", "l_discount", "l_tax", "l_returnflag"
    )
    stratifier = split.Stratifier(
        split.drop_singleton_classes(line_items, "l_returnflag"), "l_returnflag"
    )
    return stratifier.split(
        split.allocate_train_counts(stratifier.sizes, validation_fraction=0.25)
    )


def standard_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardise the request features using the means and standard deviations of the usable phones."""
    scaler = Scaling.fit(read_usable_phones(spark, sf_dir), PHONE_LAYOUT.features)
    return scaler.apply(
        read_table(spark, sf_dir, "phone_requests").select("id", *PHONE_LAYOUT.features)
    )


def split_and_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a scaler on the training set only, then write its parameters and the scaled training and validation sets."""
    folder = new_temp_path(spark, "scaled-split")
    phones = read_split_phones(spark, sf_dir).select(
        *PHONE_KEY, PHONE_LAYOUT.target, "split", *PHONE_LAYOUT.features
    )
    scaler = Scaling.fit(phones.filter(split.IS_TRAINING), PHONE_LAYOUT.features)
    write_report(scaler.table(spark), f"{folder}/scaling")
    return overwrite_table(
        scaler.apply(phones), f"{folder}/phones", partition_by=["split"]
    ).select(*phones.columns)


def merge_phone_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all revisions into the training table in batches and return it with each row's revision id."""
    revisions = read_table(spark, sf_dir, "phone_revisions")
    table = create_phones_table(
        read_table(spark, sf_dir, "phones"),
        revisions,
        new_temp_path(spark, "merged-table"),
    )
    for batch in batch_by_sequence(revisions, "revision_id", MERGE_BATCHES):
        table.upsert(batch)
    return table.read().select(
        *PHONE_KEY, "revision_id", "maker", *PHONE_LAYOUT.columns
    )


def restore_dataset_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one training table version per month of revisions, then read each back and summarise its changes."""
    revisions = read_table(spark, sf_dir, "phone_revisions")
    table = create_phones_table(
        read_table(spark, sf_dir, "phones"),
        revisions,
        new_temp_path(spark, "monthly-versions"),
    )
    for month, batch in batch_by_month(revisions, "revised_at"):
        table.upsert(batch, month)
    return summarise_versions(table, table.versions.history(), PHONE_LAYOUT)
