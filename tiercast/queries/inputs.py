"""Input helpers shared by the predefined jobs."""

from pyspark.sql import DataFrame, SparkSession

from tiercast.layout import PHONE_LAYOUT
from tiercast.models import Artifact, load_artifact
from tiercast.operators.revisions import align_to_revision_schema
from tiercast.operators.split import stratified_split
from tiercast.sources.keyed_table import KeyedTable
from tiercast.sources.text_files import write_lines
from tiercast.storage.tables import read_table, table_path

PHONE_KEY = ("phone_id",)
REQUEST_COLUMNS = ("id", "sent_at")
# The latest revision of a phone takes precedence; timestamp ties go to the higher revision id.
REVISION_ORDER = ("revised_at", "revision_id")


def read_usable_phones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the phones that have finite values for all 20 features and a price range from 0 to 3."""
    return PHONE_LAYOUT.usable(read_table(spark, sf_dir, "phones"))


def read_split_phones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the usable phones and assign each to training or validation using the default stratified split."""
    return stratified_split(
        read_usable_phones(spark, sf_dir), PHONE_LAYOUT.target, PHONE_KEY
    )


def load_saved_artifact(
    spark: SparkSession, sf_dir: str, artifact_name: str = "current"
) -> Artifact:
    return load_artifact(spark, table_path(sf_dir, "saved_models"), artifact_name)


def restore_csv_files(spark: SparkSession, sf_dir: str, table: str, folder: str) -> str:
    """Write the CSV files stored in a line table under ``folder`` and return their directory path."""
    path = f"{folder}/raw/{table}"
    write_lines(read_table(spark, sf_dir, table), path)
    return path


def create_phones_table(
    phones: DataFrame, revisions: DataFrame, folder: str
) -> KeyedTable:
    """Create a keyed table for upserting revisions, with ``phones`` as its initial version, 'base'."""
    table = KeyedTable(
        phones.sparkSession, f"{folder}/phones", PHONE_KEY, REVISION_ORDER
    )
    table.replace(align_to_revision_schema(phones, revisions), "base")
    return table
