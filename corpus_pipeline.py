"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, secret redaction and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` contains the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns, including
extra ones. Null and empty texts pass every filter, long texts are not truncated, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tiercast.llm.decontamination import Decontaminator
from tiercast.llm.encoders import resolve_tokenizer_path
from tiercast.llm.frames import checkpoint_and_release
from tiercast.llm.jaccard_join import JaccardJoin
from tiercast.llm.queries import PIECE_MODEL, fit_toxicity_model
from tiercast.llm.secret_scan import redact_secrets
from tiercast.llm.segmentation import sample_segmentations
from tiercast.operators.columns import unique_column_name
from tiercast.storage.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents and drop rows scoring >= 0.3. Rows are scored independently."""
    return fit_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Rows with a null id are always kept."""
    return JaccardJoin(shingle_words=5, similarity=0.8).keep_one_per_group(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item within a 15% edit rate. Rows are checked independently."""
    return Decontaminator().drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder, keeping every row. ``n_chars`` is recomputed where the text changed."""
    original_col = unique_column_name(docs, "_original")
    redacted = redact_secrets(docs.withColumn(original_col, col("text")))
    n_chars = when(col("text") != col(original_col), length("text")).otherwise(
        col("n_chars")
    )
    return (
        redacted.withColumn("n_chars", n_chars)
        if "n_chars" in docs.columns
        else redacted
    ).drop(original_col)


def segment(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two distinct segmentations per row, seeded by its id. Null or empty text yields one empty segmentation."""
    return sample_segmentations(docs, resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", redact),
    ("sentencepiece", segment),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_release(stage(spark, docs, sf_dir))
    return docs
