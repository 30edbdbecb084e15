"""Predefined text jobs ``(spark, sf_dir) -> DataFrame`` over the ``documents``, ``labels`` and ``benchmark`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tiercast.llm.decontamination import Decontaminator
from tiercast.llm.encoders import resolve_tokenizer_path
from tiercast.llm.jaccard_join import JaccardJoin
from tiercast.llm.language import ByteConvNet
from tiercast.llm.quality import remove_frequent_lines, with_text_statistics
from tiercast.llm.secret_scan import with_secrets
from tiercast.llm.segmentation import sample_segmentations
from tiercast.llm.token_counts import with_token_counts
from tiercast.llm.token_store import write_token_store
from tiercast.llm.toxicity import FtrlClassifier, ToxicityModel
from tiercast.storage.scratch import new_temp_path
from tiercast.storage.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2


def packed_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as a bit-packed token stream, read it back, and return each one's offset and checksum."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = new_temp_path(spark, "tokens")
    store = write_token_store(
        docs, output_dir, resolve_tokenizer_path(BYTE_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return store.documents(as_bytes=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def fit_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier, holding out a quarter of the documents."""
    labels = read_table(spark, sf_dir, "labels").filter(~_in_fold(2, of=4))
    return FtrlClassifier().fit(_texts(spark, sf_dir), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    scored = fit_toxicity_model(spark, sf_dir).score(_texts(spark, sf_dir))
    return scored.select(
        "doc_id", _in_fold(2, of=4).alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents that pass the base rules and are not mostly per-source boilerplate."""
    annotated = remove_frequent_lines(
        with_text_statistics(read_table(spark, sf_dir, "documents"))
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    passes_filters = ~col("base_failed") & ~col("depleted")
    return annotated.select(
        "doc_id", *metric_cols, passes_filters.alias("kept"), "n_removed_lines"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and the edit distance of the closest match."""
    annotated = Decontaminator().with_leaks(
        _texts(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    return annotated.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        col("leaks.item_id").alias("item_ids"),
        array_min("leaks.edit_distance").alias("edit_distance"),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language and flag the 20% held out from training."""
    held_out = _in_fold(0, of=5)
    model = ByteConvNet().fit(read_table(spark, sf_dir, "documents").filter(~held_out))
    return model.predict(_texts(spark, sf_dir)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count every document's bytes and tokens, and flag those over 512 tokens."""
    return with_token_counts(
        _texts(spark, sf_dir), resolve_tokenizer_path(BYTE_TOKENIZER), limit=512
    ).drop("text")


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using Jaccard similarity >= 0.9 over three-word shingles."""
    return JaccardJoin(shingle_words=3, similarity=0.9).components(
        _texts(spark, sf_dir)
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and list every document's secrets, with a SHA-256 digest of the spans matched by the three patterns."""

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return with_secrets(_texts(spark, sf_dir)).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != "random")), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets("random"),
    )


def sampled_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample two distinct SentencePiece segmentations per document and decode each as a round-trip check."""
    return sample_segmentations(
        _texts(spark, sf_dir), resolve_tokenizer_path(PIECE_MODEL)
    )


def _texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
