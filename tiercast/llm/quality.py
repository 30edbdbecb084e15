"""Quality filters: per-document text statistics and per-host boilerplate line removal."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    col,
    collect_list,
    explode,
    length,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from tiercast.functions.values import column
from tiercast.llm.arrays import (
    HashIndex,
    distinct_per_row,
    mix64,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from tiercast.llm.expressions import array_sum, let, sorted_contains
from tiercast.llm.frames import (
    checkpoint_and_release,
    text_or_empty,
    with_group_aggregates,
    with_text_metrics,
)
from tiercast.llm.texts import TextBytes, WordSpans, is_space
from tiercast.operators.columns import unique_column_name
from tiercast.operators.partitions import repartition_small_input

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3


def with_text_statistics(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    text: str = "text",
) -> DataFrame:
    """Add per-document text statistics without a shuffle. Words are delimited by ASCII whitespace.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line), ``n_repeat_words`` (words in trigrams that occur more than once) and ``base_failed``
    (too few words, or too many repeated). Null or empty texts get zero counts and fail. Duplicate rows are kept, and
    existing columns with the same names are overwritten.
    """
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))

    def compute_metrics(batch: pa.Array) -> list[np.ndarray]:
        texts = TextBytes.of(batch)
        words = texts.words()
        n_words = np.diff(words.offsets)
        n_repeated = _count_repeated_words(texts, words)
        is_char_start = (texts.data & 0xC0) != 0x80
        return [
            n_words,
            row_sums(is_char_start & ~is_space(texts.data), texts.offsets),
            np.diff(
                np.searchsorted(
                    np.flatnonzero(is_symbol.take(texts.data)), texts.offsets
                )
            ),
            _count_repeated_lines(texts, words),
            n_repeated,
            (n_words < min_words) | (100 * n_repeated > max_repeat_percent * n_words),
        ]

    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"
    return with_text_metrics(docs, text, compute_metrics, schema)


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for detecting boilerplate lines within a host and rejecting documents that are mostly boilerplate.

    A line is removed if it appears in more than ``max_documents`` of the host's documents, or in more than ``max_share``
    of them and at least ``min_documents``. A document is rejected if over ``max_removed_share`` of its characters are
    removed.
    """

    max_documents: int = 20
    max_share: float = 0.05
    min_documents: int = 5
    max_removed_share: float = 0.5


def remove_frequent_lines(
    docs: DataFrame,
    thresholds: BoilerplateThresholds = BoilerplateThresholds(),
    host: str = "source",
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``clean_text`` (the text without boilerplate lines), ``n_removed_lines`` and the rejection flag ``depleted``.

    Lines are compared by 64-bit hash after lowercasing, normalising numbers and collapsing whitespace; blank lines are
    always kept. Every document is counted, regardless of length. Rows with the same key, host and text count as one
    document and get the same result. Null hosts form their own group, and null keys match each other. A null text stays
    null and is flagged as depleted, as is a text with only blank lines. Existing columns with the same names are
    overwritten.

    Counting shuffles only hashes, salted to avoid skew from large hosts or very common lines.
    """
    document_key = struct(
        column(key).alias("key"),
        xxhash64(column(host), text_or_empty(text)).alias("content"),
    )
    hashed_docs = repartition_small_input(docs).select(
        document_key.alias("document"),
        xxhash64(column(host), column(host).isNull()).alias("host"),
        _hash_lines(text_or_empty(text)).alias("lines"),
    )
    hashed_docs = checkpoint_and_release(hashed_docs.dropDuplicates(["document"]))
    with_host_counts = checkpoint_and_release(
        with_group_aggregates(
            hashed_docs, "host", "document", {"host_documents": (F.sum, lit(1))}
        )
    )

    # Count each distinct line once per document. XOR the host hash into the line hash so that counts are per host.
    doc_lines = with_host_counts.withColumn(
        "hash", explode(array_distinct("lines.hash"))
    )
    doc_lines = doc_lines.select(
        "document", "host_documents", col("hash").bitwiseXOR(col("host")).alias("line")
    )
    line_counts = with_group_aggregates(
        doc_lines, "line", "document", {"n": (F.sum, lit(1))}
    )
    doc_freq = col("n")
    is_frequent = (doc_freq > thresholds.max_documents) | (
        (doc_freq >= thresholds.min_documents)
        & (doc_freq > thresholds.max_share * col("host_documents"))
    )
    sorted_hashes = sort_array(collect_list("line"))
    frequent_lines = (
        line_counts.filter(is_frequent)
        .groupBy("document")
        .agg(sorted_hashes.alias("frequent"))
    )

    join_col = unique_column_name(docs, "_document")
    result_col = unique_column_name(docs, "_verdict")
    frequent_flags = transform(
        "lines",
        lambda line: sorted_contains(
            col("frequent"), line.hash.bitwiseXOR(col("host"))
        ),
    )
    filter_results = with_host_counts.join(frequent_lines, "document", "left").select(
        col("document").alias(join_col),
        let(frequent_flags, lambda flags: _verdict(flags, thresholds)).alias(
            result_col
        ),
    )
    # Compute the join key before the join, so the text column is shuffled only if the caller reads it.
    joined = docs.withColumn(join_col, document_key).join(filter_results, join_col)
    retained_lines = F.filter(
        split(text_or_empty(text), "\n"), lambda _, index: ~col(result_col).goes[index]
    )
    output_cols = {
        "clean_text": when(column(text).isNotNull(), array_join(retained_lines, "\n")),
        "n_removed_lines": col(result_col).n_removed_lines,
        "depleted": col(result_col).depleted,
    }
    return joined.withColumns(output_cols).drop(join_col, result_col)


def _hash_lines(text: Column) -> Column:
    """Return the hash and length of each normalised line, including blank lines."""
    normalised = regexp_replace(
        regexp_replace(lower(text), "[0-9]+", "0"),
        r"[ \t\x0B\f\r]{2,}|[\t\x0B\f\r]",
        " ",
    )
    lines = transform(split(normalised, "\n"), lambda line: trim(line))
    return transform(
        lines,
        lambda line: struct(xxhash64(line).alias("hash"), length(line).alias("size")),
    )


def _verdict(is_frequent: Column, thresholds: BoilerplateThresholds) -> Column:
    lines = col("lines")
    removed_sizes = zip_with(
        lines,
        is_frequent,
        lambda line, frequent: when(frequent, line["size"]).otherwise(0),
    )
    n_chars = array_sum(lines["size"])
    return struct(
        transform(removed_sizes, lambda size: size > 0).alias("goes"),
        F.size(array_remove(removed_sizes, 0)).cast("long").alias("n_removed_lines"),
        (
            (n_chars == 0)
            | (array_sum(removed_sizes) > thresholds.max_removed_share * n_chars)
        ).alias("depleted"),
    )


def _count_repeated_lines(texts: TextBytes, words: WordSpans) -> np.ndarray:
    lines = texts.words(texts.data != ord("\n"))
    non_blank = np.flatnonzero(
        np.searchsorted(words.starts, lines.ends)
        > np.searchsorted(words.starts, lines.starts)
    )
    offsets = np.searchsorted(non_blank, lines.offsets)
    return np.diff(offsets) - np.diff(
        distinct_per_row(texts.hash_words(lines)[non_blank], offsets)[1]
    )


def _count_repeated_words(texts: TextBytes, words: WordSpans) -> np.ndarray:
    word_hashes = texts.hash_words(words)
    row_indices = offsets_to_row_indices(words.offsets)
    window_starts = np.flatnonzero(
        row_indices[: 1 - REPEAT_WINDOW] == row_indices[REPEAT_WINDOW - 1 :]
    )
    window_hashes = mix64(row_indices[window_starts])
    for step in range(REPEAT_WINDOW):
        window_hashes = mix64(window_hashes + word_hashes[window_starts + step])
    sorted_hashes = np.sort(window_hashes)
    runs = run_offsets(sorted_hashes)
    repeated_windows, _ = HashIndex(
        sorted_hashes[runs[:-1][np.diff(runs) > 1]]
    ).matches(window_hashes)
    is_repeated = np.zeros(len(word_hashes), bool)
    for step in range(REPEAT_WINDOW):
        is_repeated[window_starts[repeated_windows] + step] = True
    return row_sums(is_repeated, words.offsets)
