"""Tests for text statistics and frequent line removal, checked against pure Python reference implementations."""

import random
import re
from itertools import batched

import pytest
from pyspark.sql.functions import lit

from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm.brute_force import filter_frequent_lines, compute_text_statistics
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_other_columns_preserved,
    generate_edge_case_texts,
    generate_text,
    words,
)
from tiercast.llm import queries
from tiercast.llm.quality import (
    BoilerplateThresholds,
    remove_frequent_lines,
    with_text_statistics,
)

STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
RESULT_COLUMNS = ["doc_id", "clean_text", "n_removed_lines", "depleted"]
PAGE_SCHEMA = "doc_id long, text string, source string"


def test_statistics_match_reference_on_edge_case_texts(table):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "ab",
        "a" * 8,
        "a" * 9,
        "a" * 17,
        "#",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
    ]
    rows = list(
        enumerate(
            generate_edge_case_texts(2000)
            + ["".join(rng.choices(fragments, k=n)) for n in range(400)]
        )
    )
    stats_df = with_text_statistics(table(rows)).select("doc_id", *STATISTIC_COLUMNS)
    assert_rows_equal(
        stats_df, [(doc_id, *compute_text_statistics(text)) for doc_id, text in rows]
    )


def test_statistics_handle_edge_case_rows(odd_docs):
    stats_df = with_text_statistics(odd_docs)
    assert_rows_equal(
        stats_df.select("doc_id", *STATISTIC_COLUMNS),
        [(doc_id, *compute_text_statistics(text)) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert_other_columns_preserved(stats_df, odd_docs, ["n_words"])
    assert with_text_statistics(odd_docs.limit(0)).count() == 0


def test_removes_only_lines_above_per_host_document_frequency_threshold(table):
    footers = ["Page 1 of  20", " PAGE 22 of 3", "page 7\tof 7\r"]
    rows = [
        (doc_id, f"{generate_text(9, doc_id)}\n\n{footer}", "big")
        for doc_id, footer in enumerate(footers)
    ]
    rows += [
        (3, "Page 0 of 0\nhi", "big"),
        (4, "Page 1 of 2", "small"),
        *[(5, "same\nsame\nsame", "big")] * 3,
    ]
    result_df = remove_frequent_lines(
        table(rows, PAGE_SCHEMA), BoilerplateThresholds(max_documents=2)
    ).select(*RESULT_COLUMNS)
    expected = [
        (doc_id, f"{generate_text(9, doc_id)}\n", 1, False) for doc_id in range(3)
    ] + [(3, "hi", 1, True)]
    assert_rows_equal(
        result_df, expected + [(doc_id, text, 0, False) for doc_id, text, _ in rows[4:]]
    )


def test_line_removal_matches_reference_with_skewed_hosts(table, many_partitions):
    rng = random.Random(1)
    lines = [generate_text(1 + n % 5, n) for n in range(300)] + ["", " "]
    weights = [1 / (1 + i % 300) for i in range(len(lines))]
    hosts = ["hot"] * 5 + ["a", "b", "", None]
    rows = [
        (
            doc_id,
            "\n".join(rng.choices(lines, weights, k=doc_id % 7)),
            rng.choice(hosts),
        )
        for doc_id in range(900)
    ]
    expected = filter_frequent_lines(rows, BoilerplateThresholds())
    assert 100 < sum(depleted for *_, depleted in expected) < 800
    assert_rows_equal(
        remove_frequent_lines(table(rows, PAGE_SCHEMA)).select(*RESULT_COLUMNS),
        expected,
    )


@pytest.mark.parametrize("n_shared", [512, 100_000])
def test_line_removal_handles_many_frequent_lines_per_document(table, n_shared):
    shared_lines = [
        " ".join(line) for line in batched(words(3 * n_shared, "shared"), 3)
    ]
    unique_texts = {
        doc_id: "\n".join(
            generate_text(4, f"{doc_id} {line_no}") for line_no in range(300)
        )
        for doc_id in range(3)
    }
    rows = [
        (doc_id, "\n".join([*shared_lines[:100], text, *shared_lines[100:]]), "host")
        for doc_id, text in unique_texts.items()
    ]
    result_df = remove_frequent_lines(
        table(rows, PAGE_SCHEMA), BoilerplateThresholds(max_documents=2)
    ).select(*RESULT_COLUMNS)
    assert_rows_equal(
        result_df,
        [(doc_id, text, n_shared, True) for doc_id, text in unique_texts.items()],
    )


def test_line_removal_handles_edge_case_rows(odd_docs):
    docs_df = odd_docs.withColumn("source", lit(None).cast("string"))
    thresholds = BoilerplateThresholds(max_documents=1)
    result_df = remove_frequent_lines(docs_df, thresholds)
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS),
        filter_frequent_lines([(*row, None) for row in EDGE_CASE_ROWS], thresholds),
    )
    assert_other_columns_preserved(result_df, docs_df, ["depleted"])
    assert remove_frequent_lines(docs_df.limit(0)).count() == 0


def test_selecting_only_depleted_flag_prunes_text_before_shuffle(spark, folder):
    plan = get_physical_plan(
        remove_frequent_lines(spark.read.parquet(f"{folder}/documents.parquet")).select(
            "depleted"
        )
    )
    _, shuffle_input, *_ = plan[plan.index("Exchange") :].splitlines()
    assert "Project" in shuffle_input and not re.search(r"[\[ ]text#", shuffle_input)


def test_quality_verdicts_query_matches_reference(spark, folder, documents):
    rows = [(row["doc_id"], row["text"], row["source"]) for row in documents]
    filtered_rows = filter_frequent_lines(rows, BoilerplateThresholds())
    expected = [
        (
            doc_id,
            *compute_text_statistics(text),
            not compute_text_statistics(text)[-1] and not depleted,
            n_removed,
        )
        for (doc_id, text, _), (*_, n_removed, depleted) in zip(
            rows, filtered_rows, strict=True
        )
    ]
    assert_rows_equal(queries.quality_verdicts(spark, folder), expected)
