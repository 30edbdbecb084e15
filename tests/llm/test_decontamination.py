"""Tests for benchmark decontamination. The benchmark items and their perturbed copies are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal, get_physical_plan, collect_sorted_rows
from tests.llm.brute_force import substring_distance
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_other_columns_preserved,
    generate_text,
)
from tiercast.llm import piece_screen, queries
from tiercast.llm.decontamination import Decontaminator, normalise
from tiercast.llm.edit_index import EditIndex, substring_edit_distance, cgk_embed
from tiercast.llm.piece_screen import PiecePrefilter
from tiercast.llm.texts import TextBytes

ITEM_SCHEMA = "item_id long, text string"


def apply_random_edits(text, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["q", "q" + text[pos], ""]) + text[pos + 1 :]
    return text


@given(st.text("abc", min_size=1, max_size=8), st.text("abc", max_size=20))
def test_substring_edit_distance_matches_brute_force(pattern, text):
    assert substring_edit_distance(
        pattern.encode(), text.encode()
    ) == substring_distance(pattern, text)


def test_normalise_lowercases_and_collapses_punctuation_and_whitespace():
    normalised = (
        normalise(pa.array(["ÉTÉ,  Two\nthree", "...four!", "", None]))
        .to_arrow()
        .to_pylist()
    )
    assert normalised == ["été two three".encode(), b"four ", b"", b""]


def test_cgk_embeddings_realign_after_insertion():
    text = generate_text(80, 1).encode()
    other = generate_text(80, 2).encode()
    data = np.frombuffer(b"q" + text + other + bytes(600), np.uint8)
    random_bits = np.random.default_rng(0).integers(0, 2, (600, 40, 256), np.uint8)
    original, shifted, unrelated = cgk_embed(
        data, np.array([1, 0, 1 + len(text)]), random_bits
    ).transpose(2, 0, 1)
    assert np.mean(original == shifted) > 0.8 and np.mean(original == unrelated) < 0.15


def test_recall_at_max_edit_distance():
    rng = random.Random(0)
    items = [generate_text(8 + n, n) for n in range(70)]
    index = EditIndex(
        [item.encode() for item in items], edit_rate=0.05, target_recall=0.99, seed=42
    )
    item_ids = [n % 70 for n in range(700)]
    copies = [
        apply_random_edits(items[item_id], len(items[item_id]) // 20, rng)
        for item_id in item_ids
    ]
    texts = [
        generate_text(n % 9, -n) + copy + generate_text(n % 5, n + 0.5)
        for n, copy in enumerate(copies)
    ]
    matches = index.search(TextBytes.of(pa.array(texts)))
    assert (
        index.recall >= 0.99 and index.n_walks > 1 and len(matches) >= 0.98 * len(texts)
    )
    assert all(list(distances) == [item_ids[row]] for row, distances in matches.items())
    for row in list(matches)[:25]:
        assert matches[row][item_ids[row]] == substring_distance(
            items[item_ids[row]], texts[row]
        )


def test_detects_reworded_and_truncated_copies_by_default(table):
    def reword(item, n_words):
        words = item.split()
        for pos in rng.sample(range(len(words)), n_words):
            words[pos] = generate_text(1, rng.random())
        return " ".join(words)

    rng = random.Random(0)
    items = [generate_text(22 + n, n) for n in range(12)]
    rows = []
    expected = []
    for item_id, item in enumerate(items):
        trim_length = len(item) // 10
        for copy in (
            reword(item, 1),
            reword(item, 2),
            item[trim_length:].strip(),
            item[:-trim_length].strip(),
        ):
            for text in (
                copy,
                f"{generate_text(9, rng.random())} {copy} {generate_text(9, rng.random())}",
            ):
                expected.append(
                    (len(rows), [(item_id, substring_distance(item, text))])
                )
                rows.append((len(rows), text))
    result = Decontaminator().with_leaks(
        table(rows), table(enumerate(items), ITEM_SCHEMA)
    )
    assert_rows_equal(result.select("doc_id", "leaks"), expected)


@pytest.mark.parametrize("edit_rate", [0, 0.05, 0.15, 0.2])
def test_prefilter_has_no_false_negatives_and_index_meets_target_recall(
    monkeypatch, edit_rate
):
    monkeypatch.setattr(piece_screen, "HITS_AT_ONCE", 1)
    rng = random.Random(1)
    items = [generate_text(8 + n, n).encode() for n in range(40)]
    index = EditIndex(items, edit_rate, target_recall=0.99, seed=42)
    item_ids = [n % 40 for n in range(400)]
    copies = [
        apply_random_edits(items[i].decode(), index.max_edits[i], rng) for i in item_ids
    ]
    texts = [
        (generate_text(n % 3, -n) + copy + generate_text(n % 2, n + 0.5)).encode()
        for n, copy in enumerate(copies)
    ]
    expected = {
        (row, i, substring_edit_distance(items[i], texts[row]))
        for row, i in enumerate(item_ids)
    }
    batch = TextBytes.of(pa.array(texts))
    prefilter = PiecePrefilter(items, index.max_edits)
    assert expected <= {
        (row, i, substring_edit_distance(items[i], text))
        for row, i, text in prefilter.stretches(batch)
    }
    matches = {
        (row, *leak)
        for row, leaks in index.search(batch).items()
        for leak in leaks.items()
    }
    assert matches <= expected and len(matches) >= 0.99 * len(expected)


def test_ignores_copies_over_edit_threshold_and_partial_matches():
    item = generate_text(40, "item")[:200]
    index = EditIndex([item.encode()], edit_rate=0.05, target_recall=0.99, seed=42)
    texts = [
        item[:180] + "q" * 10 + item[190:],
        item[:179] + "q" * 11 + item[190:],
        item[:100] + generate_text(50, 1),
    ]
    assert index.search(TextBytes.of(pa.array(texts))) == {0: {0: 10}}


@pytest.mark.parametrize("index_bytes", [1500, 2**20])
def test_handles_edge_case_rows_and_benchmark_items(odd_docs, table, index_bytes):
    suffix = LONG_TEXT[-150:]
    duplicate_text = generate_text(60, "twice")
    long_item = generate_text(70, "no id") + " " + generate_text(70, "no id")
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (4, suffix.upper()),
        (4, suffix),
        (4, "q" + suffix),
    ]
    items += [
        (None, duplicate_text[:100] + "q" + duplicate_text[101:]),
        (6, long_item),
        (7, generate_text(99, "unseen")),
    ]
    decontaminator = Decontaminator(index_bytes=index_bytes)
    benchmark = table(items, ITEM_SCHEMA)
    leaks = {9: [(4, 0)], 5: [(None, 1)], 6: [(None, 1)], None: [(6, 0)]}
    result = decontaminator.with_leaks(odd_docs, benchmark)
    assert_rows_equal(
        result.select("doc_id", "leaks"),
        [(key, leaks.get(key, [])) for key, _ in EDGE_CASE_ROWS],
    )
    clean_df = decontaminator.drop_leaks(odd_docs, benchmark)
    assert sorted(row.doc_id for row in clean_df.select("doc_id").collect()) == [
        -7,
        1,
        2,
        3,
        4,
        8,
    ]
    assert_other_columns_preserved(clean_df, odd_docs)
    assert "Exchange hash" not in get_physical_plan(clean_df)


def test_short_items_require_exact_whole_word_match_and_skipped_items_warn(table):
    items = [
        (1, "What is the capital of France?"),
        (2, "red cat"),
        (3, "Paris"),
        (4, None),
        (5, generate_text(20, 1)),
    ]
    texts = [
        "So, WHAT is the capital of France? Paris",
        "What is the capitol of France?",
        "“Red cat”",
        "red cat",
    ]
    texts += ["bored cat, red caté, red ", "cat", f"{generate_text(20, 1)} red cat"]
    docs = table(enumerate(texts))
    benchmark = table(items, ITEM_SCHEMA)
    for decontaminator, n_skipped, first_two_leaks in [
        (Decontaminator(), 2, [[(1, 0)], []]),
        (
            Decontaminator(min_item_bytes=20, min_item_words=1),
            1,
            [[(1, 0), (3, 0)], [(1, 1)]],
        ),
    ]:
        with pytest.warns(UserWarning, match=f"not sought.*: {n_skipped}$"):
            result = decontaminator.with_leaks(docs, benchmark).select(
                "doc_id", "leaks"
            )
        assert_rows_equal(
            result,
            list(
                enumerate(
                    [*first_two_leaks, [(2, 0)], [(2, 0)], [], [], [(2, 0), (5, 0)]]
                )
            ),
        )


def test_sharded_benchmark_finds_same_leaks_without_materialising_corpus(spark, folder):
    docs, benchmark = (
        spark.read.parquet(f"{folder}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    unsharded, sharded = (
        Decontaminator(index_bytes=size).with_leaks(docs, benchmark)
        for size in (2**20, 4000)
    )
    assert_rows_equal(
        sharded.select("doc_id", "leaks"),
        collect_sorted_rows(unsharded.select("doc_id", "leaks")),
    )
    intermediate_files = set(sharded.inputFiles()) - set(docs.inputFiles())
    assert (
        intermediate_files
        and "text" not in spark.read.parquet(*intermediate_files).columns
    )


def test_handles_empty_benchmark_and_empty_corpus(odd_docs, table):
    assert Decontaminator().drop_leaks(odd_docs, table([], ITEM_SCHEMA)).count() == len(
        EDGE_CASE_ROWS
    )
    assert (
        Decontaminator()
        .drop_leaks(odd_docs.limit(0), table([(1, generate_text(20, 1))], ITEM_SCHEMA))
        .count()
        == 0
    )


def test_benchmark_leaks_query_matches_substring_search(spark, folder, documents):
    items = pq.read_table(f"{folder}/benchmark.parquet").to_pylist()
    leaks_by_doc = {
        row["doc_id"]: [
            item["item_id"]
            for item in items
            if item["text"].lower() in row["text"].lower()
        ]
        for row in documents
    }
    assert sum(map(bool, leaks_by_doc.values())) > 10
    expected = [
        (key, bool(item_ids), item_ids, 0 if item_ids else None)
        for key, item_ids in leaks_by_doc.items()
    ]
    assert_rows_equal(queries.benchmark_leaks(spark, folder), expected)
