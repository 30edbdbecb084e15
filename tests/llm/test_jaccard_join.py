"""Tests for the Jaccard similarity join and connected components, validated against all-pairs comparison."""

import random

import numpy as np
import pytest

from tests.helpers import assert_rows_equal
from tests.llm.brute_force import jaccard_components, find_component_roots
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_other_columns_preserved,
    generate_text,
    with_conflicting_columns,
    words,
)
from tiercast.llm import frames, queries
from tiercast.llm.arrays import mix64, lengths_to_offsets
from tiercast.llm.components import connected_components
from tiercast.llm.jaccard_join import JaccardJoin, _choose_probes
from tiercast.llm.pigeonhole import ShingleSets, SizeBands, empty_signatures


def generate_near_duplicates(seed):
    """Generate chain and star clusters near the similarity threshold, shared-prefix texts, and very short texts."""
    rng = random.Random(seed)
    texts = []
    prefix = words(60, "passage")
    for cluster_id in range(40):
        members = [words(rng.choice([8, 20, 45, 70, 160]), cluster_id)]
        for _ in range(150 if cluster_id == 0 else rng.randint(1, 8)):
            copy = list(rng.choice([members[0], members[-1]]))
            for _ in range(rng.randint(0, 2)):
                pos = rng.choice([len(copy), rng.randrange(len(copy) + 1)])
                copy[pos : pos + rng.randint(0, 2)] = words(
                    rng.randint(0, 4), rng.random()
                )
            members.append(copy)
        texts += members
    texts += [
        prefix[: rng.randint(50, 60)] + words(rng.randint(0, 25), rng.random())
        for _ in range(120)
    ]
    texts += [rng.choices(["a", "B", "b"], k=rng.randint(1, 9)) for _ in range(100)]
    return list(
        zip(
            rng.sample(range(-500, 5000), len(texts)), map(" ".join, texts), strict=True
        )
    )


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.9, 1.0])
def test_similar_sets_share_a_signature_under_any_allocation(similarity):
    bands = SizeBands(similarity)
    rng = np.random.default_rng(0)
    for _ in range(400):
        n_common = int(rng.integers(1, 120))
        n_differing = n_common * bands.denominator // bands.numerator - n_common
        n_only_smaller = int(rng.integers(0, n_differing // 2 + 1))
        universe = mix64(rng.integers(0, 2**62, n_common + n_differing))
        pair = [
            np.sort(universe[n_only_smaller:]),
            np.sort(universe[: n_common + n_only_smaller]),
        ]
        sets = ShingleSets(
            np.concatenate(pair), lengths_to_offsets(list(map(len, pair)))
        )
        band = np.searchsorted(bands.tops, len(pair[1]))
        subsets, deletions = (
            bands.signatures(sets, is_deletion) for is_deletion in (False, True)
        )

        def lookup(signatures, row, segments=None):
            mask = (signatures.rows == row) & (signatures.bands == band)
            return set(
                signatures.values[mask][
                    (
                        slice(None)
                        if segments is None
                        else segments[signatures.segments[mask]]
                    )
                ]
            )

        assert (
            len(lookup(subsets, 0) & lookup(subsets, 1))
            >= bands.min_equal_segments(sets.sizes, np.full(2, band)).max()
            > 0
        )
        allocation = bands.allocate(
            len(pair[0]), band, *rng.integers(0, 9, (2, bands.n_segments[band]))
        )
        assert (
            lookup(subsets, 0, allocation >= 1) & lookup(subsets, 1)
            or lookup(subsets, 0, allocation == 2) & lookup(deletions, 1)
            or lookup(deletions, 0, allocation == 2) & lookup(subsets, 1)
        )


def test_allocation_skips_expensive_segments():
    bands = SizeBands(0.8)
    band = np.searchsorted(bands.tops, 40)
    exact_costs = np.where(np.arange(bands.n_segments[band]) < 6, 1000, 0)
    allocation = bands.allocate(40, band, exact_costs, np.ones_like(exact_costs))
    assert allocation.sum() == 9 and not allocation[:6].any() and allocation.max() == 2


def test_empty_subsets_are_probed_last_even_when_rare():
    bands = SizeBands(0.8)
    band = np.searchsorted(bands.tops, 40)
    segments = np.arange(bands.n_segments[band])
    band_ids = np.full_like(segments, band)
    is_empty = segments < 3
    signatures = empty_signatures(band_ids, segments).view(np.int64) + ~is_empty
    counts = np.where(is_empty, 2, 5000), np.zeros_like(segments)
    probed, _ = _choose_probes(
        40, bands, signatures, band_ids, segments, np.zeros_like(is_empty), *counts
    )
    assert probed.any() and not probed[is_empty].any()


@pytest.mark.parametrize(
    ("n", "similarity", "tile"), [(3, 0.9, 2**18), (5, 0.8, 1500), (1, 0.6, 2**18)]
)
def test_components_match_brute_force(table, n, similarity, tile):
    rows = generate_near_duplicates(n)
    expected = jaccard_components(rows, n, similarity)
    assert 30 < len({component for *_, component in expected}) < len(rows) - 100
    assert_rows_equal(
        JaccardJoin(n, similarity, tile).components(table(rows).repartition(3)),
        expected,
    )


def test_handles_edge_case_rows(table, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 0)
    rows = [
        *EDGE_CASE_ROWS,
        (10, "ONE"),
        (11, LONG_TEXT + " more"),
        (12, LONG_TEXT[:1_000_000]),
        (13, None),
        (None, "one"),
    ]
    docs = with_conflicting_columns(table(rows))
    expected = jaccard_components(
        [(key, text) for key, text in rows if key is not None], 5, 0.8
    )
    assert_rows_equal(JaccardJoin().components(docs), expected)
    deduped_df = JaccardJoin().keep_one_per_group(docs)
    assert_rows_equal(
        deduped_df.select("doc_id"),
        [(key,) for key in (None, None, -7, 1, 2, 3, 4, 5, 8, 9, 12, 13)],
    )
    assert_other_columns_preserved(deduped_df, docs)


def test_duplicate_id_yields_one_row_and_empty_input_yields_none(table):
    (row,) = (
        JaccardJoin()
        .components(table([(1, generate_text(10, 1)), (1, generate_text(20, 2))]))
        .collect()
    )
    assert tuple(row) in [(1, 6, 1), (1, 16, 1)]
    assert JaccardJoin().components(table([])).count() == 0


def test_connected_components_on_path_and_star_graphs(table):
    path = random.Random(0).sample(range(100), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(200, 700)),
        (800, 800),
        (200, 999),
    ]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    result = connected_components(table(edges, "a long, b long"))
    assert_rows_equal(
        result, [(node, root) for node, root in roots.items() if root != node]
    )


def test_similar_document_groups_query_matches_brute_force(spark, folder, documents):
    expected = jaccard_components(
        [(row["doc_id"], row["text"]) for row in documents], 3, 0.9
    )
    assert_rows_equal(queries.similar_document_groups(spark, folder), expected)
