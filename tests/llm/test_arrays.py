"""Tests for the hash index, validated against a linear search."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tiercast.llm.arrays import HashIndex

HASHES = st.lists(
    st.sampled_from([0, 1, 2**63, 2**64 - 1]) | st.integers(0, 2**64 - 1), max_size=40
)


@given(HASHES, HASHES)
def test_hash_index_returns_all_matches_in_order(keys, extra_probes):
    probes = extra_probes + keys[::2]
    matches = HashIndex(np.array(keys, np.uint64)).matches(np.array(probes, np.uint64))
    expected = [
        (i, j)
        for i, probe in enumerate(probes)
        for j, key in enumerate(keys)
        if probe == key
    ]
    assert list(zip(*matches, strict=True)) == expected
