"""Property checks with generated words and flag tables."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from cinelex.functions import word_kernel
from tests import brute

# Made-up alphabet with a combining mark and a letter outside the BMP.
ALPHABET = st.sampled_from(list("abcé") + ["́", "\U00010400"])
WORD = st.text(alphabet=ALPHABET, min_size=1, max_size=9)


@settings(max_examples=300, deadline=None)
@given(WORD, WORD, st.sampled_from(word_kernel.KINDS))
def test_kernel_matches_loops_and_is_symmetric(a, b, kind):
    d = word_kernel.pair_distance(a, b, kind)
    assert d == pytest.approx(float(brute.distance(a, b, kind)))
    assert d == word_kernel.pair_distance(b, a, kind)
    assert word_kernel.pair_distance(a, a, kind) == 0.0


@settings(max_examples=200, deadline=None)
@given(WORD, WORD)
def test_sliding_bounds(a, b):
    assert 0.0 <= word_kernel.pair_distance(a, b, "sliding") <= min(len(a), len(b))
    assert word_kernel.pair_distance(a, b, "best") >= abs(len(a) - len(b))


@settings(max_examples=100, deadline=None)
@given(st.lists(WORD, min_size=1, max_size=30), st.lists(WORD, min_size=1, max_size=6, unique=True))
def test_nearest_is_the_first_minimum(words, centres):
    ids, dist = word_kernel.nearest(words, centres, "sliding")
    for w, i, d in zip(words, ids, dist):
        all_d = [brute.distance(w, c, "sliding") for c in centres]
        assert d == pytest.approx(min(all_d))
        assert i == min(j for j, x in enumerate(all_d) if x == pytest.approx(min(all_d)))


def test_pearson_binary_agrees_with_numpy(spark):
    from cinelex.operators.correlation import pearson_binary
    rng = np.random.default_rng(7)
    for size in (3, 10, 57, 400):
        x = rng.random(size) < 0.3
        y = (rng.random(size) < 0.5) | x & (rng.random(size) < 0.4)
        df = spark.createDataFrame([(bool(a), bool(b)) for a, b in zip(x, y)], "x boolean, y boolean")
        got = pearson_binary(df).first().corr
        if x.all() or not x.any() or y.all() or not y.any():
            assert got is None
        else:
            assert got == pytest.approx(np.corrcoef(x.astype(float), y.astype(float))[0, 1])
