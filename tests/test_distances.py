"""Word distances: worked cases, a brute-force check and the NumPy kernel."""

from __future__ import annotations

import pytest

from cinelex.functions import word_kernel
from cinelex.functions.distances import with_distances
from cinelex.plans import text_jobs
from tests import brute

CASES = [
    # left, right, sliding, legacy, best
    ("an", "banana", 1.2, 0, 4),
    ("cat", "cats", 1.5, 0, 1),
    ("at", "cat", 1.0, 1, 1),
    ("dog", "potato", 2.75, 2, 5),
    ("a", "potato", 0.833333, 0, None),
    ("potato", "tomato", 2.0, 2, 2),
    ("The", "the", 1.0, 1, 1),
]


def test_worked_cases(spark):
    df = spark.createDataFrame([(i, a, b) for i, (a, b, *_ ) in enumerate(CASES)],
                               "pair_id long, left_word string, right_word string")
    out = with_distances(df, "left_word", "right_word",
                         {"sliding": "sliding", "legacy": "legacy", "best": "best", "equal": "equal"})
    rows = {r.pair_id: r for r in out.collect()}
    for i, (a, b, sliding, legacy, best) in enumerate(CASES):
        assert rows[i].sliding == pytest.approx(sliding, abs=1e-6)
        assert rows[i].legacy == legacy
        if best is not None:
            assert rows[i].best == best
    assert rows[5].equal == 2 and rows[6].equal == 1 and rows[0].equal is None


def test_null_and_empty_words(spark):
    df = spark.createDataFrame([(1, "", "a"), (2, "a", None)],
                               "pair_id long, left_word string, right_word string")
    out = with_distances(df, "left_word", "right_word", {k: k for k in ("equal", "sliding", "legacy", "best")})
    for r in out.collect():
        assert (r.equal, r.sliding, r.legacy, r.best) == (None, None, None, None)


def test_non_bmp_and_combining_letters_count_as_code_points(spark):
    # Made-up words with a letter outside the Basic Multilingual Plane and a combining mark.
    df = spark.createDataFrame([(1, "a\U00010400b", "axb"), (2, "é", "ee")],
                               "pair_id long, left_word string, right_word string")
    rows = {r.pair_id: r.equal for r in with_distances(df, "left_word", "right_word", {"equal": "equal"}).collect()}
    assert rows == {1: 1, 2: 1}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_word_pair_distances_match_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    pairs = {r.pair_id: (r.left_word, r.right_word)
             for r in spark.read.parquet(f"{data_dir}/word_pairs.parquet").collect()}
    got = text_jobs.word_pair_distances(spark, data_dir).collect()
    assert len(got) == len(pairs)
    for r in got:
        a, b = pairs[r.pair_id]
        assert r.len_left == (None if a is None else len(a))
        assert r.len_right == (None if b is None else len(b))
        assert r.equal == brute.distance(a, b, "equal")
        want = brute.distance(a, b, "sliding")
        assert (r.sliding is None and want is None) or r.sliding == pytest.approx(want, abs=1e-9)
        assert r.legacy == brute.distance(a, b, "legacy")
        assert r.best == brute.distance(a, b, "best")


def test_kernel_agrees_with_expressions(spark, sf001):
    pairs = [(r.left_word, r.right_word) for r in
             spark.read.parquet(f"{sf001}/word_pairs.parquet").collect()
             if r.left_word and r.right_word]
    for kind in word_kernel.KINDS:
        for a, b in pairs:
            assert word_kernel.pair_distance(a, b, kind) == pytest.approx(
                float(brute.distance(a, b, kind)), abs=1e-9), (a, b, kind)


def test_kernel_nearest_breaks_ties_to_lowest_id():
    ids, dist = word_kernel.nearest(["ab", "zz"], ["xb", "ay", "zz"], "sliding")
    assert ids.tolist() == [0, 2] and dist.tolist() == [1.0, 0.0]


def test_distances_are_symmetric(spark):
    df = spark.createDataFrame([(1, "kitten", "sit"), (2, "sit", "kitten")],
                               "pair_id long, left_word string, right_word string")
    rows = sorted(with_distances(df, "left_word", "right_word",
                                 {k: k for k in ("sliding", "legacy", "best")}).collect())
    assert (rows[0].sliding, rows[0].legacy, rows[0].best) == (rows[1].sliding, rows[1].legacy, rows[1].best)
