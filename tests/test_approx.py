"""Approximate aggregates stay within their stated error of the exact values."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from cinelex.operators import ratings as R
from cinelex.plans import approx_jobs, text_jobs
from cinelex.sources import tables as T


def test_distinct_raters_within_error(spark, sf001):
    got = approx_jobs.approx_distinct_raters_per_title(spark, sf001).collect()
    rated = R.rated_titles(T.films(spark, sf001), T.film_ratings(spark, sf001))
    exact = {r.title: (r.n, r.u) for r in rated.groupBy("title").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("u")).collect()}
    assert {r.title for r in got} == set(exact)
    for r in got:
        n, u = exact[r.title]
        assert r.n_ratings == n
        assert abs(r.approx_users - u) <= max(0.05 * u, 2)


def test_quartiles_by_age(spark, sf001):
    matched = R.matched_ratings(T.viewers(spark, sf001), T.films(spark, sf001), T.film_ratings(spark, sf001))
    by_age = collections.defaultdict(list)
    for r in matched.select("age", "rating").collect():
        by_age[r.age].append(r.rating)
    got = approx_jobs.approx_median_rating_by_age(spark, sf001).collect()
    assert {r.age for r in got} == set(by_age)
    for r in got:
        values = sorted(by_age[r.age])
        n = len(values)
        assert r.n_ratings == n and 1 <= r.q1 <= r.median <= r.q3 <= 5
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            lo, hi = max(0, int(p * n - 0.01 * n)), min(n - 1, int(p * n + 0.01 * n))
            assert q in values[lo:hi + 1]


def test_vocabulary_size_within_five_percent(spark, sf001):
    r = approx_jobs.approx_vocabulary_size(spark, sf001).first()
    words = [w.word for w in text_jobs.html_words(spark, sf001).collect()]
    assert r.n_tokens == len(words)
    assert abs(r.approx_words - len(set(words))) <= 0.05 * len(set(words))
    lower = {w.lower() for w in words}
    assert abs(r.approx_words_lower - len(lower)) <= 0.05 * len(lower)


def test_top_words(spark, sf001):
    got = approx_jobs.approx_top_words(spark, sf001).collect()
    counts = collections.Counter(r.word for r in text_jobs.tokenize_words(spark, sf001).collect())
    want = sorted(counts.items(), key=lambda x: (-x[1], x[0].encode("utf-8")))[:100]
    assert [(r.rank, r.word, r.approx_freq) for r in got] == [(i + 1, w, c) for i, (w, c) in enumerate(want)]
