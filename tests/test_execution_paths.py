"""Results hold on every physical path: shuffle joins, split skewed partitions, any partition count."""

from __future__ import annotations

import contextlib

import pytest

from cinelex.plans import clustering_jobs, ratings_jobs
from cinelex.plans import ratings_sql as S
from tests.compare import assert_same_rows, normalise

TABLES = ["viewers", "films", "film_ratings"]


@contextlib.contextmanager
def conf(spark, **settings):
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


NO_BROADCAST_FORCED_SKEW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.mark.parametrize("job,sql", [
    (ratings_jobs.top_movies_by_age, S.TOP_TITLES_BY_AGE),
    (ratings_jobs.favourite_genre, S.FAVOURITE_GENRE_PER_USER),
    (ratings_jobs.occupation_genre_grid_full, S.OCCUPATION_GENRE_CORRELATION_FULL_GRID),
    (ratings_jobs.movie_rating_stats, S.FILM_RATING_STATS),
    (ratings_jobs.rating_quality_report, S.LOST_RATING_ROWS_BY_REASON),
    (ratings_jobs.build_user_profiles, S.USER_PROFILES),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_shuffle_joins_with_split_skew(spark, odd_dir, job, sql):
    with conf(spark, **NO_BROADCAST_FORCED_SKEW):
        df = job(spark, odd_dir)
        assert "BroadcastHashJoin" not in df._jdf.queryExecution().executedPlan().toString()
        assert_same_rows(df, odd_dir, sql, TABLES)


def test_shuffle_joins_do_not_sort_the_ratings(spark, sf001):
    unset = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0"}
    with conf(spark, **unset):
        df = ratings_jobs.favourite_genre(spark, sf001)
        df.collect()
        final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert "ShuffledHashJoin" in final and "SortMergeJoin" not in final


def test_partition_count_does_not_change_results(spark, sf0001):
    results = []
    for n in ("1", "13"):
        with conf(spark, **{"spark.sql.shuffle.partitions": n,
                            "spark.sql.adaptive.coalescePartitions.enabled": "false"}):
            results.append((normalise(ratings_jobs.top_movies_by_age(spark, sf0001).collect()),
                            normalise(clustering_jobs.kmeans_words(spark, sf0001).collect())))
    assert results[0] == results[1]
