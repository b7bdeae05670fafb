"""Physical-plan checks: pushdown, pruning, group limits and no cartesian products."""

from __future__ import annotations

from cinelex.operators import clustering as C
from cinelex.plans import clustering_jobs, ratings_jobs, text_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_list_uses_group_limit_and_pushdown(spark, sf001):
    plan = _plan(ratings_jobs.top_movies_by_age(spark, sf001))
    assert "WindowGroupLimit" in plan
    assert "GreaterThanOrEqual(rating,1)" in plan and "LessThanOrEqual(rating,5)" in plan
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:int>" in plan


def test_cohort_count_reads_only_needed_columns(spark, sf001):
    plan = _plan(ratings_jobs.employed_adult_views(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint,age:int,occupation:int>" in plan
    assert "ts:bigint" not in plan


def test_no_cartesian_products(spark, sf001):
    for df in (ratings_jobs.occupation_genre_grid_full(spark, sf001),
               clustering_jobs.similar_word_pairs(spark, sf001),
               text_jobs.word_pair_distances(spark, sf001)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_assignment_runs_the_kernel_without_joining_centres(spark):
    vocab = spark.createDataFrame([("cat", 3), ("dog", 1)], "word string, freq long")
    plan = _plan(C.assign(vocab, ["cat", "dig"]))
    assert "MapInPandas" in plan and "Join" not in plan


def test_text_distances_stay_in_the_jvm(spark, sf001):
    plan = _plan(text_jobs.word_pair_distances(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
