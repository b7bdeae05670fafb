"""Hand-worked ratings cases on a tiny made-up catalogue."""

from __future__ import annotations

import pytest

from cinelex.operators import correlation as C
from cinelex.operators import ratings as R

USERS = [(1, "F", 1, 4, "00501"), (2, "M", 25, 12, "10001"), (3, "F", 25, 2, "94110-1234"),
         (4, "M", 56, 13, "60601"), (5, "F", 35, 4, "73301"), (6, "M", 45, 7, "02134")]
MOVIES = [(10, 'Alpha: The "First" (1990)', "Horror|Sci-Fi"), (20, "Béta, The (1991)", "Documentary"),
          (30, "Gamma (1992)", "Comedy|Horror"), (40, "Unrated (1993)", "Drama")]
RATINGS = [(1, 10, 5, 1000), (2, 10, 4, 1001), (2, 30, 2, 1002), (3, 10, 3, 1003), (3, 20, 5, 1004),
           (4, 20, 4, 1005), (5, 30, 1, 1006), (5, 99, 5, 1007), (7, 10, 2, 1008)]


@pytest.fixture()
def tables(spark):
    return (spark.createDataFrame(USERS, "user_id long, gender string, age int, occupation int, zip string"),
            spark.createDataFrame(MOVIES, "movie_id long, title string, genres string"),
            spark.createDataFrame(RATINGS, "user_id long, movie_id long, rating int, ts long"))


def test_profiles_and_cohort(tables):
    viewers, films, ratings = tables
    profiles = R.user_profiles(viewers, films, ratings).collect()
    assert sorted(p.user_id for p in profiles) == [1, 2, 3, 4, 5]
    assert sum(p.n_ratings for p in profiles) == 7
    views = R.employed_adult_views(R.matched_ratings(viewers, films, ratings)).first()
    assert (views.views, views.users) == (5, 3)


def test_top_titles(tables):
    viewers, films, ratings = tables
    matched = R.matched_ratings(viewers, films, ratings)
    by_age = [(r.title, r.avg_rating) for r in R.top_titles(R.avg_rating_by_group(matched, "age"), "age")
              .where("age = 25").collect()]
    assert by_age == [("Béta, The (1991)", 5.0), ('Alpha: The "First" (1990)', 3.5), ("Gamma (1992)", 2.0)]
    by_occ = [(r.title, r.avg_rating) for r in R.top_titles(R.avg_rating_by_group(matched, "occupation"),
                                                            "occupation").where("occupation = 4").collect()]
    assert by_occ == [('Alpha: The "First" (1990)', 5.0), ("Gamma (1992)", 1.0)]


def test_favourites_and_correlation(spark, tables):
    viewers, films, ratings = tables
    fav = R.favourite_genre(R.matched_ratings(viewers, films, ratings), "occupation")
    assert {r.user_id: r.genre for r in fav.collect()} == {
        1: "Horror", 2: "Horror", 3: "Documentary", 4: "Documentary", 5: "Comedy"}
    grid = {(r.occupation, r.genre): r.corr for r in
            C.occupation_genre_grid(spark, fav, [2, 9], ["Documentary", "Horror"]).collect()}
    assert grid[(2, "Documentary")] == pytest.approx(0.612372, abs=1e-6)
    assert grid[(2, "Horror")] == pytest.approx(-0.408248, abs=1e-6)
    assert grid[(9, "Documentary")] is None and grid[(9, "Horror")] is None


def test_pearson_worked_pairs(spark):
    pairs = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (1, 1), (1, 0), (1, 1)], "x int, y int") \
        .selectExpr("x = 1 AS x", "y = 1 AS y")
    assert C.pearson_binary(pairs).first().corr == pytest.approx(0.447214, abs=1e-6)
    assert C.pearson_binary_legacy(pairs).first().value == pytest.approx(0.984495, abs=1e-6)
    empty = spark.createDataFrame([], "x boolean, y boolean")
    row = C.pearson_binary(empty).first()
    assert (row.n, row.corr) == (0, None)


def test_cohort_with_nobody_qualifying_is_zero(spark, tables):
    viewers, films, ratings = tables
    only_kids = viewers.where("age = 1")
    views = R.employed_adult_views(R.matched_ratings(only_kids, films, ratings)).first()
    assert (views.views, views.users) == (0, 0)
