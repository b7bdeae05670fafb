"""Ratings queries as jobs over a folder of tables.

Each function takes a session and the folder that holds ``viewers``,
``films`` and ``film_ratings`` and returns the result DataFrame.  Jobs whose
purpose includes a write also write, under the session's checkpoint folder
unless the caller passes ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cinelex.operators import correlation as corr
from cinelex.operators import ratings as R
from cinelex.functions.genres import STANDARD_GENRES
from cinelex.session import run_folder
from cinelex.sources import sinks, tables as T


def _inputs(spark: SparkSession, data_dir: str):
    return (T.viewers(spark, data_dir), T.films(spark, data_dir),
            T.film_ratings(spark, data_dir))


def _matched(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.matched_ratings(*_inputs(spark, data_dir))


def build_user_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the profile table (one row per user) and return it as stored."""
    out_dir = out_dir or run_folder(spark, "user_profiles")
    sinks.write_table(R.user_profiles(*_inputs(spark, data_dir)), out_dir)
    return sinks.read_table(spark, out_dir)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_profiles(*_inputs(spark, data_dir))


def employed_adult_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.employed_adult_views(_matched(spark, data_dir))


def employed_adults(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.employed_adults(_matched(spark, data_dir))


def unnest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unnest_ratings(_matched(spark, data_dir))


def ratings_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    _, films, ratings = _inputs(spark, data_dir)
    return R.ratings_by_user(R.rated_titles(films, ratings))


def movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    _, films, ratings = _inputs(spark, data_dir)
    return R.movie_ratings(films, ratings)


def avg_rating_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.avg_rating_by_group(_matched(spark, data_dir), "age")


def top_movies_by_age(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return R.top_titles(R.avg_rating_by_group(_matched(spark, data_dir), "age"), "age", k)


def top_movies_by_age_min_ratings(spark: SparkSession, data_dir: str, k: int = 10,
                                  min_ratings: int = 20) -> DataFrame:
    """Top lists per age band without titles that the band has rated only a few times."""
    averages = avg_rating_by_group(spark, data_dir).where(F.col("n_ratings") >= min_ratings)
    return R.top_titles(averages, "age", k)


def signature_titles_by_occupation(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """What each occupation watches more than others do."""
    return R.signature_titles(_matched(spark, data_dir), "occupation", k)


def top_movies_by_occupation(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    matched = _matched(spark, data_dir).where(F.col("occupation").isNotNull())
    return R.top_titles(R.avg_rating_by_group(matched, "occupation"), "occupation", k)


def top_movies_by_gender(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    gender = F.upper(F.trim(F.col("gender")))
    matched = _matched(spark, data_dir).where(gender.isin("M", "F"))
    return R.top_titles(R.avg_rating_by_group(matched, gender, "gender"), "gender", k)


def top_movies_by_genre(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    _, films, ratings = _inputs(spark, data_dir)
    return R.top_titles_by_genre(films, ratings, k)


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.movie_genres(T.films(spark, data_dir))


def favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favourite genre per user, carrying the user's occupation."""
    return R.favourite_genre(_matched(spark, data_dir), "occupation")


def favourite_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return favourites(spark, data_dir).select("user_id", "genre", "n")


def genre_avg_rating_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.genre_avg_rating_by_age(_matched(spark, data_dir))


def favourite_genre_share_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.favourite_genre_share_by_occupation(favourites(spark, data_dir))


def indicator_pairs(spark: SparkSession, data_dir: str, occupation: int = 12,
                    genre: str = "Fantasy") -> DataFrame:
    return corr.indicator_pairs(favourites(spark, data_dir), occupation, genre)


def pearson_binary(spark: SparkSession, data_dir: str, occupation: int = 12,
                   genre: str = "Fantasy") -> DataFrame:
    return corr.pearson_binary(indicator_pairs(spark, data_dir, occupation, genre))


def pearson_binary_legacy(spark: SparkSession, data_dir: str, occupation: int = 12,
                          genre: str = "Fantasy") -> DataFrame:
    return corr.pearson_binary_legacy(indicator_pairs(spark, data_dir, occupation, genre))


def occupation_genre_corr(spark: SparkSession, data_dir: str, occupation: int = 12,
                          genre: str = "Fantasy") -> DataFrame:
    grid = corr.occupation_genre_grid(spark, favourites(spark, data_dir), [occupation], [genre])
    return grid.select("occupation", "genre", "n", "a", "b", "c", "corr")


def occupation_genre_grid(spark: SparkSession, data_dir: str,
                          occupations: list[int] | None = None,
                          genres: list[str] | None = None) -> DataFrame:
    grid = corr.occupation_genre_grid(
        spark, favourites(spark, data_dir),
        occupations or corr.DEFAULT_OCCUPATIONS, genres or corr.DEFAULT_GENRES)
    return grid.select("occupation", "genre", "n", "corr")


def occupation_genre_grid_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return corr.occupation_genre_grid(spark, favourites(spark, data_dir),
                                      list(range(21)), STANDARD_GENRES)


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    _, films, ratings = _inputs(spark, data_dir)
    return R.movie_rating_stats(films, ratings)


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_rating_stats(T.film_ratings(spark, data_dir))


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duplicate_titles(T.films(spark, data_dir))


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rating_quality_report(*_inputs(spark, data_dir))


def rating_distribution_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rating_distribution_by_age(_matched(spark, data_dir))


def top_list_lines(top: DataFrame, group: str) -> DataFrame:
    """Text lines 'group<TAB>rank<TAB>title<TAB>mean' with the mean to 4 places."""
    mean = F.format_string("%.4f", F.round("avg_rating", 4))
    return top.select(F.concat_ws("\t", F.col(group).cast("string"), F.col("rank").cast("string"),
                                  F.col("title"), mean).alias("line"))


def ratings_text_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the top-ten lists per age band as text lines, replacing the folder."""
    out_dir = out_dir or run_folder(spark, "ratings_text_export")
    sinks.write_text_lines(top_list_lines(top_movies_by_age(spark, data_dir), "age"), "line", out_dir)
    return sinks.read_text_lines(spark, out_dir)


def rating_activity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, raters, films and mean rating per UTC calendar year."""
    return R.rating_activity_by_year(T.film_ratings(spark, data_dir))


def rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating by gender, age band and occupation in every combination, with subtotals."""
    return R.rating_cube(_matched(spark, data_dir)).select(
        "gender", "age", "occupation", "all_genders", "all_ages", "all_occupations", "n_ratings", "n_users", "avg_rating")


def rating_sessions(spark: SparkSession, data_dir: str, gap: int = 3600) -> DataFrame:
    """How many films people rate in one go, and for how long."""
    return R.rating_sessions(T.film_ratings(spark, data_dir), gap)
