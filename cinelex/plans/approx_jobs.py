"""Approximate aggregates: sketches where exact answers need a full shuffle.

* distinct counts use HyperLogLog++ (``approx_count_distinct``), whose state
  per group is a few kilobytes whatever the group's size;
* quantiles use Spark's mergeable quantile summaries (``percentile_approx``);
* the top words come from Spark's frequent-items sketch: each task sends a
  list of bounded length, however many distinct words it has seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cinelex.operators import pages as P
from cinelex.operators import ratings as R
from cinelex.plans import text_jobs
from cinelex.session import spread
from cinelex.sources import tables as T

# Relative standard error of the distinct-count sketches.  Per-title sketches
# keep their registers in every group's aggregation buffer, so they use 0.02
# (4096 registers, a quarter of the memory of 0.01), still well inside a 5%
# error for 95% of titles; the single vocabulary count can afford 0.01.
RSD_PER_GROUP = 0.02
RSD = 0.01
QUANTILE_ACCURACY = 10000
# Counts are off by at most about 3.5 / TRACKED_WORDS of all tokens.
TRACKED_WORDS = 16384


def approx_distinct_raters_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    rated = R.rated_titles(T.films(spark, data_dir), T.film_ratings(spark, data_dir))
    return rated.groupBy("title").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_ratings"),
        F.approx_count_distinct("user_id", RSD_PER_GROUP).cast("double").alias("approx_users"))


def approx_median_rating_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    matched = R.matched_ratings(T.viewers(spark, data_dir), T.films(spark, data_dir),
                                T.film_ratings(spark, data_dir))
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    per_age = matched.groupBy("age").agg(F.count(F.lit(1)).cast("bigint").alias("n_ratings"),
                                         q.alias("q"))
    return per_age.select("age", "n_ratings", F.col("q")[0].cast("int").alias("q1"),
                          F.col("q")[1].cast("int").alias("median"), F.col("q")[2].cast("int").alias("q3"))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    words = P.html_words(spread(T.wiki_pages(spark, data_dir)))
    return words.agg(F.count(F.lit(1)).cast("bigint").alias("n_tokens"),
                     F.approx_count_distinct("word", RSD).cast("double").alias("approx_words"),
                     F.approx_count_distinct(F.lower("word"), RSD).cast("double").alias("approx_words_lower"))


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent lower-cased paragraph tokens, ranked by count then word."""
    tokens = text_jobs.tokenize_words(spark, data_dir).select("word")
    top = tokens.agg(F.expr(f"approx_top_k(word, {k}, {TRACKED_WORDS})").alias("top"))
    found = top.select(F.inline("top")).toDF("word", "freq")
    rank = F.row_number().over(Window.orderBy(F.desc("freq"), F.asc("word")))
    return found.select(rank.cast("int").alias("rank"), "word",
                        F.col("freq").cast("bigint").alias("approx_freq"))
