"""Typed readers for the ratings and page tables stored as Parquet.

Each reader names its columns explicitly so that Catalyst prunes every other
column at the scan, and the filters the jobs apply later are pushed into the
Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VIEWERS = "viewers"
FILMS = "films"
FILM_RATINGS = "film_ratings"
DAT_LINES = "dat_lines"
WIKI_PAGES = "wiki_pages"
WORD_LINES = "word_lines"
WORD_PAIRS = "word_pairs"

COLUMNS = {
    VIEWERS: ["user_id", "gender", "age", "occupation", "zip"],
    FILMS: ["movie_id", "title", "genres"],
    FILM_RATINGS: ["user_id", "movie_id", "rating", "ts"],
    DAT_LINES: ["line_id", "file_name", "line"],
    WIKI_PAGES: ["page_id", "url", "fetched_at", "html"],
    WORD_LINES: ["line_id", "line"],
    WORD_PAIRS: ["pair_id", "left_word", "right_word"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its known columns."""
    return spark.read.parquet(table_path(data_dir, name)).select(*COLUMNS[name])


def viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VIEWERS)


def films(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FILMS)


def film_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FILM_RATINGS)


def dat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DAT_LINES)


def wiki_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WIKI_PAGES)


def word_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WORD_LINES)


def word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WORD_PAIRS)
