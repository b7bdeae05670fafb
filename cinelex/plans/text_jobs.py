"""Page-text, word-row and word-pair queries as jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cinelex.functions.distances import with_distances
from cinelex.functions.text import change_letter as change_letter_expr
from cinelex.operators import pages as P
from cinelex.session import run_folder, spread
from cinelex.sources import sinks, tables as T
from cinelex.sources import word_rows as W
from cinelex.sources.text_files import numbered, read_lines

SUBSTITUTION_LETTERS = ["a", "e", "i"]


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages table, spread over the cores for the per-page extraction."""
    return spread(T.wiki_pages(spark, data_dir))


def html_paragraphs(spark: SparkSession, data_dir: str, skip: int = 1) -> DataFrame:
    return P.html_paragraphs(_pages(spark, data_dir), skip)


def html_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.html_words(_pages(spark, data_dir))


def page_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.page_vocabulary(_pages(spark, data_dir))


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.tokenize_words(html_paragraphs(spark, data_dir))


def small_word_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.small_word_ratio(html_paragraphs(spark, data_dir))


def article_small_word_ratios(spark: SparkSession, data_dir: str, block_id: str = "article-text",
                              skip: int = 1) -> DataFrame:
    """Text and small-word ratio of the paragraphs inside each page's article body."""
    paragraphs = P.html_paragraphs(_pages(spark, data_dir), skip, block_id)
    return P.small_word_ratio(paragraphs, "text").select(
        "page_id", "para_no", "text", "n_words", "n_small", "ratio")


def paragraph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.paragraph_stats(small_word_ratio(spark, data_dir))


def section_small_word_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.section_small_word_distribution(_pages(spark, data_dir))


def paragraph_small_word_ratios(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Small-word ratios per paragraph, also saved as tab-separated text lines."""
    out_dir = out_dir or run_folder(spark, "paragraph_small_word_ratios")
    staged = f"{out_dir}/table"
    sinks.write_table(small_word_ratio(spark, data_dir), staged)
    ratios = sinks.read_table(spark, staged)
    sinks.write_text_lines(P.ratio_lines(ratios), "line", f"{out_dir}/text")
    return ratios


def page_text_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Paragraph records written as text; returns the records with their keys."""
    out_dir = out_dir or run_folder(spark, "page_text_export")
    staged = f"{out_dir}/table"
    sinks.write_table(P.paragraph_lines(html_paragraphs(spark, data_dir)), staged)
    records = sinks.read_table(spark, staged)
    sinks.write_text_lines(records, "line", f"{out_dir}/text")
    return records


def scan_word_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.scan_word_rows(T.word_lines(spark, data_dir))


def word_rows_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_folder(spark, "word_rows")
    return W.roundtrip(scan_word_rows(spark, data_dir).select("line_id", "words"), out_dir)


def word_file_save_and_reload(spark: SparkSession, path: str, out_dir: str | None = None,
                              encoding: str = "UTF-8") -> DataFrame:
    """Word rows of a raw ``;``-separated text file, saved as a table and loaded from it."""
    out_dir = out_dir or run_folder(spark, "word_file")
    rows = W.scan_word_rows(numbered(read_lines(spark, path, encoding)))
    return W.roundtrip(rows, out_dir).select("words", F.size("words").cast("int").alias("n_words"))


def change_letter(spark: SparkSession, data_dir: str, letter: str = "e", seed: int = 0) -> DataFrame:
    rows = scan_word_rows(spark, data_dir)
    return rows.select("line_id", change_letter_expr(F.col("words"), F.col("line_id"), letter, seed).alias("words"))


def word_rows_substitute_and_save(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  seed: int = 0) -> DataFrame:
    """Substitute a, e and i in turn (each from the original rows); save and reload the originals."""
    out_dir = out_dir or run_folder(spark, "word_rows_substitute")
    rows = scan_word_rows(spark, data_dir).select("line_id", "words")
    W.roundtrip(rows, out_dir)
    letters = F.explode(F.array(*[F.lit(x) for x in SUBSTITUTION_LETTERS])).alias("letter")
    return (rows.select("line_id", "words", letters)
            .select("line_id", "letter",
                    change_letter_expr(F.col("words"), F.col("line_id"), F.col("letter"), seed).alias("words")))


def word_rows_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    words = scan_word_rows(spark, data_dir).select(F.explode("words").alias("word"))
    return P.word_frequencies(words.where(F.col("word") != ""))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(T.word_pairs(spark, data_dir))


def hamming_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_distances(_pairs(spark, data_dir), "left_word", "right_word",
                          {"distance": "equal"}).select("pair_id", "distance")


def hamming_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_distances(_pairs(spark, data_dir), "left_word", "right_word",
                          {"distance": "sliding"}).select("pair_id", "distance")


def hamming_sliding_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_distances(_pairs(spark, data_dir), "left_word", "right_word",
                          {"distance": "legacy"}).select("pair_id", "distance")


def hamming_best_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_distances(_pairs(spark, data_dir), "left_word", "right_word",
                          {"distance": "best"}).select("pair_id", "distance")


def word_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = _pairs(spark, data_dir)
    out = with_distances(pairs, "left_word", "right_word",
                         {"equal": "equal", "sliding": "sliding", "legacy": "legacy", "best": "best"})
    return out.select("pair_id", F.length("left_word").cast("int").alias("len_left"),
                      F.length("right_word").cast("int").alias("len_right"),
                      "equal", "sliding", "legacy", "best")
