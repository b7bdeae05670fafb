"""Ragged ``;``-separated word rows: reading, and a columnar round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def scan_word_rows(lines: DataFrame) -> DataFrame:
    """Split each line on ``;`` after removing its trailing run of ``;``.

    Inner empty fields stay as empty strings; an empty line gives ``['']``.
    """
    words = F.split(F.regexp_replace(F.col("line"), r";+\z", ""), ";", -1)
    return lines.select("line_id", words.alias("words")).withColumn(
        "n_words", F.size("words").cast("int"))


def save_word_rows(rows: DataFrame, path: str) -> None:
    """Save word rows as Parquet (an ``array<string>`` column), replacing the folder."""
    rows.select("line_id", "words").write.mode("overwrite").parquet(path)


def load_word_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("line_id", "words")


def fingerprint(rows: DataFrame) -> tuple:
    """Order-independent (count, checksum) of word rows, for round-trip checks.

    The checksum is the exact sum of per-row 64-bit hashes, computed in one
    aggregation, so comparing two copies never collects either of them.
    """
    h = F.xxhash64(F.col("line_id"), F.col("words")).cast("decimal(38,0)")
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(h)).first())


def roundtrip(rows: DataFrame, path: str) -> DataFrame:
    """Save rows, read them back, and check that nothing changed."""
    spark = rows.sparkSession
    save_word_rows(rows, path)
    back = load_word_rows(spark, path)
    if fingerprint(rows.select("line_id", "words")) != fingerprint(back):
        raise ValueError(f"word rows read back from {path} differ from the rows written")
    return back
