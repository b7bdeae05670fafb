"""Raw text files as line tables, in the shape that the line parsers take."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from cinelex.sources.dat_files import FIELD_COUNT


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """The lines of a text file or folder; LF, CR and CR LF end a line.

    Older ratings files are Latin-1: pass ``encoding="ISO-8859-1"`` for those.
    """
    raw = spark.read.text(path)
    if encoding.upper() == "UTF-8":
        return raw.select(F.col("value").alias("line"))
    return raw.select(F.decode(F.col("value").cast("binary"), encoding).alias("line"))


def numbered(lines: DataFrame) -> DataFrame:
    """Lines with a unique ``line_id`` that increases within each file."""
    return lines.select(F.monotonically_increasing_id().alias("line_id"), "*")


def read_dat_files(spark: SparkSession, folder: str, encoding: str = "UTF-8") -> DataFrame:
    """``users.dat``, ``movies.dat`` and ``ratings.dat`` of a folder as (line_id, file_name, line)."""
    files = [read_lines(spark, f"{folder.rstrip('/')}/{name}", encoding)
             .select(F.lit(name).alias("file_name"), "line") for name in FIELD_COUNT]
    return numbered(reduce(DataFrame.unionAll, files))
