"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelex.session import ship_package
from cinelex.sources.tables import table_path

# Java and Python read this class alike: every byte but the six ASCII white-space ones.
WORD = r"[^\x20\x09-\x0D]+"
SLICE = 256


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the key and the text, as UTF-8 bytes; a null text counts as empty."""
    return docs.select(F.col(id_col).alias("key"),
                       F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))


def map_texts(texts: DataFrame, per_slice: Callable[[pa.Array, list[bytes]], pa.RecordBatch],
              schema: str) -> DataFrame:
    """Apply ``per_slice(keys, texts)`` to a few hundred rows at a time.

    Slices keep a worker's memory near the size of its longest texts, however
    many rows Spark puts into one Arrow batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                yield per_slice(part.column("key"), part.column("text").to_pylist())

    ship_package(texts.sparkSession)
    return texts.mapInArrow(run, schema)


def key_type(df: DataFrame, id_col: str) -> str:
    return df.select(F.col(id_col)).schema[0].dataType.simpleString()


def word_count(text: Column | str) -> Column:
    """Words of a text, separated by ASCII white space; null or blank: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
