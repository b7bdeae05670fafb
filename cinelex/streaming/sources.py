"""Streaming readers for tables that land as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinelex.session import _fs, path_exists
from cinelex.sources.tables import table_path


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: StructType | str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` in ``data_dir`` as they land.

    A table stored as a folder of part files is streamed as that folder; a
    table stored as one ``name.parquet`` file is picked out of ``data_dir``
    with a file-name filter.  ``files_per_trigger`` bounds each
    micro-batch; by default one takes all files that have landed.
    """
    path = table_path(data_dir, name)
    fs, hpath = _fs(spark, path)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet output folder, or an empty table when nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
