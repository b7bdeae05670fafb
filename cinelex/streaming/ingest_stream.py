"""Validation of raw ``.dat`` lines as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelex.plans.ingest_jobs import write_ingest
from cinelex.session import run_folder
from cinelex.sources import dat_files as D
from cinelex.sources import tables as T
from cinelex.streaming.sources import read_or_empty, run_to_end, table_stream

LINES_SCHEMA = "line_id bigint, file_name string, line string"


def stream_ingest_dat_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Append typed rows, quarantined lines and verdicts per micro-batch, exactly once."""
    out_dir = out_dir or run_folder(spark, "stream_ingest_dat_lines")
    lines = table_stream(spark, data_dir, T.DAT_LINES, LINES_SCHEMA, files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        validated = D.validate_lines(batch).persist()
        write_ingest(validated, out_dir, f"/batch={batch_id}")
        validated.unpersist()

    query = (lines.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)
    return (read_or_empty(spark, f"{out_dir}/verdicts",
                          "line_id bigint, file_name string, valid boolean, batch long")
            .select("line_id", "file_name", "valid"))
