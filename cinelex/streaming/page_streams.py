"""Page-text jobs fed by a stream of fetched pages.

Pages are processed in arrival order; a late page (older fetch time) is
treated like any other, since no result depends on fetch time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelex.operators import pages as P
from cinelex.session import run_folder
from cinelex.sources import tables as T
from cinelex.streaming.sources import read_or_empty, run_to_end, table_stream

PAGES_SCHEMA = "page_id bigint, url string, fetched_at timestamp, html string"


def stream_paragraph_ratios(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Append each paragraph's small-word ratio to a Parquet sink exactly once.

    The file sink commits each micro-batch in its metadata log, so readers
    never see the files of a batch that failed and was replayed.
    """
    out_dir = out_dir or run_folder(spark, "stream_paragraph_ratios")
    pages = table_stream(spark, data_dir, T.WIKI_PAGES, PAGES_SCHEMA, files_per_trigger)
    ratios = P.small_word_ratio(P.html_paragraphs(pages))
    query = (ratios.writeStream.format("parquet").option("path", f"{out_dir}/ratios")
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)
    return read_or_empty(spark, f"{out_dir}/ratios",
                         "page_id bigint, para_no int, n_words int, n_small int, ratio double")


def stream_page_vocabulary(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Running word frequencies, kept in the streaming state and published after each batch."""
    out_dir = out_dir or run_folder(spark, "stream_page_vocabulary")
    pages = table_stream(spark, data_dir, T.WIKI_PAGES, PAGES_SCHEMA, files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/vocabulary")

    query = (P.page_vocabulary(pages).writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)
    return read_or_empty(spark, f"{out_dir}/vocabulary", "word string, freq bigint")
