"""Streaming and incremental jobs: restarts, replays and equality with the batch jobs."""

from __future__ import annotations

import os

import pytest

from cinelex.plans import ingest_jobs, text_jobs
from cinelex.streaming import ingest_stream, page_streams
from tests.compare import normalise


def _landing(spark, src_dir, dst_dir, name, parts):
    """Split a table into ``parts`` files under ``dst_dir/name.parquet/`` (a landing folder)."""
    df = spark.read.parquet(f"{src_dir}/{name}.parquet")
    key = df.columns[0]
    for i in range(parts):
        (df.where(f"pmod(hash({key}), {parts}) = {i}")
         .coalesce(1).write.mode("append").parquet(f"{dst_dir}/{name}.parquet"))


def _copy(spark, src_dir, dst_dir, name):
    spark.read.parquet(f"{src_dir}/{name}.parquet").write.parquet(f"{dst_dir}/{name}.parquet")


def test_page_streams_equal_batch_jobs(spark, odd_dir, scratch):
    land = os.path.join(scratch, "land")
    _landing(spark, odd_dir, land, "wiki_pages", 3)
    ratios_out, vocab_out = os.path.join(scratch, "ratios"), os.path.join(scratch, "vocab")
    ratios = page_streams.stream_paragraph_ratios(spark, land, ratios_out)
    assert normalise(ratios.collect()) == normalise(text_jobs.small_word_ratio(spark, odd_dir).collect())
    vocab = page_streams.stream_page_vocabulary(spark, land, vocab_out)
    assert normalise(vocab.collect()) == normalise(text_jobs.page_vocabulary(spark, odd_dir).collect())
    # A restart with no new files appends nothing.
    again = page_streams.stream_paragraph_ratios(spark, land, ratios_out)
    assert again.count() == ratios.count()


def test_stream_ingest_equals_batch_ingest(spark, odd_dir, scratch):
    land = os.path.join(scratch, "land")
    _landing(spark, odd_dir, land, "dat_lines", 4)
    out = os.path.join(scratch, "ingest")
    got = ingest_stream.stream_ingest_dat_lines(spark, land, out)
    got = ingest_stream.stream_ingest_dat_lines(spark, land, out)
    want = ingest_jobs.ingest_dat_files(spark, odd_dir, os.path.join(scratch, "batch"))
    assert normalise(got.collect()) == normalise(want.collect())
    assert spark.read.parquet(f"{out}/users").count() == spark.read.parquet(f"{scratch}/batch/users").count()
