"""From raw documents to token ids: the corpus operators as stages of one job.

Every stage takes (spark, docs, data_dir) and works on all that the stage before
it kept.  All but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelex.llm import byte_bpe, mixing, quality_rules, secret_scan, shingle_join
from cinelex.llm.common import documents, word_count
from cinelex.session import run_folder, shuffles_freed_early

WEIGHTS = [1, 2, 3]


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    kept = quality_rules.assess(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    first = shingle_join.link_components(docs, words=5, alike=0.8).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def blank_out_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark; the rest of each text stays."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents of each source up to its target, short sources several times."""
    return mixing.repeat_documents(docs, word_count("text"), WEIGHTS)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document in the mix."""
    return byte_bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("secrets", blank_out_secrets),
    ("source mixture", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each is written before the next reads it."""
    folder, docs = run_folder(spark, "corpus-pipeline"), documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        with shuffles_freed_early(spark):
            stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
