"""The corpus operators applied to whole tables, one row per document or query.

Each function takes a session and the folder of the tables.  Tokenizer files
are found in the folder that TOKENIZER_DIR names unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelex.llm import (byte_bpe, grid_join, importance, middle_fill, mixing, piece_counts, quality_rules,
                         repeated_passages, secret_scan, sharding, shingle_join, token_shards, top_products)
from cinelex.llm.common import documents, word_count
from cinelex.session import run_folder
from cinelex.sources.tables import table_path


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str,
                        tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and the decoded bytes."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken", tokenizer_dir)
    decoded = byte_bpe.decode(byte_bpe.encode(documents(spark, data_dir), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def token_shards_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                            folder: str | None = None) -> DataFrame:
    """Write all documents as token shards and list each document as read from the files."""
    folder = folder or run_folder(spark, "token-shards")
    token_shards.write_shards(documents(spark, data_dir),
                              _tokenizer("byte_bpe_50k.json", tokenizer_dir), folder)
    return token_shards.read_shards(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts by pattern, and all spans as ``kind:start:end``."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    return secret_scan.scan(documents(spark, data_dir)).select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.KINDS),
        F.sha2(joined(of("assign", "access", "hex")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def piece_token_counts(spark: SparkSession, data_dir: str,
                       tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document under the unigram segmentation of a piece vocabulary."""
    pieces = piece_counts.read_pieces(_tokenizer("piece_bpe_32k.model", tokenizer_dir))
    return piece_counts.count_tokens(documents(spark, data_dir), pieces)


MIX_WEIGHTS = [1, 2, 3]


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mixture of all sources, weighted 1, 2, 3 in turn, takes of every document."""
    return mixing.mix(documents(spark, data_dir), word_count("text"), MIX_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
        "source", "copies")


def interleaved_shards(spark: SparkSession, data_dir: str, n_shards: int = 40) -> DataFrame:
    """Shard and slot of every document; ``size`` counts 16 bytes a row for its header.

    Shards hold equally many rows (law ``rows``), so adding a shard moves rows
    between the others and ``grown_shard`` is null.
    """
    return sharding.assign_shards(documents(spark, data_dir), n_shards).select(
        "doc_id", (F.col("size") + 16).alias("size"), "text_crc32", F.lit("rows").alias("law"), "shard",
        "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """The k highest inner products of each ``every``-th vector with all others.

    Components are turned into whole numbers, floor(256 x), so scores are exact.
    """
    vectors = (spark.read.parquet(table_path(data_dir, "embeddings"))
               .select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
               .where("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
               .withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256))))
    return top_products.top_k(vectors.where(F.col("vec_id") % every == 0), vectors, k)


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per document, how many lie in repeated 35-word passages, and a digest of the rest."""
    return repeated_passages.remove_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.assess(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "log_perplexity")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, by Jaccard similarity of 4-word shingles."""
    return shingle_join.link_components(documents(spark, data_dir))


def resembling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of every document against the benchmark texts, and the tenth that is drawn."""
    target = spark.read.parquet(table_path(data_dir, "benchmark"))
    return importance.resample(documents(spark, data_dir), target)


def middle_filling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document; digests of the result and of the text restored from it."""
    return middle_fill.rearrange(documents(spark, data_dir)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(middle_fill.original("output", "form").cast("binary"), 256).alias("restored_sha256"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates of every embedding, whatever its label; the first of each group is kept."""
    found = grid_join.near_duplicates(spark.read.parquet(table_path(data_dir, "embeddings")))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
