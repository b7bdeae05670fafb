"""Cut a corpus into shards that each hold the mixture of the whole.

Rows are shuffled within their source by a seeded hash and get their fractional
rank there: the k-th of n rows lies at (k - 1/2) / n.  Sorted by that fraction
the sources interleave in proportion, so every stretch of the order, and with
it every shard, has each source's share to within a row or so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelex.llm.ordering import random_place, running_total
from cinelex.session import checkpoint_root


def assign_shards(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source", seed: int = 1) -> DataFrame:
    """Shard and slot of every row: one row per input row.

    Returns ``id_col``, ``source``, ``size`` (UTF-8 bytes of the text),
    ``text_crc32``, ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (0, 1, ... in
    each shard).  Shards differ by at most one row.  Null is a source of its
    own; a null text counts as empty; equal rows are placed one after another.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_col).alias("key"), F.col(source_col).alias("source"),
                       F.octet_length(text).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.lit(1).alias("one"))
    checkpoint_root(docs.sparkSession)
    shuffled = rows.withColumn("place", random_place(seed, "key", "text_crc32")).checkpoint()
    ties = ["key", "text_crc32", "size"]
    ranked = running_total(shuffled, "place", ties, "one", "rank", "n", "source")
    spread = ranked.withColumn("fraction", (F.col("rank") + 0.5) / F.col("n"))
    # Sources of equal length meet at equal fractions; the random place orders those.
    placed = running_total(spread, "fraction", ["place", "source", *ties], "one", "position", "rows")
    shard = F.expr(f"position * {n_shards} div rows")
    # The first position of a shard is the lowest one that maps to it.
    first = F.expr(f"(shard * rows + {n_shards - 1}) div {n_shards}")
    return (placed.withColumn("shard", shard)
            .select(F.col("key").alias(id_col), "source", "size", "text_crc32",
                    F.col("shard").cast("int").alias("shard"), (F.col("position") - first).alias("slot")))
