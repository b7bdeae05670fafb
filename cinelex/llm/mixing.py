"""Mix sources to target weights by taking whole documents in a random order.

Every document gets a repeatable random place within its source, and a running
total of sizes in that order.  A source whose target exceeds its size is first
taken whole as often as it fits; the rest of its budget is cut out of the
running total, so the mix of every source ends within half a document of its
target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelex.llm.ordering import random_place, running_total
from cinelex.session import checkpoint_root

MOST_EPOCHS = 3


def targets(sizes: DataFrame, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to a table of sources (``source_size``, ``weight``).

    The targets share the total size by weight.  None exceeds ``most_epochs``
    times its source; what such sources leave is shared by the others, again by
    weight.  So there is one level that every uncapped source gets times its
    weight, and sources are capped in ascending order of cap / weight.
    """
    cap = F.col("source_size") * F.lit(float(most_epochs))
    order = Window.orderBy((cap / F.col("weight")).asc(), "weight")
    everything = Window.partitionBy()
    before, onward = (order.rowsBetween(Window.unboundedPreceding, -1),
                      order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # The level if the sources before this one were capped: it rises up to the
    # last source that has to be, and falls after it.
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    highest = F.max("__level").over(everything)
    return (sizes.withColumn("__level", level)
            .withColumn("target", F.least(cap, highest * F.col("weight"))).drop("__level"))


def cyclic_weights(sources: DataFrame, weights: list[int]) -> DataFrame:
    """Give the sources the weights in turn, by name (code points), the null source last."""
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))


def mix(docs: DataFrame, size: Column, weights: list[int], id_col: str = "doc_id",
        source_col: str = "source", most_epochs: float = MOST_EPOCHS, seed: int = 1) -> DataFrame:
    """How often each document goes into the mix: one row per input row.

    Returns ``id_col``, ``source``, ``size``, ``source_size``, ``target`` and
    ``copies``.  Null is a source of its own; a null ``size`` counts as 0, and a
    document of size 0 is taken like its neighbours.  Equal rows may differ in
    ``copies`` by one.
    """
    sized = docs.select(F.col(id_col).alias("key"), F.col(source_col).alias("source"),
                        F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    checkpoint_root(docs.sparkSession)
    placed = sized.withColumn("place", random_place(seed, "key", "size")).checkpoint()
    sources = cyclic_weights(placed.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    joined = running_total(placed, "place", ["key", "size"], "size", "start", "whole", "source",
                           targets(sources, most_epochs))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    rest = F.col("target") - epochs * F.col("source_size")
    # A document on the cut is taken if most of it lies inside the budget.
    inside = F.col("start") + F.col("size") / 2 < rest
    return joined.select(F.col("key").alias(id_col), "source", "size", "source_size", "target",
                         (epochs + inside.cast("int")).cast("int").alias("copies"))


def repeat_documents(docs: DataFrame, size: Column, weights: list[int], id_col: str = "doc_id",
                     **options) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its ``copies``, with its own columns.

    Keys must be unique; rows without a key are left out.
    """
    copies = mix(docs, size, weights, id_col, **options).where("copies > 0").select(
        F.col(id_col).alias("__key"), F.explode(F.sequence(F.lit(1), "copies")).alias("__copy"))
    return docs.join(copies, docs[id_col] == copies["__key"]).select(docs["*"])
