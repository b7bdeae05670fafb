"""Connected components of a table of links, by passing on the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cinelex.session import checkpoint_root


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(id, label) for every end of ``links`` (a, b): the smallest id that it reaches.

    Each round takes the smallest label among neighbours and then the label of
    that label, so chains shorten by half and more.
    """
    checkpoint_root(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("label")).checkpoint()
    while True:
        near = (both.join(labels, both["b"] == labels["id"]).groupBy(F.col("a").alias("id"))
                .agg(F.min("label").alias("near")))
        closer = labels.join(near, "id").select("id", "label", F.least("label", "near").alias("next"))
        jump = closer.select(F.col("id").alias("via"), F.col("next").alias("beyond"))
        moved = (closer.join(jump, closer["next"] == jump["via"])
                 .select("id", F.least("next", "beyond").alias("label"),
                         (F.least("next", "beyond") < F.col("label")).alias("moved")).checkpoint())
        labels = moved.select("id", "label")
        if moved.where("moved").isEmpty():
            return labels
