"""Word distances as Spark SQL expressions over code-point arrays.

All four distances compare words as stored (case-sensitive, positions in
Unicode code points) and are NULL when either word is NULL or empty.  For
words of different lengths the shorter word ``s`` is placed at every offset
``i = 0..d`` inside the longer word ``L`` (``d`` the length difference) and
``h_i`` counts the positions where they differ.

* equal   - Hamming distance; NULL unless the lengths are equal.
* sliding - mean of ``h_i`` over all placements (the documented distance).
* legacy  - ``acc = (acc + h_i) div 2`` from 0 over offsets ``0..d-1``; the
            plain Hamming distance for equal lengths.
* best    - ``d + min h_i``: best placement plus one per unmatched character.

They run inside the JVM as higher-order functions, so no row leaves Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

KINDS = ("equal", "sliding", "legacy", "best")

_MISMATCH = "size(filter(zip_with(`_s`, slice(`_L`, {i} + 1, `_ls`), (x, y) -> x != y), t -> t))"

_EXPRESSIONS = {
    "equal": ("CASE WHEN `_la` = `_lb` AND `_la` > 0 "
              "THEN size(filter(zip_with(`_ca`, `_cb`, (x, y) -> x != y), t -> t)) END"),
    "sliding": ("CASE WHEN `_la` > 0 AND `_lb` > 0 THEN "
                "aggregate(sequence(0, `_d`), 0, (acc, i) -> acc + " + _MISMATCH.format(i="i")
                + ") / (`_d` + 1) END"),
    "legacy": ("CASE WHEN `_la` > 0 AND `_lb` > 0 THEN CASE WHEN `_d` = 0 THEN "
               + _MISMATCH.format(i="0") + " ELSE aggregate(sequence(0, `_d` - 1), 0, "
               "(acc, i) -> cast((acc + " + _MISMATCH.format(i="i") + ") div 2 AS INT)) END END"),
    "best": ("CASE WHEN `_la` > 0 AND `_lb` > 0 THEN `_d` + array_min(transform(sequence(0, `_d`), "
             "i -> " + _MISMATCH.format(i="i") + ")) END"),
}

_TYPES = {"equal": "int", "sliding": "double", "legacy": "int", "best": "int"}

_HELPERS = ["_ca", "_cb", "_la", "_lb", "_s", "_L", "_ls", "_d"]


def code_points(col) -> "F.Column":
    """Array of the code points of a string, each as a one-character string."""
    return F.split(col, "", -1)


def with_distances(df: DataFrame, left: str, right: str, kinds: dict[str, str]) -> DataFrame:
    """Add distance columns between the words in ``left`` and ``right``.

    ``kinds`` maps an output column name to one of ``KINDS``.
    """
    staged = (df.withColumn("_ca", code_points(F.col(left)))
              .withColumn("_cb", code_points(F.col(right)))
              .withColumn("_la", F.length(F.col(left)))
              .withColumn("_lb", F.length(F.col(right))))
    staged = (staged
              .withColumn("_s", F.when(F.col("_la") <= F.col("_lb"), F.col("_ca")).otherwise(F.col("_cb")))
              .withColumn("_L", F.when(F.col("_la") <= F.col("_lb"), F.col("_cb")).otherwise(F.col("_ca")))
              .withColumn("_ls", F.least("_la", "_lb"))
              .withColumn("_d", F.abs(F.col("_la") - F.col("_lb"))))
    for out, kind in kinds.items():
        staged = staged.withColumn(out, F.expr(_EXPRESSIONS[kind]).cast(_TYPES[kind]))
    return staged.drop(*_HELPERS)
