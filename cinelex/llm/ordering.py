"""Running totals over a whole table in a random but repeatable order.

A window over a whole group would put the group on one task.  Here every row
gets a hash-random place, places are cut into ranges, and a row's running total
is the sum of all earlier ranges plus the total inside its own: the first is a
small table, the second a window over one range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 4096
_RANGE, _BEFORE = "__range", "__before"


def random_place(seed: int, *cols: str) -> Column:
    """A repeatable random number in [0, 1) from the values of ``cols``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(1 << 53))


def running_total(df: DataFrame, place: str, order: list[str], amount: str, total: str, whole: str,
                  group: str | None = None, of_group: DataFrame | None = None) -> DataFrame:
    """Add ``total``, the sum of ``amount`` over the rows before this one, and ``whole``, over all.

    Rows run by ``place`` (in [0, 1]) and then by ``order``, within ``group`` if
    one is given; a null group is a group of its own.  Rows that tie in all of
    these are interchangeable.  ``of_group`` holds further columns for each
    group; they ride along with the small table of ranges, so that a large
    group never has to meet its row in one task.
    """
    keys = [group] if group else []
    ranged = df.withColumn(_RANGE, F.least((F.col(place) * RANGES).cast("int"), F.lit(RANGES - 1)))
    sums = ranged.groupBy(*keys, _RANGE).agg(F.sum(amount).alias("__sum"))
    earlier = (Window.partitionBy(*keys).orderBy(_RANGE)
               .rowsBetween(Window.unboundedPreceding, -1))
    before = sums.select(*keys, _RANGE, F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias(_BEFORE),
                         F.sum("__sum").over(Window.partitionBy(*keys)).alias(whole))
    if of_group is not None:
        more = of_group.withColumnRenamed(group, "__group")
        before = before.join(more, before[group].eqNullSafe(more["__group"])).drop("__group")
    before = before.withColumnsRenamed({name: f"__{name}" for name in [*keys, _RANGE]})
    match = ranged[_RANGE] == before[f"__{_RANGE}"]
    if group:
        match = match & ranged[group].eqNullSafe(before[f"__{group}"])
    within = (Window.partitionBy(*keys, _RANGE).orderBy(place, *order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.join(before, match)
            .withColumn(total, F.col(_BEFORE) + F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .drop(_RANGE, _BEFORE, *(f"__{name}" for name in [*keys, _RANGE])))
