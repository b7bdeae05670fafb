"""Correlation of having an occupation with favouring a genre.

Every correlation here is Pearson's r of two 0/1 flags, which depends only on
four counts: n pairs, a = Σx, b = Σy and c = Σxy.  A whole grid of
(occupation, genre) cells therefore needs one contingency table of users by
(occupation, favourite genre) — a few hundred rows — instead of one join and
three passes per cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cinelex.session import checkpoint_root

DEFAULT_OCCUPATIONS = [2, 9, 10, 12, 15]
DEFAULT_GENRES = ["Children's", "Documentary", "Film-Noir", "Horror", "Sci-Fi"]

def pearson_from_counts(n: Column, a: Column, b: Column, c: Column) -> Column:
    """Pearson's r of two 0/1 flags from their counts; NULL if undefined."""
    n, a, b, c = (x.cast("double") for x in (n, a, b, c))
    return F.try_divide(n * c - a * b, F.sqrt(a * (n - a) * b * (n - b)))


def pearson_legacy_from_counts(n: Column, a: Column, b: Column, c: Column) -> Column:
    """The sum-centred variant: with m = n - 2, (c + m·a·b) / sqrt((a + m·a²)(b + m·b²))."""
    n, a, b, c = (x.cast("double") for x in (n, a, b, c))
    m = n - 2
    return F.try_divide(c + m * a * b, F.sqrt((a + m * a * a) * (b + m * b * b)))


def population(favourites: DataFrame) -> DataFrame:
    """Users with a favourite genre and a known occupation."""
    return favourites.where(F.col("occupation").isNotNull())


def indicator_pairs(favourites: DataFrame, occupation: int, genre: str) -> DataFrame:
    """One (x, y) pair per user: has the occupation, favours the genre."""
    return population(favourites).select(
        "user_id", (F.col("occupation") == occupation).alias("x"),
        (F.col("genre") == genre).alias("y"))


def flag_counts(pairs: DataFrame) -> DataFrame:
    """n, a, b and c of a table of Boolean pairs, in one aggregation."""
    def as_int(col: str) -> Column:
        return F.col(col).cast("int")
    return pairs.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.coalesce(F.sum(as_int("x")), F.lit(0)).cast("bigint").alias("a"),
        F.coalesce(F.sum(as_int("y")), F.lit(0)).cast("bigint").alias("b"),
        F.coalesce(F.sum(as_int("x") * as_int("y")), F.lit(0)).cast("bigint").alias("c"))


def pearson_binary(pairs: DataFrame) -> DataFrame:
    counts = flag_counts(pairs)
    return counts.select("n", "a", "b", "c", pearson_from_counts(
        F.col("n"), F.col("a"), F.col("b"), F.col("c")).alias("corr"))


def pearson_binary_legacy(pairs: DataFrame) -> DataFrame:
    counts = flag_counts(pairs)
    return counts.select("n", "a", "b", "c", pearson_legacy_from_counts(
        F.col("n"), F.col("a"), F.col("b"), F.col("c")).alias("value"))


def occupation_genre_grid(spark: SparkSession, favourites: DataFrame,
                          occupations: list[int], genres: list[str]) -> DataFrame:
    """n, a, b, c and r for every requested (occupation, genre) cell.

    Margins and n cover the whole population, not only the requested codes.
    The requested cells are a parameter table; they meet the counts through
    equi-joins on small aggregates.
    """
    # The contingency table is tiny (occupations × genres) but feeds four
    # branches; checkpointing it runs the favourites pipeline once.
    checkpoint_root(spark)
    cells = (population(favourites).groupBy("occupation", "genre")
             .agg(F.count(F.lit(1)).cast("bigint").alias("c"))).checkpoint(eager=True)
    occ_margin = cells.groupBy("occupation").agg(F.sum("c").alias("a"))
    genre_margin = cells.groupBy("genre").agg(F.sum("c").alias("b"))
    n_all = cells.agg(F.coalesce(F.sum("c"), F.lit(0))).scalar()
    wanted = spark.createDataFrame(
        [(int(o), str(g)) for o in occupations for g in genres],
        "occupation int, genre string")
    grid = (wanted.join(cells, ["occupation", "genre"], "left")
            .join(occ_margin, "occupation", "left")
            .join(genre_margin, "genre", "left"))
    z = F.lit(0)
    grid = grid.select(
        "occupation", "genre",
        n_all.cast("bigint").alias("n"),
        F.coalesce("a", z).cast("bigint").alias("a"),
        F.coalesce("b", z).cast("bigint").alias("b"),
        F.coalesce("c", z).cast("bigint").alias("c"))
    return grid.withColumn("corr", pearson_from_counts(
        F.col("n"), F.col("a"), F.col("b"), F.col("c")))
