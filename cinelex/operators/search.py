"""A search index over page text with BM25 ranking.

The index is two tables: ``postings`` holds what each term adds to the score of
each page, sorted by term, so a search reads only the files of its terms;
``terms`` holds the pages per term and its tenth highest contribution.

A search with common terms matches much of the index, so matches never travel.  The
postings are dealt into blocks of pages, each block scores every search in memory,
and only its best pages are passed on.  A page among the best ten scores at least the
tenth contribution of any of the search's terms, which rules out most blocks' pages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cinelex.functions.numbering import numbered
from cinelex.functions.text import letter_words
from cinelex.operators.pages import html_words
from cinelex.session import checkpoint_root, ship_package
from cinelex.sources import sinks

SATURATION, LENGTH_SHARE = 1.2, 0.75
BEST = 10
SLACK = 1e-9
BLOCK_POSTINGS, BLOCK_SEARCHES = 1 << 21, 1 << 17  # scored together in one task


def title_terms(url: Column) -> Column:
    """Distinct terms of an article's title: the url after its last '/', '_' read as a space."""
    title = F.replace(F.substring_index(url, "/", -1), F.lit("_"), F.lit(" "))
    return F.array_distinct(F.transform(letter_words(title), F.lower))


def build_index(pages: DataFrame, folder: str) -> None:
    """Index the words of all pages (page_id, html), in lower case; pages without words are no documents."""
    checkpoint_root(pages.sparkSession)
    counts = (html_words(pages).groupBy("page_id", F.lower("word").alias("term"))
              .agg(F.count(F.lit(1)).alias("times")).checkpoint())
    lengths = counts.groupBy("page_id").agg(F.sum("times").alias("length"))
    n, mean = lengths.agg(F.count(F.lit(1)), F.avg("length")).first()
    pages_with = counts.groupBy("term").agg(F.count(F.lit(1)).alias("n_pages"))
    rarity = F.log(1 + (n - F.col("n_pages") + 0.5) / (F.col("n_pages") + 0.5))
    long = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean)
    adds = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * long)
    postings = (counts.join(lengths, "page_id").join(pages_with, "term").select("term", "page_id", adds.alias("adds"))
                .repartitionByRange("term", "page_id").sortWithinPartitions("term", "page_id"))
    sinks.write_table(postings, f"{folder}/postings")
    written = sinks.read_table(pages.sparkSession, f"{folder}/postings")
    best = Window.partitionBy("term").orderBy(F.desc("adds"))
    top = written.withColumn("place", F.row_number().over(best)).where(F.col("place") <= BEST)
    limits = top.groupBy("term").agg(
        F.coalesce(F.max(F.when(F.col("place") == BEST, F.col("adds"))), F.lit(0.0)).alias("tenth"))
    sinks.write_table(pages_with.join(limits, "term"), f"{folder}/terms")


def _best_of_block(postings: pa.Table, searches: pa.Table) -> pa.Table:
    """The best pages of some ``postings`` (number, page_id, adds) for each of ``searches`` (search, numbers, least)."""
    postings, searches = postings.sort_by("number"), searches.combine_chunks()
    pages, place = np.unique(postings["page_id"].to_numpy(), return_inverse=True)
    adds, listed = postings["adds"].to_numpy(), postings["number"].to_numpy()
    numbers = pa.concat_arrays(searches["numbers"].chunks) if len(searches) else pa.array([], pa.list_(pa.int64()))
    of_search = np.r_[0, np.cumsum(numbers.value_lengths().to_numpy())]
    starts, ends = (np.searchsorted(listed, numbers.flatten().to_numpy(), side).tolist() for side in ("left", "right"))
    found = []
    for at, least in enumerate(searches["least"].to_pylist()):
        parts = [slice(starts[i], ends[i]) for i in range(of_search[at], of_search[at + 1]) if starts[i] < ends[i]]
        if parts:
            scores = np.bincount(np.concatenate([place[part] for part in parts]), np.concatenate([adds[part] for part in parts]))
            hits = np.flatnonzero((scores > 0) & (scores >= least - SLACK))
            hits = hits[np.lexsort((hits, -np.round(scores[hits], 9)))[:BEST]]
            found.append((np.full(len(hits), at), pages[hits], scores[hits]))
    rows, best, scores = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64), pages[:0], adds[:0])
    return pa.table({"search": searches["search"].take(pa.array(rows)), "page_id": best, "score": scores})


def search(spark: SparkSession, folder: str, searches: DataFrame, key: str) -> DataFrame:
    """The best ten pages for each search, ``searches`` holding one row per ``key`` and distinct ``term``.

    Returns ``key``, rank, page_id and score, ties (to nine decimals) in order of page_id.
    """
    ship_package(spark)
    postings, terms = (sinks.read_table(spark, f"{folder}/{name}") for name in ("postings", "terms"))
    wanted = numbered(terms.join(searches.select("term").distinct(), "term"))
    asked = numbered(searches.join(wanted, "term").groupBy(key).agg(
        F.collect_list("number").alias("numbers"), F.max("tenth").alias("least")), "search")
    n_postings = wanted.agg(F.sum("n_pages")).first()[0] or 0
    blocks, groups = n_postings // BLOCK_POSTINGS + 1, asked.count() // BLOCK_SEARCHES + 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    offered = (postings.join(wanted.select("term", "number"), "term")
               .select("number", "page_id", "adds", F.pmod(F.hash("page_id"), F.lit(blocks)).alias("block"), every(groups).alias("group")))
    dealt = asked.select("search", "numbers", "least", every(blocks).alias("block"),
                         F.pmod("search", F.lit(groups)).cast("int").alias("group"))
    scores = (offered.groupBy("block", "group").cogroup(dealt.groupBy("block", "group"))
              .applyInArrow(_best_of_block, f"search long, page_id {dict(postings.dtypes)['page_id']}, score double"))
    order = Window.partitionBy("search").orderBy(F.desc(F.round("score", 9)), "page_id")
    return (scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)
            .join(asked.select("search", key), "search").select(key, "rank", "page_id", "score"))
