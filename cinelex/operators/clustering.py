"""String k-means over a weighted vocabulary ``(word, freq)``.

A round has three steps, each a Spark job:

1. **Assign** - every word goes to its nearest centre.  The K centres travel
   with the task closure (their size is bounded by K, never by the data) and
   a NumPy kernel in ``mapInPandas`` compares a whole batch of words with
   them; there is no cross join of words and centres.
2. **Update** - the character-stride rule: sort a cluster's members by word,
   repeat each ``freq`` times, concatenate into S and keep the characters at
   0, n, 2n, ... (n = Σ freq).  S is never built.  Each word owns the span
   ``[off, off + freq·len)`` of S, where ``off`` is a prefix sum in word
   order; only the few words whose span holds a multiple of n emit a
   character.  The prefix sum is computed per (cluster, word prefix) bucket
   plus the bucket's offset, so one huge cluster is spread over many tasks.
3. **Shift** - mean distance between old and new centres, paired by
   cluster id, computed from the K centre pairs.

Only the K centre strings come back to the driver each round.  The
vocabulary is checkpointed once to the session's checkpoint folder, so the
loop's lineage stays one step deep and survives lost executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from cinelex.functions import word_kernel
from cinelex.session import checkpoint_root, ship_package, spread

ASSIGNMENT_SCHEMA = StructType([
    StructField("word", StringType()), StructField("freq", LongType()),
    StructField("cluster_id", IntegerType()), StructField("centre", StringType()),
    StructField("distance", DoubleType())])

STRIDE = "stride"
PER_LETTER = "per_letter"


def sample_centres(vocabulary: DataFrame, k: int, seed: int = 1) -> DataFrame:
    """K distinct words ordered by md5('seed:word'), then word; ids 0..K-1.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k followed by a
    merge of at most k rows per task.
    """
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("word")))
    picked = (vocabulary.select("word").distinct()
              .select("word", key.alias("h")).orderBy("h", "word").limit(k))
    order = Window.orderBy("h", "word")
    return picked.select((F.row_number().over(order) - 1).cast("int").alias("cluster_id"),
                         F.col("word").alias("centre"))


def centres_list(centres: DataFrame) -> list[str]:
    """Centre strings indexed by cluster id (K rows reach the driver)."""
    rows = sorted(centres.select("cluster_id", "centre").collect())
    return [r["centre"] for r in rows]


# Largest total size of centre strings shipped with each task's closure.
MAX_CENTRE_BYTES = 16 << 20


def _centre_blocks(centres: list[str], limit: int) -> list[tuple[int, list[str]]]:
    """Consecutive blocks of centres, each at most ``limit`` bytes (first id, centres)."""
    blocks, start, size = [], 0, 0
    for i, c in enumerate(centres):
        n = len(c.encode("utf-8"))
        if i > start and size + n > limit:
            blocks.append((start, centres[start:i]))
            start, size = i, 0
        size += n
    blocks.append((start, centres[start:]))
    return blocks


def _closer(best: DataFrame, centres: list[str], first_id: int, distance: str) -> DataFrame:
    """``best`` with each word moved to one of ``centres`` where that is strictly nearer."""
    def kernel(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            ids, dist = word_kernel.nearest(pdf["word"].tolist(), centres, distance)
            keep = (pdf["distance"] <= dist).to_numpy()
            pdf["cluster_id"] = pdf["cluster_id"].where(keep, ids + first_id).astype("int32")
            pdf["centre"] = pdf["centre"].where(keep, [centres[i] for i in ids])
            pdf["distance"] = pdf["distance"].where(keep, dist)
            yield pdf

    return best.mapInPandas(kernel, ASSIGNMENT_SCHEMA)


def assign(vocabulary: DataFrame, centres: list[str], distance: str = "sliding",
           max_centre_bytes: int = MAX_CENTRE_BYTES) -> DataFrame:
    """Nearest centre of every word (ties to the lowest id) with the distance.

    The centres travel with the task closures in blocks of ``max_centre_bytes``.
    Each block is one narrow step that passes on the nearest centre so far, so
    any number of centres takes one pass over the words and no shuffle.
    """
    if not centres:
        return vocabulary.sparkSession.createDataFrame([], ASSIGNMENT_SCHEMA)
    ship_package(vocabulary.sparkSession)
    best = vocabulary.select("word", F.col("freq").cast("bigint").alias("freq"),
                             F.lit(-1).alias("cluster_id"), F.lit("").alias("centre"),
                             F.lit(float("inf")).alias("distance"))
    for first_id, block in _centre_blocks(list(centres), max_centre_bytes):
        best = _closer(best, block, first_id, distance)
    return best


def stride_centres(assignment: DataFrame, prefix_len: int = 2) -> DataFrame:
    """New centre per non-empty cluster by the character-stride rule.

    Returns ``(cluster_id, n, centre)``.
    """
    a = assignment.select("cluster_id", "word", "freq",
                          F.length("word").cast("long").alias("len"))
    a = a.withColumn("span", F.col("freq") * F.col("len")).withColumn(
        "bucket", F.substring("word", 1, prefix_len))
    buckets = a.groupBy("cluster_id", "bucket").agg(
        F.sum("span").alias("b_span"), F.sum("freq").alias("b_freq"))
    before = Window.partitionBy("cluster_id").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy("cluster_id")
    buckets = buckets.select(
        "cluster_id", "bucket",
        F.coalesce(F.sum("b_span").over(before), F.lit(0)).alias("b_off"),
        F.sum("b_freq").over(whole).alias("n"))
    in_bucket = Window.partitionBy("cluster_id", "bucket").orderBy("word").rowsBetween(
        Window.unboundedPreceding, -1)
    spans = (a.join(buckets, ["cluster_id", "bucket"])
             .withColumn("off", F.col("b_off") + F.coalesce(F.sum("span").over(in_bucket), F.lit(0))))
    # Multiples k·n that fall inside [off, off + span).
    first_k = F.expr("CAST((off + n - 1) DIV n AS BIGINT)")
    last_k = F.expr("CAST((off + span - 1) DIV n AS BIGINT)")
    picks = (spans.withColumn("k_lo", first_k).withColumn("k_hi", last_k)
             .where(F.col("k_lo") <= F.col("k_hi"))
             .select("cluster_id", "word", "len", "off", "n",
                     F.explode(F.sequence("k_lo", "k_hi")).alias("k")))
    picks = picks.select(
        "cluster_id", "n", "k",
        F.substr("word", (F.pmod(F.col("k") * F.col("n") - F.col("off"), F.col("len")) + 1).cast("int"),
                 F.lit(1)).alias("ch"))
    ordered = F.array_sort(F.collect_list(F.struct("k", "ch")))
    return (picks.groupBy("cluster_id").agg(F.first("n").alias("n"), ordered.alias("chars"))
            .select(F.col("cluster_id").cast("int").alias("cluster_id"),
                    F.col("n").cast("bigint").alias("n"),
                    F.array_join(F.transform("chars", lambda c: c["ch"]), "").alias("centre")))


def per_letter_centres(assignment: DataFrame) -> DataFrame:
    """New centre per non-empty cluster built letter by letter.

    The centre's length is the freq-weighted most common member length (ties
    to the shorter); its j-th letter is the freq-weighted most common j-th
    letter among members long enough to have it (ties to the lowest code point).
    Returns ``(cluster_id, n, centre)``.
    """
    a = assignment.select("cluster_id", "word", "freq")
    lengths = (a.groupBy("cluster_id", F.length("word").alias("len"))
               .agg(F.sum("freq").alias("w"))
               .groupBy("cluster_id").agg(
                   F.min(F.struct((-F.col("w")).alias("nw"), F.col("len").alias("len"))).alias("b"),
                   F.sum("w").alias("n"))
               .select("cluster_id", "n", F.col("b.len").alias("len")))
    letters = (a.select("cluster_id", "freq", F.posexplode(F.split("word", "", -1)).alias("j", "ch"))
               .groupBy("cluster_id", "j", "ch").agg(F.sum("freq").alias("w"))
               .groupBy("cluster_id", "j").agg(
                   F.min(F.struct((-F.col("w")).alias("nw"), F.col("ch").alias("ch"))).alias("b"))
               .select("cluster_id", "j", F.col("b.ch").alias("ch")))
    kept = letters.join(lengths, "cluster_id").where(F.col("j") < F.col("len"))
    ordered = F.array_sort(F.collect_list(F.struct("j", "ch")))
    return (kept.groupBy("cluster_id").agg(F.first("n").alias("n"), ordered.alias("chars"))
            .select(F.col("cluster_id").cast("int").alias("cluster_id"),
                    F.col("n").cast("bigint").alias("n"),
                    F.array_join(F.transform("chars", lambda c: c["ch"]), "").alias("centre")))


CENTRE_RULES = {STRIDE: stride_centres, PER_LETTER: per_letter_centres}


def centre_shift(old: list[str], new: list[str], distance: str = "sliding") -> float:
    """Mean distance between old and new centres paired by cluster id."""
    if not old:
        return 0.0
    return sum(word_kernel.pair_distance(o, n, distance) for o, n in zip(old, new)) / len(old)


def updated_centres(assignment: DataFrame, old: list[str], rule: str = STRIDE,
                    sizes: dict | None = None) -> list[str]:
    """New centre list: a cluster without members keeps its old centre.

    ``sizes``, when given, receives the token count n of each non-empty cluster.
    """
    rows = CENTRE_RULES[rule](assignment).select("cluster_id", "n", "centre").collect()
    new = list(old)
    for r in rows:
        new[r["cluster_id"]] = r["centre"]
        if sizes is not None:
            sizes[r["cluster_id"]] = r["n"]
    return new


@dataclass
class KMeansRun:
    """Outcome of a k-means run.

    ``assignment`` holds the last round's assignment under the centres that
    entered it; ``model`` the centres computed from that round.
    """
    assignment: DataFrame
    entering: list[str]
    model: list[str]
    rounds: int
    shifts: list[float] = field(default_factory=list)
    history: list[tuple[int, float, int, float]] = field(default_factory=list)


def checkpointed_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """The vocabulary written once to the checkpoint folder (flat lineage).

    It is spread over the cores first: every round compares each word with
    all K centres, so the work per word is large even when the table is small.
    """
    checkpoint_root(vocabulary.sparkSession)
    return spread(vocabulary.select("word", "freq")).checkpoint(eager=True)


def kmeans(vocabulary: DataFrame, k: int, epsilon: float, max_rounds: int = 40, seed: int = 1,
           distance: str = "sliding", rule: str = STRIDE,
           initial: list[str] | None = None) -> KMeansRun:
    """Run rounds while the shift exceeds ``epsilon`` (at least one, at most ``max_rounds``)."""
    centres = list(initial) if initial is not None else centres_list(sample_centres(vocabulary, k, seed))
    previous = None
    shifts: list[float] = []
    history: list[tuple[int, float, int, float]] = []
    rounds = 0
    while True:
        rounds += 1
        current = assign(vocabulary, centres, distance).persist(StorageLevel.MEMORY_AND_DISK)
        sizes: dict = {}
        new = updated_centres(current, centres, rule, sizes)
        if previous is not None:
            previous.unpersist()
        previous = current
        shifts.append(centre_shift(centres, new, distance))
        total = sum(sizes.values())
        history.append((rounds, shifts[-1], len(sizes), max(sizes.values()) / total if total else 0.0))
        if shifts[-1] <= epsilon or rounds >= max_rounds:
            return KMeansRun(current, centres, new, rounds, shifts, history)
        centres = new


def cluster_summary(assignment: DataFrame) -> DataFrame:
    """Per cluster: centre, distinct words, tokens, share of tokens, longest word."""
    longest = F.min(F.struct((-F.length("word")).alias("nl"), F.col("word").alias("word")))
    per = assignment.groupBy("cluster_id").agg(
        F.first("centre").alias("centre"),
        F.count(F.lit(1)).cast("bigint").alias("n_words"),
        F.sum("freq").cast("bigint").alias("n_tokens"),
        longest.alias("lw"))
    total = F.sum("n_tokens").over(Window.partitionBy())
    return per.select("cluster_id", "centre", "n_words", "n_tokens",
                      (F.col("n_tokens") / total).alias("share"),
                      F.col("lw.word").alias("longest_word"))


def cluster_lines(assignment: DataFrame, prefix_len: int = 2) -> DataFrame:
    """One text line per cluster: centre, a tab, then its sorted member words.

    Members are first joined per (cluster, word prefix) in parallel; only the
    pre-joined pieces of a cluster meet in one task to form its line.
    """
    pieces = (assignment.select("cluster_id", "centre", "word",
                                F.substring("word", 1, prefix_len).alias("bucket"))
              .groupBy("cluster_id", "centre", "bucket")
              .agg(F.array_join(F.sort_array(F.collect_list("word")), " ").alias("piece")))
    lines = (pieces.groupBy("cluster_id", "centre")
             .agg(F.sort_array(F.collect_list(F.struct("bucket", "piece"))).alias("p")))
    body = F.array_join(F.transform("p", lambda x: x["piece"]), " ")
    return lines.select("cluster_id", F.concat(F.col("centre"), F.lit("\t"), body).alias("line"))


def compare_settings(clusters: DataFrame, section_words: DataFrame) -> DataFrame:
    """Per (k, epsilon): clusters with words, the largest one's token share, and section match.

    Section match is the share of token pairs of one section that share a
    cluster, divided by that share among all token pairs.  Pairs are counted
    from group sizes, never listed.  NULL where either share is undefined or 0.
    """
    setting = ["k", "epsilon"]

    def pairs(n: Column) -> Column:
        return n.cast("double") * (n - 1) / 2

    def same_share(sizes: DataFrame, *place: str) -> DataFrame:
        per_place = sizes.groupBy(*setting, *place).agg(
            F.sum(pairs(F.col("n"))).alias("same"), pairs(F.sum("n")).alias("all"))
        return per_place.groupBy(*setting).agg(F.try_divide(F.sum("same"), F.sum("all")).alias("share"))

    sizes = clusters.groupBy(*setting, "cluster_id").agg(F.sum("freq").alias("tokens"))
    report = sizes.groupBy(*setting).agg(
        F.count(F.lit(1)).alias("n_clusters"), (F.max("tokens") / F.sum("tokens")).alias("largest_share"))
    placed = (section_words.join(clusters.select(*setting, "cluster_id", "word"), "word")
              .groupBy(*setting, "cluster_id", "page_id", "section_no").agg(F.sum("n").alias("n")))
    near = same_share(placed, "page_id", "section_no").withColumnRenamed("share", "near")
    anywhere = same_share(placed.groupBy(*setting, "cluster_id").agg(F.sum("n").alias("n")))
    return (report.join(near, setting, "left").join(anywhere, setting, "left")
            .select(*setting, "n_clusters", "largest_share",
                    F.try_divide("near", "share").alias("section_match")))
