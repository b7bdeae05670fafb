"""Word-clustering queries: string k-means over the page vocabulary.

Defaults follow the documented settings: K = 10, epsilon 3, at most 40
rounds, seed 1, the sliding Hamming distance and the character-stride centre
rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cinelex.operators import clustering as C
from cinelex.operators import pages as P
from cinelex.session import path_exists, run_folder, spread
from cinelex.sources import sinks, tables as T
from cinelex.sources.word_rows import scan_word_rows

K, EPSILON, MAX_ROUNDS, SEED = 10, 3.0, 40, 1

# (K, epsilon) settings of the documented clustering sweep.
SWEEP_SETTINGS = [(3, 3.0), (5, 3.0), (10, 3.0), (20, 3.0), (50, 3.0), (300, 3.0),
                  (1000, 2.0), (2000, 2.0), (4000, 1.0)]


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page vocabulary, checkpointed once for the rounds that reuse it."""
    return C.checkpointed_vocabulary(P.page_vocabulary(spread(T.wiki_pages(spark, data_dir))))


def sample_centres(spark: SparkSession, data_dir: str, k: int = K, seed: int = SEED) -> DataFrame:
    return C.sample_centres(P.page_vocabulary(spread(T.wiki_pages(spark, data_dir))), k, seed)


def _first_round(spark: SparkSession, data_dir: str, k: int = K, seed: int = SEED):
    vocab = vocabulary(spark, data_dir)
    centres = C.centres_list(C.sample_centres(vocab, k, seed))
    return vocab, centres, C.assign(vocab, centres)


def nearest_centre(spark: SparkSession, data_dir: str, k: int = K, seed: int = SEED) -> DataFrame:
    _, _, assignment = _first_round(spark, data_dir, k, seed)
    return assignment.select("word", "freq", "cluster_id", "distance")


def cluster_centres(spark: SparkSession, data_dir: str, k: int = K, seed: int = SEED) -> DataFrame:
    _, _, assignment = _first_round(spark, data_dir, k, seed)
    return C.stride_centres(assignment)


def centre_shift(spark: SparkSession, data_dir: str, k: int = K, seed: int = SEED) -> DataFrame:
    _, centres, assignment = _first_round(spark, data_dir, k, seed)
    new = C.updated_centres(assignment, centres)
    return spark.createDataFrame([(k, C.centre_shift(centres, new))], "k int, shift double")


def _kmeans(spark: SparkSession, data_dir: str, distance: str = "sliding", rule: str = C.STRIDE,
            k: int = K, epsilon: float = EPSILON) -> C.KMeansRun:
    return C.kmeans(vocabulary(spark, data_dir), k, epsilon, MAX_ROUNDS, SEED, distance, rule)


def _words(run: C.KMeansRun) -> DataFrame:
    return run.assignment.select("word", "cluster_id", "centre", "freq")


def kmeans_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return _words(_kmeans(spark, data_dir))


def kmeans_words_best_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    return _words(_kmeans(spark, data_dir, distance="best"))


def kmeans_words_legacy_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _words(_kmeans(spark, data_dir, distance="legacy"))


def per_letter_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means whose centres are built letter by letter (weighted mode per position)."""
    return _words(_kmeans(spark, data_dir, rule=C.PER_LETTER))


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cluster_summary(_kmeans(spark, data_dir).assignment)


def cluster_text_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one text line per cluster; returns the lines with their cluster id."""
    out_dir = out_dir or run_folder(spark, "cluster_text_export")
    sinks.write_table(C.cluster_lines(_kmeans(spark, data_dir).assignment), f"{out_dir}/table")
    lines = sinks.read_table(spark, f"{out_dir}/table")
    sinks.write_text_lines(lines, "line", f"{out_dir}/text")
    return lines


def kmeans_sweep(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 settings: list[tuple[int, float]] | None = None) -> DataFrame:
    """Run k-means for each (K, epsilon) and save each result in its own folder.

    The vocabulary is built once.  A setting whose folder is complete is not
    run again, so a stopped sweep resumes with the settings not yet written.
    """
    out_dir = out_dir or run_folder(spark, "kmeans_sweep")
    settings = settings or SWEEP_SETTINGS
    vocab = None
    for k, epsilon in settings:
        target = f"{out_dir}/k={k}/epsilon={float(epsilon)}"
        if path_exists(spark, f"{target}/_SUCCESS"):
            continue
        vocab = vocab if vocab is not None else vocabulary(spark, data_dir)
        run = C.kmeans(vocab, k, epsilon, MAX_ROUNDS, SEED)
        sinks.write_table(run.assignment.select("cluster_id", "centre", "word", "freq"), target)
        run.assignment.unpersist()
    folders = dict.fromkeys(f"{out_dir}/k={k}/epsilon={float(epsilon)}" for k, epsilon in settings)
    done = spark.read.option("basePath", out_dir).parquet(*folders)
    return done.select(F.col("k").cast("int").alias("k"), F.col("epsilon").cast("double").alias("epsilon"), "cluster_id", "centre", "word", "freq")


def kmeans_sweep_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        settings: list[tuple[int, float]] | None = None) -> DataFrame:
    """Compare the sweep's settings: clusters left, largest one's token share, match with sections."""
    clusters = kmeans_sweep(spark, data_dir, out_dir, settings)
    folder = run_folder(spark, "section_words")
    sinks.write_table(P.section_word_counts(spread(T.wiki_pages(spark, data_dir))), folder)
    return C.compare_settings(clusters, sinks.read_table(spark, folder))


def assign_words_to_centres(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train clusters on the page vocabulary, save the model, score the word rows' words."""
    out_dir = out_dir or run_folder(spark, "word_cluster_model")
    run = _kmeans(spark, data_dir)
    run.assignment.unpersist()
    model = spark.createDataFrame(list(enumerate(run.model)), "cluster_id int, centre string")
    sinks.write_table(model, f"{out_dir}/model")
    centres = C.centres_list(sinks.read_table(spark, f"{out_dir}/model"))
    words = (scan_word_rows(T.word_lines(spark, data_dir))
             .select(F.explode("words").alias("word")).where(F.col("word") != "")
             .groupBy("word").agg(F.count(F.lit(1)).cast("bigint").alias("freq")))
    return C.assign(words, centres).select("word", "cluster_id", "centre", "distance")


def similar_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of equal-length vocabulary words that differ in exactly one position.

    Each word is keyed once per position by (position, text before, text
    after); two words share a key exactly when they differ only there.  A
    key's group holds at most one word per letter, so the equi-join emits
    only qualifying pairs.
    """
    vocab = P.page_vocabulary(spread(T.wiki_pages(spark, data_dir)))
    keyed = vocab.select("word", "freq", F.posexplode(F.split("word", "", -1)).alias("pos", "ch"))
    keyed = keyed.select(
        "word", "freq", F.col("pos").cast("int").alias("pos"),
        F.substr("word", F.lit(1), F.col("pos")).alias("pre"),
        F.substr("word", F.col("pos") + 2, F.length("word")).alias("suf"),
        F.length("word").alias("len"))
    a = keyed.select(*[F.col(c).alias(c + "_a") for c in keyed.columns])
    b = keyed.select(*[F.col(c).alias(c + "_b") for c in keyed.columns])
    cond = [a.pos_a == b.pos_b, a.len_a == b.len_b, a.pre_a == b.pre_b, a.suf_a == b.suf_b,
            a.word_a < b.word_b]
    return a.join(b, cond).select(F.col("word_a"), F.col("word_b"), F.col("freq_a"),
                                  F.col("freq_b"), F.col("pos_a").alias("pos"))


def kmeans_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per round of the default run: shift, non-empty clusters, largest cluster's token share."""
    run = _kmeans(spark, data_dir)
    return spark.createDataFrame(run.history, "round int, shift double, non_empty int, largest_share double")
