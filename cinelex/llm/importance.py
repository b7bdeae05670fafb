"""Importance resampling: draw the documents that look most like a target collection.

Texts are described by hashed features, runs of up to ``longest`` words.  A
feature's gain is the log-ratio of how often its bucket occurs in the target and
in the corpus, a document's weight the mean gain of its features.  The highest sums of
weight and Gumbel noise are a random draw by importance, without repetition.

Most lines of a corpus occur in many documents.  As a line break always
separates words, features are counted once for each distinct line and multiplied
by its occurrences; runs that go on over a line break are counted on their own.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelex.llm.common import SLICE, key_type, keyed_texts, map_texts
from cinelex.session import checkpoint_root, ship_package

# Letters in lower case, digits and all bytes beyond ASCII make words; the rest separates them.
WORD_BYTES = bytes(code + 32 if 65 <= code <= 90 else code if chr(code).isalnum() or code > 127 else 32
                   for code in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def runs(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of 1 to ``longest`` consecutive words, joined by one space."""
    return words + [b" ".join(words[at:at + length]) for length in range(2, longest + 1)
                    for at in range(len(words) - length + 1)]


def runs_over_breaks(text: bytes, longest: int) -> list[bytes]:
    """The runs of a text that do not lie within one line."""
    lines = [words_of(line) for line in text.split(b"\n")]
    words = list(chain.from_iterable(lines))
    line = np.repeat(np.arange(len(lines)), [len(line) for line in lines])
    return [b" ".join(words[at:at + length]) for length in range(2, longest + 1)
            for at in np.flatnonzero(line[length - 1:] != line[:len(line) - length + 1]).tolist()]


def _buckets(features: list[bytes], buckets: int) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, features), np.int64, len(features)) % buckets


def _counted(texts: DataFrame, features: Callable[[bytes], list[bytes]], buckets: int) -> DataFrame:
    """(bucket, n): features of all ``texts`` (text, times) in each bucket, one row per batch and bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                found = [features(text.as_py()) for text in part.column("text")]
                times = np.repeat(part.column("times").to_numpy(), [len(each) for each in found])
                np.add.at(total, _buckets(list(chain.from_iterable(found)), buckets), times)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return texts.mapInArrow(count, "bucket long, n long")


def feature_counts(texts: DataFrame, text_col: str, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    ship_package(texts.sparkSession)
    lines = (texts.select(F.explode(F.split(text_col, "\n")).alias("line")).where("line <> ''")
             .groupBy("line").agg(F.count(F.lit(1)).alias("times"))
             .select(F.col("line").cast("binary").alias("text"), "times"))
    counted = _counted(lines, lambda line: runs(words_of(line), longest), buckets)
    if longest > 1:
        whole = texts.where(F.col(text_col).isNotNull()).select(
            F.col(text_col).cast("binary").alias("text"), F.lit(1).cast("long").alias("times"))
        counted = counted.union(_counted(whole, lambda text: runs_over_breaks(text, longest), buckets))
    counts = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most ``buckets`` rows
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of target and corpus frequency for each bucket, each count plus one."""
    buckets, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, longest: int, id_col: str, text_col: str) -> DataFrame:
    """(key, n_words, n_features, weight) of every document; no features weigh 0."""
    def per_slice(keys: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        words = [words_of(text) for text in texts]
        found = [runs(each, longest) for each in words]
        sizes = np.array([len(each) for each in found])
        total = np.r_[0, np.cumsum(gain[_buckets(list(chain.from_iterable(found)), len(gain))])]
        ends = np.cumsum(sizes)
        weight = (total[ends] - total[ends - sizes]) // np.maximum(sizes, 1)
        return pa.RecordBatch.from_arrays(
            [keys, pa.array([len(each) for each in words], pa.int64()), pa.array(sizes), pa.array(weight)],
            ["key", "n_words", "n_features", "weight"])

    return map_texts(keyed_texts(docs, id_col, text_col), per_slice,
                     f"key {key_type(docs, id_col)}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000,
             longest: int = 1, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text",
             target_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words by importance: one row per input row.

    Returns ``id_col``, ``n_features``, ``weight``, ``score`` and ``rank``, from 1
    for the highest score, null for documents that are not drawn.  Ties go to the
    smaller key.  Null texts have no words.  The key and ``seed`` decide the noise,
    so equal rows get equal scores and neighbouring ranks; rows without a key share one noise.
    """
    checkpoint_root(docs.sparkSession)
    gain = gains(feature_counts(docs, text_col, buckets, longest),
                 feature_counts(target, target_col, buckets, longest))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    scored = (weigh(docs, gain, longest, id_col, text_col)
              .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
              .withColumn("eligible", F.col("n_words") >= least_words).checkpoint())
    # Scores are whole thousandths within a fixed range: a table of them stays small, however many documents.
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = scored.where("eligible").groupBy("score").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("score").alias("of_score"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"),
        F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    chosen = F.col("eligible") & (F.col("score") == F.col("of_score")) & (F.col("before") < F.col("drawn"))
    rank = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("key"))
    ranked = scored.join(places, chosen).withColumn("rank", F.when(rank <= F.col("drawn"), rank))
    others = scored.join(places, chosen, "left_anti").withColumn("rank", F.lit(None).cast("long"))
    columns = [F.col("key").alias(id_col), "n_features", "weight", "score", "rank"]
    return ranked.select(columns).union(others.select(columns))
