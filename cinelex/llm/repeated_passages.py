"""Remove passages of many words that occur more than once in a corpus.

Every window of WINDOW consecutive words whose words also start a window
elsewhere is repeated, and each word inside such a window goes.

A first pass sketches the corpus.  Rather than every window it counts one short
run of words for each: the one with the lowest hash inside the window.  Equal
windows hold equal runs at different positions, so a window's run is counted at
least as often as the window: the sketch can only overestimate, and neighbours
mostly share their run, which makes a fourteenth of the keys.  A second pass
groups the windows that may be repeated by a 96-bit fingerprint of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelex.llm import count_sketch
from cinelex.llm.common import SLICE, key_type, keyed_texts
from cinelex.llm.minimal_hash import mix
from cinelex.session import ship_package

WINDOW = 35
RUN = 8
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """128 bits for each word, as two columns."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64).reshape(-1, 2)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words from the hashes of the words."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros((count, *hashes.shape[1:]), np.uint64)
    for at in range(length if count else 0):
        total = total * FACTOR + hashes[at:at + count]
    return total


def _window_runs(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Run hashes, and for every window the position of its lowest (the first, if several)."""
    length = min(RUN, window)
    runs = run_hashes(hashes[:, 0], length)
    inside = window - length + 1
    if len(runs) < inside:
        return runs, np.zeros(0, np.int64)
    lowest = sliding_window_view(runs, inside).argmin(axis=1)
    return runs, lowest + np.arange(len(lowest))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW) -> DataFrame:
    """Every text without its repeated passages: one row per input row.

    Returns ``id_col``, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by one space.  Words are what ASCII white space separates.
    Texts that are null, empty or shorter than the window lose nothing.  Equal
    rows repeat each other, so both lose their passages; null keys are kept.
    """
    ship_package(docs.sparkSession)
    # Key and hash of the text tell rows apart that share one of them; equal rows get equal results.
    texts = keyed_texts(docs, id_col, text_col).withColumn("mark", F.hash("text"))

    def keys_of(text: bytes) -> np.ndarray:
        words = text.split()
        if len(words) < window:
            return np.zeros(0, np.uint64)
        runs, lowest = _window_runs(word_hashes(words), window)
        return runs[np.unique(lowest)]

    sketch = docs.sparkSession.sparkContext.broadcast(count_sketch.repeated_cells(texts, keys_of))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            taken, starts, prints = [], [], []
            for row, text in enumerate(batch.column("text")):
                words = text.as_py().split()
                if len(words) < window:
                    continue
                hashes = word_hashes(words)
                runs, lowest = _window_runs(hashes, window)
                at = np.flatnonzero(count_sketch.maybe_repeated(sketch.value, runs)[lowest])
                taken.append(np.full(len(at), row))
                starts.append(at)
                prints.append(run_hashes(hashes, window)[at])
            if taken and sum(map(len, taken)):
                yield _rows(batch, np.concatenate(taken), np.concatenate(starts), np.concatenate(prints))

    kind = key_type(docs, id_col)
    windows = texts.mapInArrow(candidates, f"key {kind}, mark int, first int, last int, high long, low int")
    # Windows travel once: a sum over their fingerprint is next to the window that asks for it.
    weight = F.when((F.col("first") < 0) | F.col("low").isNull(), 2).otherwise(1)
    seen = F.sum(weight).over(Window.partitionBy("high", "low"))
    starts = (windows.withColumn("n", seen).where("first >= 0 and n > 1")
              .groupBy(F.col("key").alias("of_key"), F.col("mark").alias("of_mark"))
              .agg(F.collect_list(F.struct("first", "last")).alias("starts")))

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                rows = batch.slice(at, SLICE)
                found = [_kept(text.as_py(), starts.values, window)
                         for text, starts in zip(rows.column("text"), rows.column("starts"))]
                n_words, n_removed, kept = map(list, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                     pa.array(kept, pa.binary())], [id_col, "n_words", "n_removed", "kept"])

    same = texts["key"].eqNullSafe(starts["of_key"]) & (texts["mark"] == starts["of_mark"])
    return (texts.join(starts, same, "left").select("key", "text", "starts")
            .mapInArrow(without, f"`{id_col}` {kind}, n_words long, n_removed long, kept binary")
            .withColumn("kept", F.col("kept").cast("string")))


def _rows(batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
    """The windows of a batch that may be repeated, as rows for the exact grouping.

    A window that occurs once here is a row of its own.  Windows already found
    repeated need no answer: each run of them is one row without a fingerprint
    (``low`` is null), spread by place so that frequent passages do not meet, and each distinct
    window adds a row without a position (``first`` is -1) that tells the other batches.
    """
    high, low = prints[:, 0].view(np.int64), prints[:, 1].astype(np.uint32).view(np.int32)
    order = np.lexsort((low, high))
    fresh = np.r_[True, (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)]
    group = np.cumsum(fresh) - 1
    several = np.bincount(group) > 1
    known = np.zeros(len(rows), bool)
    known[order] = several[group]
    told = order[fresh][several]
    follows = np.r_[False, known[1:] & known[:-1] & (np.diff(rows) == 0) & (np.diff(starts) == 1)]
    heads = np.flatnonzero(~follows)
    lasts = starts[np.r_[heads[1:], len(rows)] - 1]
    at = np.concatenate([heads, told])
    source = pa.array(rows[at])
    answered = np.r_[known[heads], np.zeros(len(told), bool)]
    high = np.where(answered, mix(rows[at].astype(np.uint64), 1).view(np.int64), high[at])
    return pa.RecordBatch.from_arrays(
        [batch.column("key").take(source), batch.column("mark").take(source),
         pa.array(np.r_[starts[heads], np.full(len(told), -1)].astype(np.int32)),
         pa.array(np.r_[lasts, np.full(len(told), -1)].astype(np.int32)), pa.array(high),
         pa.array(low[at], mask=answered)],
        ["key", "mark", "first", "last", "high", "low"])


def _kept(text: bytes, starts: pa.StructArray | None, window: int) -> tuple[int, int, bytes]:
    """Number of words, of removed words, and the text that is left."""
    words = text.split()
    if starts is None:
        return len(words), 0, b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts.field("first").to_numpy(), 1)
    np.add.at(edges, starts.field("last").to_numpy() + window, -1)
    left = np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()
    return len(words), len(words) - len(left), b" ".join([words[i] for i in left])
