"""A character n-gram language model for each language of a corpus.

Spark counts the n-grams of characters inside words and smooths them by
modified Kneser-Ney.  In its interpolated form the probability of a character
is, from the shortest context to the longest, ``p = own + rest * p``: ``own`` is
the discounted share of the n-gram and ``rest`` what its context leaves to
shorter ones.

A text may quote another language, so a word's probability is the mean of those
under its text's language and under a model of all languages together.  The
models learn from every text, so tables, markup and code are known to them too.

The finished model is a table of hashed n-grams, sorted by hash.  Texts never move:
a task takes a few megabytes of them, collects the hashes of their n-grams and looks these up
in one pass over the table, a batch at a time.  So no task holds a whole model, however far it grows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset
import pyarrow.fs
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelex.llm.repeated_passages import FACTOR
from cinelex.session import WorkTables, ship_package

ORDER = 4
UNSEEN = 1e-6  # probability of a character that its language never uses
EVERY = "\x02"  # the model of all languages
SYMBOLS = b"#*$%&|<>"
SYMBOLS_EACH = [SYMBOLS[i:i + 1] for i in range(len(SYMBOLS))]
START, END = "\x02", "\x03"
PART_BYTES = 8_000_000  # of text between two looks at the model
PIECE_BYTES = 500_000  # of text hashed at a time
GRAMS = "lang string, gram string, n long"
HASHED = "hash long, own float, every float"


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words between start and end marks, and the positions to predict."""
    text = "".join([f"{START * (ORDER - 1)}{word}{END}" for word in words])
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.flatnonzero(codes != ord(START))


def _cut(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """``_codes`` of UTF-8 words, and how many positions each word has."""
    decoded = [word.decode("utf-8", "replace").replace(START, END) for word in words]
    return *_codes(decoded), [len(word) + 1 for word in decoded]


def _hashes(codes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` characters that end at each position."""
    total = np.full(len(at), length, np.uint64)
    for back in range(length - 1, -1, -1):
        total = (total ^ codes[at - back].astype(np.uint64)) * FACTOR
        total ^= total >> np.uint64(29)
    return total


def _hash_grams(grams: list[str]) -> np.ndarray:
    codes = np.frombuffer("".join(grams).encode("utf-32-le", "surrogatepass"), np.uint32)
    return _hashes(codes, np.arange(ORDER - 1, len(codes), ORDER), ORDER)


def _slices(batch: pa.RecordBatch, size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` with about ``size`` bytes of text each."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
    starts = np.flatnonzero(np.diff(ends // size, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def _list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams of a few megabytes of text at a time with their counts; every distinct word is cut up once."""
    for batch in (part for batch in batches if batch.num_rows for part in _slices(batch)):
        words: dict[str, Counter] = {}
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
            words.setdefault(lang, Counter()).update(text.as_py().split())
        for lang, counts in words.items():
            if not counts:
                continue
            codes, at, lengths = _cut(list(counts))
            weights = np.repeat(np.fromiter(counts.values(), np.int64, len(counts)), lengths)
            _, first, same = np.unique(_hashes(codes, at, ORDER), return_index=True, return_inverse=True)
            grams = codes[at[first][:, None] + np.arange(1 - ORDER, 1)].tobytes().decode("utf-32-le", "replace")
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(first)), pa.array([grams[i:i + ORDER] for i in range(0, len(grams), ORDER)]),
                 pa.array(np.bincount(same, weights).astype(np.int64))], ["lang", "gram", "n"])


def listed(texts: DataFrame) -> DataFrame:
    """The longest n-grams of ``texts`` (lang, text as UTF-8 bytes and any others): columns of GRAMS."""
    ship_package(texts.sparkSession)
    return texts.mapInArrow(_list_grams, GRAMS)


def count_grams(grams: DataFrame, work: WorkTables | None = None) -> DataFrame:
    """(order, lang, gram, n): occurrences of the longest n-grams, listed in ``grams``, and for
    shorter ones the number of different characters seen before them."""
    work = work or WorkTables(grams.sparkSession, "spelling-counts")
    by_lang = work.keep(grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    table = by_lang.unionByName(by_lang.groupBy("gram").agg(F.sum("n").alias("n")).withColumn("lang", F.lit(EVERY)))
    every = table.withColumn("order", F.lit(ORDER))
    for order in range(ORDER - 1, 0, -1):
        table = (table.groupBy("lang", F.substring("gram", 2, order).alias("gram"))
                 .agg(F.count(F.lit(1)).alias("n")))
        every = every.unionByName(table.withColumn("order", F.lit(order)))
    return work.keep(every)


def smoothed(grams: DataFrame, work: WorkTables | None = None) -> tuple[DataFrame, DataFrame]:
    """Modified Kneser-Ney over ``count_grams``: (order, lang, gram, own) and (order, lang,
    context, rest)."""
    work = work or WorkTables(grams.sparkSession, "spelling-model")
    per_order = ["order", "lang"]
    times = {i: F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)}
    seen = grams.groupBy(*per_order).agg(*(n.alias(f"n{i}") for i, n in times.items()))
    y = F.coalesce(F.try_divide(F.col("n1"), F.col("n1") + 2 * F.col("n2")), F.lit(0.5))

    def discount(i: int):
        ratio = F.coalesce(F.try_divide(F.col(f"n{i + 1}"), F.col(f"n{i}")), F.lit(0))
        return F.greatest(F.lit(0.1), F.least(F.lit(i - 0.1), i - (i + 1) * y * ratio)).alias(f"d{i}")

    # One row for each order and language; read from a table, Spark knows its size and how to join it.
    discounts = work.keep(seen.select(*per_order, *(discount(i) for i in (1, 2, 3))))
    cut = (grams.join(discounts, per_order)
           .withColumn("context", F.expr("left(gram, order - 1)"))
           .withColumn("d", F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2"))
                       .otherwise(F.col("d3"))))
    contexts = work.keep(cut.groupBy(*per_order, "context").agg(
        F.sum("n").alias("total"), (F.sum("d") / F.sum("n")).alias("rest")))
    own = (cut.join(contexts.select(*per_order, "context", "total"), [*per_order, "context"])
           .select(*per_order, "gram", ((F.col("n") - F.col("d")) / F.col("total")).alias("own")))
    return work.keep(own), contexts.select(*per_order, "context", "rest")


def chances(wanted: DataFrame, own: DataFrame, rest: DataFrame, order: int = ORDER) -> DataFrame:
    """(lang, gram, chance): how likely the last character of each distinct n-gram of ``wanted``
    (lang, gram) is after the others, by the tables of ``smoothed``."""
    found = (wanted.withColumn("context", F.expr(f"left(gram, {order - 1})"))
             .join(own.where(F.col("order") == order).drop("order"), ["lang", "gram"], "left")
             .join(rest.where(F.col("order") == order).drop("order"), ["lang", "context"], "left"))
    shorter = F.lit(UNSEEN)
    if order > 1:
        suffix = F.substring("gram", 2, order - 1)
        below = chances(wanted.select("lang", suffix.alias("gram")).distinct(), own, rest, order - 1)
        found = found.withColumn("suffix", suffix).join(
            below.select("lang", F.col("gram").alias("suffix"), F.col("chance").alias("shorter")), ["lang", "suffix"])
        shorter = F.col("shorter")
    return found.select("lang", "gram", (F.coalesce("own", F.lit(0.0))
                                         + F.coalesce("rest", F.lit(1.0)) * shorter).alias("chance"))


def _of_language(lang: str) -> np.uint64:
    """What sets the hashes of a language apart."""
    return np.uint64(xxhash.xxh3_64_intdigest(lang))


def _hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns of HASHED from rows of (lang, gram, own, every)."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        apart = np.array([_of_language(lang) for lang in langs.dictionary.to_pylist()], np.uint64)
        hashes = _hash_grams(batch.column("gram").to_pylist()) ^ apart[langs.indices.to_numpy()] if batch.num_rows else apart
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch.column("own"), batch.column("every")],
                                         ["hash", "own", "every"])


def _look_up(path: str, wanted: np.ndarray) -> np.ndarray:
    """Log-probabilities (own, every) of sorted distinct hashes, in one pass over the sorted table at ``path``."""
    files, inside = pyarrow.fs.FileSystem.from_uri(path)
    found = np.full((2, len(wanted)), np.log(UNSEEN))
    for batch in pyarrow.dataset.dataset(inside, filesystem=files, format="parquet").to_batches():
        if batch.num_rows:
            hashes = batch.column("hash").to_numpy()
            start, end = np.searchsorted(wanted, hashes[[0, -1]]) + (0, 1)
            at = np.minimum(np.searchsorted(hashes, wanted[start:end]), len(hashes) - 1)
            hit = np.flatnonzero(hashes[at] == wanted[start:end])
            for row, name in enumerate(("own", "every")):
                found[row, start + hit] = np.log(np.maximum(batch.column(name).to_numpy()[at[hit]], UNSEEN**2))
    return found


def _hashed_words(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Distinct n-gram hashes of the words of some texts, which of them stands at each character,
    where each word starts there, and the words of each text."""
    texts = [text.as_py().split() for text in batch.column("text")]
    sizes = np.array([len(words) for words in texts])
    codes, at, lengths = _cut([word for words in texts for word in words])
    apart = np.array([_of_language(lang) for lang in batch.column("lang").to_pylist()], np.uint64)
    hashes = _hashes(codes, at, ORDER) ^ np.repeat(np.repeat(apart, sizes), lengths)
    distinct, same = np.unique(hashes.view(np.int64), return_inverse=True)
    return distinct, same.astype(np.int32), np.cumsum([0, *lengths[:-1]], dtype=np.int32), sizes


def _surprises(batch: pa.RecordBatch, path: str) -> np.ndarray:
    """Negative log-probability of all words of each text, their ends included."""
    pieces = [_hashed_words(piece) for piece in _slices(batch, PIECE_BYTES)]
    wanted = np.unique(np.concatenate([distinct for distinct, *_ in pieces]))
    chances, found = _look_up(path, wanted), []
    for distinct, same, starts, sizes in pieces:
        total = np.zeros(1)
        if len(same):
            own, every = (np.add.reduceat(column[same], starts) for column in chances[:, np.searchsorted(wanted, distinct)])
            total = np.r_[0, np.cumsum(np.log(2) - np.logaddexp(own, every))]
        ends = np.cumsum(sizes)
        found.append(total[ends] - total[ends - sizes])
    return np.concatenate(found)


def score_texts(texts: DataFrame, score: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch], schema: str,
                work: WorkTables) -> DataFrame:
    """Fit a model to every language of ``texts`` and apply ``score`` to slices of them.

    ``score`` also gets the negative log-probability of each text.  The result reads from
    ``work`` until it is written itself.
    """
    grams = count_grams(listed(texts), work)
    chance = work.keep(chances(grams.where(F.col("order") == ORDER).select("lang", "gram"), *smoothed(grams, work)))
    every = chance.where(F.col("lang") == EVERY).select("gram", F.col("chance").cast("float").alias("every"))
    both = chance.where(F.col("lang") != EVERY).join(every, "gram").select(
        "lang", "gram", F.col("chance").cast("float").alias("own"), "every")
    hashed = work.keep(both.mapInArrow(_hash_rows, HASHED).repartitionByRange("hash").sortWithinPartitions("hash"))
    path = work.path_of(hashed)

    def per_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches if batch.num_rows for part in _slices(batch)):
            yield score(batch, _surprises(batch, path))

    return texts.mapInArrow(per_slice, schema)
