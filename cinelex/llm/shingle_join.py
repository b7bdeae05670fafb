"""Exact Jaccard join of documents on their word shingles.

Two documents link when their sets share at least a part s of their union, that
is, when at most (1 - s) / (1 + s) of both sizes together differ.  Copies make most links, so
the join reuses what is known about a similar set instead of comparing all:

* Equal sets are one set from the start.
* Shingles are ordered so that those which occur once come first and those which occur
  often last: a passage that many texts quote does not bring them together.  Linked sets
  share a shingle within their first part 1 - s; a set that starts with single ones
  is in no list.  Lists are cut into blocks by set size, and a list holds two
  neighbouring blocks, which is as far apart as linked sets can be.
* The set of a list with the fewest single shingles is its head: the text that edited
  copies were made from.  Each member is compared with its heads only.  With D(x) for
  the shingles, single ones aside, in which x and the head differ, members a and b
  differ in single(a) + single(b) + |D(a)| + |D(b)| - 2 |D(a) and D(b)|.  So two
  members that are close to the head link whatever else they hold, and all others
  must share a number of differences that is known beforehand.
* Members that are not connected by then meet in lists of their differences, again
  only at entries early enough in order.  Copies that were edited in different
  places share too few differences to meet, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelex.llm import count_sketch
from cinelex.llm.common import SLICE, keyed_texts
from cinelex.llm.repeated_passages import run_hashes, word_hashes
from cinelex.operators.components import smallest_reachable
from cinelex.session import checkpoint_root, ship_package, shuffles_freed_early

WORDS = 4
ALIKE = 0.85
COLUMNS = "key long, n long, high long, low long, tokens array<struct<token:long,left:int>>, shingles binary"


def shingles(text: bytes, words: int = WORDS) -> np.ndarray:
    """The distinct shingles of a text, ASCII letters in lower case, as sorted hashes.
    A shorter text is one shingle; one without words has none."""
    found = text.lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    return np.unique(run_hashes(word_hashes(found)[:, 0], min(words, len(found))))


def _linked(alike: Fraction, differ: Column, sizes: Column) -> Column:
    return ((alike.denominator + alike.numerator) * differ
            <= (alike.denominator - alike.numerator) * sizes)


def _sets(docs: DataFrame, id_col: str, text_col: str, words: int, alike: Fraction) -> DataFrame:
    """Size and fingerprint of every document's set; of those that may link, also the shingles
    that other sets may hold and the list entries (with the number of shingles from there on)."""
    texts = keyed_texts(docs, id_col, text_col).withColumn("key", F.col("key").cast("long"))
    sketch = docs.sparkSession.sparkContext.broadcast(count_sketch.repeated_cells(
        texts, partial(shingles, words=words), rows=1))

    def per_slice(rows: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for key, text in zip(rows.column("key").to_pylist(), rows.column("text")):
            own = shingles(text.as_py(), words)
            high, low = np.frombuffer(xxhash.xxh3_128_digest(own.tobytes()), np.int64).tolist()
            shared = count_sketch.maybe_repeated(sketch.value, own, rows=1)
            n, first = len(own), int(len(own) * (1 - alike)) + 1
            single = n - int(shared.sum())
            own = own[shared]
            own = own[np.argsort(count_sketch.maybe_often(sketch.value, own, rows=1), kind="stable")]
            listed = own[:max(0, first - single)].view(np.int64).tolist()
            found.append({"key": key, "n": n, "high": high, "low": low,
                          "tokens": [{"token": token, "left": len(own) - at}
                                     for at, token in enumerate(listed)] or None,
                          "shingles": own.tobytes() if listed else None})
        return pa.RecordBatch.from_pylist(found, pa.schema([
            ("key", pa.int64()), ("n", pa.int64()), ("high", pa.int64()), ("low", pa.int64()),
            ("tokens", pa.list_(pa.struct([("token", pa.int64()), ("left", pa.int32())]))),
            ("shingles", pa.binary())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                yield per_slice(batch.slice(at, SLICE))

    return texts.mapInArrow(run, COLUMNS)


def _from_heads(visits: DataFrame, sets: DataFrame, alike: Fraction) -> DataFrame:
    """``visits`` (id, head) with ``n``, ``single``, the number ``apart`` of other shingles that only one
    of both has, and the first of these in order: what the head lacks comes before what it has."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart, first = [], []
            for own, head, n, single in zip(batch.column("own"), batch.column("of_head"),
                                            batch.column("n").to_pylist(), batch.column("single").to_pylist()):
                own, head = np.frombuffer(own.as_py(), np.uint64), np.frombuffer(head.as_py(), np.uint64)
                added, lost = (np.setdiff1d(one, other, assume_unique=True) for one, other in ((own, head), (head, own)))
                # A linked set is at most 1 / alike as large, so it differs in no more than this.
                most = n * (alike.denominator - alike.numerator) // alike.numerator - single
                apart.append(len(added) + len(lost))
                first.append(np.concatenate([added, lost])[:max(0, most + 1)].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "head", "n", "single")), pa.array(apart, pa.int64()),
                 pa.array(first, pa.list_(pa.int64()))], ["id", "head", "n", "single", "apart", "tokens"])

    return (visits.join(sets.select("id", "n", "single", F.col("shingles").alias("own")), "id")
            .join(sets.select(F.col("id").alias("head"), F.col("shingles").alias("of_head")), "head")
            .select("id", "head", "n", "single", "own", "of_head")
            .mapInArrow(compare, "id long, head long, n long, single long, apart long, tokens array<long>"))


def _links(pairs: DataFrame, sets: DataFrame, linked: Callable[[Column, Column], Column]) -> DataFrame:
    """The ``pairs`` (a, b) that link."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common = [len(np.intersect1d(np.frombuffer(one.as_py(), np.uint64), np.frombuffer(other.as_py(), np.uint64),
                                         assume_unique=True))
                      for one, other in zip(batch.column("of_a"), batch.column("of_b"))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("a", "b", "sizes")), pa.array(common, pa.int64())],
                ["a", "b", "sizes", "common"])

    of_a, of_b = (sets.select(F.col("id").alias(end), F.col("n").alias(f"n_{end}"), F.col("shingles").alias(f"of_{end}"))
                  for end in ("a", "b"))
    return (pairs.join(of_a, "a").join(of_b, "b")
            .select("a", "b", (F.col("n_a") + F.col("n_b")).alias("sizes"), "of_a", "of_b")
            .mapInArrow(compare, "a long, b long, sizes long, common long")
            .where(linked(F.col("sizes") - 2 * F.col("common"), F.col("sizes"))).select("a", "b"))


def _labelled(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with ``label``, the smallest id that ``links`` connect each with."""
    return (members.join(smallest_reachable(links), "id", "left")
            .withColumn("label", F.coalesce("label", "id")))


def _set_labels(sets: DataFrame, alike: Fraction) -> DataFrame:
    """(id, label) of the ``sets`` that link with another: the smallest id in reach."""
    linked = partial(_linked, alike)
    # Sizes of linked sets differ by less than a factor 1 / alike: at most one block.
    block = F.floor(F.log("n") / F.lit(-np.log(float(alike)))).cast("int")
    entries = (sets.withColumn("block", F.explode(F.array(block, block - 1)))
               .select("id", "single", "block", F.inline("tokens")))
    heads = (entries.groupBy("token", "block")
             .agg(F.min(F.struct("single", "id")).alias("head"), F.count(F.lit(1)).alias("sets"))
             .where("sets > 1").select("token", "block", F.col("head.id").alias("head")))
    visits = entries.join(heads, ["token", "block"]).select("id", "head").distinct()

    # Members a and b link if they share (gap(a) + gap(b)) / scale differences.
    scale = 2 * (alike.denominator + alike.numerator)
    gap = (scale // 2 * (F.col("single") + F.col("apart")) - (alike.denominator - alike.numerator) * F.col("n"))
    members_of = _from_heads(visits, sets, alike).withColumn("gap", gap).checkpoint()
    nearest = members_of.groupBy("head").agg(F.min(F.struct("gap", "id")).alias("nearest"))
    first = (members_of.join(nearest, "head").where("gap + nearest.gap <= 0 and id <> nearest.id")
             .select(F.col("id").alias("a"), F.col("nearest.id").alias("b")).checkpoint())

    labelled = _labelled(members_of, first).checkpoint()
    split = (labelled.groupBy("head").agg(F.min(F.struct("gap", "id", "label")).alias("nearest"),
                                          F.min("label").alias("least"), F.max("label").alias("most"))
             .where("least <> most").select("head", "nearest"))
    # What is not connected with the nearest member has a gap above the negative of that member's.
    partner = F.when(F.col("label") == F.col("nearest.label"), 1 - F.col("nearest.gap")).otherwise(F.col("nearest.gap"))
    listed = (labelled.join(split, "head").withColumn("partner", partner)
              .where(scale * F.col("apart") >= F.col("gap") + F.col("partner"))
              .select("head", "id", "label", "n", "gap", "partner", "apart", F.posexplode("tokens").alias("at", "token"))
              .withColumn("left", F.col("apart") - F.col("at"))
              .where(scale * F.col("left") >= F.col("gap") + F.col("partner"))
              .select("head", "token", "id", "label", "n", "gap", "left").checkpoint())
    one, other = (listed.select("head", "token", *(F.col(c).alias(f"{c}_{end}") for c in ("id", "label", "n", "gap", "left")))
                  for end in ("a", "b"))
    possible = ((F.col("label_a") < F.col("label_b"))
                & (scale * F.least("left_a", "left_b") >= F.col("gap_a") + F.col("gap_b"))
                & linked(F.abs(F.col("n_a") - F.col("n_b")), F.col("n_a") + F.col("n_b")))
    met = (one.join(other, ["head", "token"]).where(possible)
           .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct())
    links = first.union(_links(met, sets, linked))
    return smallest_reachable(links)


def link_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = WORDS, alike: float = ALIKE) -> DataFrame:
    """The group of every document that links connect: one row per input row.

    Returns ``id_col``, ``n_shingles`` and ``component_id``, the smallest key in
    reach.  Documents link from the Jaccard similarity ``alike`` of their shingles
    of ``words`` words on.  Keys are integers.  Texts without words link with nothing; a row
    without a key belongs to no component; rows that share a key but not a text
    are judged by their own text.
    """
    ship_package(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    part = Fraction(str(alike))
    with shuffles_freed_early(docs.sparkSession):
        read = _sets(docs, id_col, text_col, words, part).checkpoint()
        sets = (read.where("tokens is not null and key is not null").groupBy("high", "low")
                .agg(F.min_by(F.struct(F.col("key").alias("id"), "n", "tokens", "shingles"), "key").alias("set"))
                .select("set.*", (F.col("set.n") - F.get("set.tokens", F.lit(0)).left).alias("single")).checkpoint())
        labels = _set_labels(sets, part)
    members = read.select("key", "n", "high", "low")
    classes = members.where("n > 0").groupBy("high", "low").agg(F.min("key").alias("id"))
    components = (classes.join(labels, "id", "left")
                  .select("high", "low", F.coalesce("label", "id").alias("component")))
    return (members.join(components, ["high", "low"], "left")
            .select(F.col("key").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("key").isNotNull(), F.coalesce(F.when(F.col("n") > 0, F.col("component")), "key"))
                    .alias("component_id")))
