"""Write a corpus as shards of raw token ids with constant-time access by document.

A shard is two files.  ``<name>.ids`` holds the ids of its documents, one after
another, each closed by the end id, as little-endian unsigned integers of 16
bits if the vocabulary allows and else 32.  ``<name>.index`` (NumPy's ``npz``)
holds each document's key and end position in file order, and a minimal perfect
hash from key to document with a stored fingerprint, so looking a document up
reads one slot of the index and one range of the ids.

Shards follow one another in ascending key order.  The Parquet table
``manifest`` lists the shards of successful tasks; files that a lost or
repeated task left behind are not in it and are never read.
"""

from __future__ import annotations

import io
import os
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinelex.llm import minimal_hash
from cinelex.llm.common import SLICE, keyed_texts
from cinelex.session import ship_package

MANIFEST = ("part int, name string, n_docs long, n_ids long, first_key long, id_bytes int")
FINGERPRINT = -1  # seed, apart from those of the hash's levels

# A single space between visible characters always starts a token, so the text
# on either side encodes on its own and repeated words are encoded once.
BETWEEN_WORDS = re.compile(r" (?<=\S )(?=\S)")
SPACE = "Ġ"  # how byte-level vocabularies write a space
CACHED_WORDS = 400_000
CACHED_LENGTH = 64


class WordCachedEncoder:
    """The ids of whole texts, with the tokenizer called once per distinct word."""

    def __init__(self, tokenizer_json: str):
        # One core per task: parallel threads inside it would compete with other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.opens_word = np.array([str(self.tokenizer.id_to_token(id_)).startswith(SPACE)
                                    for id_ in range(self.tokenizer.get_vocab_size())])
        self.words: dict[str, bytes] = {}

    def _tokenize(self, texts: list[str]) -> list[bytes]:
        return [np.array(encoding.ids, self.dtype).tobytes()
                for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _tokenize_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word after a space.  The words go through the tokenizer as
        one text, whose ids are cut where a token starts with a space."""
        if not words:
            return []
        ids = np.array(self.tokenizer.encode_batch_fast(
            [" " + " ".join(words)], add_special_tokens=False)[0].ids, self.dtype)
        raw, cuts = ids.tobytes(), np.flatnonzero(self.opens_word[ids]) * ids.itemsize
        return [raw[start:end] for start, end in zip(cuts, [*cuts[1:], len(raw)])]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.words) >= CACHED_WORDS:
            self.words.clear()
        split = [BETWEEN_WORDS.split(text) for text in texts]
        new = list({word for words in split for word in words[1:] if word not in self.words})
        plain = [word for word in new if " " not in word]
        other = [word for word in new if " " in word]
        self.words.update(zip(plain, self._tokenize_words(plain), strict=True))
        self.words.update(zip(other, self._tokenize([" " + word for word in other])))
        starts = self._tokenize([words[0] for words in split])
        encoded = [start + b"".join(map(self.words.__getitem__, words[1:]))
                   for start, words in zip(starts, split)]
        for word in new:
            if len(word) > CACHED_LENGTH:
                del self.words[word]
        return encoded


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordCachedEncoder:
    """One encoder, with its words, for all tasks of a worker process."""
    return WordCachedEncoder(tokenizer_json)


def write_shards(docs: DataFrame, tokenizer_file: str, folder: str, id_col: str = "doc_id",
                 text_col: str = "text", end_id: int = 0) -> None:
    """Encode ``docs`` and write them under ``folder`` (a new folder on shared storage).

    ``id_col`` is an integer column; ``folder`` is a path or URI that Spark and
    Arrow both open.  Null and empty texts hold only the end id.  Rows with the
    same key lie next to each other and a lookup gives the first of them; rows
    without a key come first and can only be scanned.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    filesystem, root = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        target, folder_path = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name, keys, sizes, out = f"{part:06d}-{uuid.uuid4().hex}", [], [], None
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                rows = batch.slice(at, SLICE)
                out = out or target.open_output_stream(f"{folder_path}/{name}.ids")
                texts = [text.decode("utf-8", "replace") for text in rows.column("text").to_pylist()]
                encoded = [ids + end for ids in encoder.encode(texts)]
                out.write(b"".join(encoded))
                keys.append(rows.column("key"))
                sizes += map(len, encoded)
        if out is None:
            return
        out.close()
        keys = pa.chunked_array(keys)
        ends = np.cumsum(sizes, dtype=np.int64) // encoder.dtype.itemsize
        with target.open_output_stream(f"{folder_path}/{name}.index") as index:
            index.write(_index(keys, ends))
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "name": name, "n_docs": len(ends), "n_ids": int(ends[-1]),
              "first_key": keys[0].as_py(), "id_bytes": encoder.dtype.itemsize}],
            pa.schema([("part", pa.int32()), ("name", pa.string()), ("n_docs", pa.int64()),
                       ("n_ids", pa.int64()), ("first_key", pa.int64()), ("id_bytes", pa.int32())]))

    ship_package(docs.sparkSession)
    texts = keyed_texts(docs, id_col, text_col).withColumn("key", F.col("key").cast("long"))
    (texts.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(write, MANIFEST)
     .write.parquet(f"{folder}/manifest"))


def _index(keys: pa.ChunkedArray, ends: np.ndarray) -> bytes:
    """The index file: keys and ends in file order, and the hash over the distinct keys."""
    known = keys.is_valid().to_numpy()
    values = keys.fill_null(0).to_numpy()
    rows = np.flatnonzero(known)
    distinct, first = np.unique(values[rows], return_index=True)
    arrays = minimal_hash.build(distinct)
    slots = minimal_hash.slots(arrays, distinct)
    documents, fingerprints = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.uint32)
    documents[slots] = rows[first]
    fingerprints[slots] = minimal_hash.mix(distinct, FINGERPRINT).astype(np.uint32)
    file = io.BytesIO()
    np.savez(file, keys=values, known=known, ends=ends, documents=documents,
             fingerprints=fingerprints, **arrays)
    return file.getvalue()


class Shard:
    """One shard opened for lookups."""

    def __init__(self, folder: str, name: str, id_bytes: int):
        filesystem, root = fs.FileSystem.from_uri(folder)
        with filesystem.open_input_stream(f"{root}/{name}.index") as file:
            self.index = dict(np.load(io.BytesIO(file.read())))
        self.ids = filesystem.open_input_file(f"{root}/{name}.ids")
        self.dtype = np.dtype(f"<u{id_bytes}")

    def read(self, first: int, last: int) -> np.ndarray:
        """The ids of documents ``first`` up to ``last`` (exclusive), in one range."""
        start = self.index["ends"][first - 1] if first else 0
        size = int(self.index["ends"][last - 1] - start) * self.dtype.itemsize
        return np.frombuffer(self.ids.read_at(size, int(start) * self.dtype.itemsize), self.dtype)

    def get(self, key: int) -> np.ndarray | None:
        """The ids of the document with this key, or None."""
        wanted = np.array([key], np.int64)
        slot = minimal_hash.slots(self.index, wanted)[0] if len(self.index["documents"]) else -1
        print_ = minimal_hash.mix(wanted, FINGERPRINT).astype(np.uint32)[0]
        if slot < 0 or self.index["fingerprints"][slot] != print_:
            return None
        row = int(self.index["documents"][slot])
        return self.read(row, row + 1) if self.index["keys"][row] == key else None


class TokenStore:
    """Keyed access to all shards of a folder; one small row per shard is kept in memory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        rows = spark.read.parquet(f"{folder}/manifest").orderBy("part").collect()
        self.shards = [(row.name, row.id_bytes) for row in rows]
        self.first_keys = [float("-inf") if row.first_key is None else row.first_key for row in rows]
        self.open = lru_cache(maxsize=64)(Shard)

    def get(self, key: int) -> np.ndarray | None:
        at = bisect_right(self.first_keys, key) - 1
        return None if at < 0 else self.open(self.folder, *self.shards[at]).get(key)


def read_shards(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Every document of a folder: ``id_col``, ``start`` (ids before it), ``n_tokens``
    and ``ids`` (binary, little-endian unsigned 32-bit), read back from the files."""
    manifest = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            shard = Shard(folder, row["name"], row["id_bytes"])
            ends, known = shard.index["ends"], shard.index["known"]
            for at in range(0, len(ends), SLICE):
                last = min(at + SLICE, len(ends))
                sizes = np.diff(ends[at:last], prepend=ends[at - 1] if at else 0)
                cuts = np.cumsum(sizes)[:-1]
                ids = [part.astype("<u4").tobytes() for part in np.split(shard.read(at, last), cuts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.index["keys"][at:last], mask=~known[at:last]),
                     pa.array(row["start"] + ends[at:last] - sizes), pa.array(sizes),
                     pa.array(ids, pa.binary())], [id_col, "start", "n_tokens", "ids"])

    ship_package(spark)
    return (placed.repartition(max(1, manifest.count()), "name")
            .mapInArrow(read, f"`{id_col}` long, start long, n_tokens long, ids binary"))
