"""Passage removal and its sketch against comparing every window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np

from cinelex.llm import count_sketch
from cinelex.llm.queries import without_repeated_passages
from cinelex.llm.repeated_passages import remove_repeats


def brute_force(texts, window):
    """(words, removed, kept text) of every text, by counting whole windows."""
    split = [(text or "").encode().split() for text in texts]
    counts = Counter(tuple(words[i:i + window]) for words in split for i in range(len(words) - window + 1))
    found = []
    for words in split:
        gone = {j for i in range(len(words) - window + 1) if counts[tuple(words[i:i + window])] > 1
                for j in range(i, i + window)}
        kept = b" ".join(word for i, word in enumerate(words) if i not in gone)
        found.append((len(words), len(gone), kept.decode()))
    return found


def test_matches_brute_force(spark):
    random.seed(11)
    words = [f"w{i}" for i in range(12)]
    shared = " ".join(random.choices(words, k=14))
    texts = [" ".join(random.choices(words, k=random.randint(0, 40))) for _ in range(60)]
    texts += [f"{texts[i]} {shared} x\n{texts[i + 1]}" for i in range(0, 40, 3)]
    texts += ["same " * 30, "a b " * 20, shared, texts[5], None, "", " \n"]
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)] + [(0, texts[0], 0)],
                                 "doc_id long, text string, starts int")
    for window in (5, 9, 12):
        want = brute_force(texts + [texts[0]], window)
        got = remove_repeats(docs, window=window).collect()
        assert Counter(map(tuple, got)) == Counter(
            (i % len(texts), *row) for i, row in enumerate(want))


def test_rows_without_keys_and_empty_tables(spark, odd_documents):
    assert remove_repeats(odd_documents).count() == odd_documents.count()
    assert remove_repeats(odd_documents.limit(0)).count() == 0


def test_sketch_never_misses_a_repeated_key(spark):
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    texts = spark.createDataFrame([(bytes(keys[i:i + 1000].tobytes()),) for i in range(0, 5000, 500)],
                                  "text binary")
    bits = count_sketch.repeated_cells(texts, lambda text: np.frombuffer(text, np.uint64))
    maybe = count_sketch.maybe_repeated(bits, keys)
    assert maybe[500:].all() and maybe[:500].sum() < 5


def test_all_documents(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    want = {row.doc_id: (n, removed, hashlib.sha256(kept.encode()).hexdigest())
            for row, (n, removed, kept) in zip(rows, brute_force([row.text for row in rows], 35))}
    assert sum(removed for _, removed, _ in want.values()) > 1000
    assert {row.doc_id: tuple(row)[1:] for row in without_repeated_passages(spark, sf001).collect()} == want


def test_a_sketch_grows_with_its_input_and_marks_what_occurs_often(spark, monkeypatch):
    monkeypatch.setattr(count_sketch, "CELLS", 1 << 20)
    keys = np.random.default_rng(1).integers(0, 1 << 63, 2_000_000).astype(np.uint64)
    parts = [bytearray(part.tobytes()) for part in np.split(keys, 200)]
    often = np.uint64(77)
    texts = spark.createDataFrame([(part + often.tobytes(),) for part in parts], "text binary").repartition(16)
    sketch = count_sketch.repeated_cells(texts, lambda text: np.frombuffer(text, np.uint64), rows=1)
    assert count_sketch.maybe_repeated(sketch, keys, rows=1).mean() < 0.5
    assert count_sketch.maybe_often(sketch, keys, rows=1).mean() < 0.1
    assert count_sketch.maybe_repeated(sketch, np.array([often]), rows=1).all()
    assert count_sketch.maybe_often(sketch, np.array([often]), rows=1).all()
