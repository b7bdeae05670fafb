"""Fill-in-the-middle texts against cutting a list of tokens."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelex.llm.middle_fill import WaveletMatrix, original, rearrange
from cinelex.llm.queries import middle_filling_texts

UNITS = {"token": r"[A-Za-z]+|[^A-Za-z]", "character": r"(?s)."}


def brute_force(key, text, unit="token"):
    text = text or ""
    units = re.findall(UNITS[unit], text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return key, len(units), "plain", None, None, text
    first, second = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:second], units[second:]))
    form = "spm" if h[3] % 100 < 20 else "psm"
    ends = [f"<P>{prefix}", f"<S>{suffix}"]
    return key, len(units), form, len(prefix), len(middle), "".join(ends if form == "psm" else ends[::-1]) + f"<M>{middle}"


def test_ranks():
    classes = np.random.default_rng(3).integers(0, 4, 1000).astype(np.uint8)
    at = np.arange(1001)
    for kind in range(4):
        assert WaveletMatrix(classes).rank(kind, at).tolist() == np.r_[0, np.cumsum(classes == kind)].tolist()


@pytest.mark.parametrize("unit", UNITS)
def test_odd_rows(spark, odd_documents, unit):
    # Invented: texts that hold a mark, end in part of one, or mix scripts and letters.
    more = [(100 + i, text, None, None) for i, text in enumerate(
        ["a <P> b", "a<", "<M", "<S<P", "é" * 50 + "ab" * 50, "🙂x" * 99, "ab1cd2", "A", "1"] * 9)]
    docs = odd_documents.union(odd_documents.sparkSession.createDataFrame(more, odd_documents.schema))
    got = rearrange(docs, unit=unit).withColumn("text", original("output", "form"))
    want = [(*brute_force(row.doc_id, row.text, unit), row.text or "") for row in docs.collect()]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    assert rearrange(docs.limit(0)).count() == 0


def test_all_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    want = []
    for row in docs:
        *counts, output = brute_force(*row)
        want.append((*counts, *(hashlib.sha256(text.encode()).hexdigest() for text in (output, row.text or ""))))
    got = middle_filling_texts(spark, sf0001)
    assert sorted(map(tuple, got.collect()), key=lambda row: row[0]) == sorted(want, key=lambda row: row[0])
    assert got.where(F.col("form") == "spm").count() > 0
