"""Importance resampling against a plain count of all features."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from cinelex.llm.importance import resample
from cinelex.llm.queries import resembling_documents


def features(text, longest):
    lowered = re.sub("[A-Z]", lambda letter: letter.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def brute_force(docs, target, buckets=10_000, longest=1, percent=10, least_words=20, seed=2024):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    found = {key: features(text, longest) for key, text in docs}
    s = Counter(bucket(f) for _, text in docs for f in features(text, longest)[1])
    t = Counter(bucket(f) for text in target for f in features(text, longest)[1])
    all_s, all_t, rows = sum(s.values()), sum(t.values()), {}
    for key, (n_words, own) in found.items():
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets))))
                 for b in map(bucket, own)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        rows[key] = [key, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    eligible = sorted((key for key in rows if found[key][0] >= least_words), key=lambda key: (-rows[key][3], key))
    for rank, key in enumerate(eligible[:percent * len(eligible) // 100], 1):
        rows[key][4] = rank
    return sorted(map(tuple, rows.values()))


def test_all_documents(spark, sf0001):
    docs = [(row.doc_id, row.text) for row in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    target = [row.text for row in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    got = sorted(map(tuple, resembling_documents(spark, sf0001).collect()), key=lambda row: row[0])
    assert got == brute_force(docs, target)


@pytest.mark.parametrize("longest", [1, 3])
def test_runs_over_lines_and_ties(spark, longest):
    # Invented: repeated lines, runs over line breaks, blank lines and texts of equal words.
    texts = [f"the cat {i % 7}\nsat on\n\nthe mat {'x ' * (i % 5)}\nthe cat 1" for i in range(60)]
    docs = list(enumerate([*texts, None, "", "\n", "Été EST là, 12ab!", "w " * 3000]))
    target = ["sat on the mat", "the cat 3 sat", None]
    got = resample(spark.createDataFrame(docs, "doc_id long, text string"),
                   spark.createDataFrame([(text,) for text in target], "text string"),
                   percent=50, least_words=5, buckets=50, longest=longest)
    assert sorted(map(tuple, got.collect()), key=lambda row: row[0]) == brute_force(
        docs, target, buckets=50, longest=longest, percent=50, least_words=5)


def test_odd_rows(spark, odd_documents):
    got = resample(odd_documents, odd_documents.limit(0), percent=100, least_words=1)
    assert got.count() == odd_documents.count()
    ranks = sorted(row["rank"] for row in got.where("rank is not null").collect())
    assert ranks == list(range(1, got.where("n_features > 0").count() + 1))
    assert resample(odd_documents.limit(0), odd_documents).count() == 0
