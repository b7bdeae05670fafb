"""Mixtures and shards against plain Python over whole tables and odd rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cinelex.llm.mixing import mix, repeat_documents
from cinelex.llm.queries import interleaved_shards, source_mixture
from cinelex.llm.sharding import assign_shards


def shared_out(sizes, weights, most):
    """Targets by handing out the total again and again until no source is above its cap."""
    targets, left, open_ = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > most * sizes[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in open_}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def check_mix(rows, sizes, most=3):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    want = shared_out(sizes, {s: 1 + i % 3 for i, s in enumerate(names)}, most)
    taken, largest = Counter(), Counter()
    for row in rows:
        assert row.target == pytest.approx(want[row.source]) and 0 <= row.copies <= most
        taken[row.source] += row.copies * row.size
        largest[row.source] = max(largest[row.source], row.size)
    for source in sizes:
        assert abs(taken[source] - want[source]) <= largest[source]


def test_mix_of_odd_sources(spark):
    rows = [(i, source, size) for source, count, size in
            (("big", 300, 50), ("a", 7, 3), ("ä", 9, 11), (None, 40, 10), ("none", 3, None), ("Z", 5, 0))
            for i in range(count)]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, source string, size int")
    got = mix(docs, F.col("size"), [1, 2, 3]).collect()
    sizes = Counter({source: 0 for _, source, _ in rows})
    for _, source, size in rows + rows[:2]:
        sizes[source] += size or 0
    assert len(got) == len(rows) + 2
    check_mix(got, sizes)
    assert mix(docs.limit(0), F.col("size"), [1]).count() == 0
    assert mix(docs.where("size is null"), F.col("size"), [1]).count() == 3


def test_mixture_of_all_documents(spark, sf001):
    got = source_mixture(spark, sf001).collect()
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source", "text").collect()
    words = {row.doc_id: len((row.text or "").encode().split()) for row in texts}
    sizes = Counter()
    for row in texts:
        sizes[row.source] += words[row.doc_id]
    assert {row.doc_id: row.size for row in got} == words
    check_mix(got, sizes)
    assert sorted(source_mixture(spark, sf001).collect()) == sorted(got)


def test_repeated_documents_follow_the_mix(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    copies = {row.doc_id: row.copies for row in mix(docs, F.col("n_chars"), [1, 2, 3]).collect()}
    repeated = repeat_documents(docs, F.col("n_chars"), [1, 2, 3])
    assert repeated.columns == docs.columns
    assert Counter(row.doc_id for row in repeated.collect()) == Counter(
        {key: n for key, n in copies.items() if n})


def check_shards(rows, n_shards, tolerance=2):
    by_shard, sources = defaultdict(list), Counter(row.source for row in rows)
    for row in rows:
        by_shard[row.shard].append(row)
    counts = [len(by_shard[shard]) for shard in range(n_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    for shard in by_shard.values():
        assert sorted(row.slot for row in shard) == list(range(len(shard)))
        for source, n in Counter(row.source for row in shard).items():
            assert abs(n - sources[source] / n_shards) <= tolerance


def test_every_shard_holds_the_mixture(spark, sf001):
    rows = interleaved_shards(spark, sf001).collect()
    assert len({row.doc_id for row in rows}) == len(rows) == 1000
    check_shards(rows, 40)
    assert sorted(map(str, interleaved_shards(spark, sf001).collect())) == sorted(map(str, rows))


def test_shards_of_odd_documents(spark, odd_documents):
    docs = odd_documents.withColumn("source", F.when(F.col("doc_id") > 2, "ids"))
    rows = assign_shards(docs, 5).collect()
    assert len(rows) == docs.count()
    check_shards(rows, 5)
    assert assign_shards(docs.limit(3), 7).count() == 3
    assert assign_shards(docs.limit(0), 7).count() == 0
