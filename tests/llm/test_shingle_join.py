"""The shingle join against comparing all pairs of sets."""

from __future__ import annotations

import random
import time

from corpus_pipeline import keep_one_of_near_copies
from cinelex.operators.components import smallest_reachable
from cinelex.llm.queries import near_copies
from cinelex.llm.shingle_join import link_components


def brute_force(texts, length=4, percent=85):
    """{key: (set size, smallest key in reach)} from all pairs."""
    sets = {}
    for key, text in texts:
        words = (text or "").encode().lower().split()
        size = min(length, len(words))
        sets[key] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()
    label = {key: key for key in sets}

    def root(key):
        while label[key] != key:
            key = label[key]
        return key

    keys = sorted((key for key in sets if sets[key]), key=lambda key: len(sets[key]))
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if 100 * len(sets[a]) < percent * len(sets[b]):
                break
            shared = len(sets[a] & sets[b])
            if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root(a), root(b)))
                label[high] = low
    return {key: (len(sets[key]), root(key)) for key in sets}


def edited(words, edits):
    words = list(words)
    for _ in range(edits):
        words[random.randrange(len(words))] = f"e{random.randrange(10**6)}"
    return words


def test_matches_brute_force_around_the_threshold(spark):
    random.seed(2)
    texts, passage = [], [f"p{i}" for i in range(60)]
    for group in range(25):
        base = [f"g{group}w{i}" for i in range(random.choice([6, 40, 90, 200]))]
        for _ in range(random.randint(1, 12)):
            # Copies of copies drift apart, so groups hang together by chains.
            base = edited(base, random.choice([0, 0, 1, 1, 2, 3, 6]))
            texts.append(base + passage * (group % 3 == 0))
    texts = [" ".join(words) for words in texts] + [None, "", "One two", "one TWO", "x", " \n", "a b c d"]
    random.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(key, text, 1) for key, text in rows], "doc_id long, text string, n int")
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in link_components(docs).collect()}
    want = brute_force(rows)
    assert len({label for _, label in want.values()}) < len(texts) - 40
    assert got == want


def test_other_lengths_and_similarities(spark):
    random.seed(3)
    base = [f"w{i}" for i in range(1000)]
    texts = [base, base + [f"n{i}" for i in range(200)]]
    for group in range(12):
        words = [f"g{group}w{i}" for i in range(random.choice([6, 40, 90]))]
        texts += [words := edited(words, random.choice([0, 1, 1, 2, 3])) for _ in range(6)]
    rows = [(key, " ".join(words)) for key, words in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {row.doc_id: (row.n_shingles, row.component_id)
           for row in link_components(docs, words=5, alike=0.8).collect()}
    assert got == brute_force(rows, 5, 80)
    assert got[1][1] == 0
    kept = {row.doc_id for row in keep_one_of_near_copies(spark, docs, "").collect()}
    assert kept == {label for _, label in got.values()}


def test_edits_of_one_text_that_share_changes(spark):
    random.seed(5)
    base = [f"w{i}" for i in range(150)]
    changes = [(random.randrange(150), f"c{i}") for i in range(12)]
    texts = []
    for _ in range(150):
        # Some changes recur between copies, so copies far from the text can still link with each other.
        words = edited(base, random.choice([0, 1, 2, 3]))
        for at, word in random.sample(changes, random.choice([0, 2, 4, 5])):
            words[at] = word
        texts.append(" ".join(words))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in link_components(docs).collect()}
    assert got == brute_force(rows)


def test_rows_without_keys_repeated_rows_and_empty_tables(spark, odd_documents):
    rows = link_components(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert [row.component_id for row in rows if row.doc_id is None] == [None]
    assert {row.component_id for row in rows if row.doc_id in (4, 6)} == {4}
    assert link_components(odd_documents.limit(0)).count() == 0


def test_long_chains_reach_their_smallest_member(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)]
    labels = smallest_reachable(spark.createDataFrame(chain, "a long, b long"))
    assert dict(map(tuple, labels.collect())) == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}


def test_all_documents(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in near_copies(spark, sf001).collect()}
    assert got == brute_force([tuple(row) for row in rows])


def shuffles_on_disk(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = [files.apply(at).getName() for at in range(files.size())]
    return {name.split("_")[1] for name in names if name.startswith("shuffle_") and name.endswith(".data")}


def test_steps_do_not_leave_their_shuffles_on_disk(spark):
    random.seed(7)
    base = [f"w{i}" for i in range(90)]
    docs = spark.createDataFrame([(key, " ".join(edited(base, 2))) for key in range(30)], "doc_id long, text string")
    before = shuffles_on_disk(spark)
    found = link_components(docs)
    for _ in range(20):  # files go a moment after the query has ended
        left = shuffles_on_disk(spark) - before
        if len(left) <= 1:
            break
        time.sleep(0.5)
    assert len(left) <= 1  # that of the sketch, which is read piece by piece
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"
    assert found.count() == 30
