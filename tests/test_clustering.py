"""String k-means: worked centre cases, the stride rule and a brute-force run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinelex.operators import clustering as C
from cinelex.operators import pages as P
from tests import brute

VOCAB = [("cat", 3), ("car", 1), ("bat", 1), ("dog", 2), ("dig", 1), ("log", 1)]


def _vocab(spark, rows):
    return spark.createDataFrame(rows, "word string, freq long")


def test_worked_round(spark):
    vocab = _vocab(spark, VOCAB)
    assignment = C.assign(vocab, ["car", "dig"])
    members = sorted((r.cluster_id, r.word) for r in assignment.collect())
    assert members == [(0, "bat"), (0, "car"), (0, "cat"), (1, "dig"), (1, "dog"), (1, "log")]
    centres = {r.cluster_id: (r.n, r.centre) for r in C.stride_centres(assignment).collect()}
    assert centres == {0: (5, "bra"), 1: (4, "dog")}
    assert C.centre_shift(["car", "dig"], ["bra", "dog"]) == 2.0
    run = C.kmeans(vocab, 2, 3.0, initial=["car", "dig"])
    assert run.rounds == 1 and run.entering == ["car", "dig"] and run.model == ["bra", "dog"]
    assert {r.word: r.centre for r in run.assignment.collect()}["cat"] == "car"


def test_repeated_word_centre(spark):
    for rows, want in ([("of", 2)], "oo"), ([("of", 3)], "of"):
        a = _vocab(spark, rows).selectExpr("word", "freq", "0 AS cluster_id")
        assert C.stride_centres(a).first().centre == want


@pytest.mark.parametrize("prefix_len", [1, 2, 3])
def test_stride_rule_matches_concatenation(spark, sf0001, prefix_len):
    vocab = P.page_vocabulary(spark.read.parquet(f"{sf0001}/wiki_pages.parquet"))
    # One cluster takes most words, as short centres do in practice.
    a = vocab.selectExpr("word", "freq", "CASE WHEN pmod(xxhash64(word), 10) < 7 THEN 0 "
                                         "ELSE cast(pmod(xxhash64(word), 5) AS INT) END AS cluster_id")
    rows = a.collect()
    want = {}
    for cid in {r.cluster_id for r in rows}:
        want[cid] = brute.stride_centre([(r.word, r.freq) for r in rows if r.cluster_id == cid])
    got = {r.cluster_id: r.centre for r in C.stride_centres(a, prefix_len).collect()}
    assert got == want


def test_sample_centres_follow_md5_order(spark, sf0001):
    vocab = P.page_vocabulary(spark.read.parquet(f"{sf0001}/wiki_pages.parquet"))
    words = [r.word for r in vocab.collect()]
    got = C.centres_list(C.sample_centres(vocab, 10, 1))
    assert got == brute.sample(words, 10, 1)


@pytest.mark.parametrize("kind", ["sliding", "legacy", "best"])
def test_kmeans_matches_brute_force(spark, sf0001, kind):
    vocab_df = C.checkpointed_vocabulary(P.page_vocabulary(spark.read.parquet(f"{sf0001}/wiki_pages.parquet")))
    vocab = {r.word: r.freq for r in vocab_df.collect()}
    want, model, rounds = brute.kmeans(vocab, 10, 3.0, 4, 1, kind)
    run = C.kmeans(vocab_df, 10, 3.0, max_rounds=4, seed=1, distance=kind)
    got = {r.word: (r.cluster_id, r.centre) for r in run.assignment.collect()}
    assert run.rounds == rounds
    assert run.model == model
    assert got == want


def test_cluster_outputs_cover_vocabulary(spark):
    vocab = _vocab(spark, VOCAB)
    run = C.kmeans(vocab, 2, 3.0, initial=["car", "dig"])
    summary = {r.cluster_id: r for r in C.cluster_summary(run.assignment).collect()}
    assert sum(r.share for r in summary.values()) == pytest.approx(1.0)
    assert summary[0].n_tokens == 5 and summary[0].longest_word == "bat"
    lines = {r.cluster_id: r.line for r in C.cluster_lines(run.assignment, 1).collect()}
    assert lines == {0: "car\tbat car cat", 1: "dig\tdig dog log"}


def test_per_letter_centres(spark):
    a = _vocab(spark, VOCAB).selectExpr("word", "freq", "0 AS cluster_id")
    # Weighted letters: position 0 c×4, b, d×3, l; position 1 a×5, o×4, i; position 2 t×4, r, g×4.
    assert C.per_letter_centres(a).first().centre == "cag"


def test_similar_word_pairs_match_all_pairs(spark, sf0001):
    from cinelex.plans import clustering_jobs
    vocab = {r.word: r.freq for r in P.page_vocabulary(
        spark.read.parquet(f"{sf0001}/wiki_pages.parquet")).collect()}
    by_len = {}
    for w in vocab:
        by_len.setdefault(len(w), []).append(w)
    want = set()
    for words in by_len.values():
        for i, a in enumerate(words):
            for b in words[i + 1:]:
                diff = [j for j, (x, y) in enumerate(zip(a, b)) if x != y]
                if len(diff) == 1:
                    lo, hi = sorted((a, b), key=lambda s: s.encode("utf-8"))
                    want.add((lo, hi, vocab[lo], vocab[hi], diff[0]))
    got = {tuple(r) for r in clustering_jobs.similar_word_pairs(spark, sf0001).collect()}
    assert got == want


def test_sweep_resumes_with_unwritten_settings(spark, sf0001, scratch):
    from cinelex.plans import clustering_jobs
    out = f"{scratch}/sweep"
    first = clustering_jobs.kmeans_sweep(spark, sf0001, out, [(2, 3.0)])
    marker = spark.read.parquet(f"{out}/k=2").inputFiles()
    # A later run with more settings keeps the finished folder and adds the rest.
    both = clustering_jobs.kmeans_sweep(spark, sf0001, out, [(2, 3.0), (3, 3.0)])
    assert spark.read.parquet(f"{out}/k=2").inputFiles() == marker
    counts = {r.k: (r.n, r.tokens) for r in both.groupBy("k").agg(
        F.count(F.lit(1)).alias("n"), F.sum("freq").alias("tokens")).collect()}
    vocab = P.page_vocabulary(spark.read.parquet(f"{sf0001}/wiki_pages.parquet"))
    n_words, n_tokens = vocab.count(), vocab.agg(F.sum("freq")).first()[0]
    assert counts == {2: (n_words, n_tokens), 3: (n_words, n_tokens)}
    assert first.count() == n_words


def _per_letter(members):
    from collections import Counter
    lengths = Counter()
    for w, f in members:
        lengths[len(w)] += f
    size = min(lengths, key=lambda n: (-lengths[n], n))
    out = []
    for j in range(size):
        letters = Counter()
        for w, f in members:
            if len(w) > j:
                letters[w[j]] += f
        out.append(min(letters, key=lambda c: (-letters[c], c)))
    return "".join(out)


def test_per_letter_rule_matches_loops(spark, sf0001):
    vocab = P.page_vocabulary(spark.read.parquet(f"{sf0001}/wiki_pages.parquet"))
    a = vocab.selectExpr("word", "freq", "CASE WHEN pmod(xxhash64(word), 10) < 7 THEN 0 "
                                         "ELSE cast(pmod(xxhash64(word), 5) AS INT) END AS cluster_id")
    rows = a.collect()
    want = {cid: _per_letter([(r.word, r.freq) for r in rows if r.cluster_id == cid])
            for cid in {r.cluster_id for r in rows}}
    assert {r.cluster_id: r.centre for r in C.per_letter_centres(a).collect()} == want


def test_empty_vocabulary_gives_no_rows(spark):
    vocab = _vocab(spark, [])
    run = C.kmeans(vocab, 3, 3.0)
    assert run.assignment.count() == 0 and run.entering == [] and run.rounds == 1


def test_fewer_words_than_k(spark):
    vocab = _vocab(spark, VOCAB)
    run = C.kmeans(vocab, 50, 3.0)
    rows = run.assignment.collect()
    assert len(rows) == len(VOCAB) and len(run.entering) == len(VOCAB)
    assert all(r.distance == 0.0 for r in rows)


def test_summary_and_lines_match_assignment(spark, sf0001):
    vocab = C.checkpointed_vocabulary(P.page_vocabulary(spark.read.parquet(f"{sf0001}/wiki_pages.parquet")))
    run = C.kmeans(vocab, 10, 3.0, max_rounds=2)
    rows = run.assignment.collect()
    total = sum(r.freq for r in rows)
    members = {}
    for r in rows:
        members.setdefault(r.cluster_id, []).append(r)
    summary = {r.cluster_id: r for r in C.cluster_summary(run.assignment).collect()}
    lines = {r.cluster_id: r.line for r in C.cluster_lines(run.assignment).collect()}
    assert set(summary) == set(lines) == set(members)
    for cid, ms in members.items():
        s = summary[cid]
        assert (s.centre, s.n_words, s.n_tokens) == (run.entering[cid], len(ms), sum(m.freq for m in ms))
        assert s.share == pytest.approx(sum(m.freq for m in ms) / total)
        assert s.longest_word == min((m.word for m in ms), key=lambda w: (-len(w), w.encode("utf-8")))
        words = sorted((m.word for m in ms), key=lambda w: w.encode("utf-8"))
        assert lines[cid] == run.entering[cid] + "\t" + " ".join(words)


def test_centre_blocks_give_the_same_assignment(spark, sf0001):
    vocab = P.page_vocabulary(spark.read.parquet(f"{sf0001}/wiki_pages.parquet"))
    centres = C.centres_list(C.sample_centres(vocab, 40, 1))
    whole = {r.word: (r.cluster_id, r.centre, r.distance) for r in C.assign(vocab, centres).collect()}
    blocked = {r.word: (r.cluster_id, r.centre, r.distance)
               for r in C.assign(vocab, centres, max_centre_bytes=30).collect()}
    assert len(C._centre_blocks(centres, 30)) > 1
    assert blocked == whole


def test_settings_compared_by_counting_pairs(spark):
    import itertools

    tokens = [(1, 0, "a"), (1, 0, "b"), (1, 0, "a"), (1, 1, "c"), (2, 0, "c"), (2, 0, "b"), (2, 0, "d")]
    cluster = {"a": 0, "b": 0, "c": 1, "d": 1}
    words = spark.createDataFrame(tokens, "page_id long, section_no int, word string").groupBy(
        "page_id", "section_no", "word").count().withColumnRenamed("count", "n")
    clusters = spark.createDataFrame([(2, 0.5, c, w, 1 + c) for w, c in cluster.items()],
                                     "k int, epsilon double, cluster_id int, word string, freq long")
    pairs = [(x[:2] == y[:2], cluster[x[2]] == cluster[y[2]]) for x, y in itertools.combinations(tokens, 2)]
    near = [same for together, same in pairs if together]
    want = (sum(near) / len(near)) / (sum(same for _, same in pairs) / len(pairs))
    row, = C.compare_settings(clusters, words).collect()
    assert (row.k, row.n_clusters, round(row.largest_share, 9)) == (2, 2, round(4 / 6, 9))
    assert abs(row.section_match - want) < 1e-12
    alone, = C.compare_settings(clusters, words.where("word = 'none'")).collect()
    assert alone.section_match is None
