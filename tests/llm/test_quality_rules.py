"""Quality counts against plain Python, and the perplexity band on labelled documents."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from cinelex.llm.quality_rules import assess
from cinelex.llm.queries import quality_verdicts
from cinelex.llm.spelling_model import (END, EVERY, GRAMS, ORDER, START, UNSEEN, chances, count_grams,
                                        listed, smoothed)


def plain_stats(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts, seen, dup_lines = Counter(runs), set(), 0
    repeated = {i + j for i, run in enumerate(runs) if counts[run] > 1 for j in range(3)}
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup_lines += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup_lines, len(repeated))


def test_counts_and_labels_of_all_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    labels = {row.doc_id: row.quality for row in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = {row.doc_id: row for row in quality_verdicts(spark, sf001).collect()}
    assert len(rows) == len(docs)
    for doc in docs:
        row = rows[doc.doc_id]
        stats = plain_stats(doc.text)
        assert tuple(row)[1:6] == stats
        assert row.base_failed == (stats[0] < 50 or 100 * stats[4] > 50 * stats[0])
        assert not (row.base_failed and row.kept)
    judged = [(labels[key], row.kept) for key, row in rows.items() if key in labels and not row.base_failed]
    assert all(kept for quality, kept in judged if quality == 1)
    assert not any(kept for quality, kept in judged if quality == 0)


def test_odd_documents(spark, odd_documents):
    got = assess(odd_documents.withColumnRenamed("ids", "lang"))
    assert got.count() == odd_documents.count()
    texts = {row.doc_id: row.text for row in odd_documents.collect()}
    for row in got.collect():
        assert tuple(row)[1:6] == plain_stats(texts[row.doc_id])
    assert assess(odd_documents.limit(0).withColumnRenamed("ids", "lang")).count() == 0


@pytest.mark.parametrize("context", ["", "a", "ab", "th"])
def test_probabilities_sum_to_one(spark, context):
    texts = ["abba the that then abacus tab bath", "the theme of the bath abba a b t"]
    model = smoothed(count_grams(listed(
        spark.createDataFrame([("en", text.encode()) for text in texts], "lang string, text binary"))))
    characters = sorted(set("".join(texts)) - {" "})

    before = (START * (ORDER - 1) + context)[1 - ORDER:]
    wanted = spark.createDataFrame([("en", before + char) for char in [*characters, END, "Ω"]], "lang string, gram string")
    found = {row.gram[-1]: row.chance for row in chances(wanted, *model).collect()}
    chance = found.__getitem__

    # What the characters of the language leave is shared by all 1 / UNSEEN that might follow.
    total = sum(map(chance, [*characters, END])) + chance("Ω") * (1 / UNSEEN - len(characters) - 1)
    assert math.isclose(total, 1.0, abs_tol=1e-4)


def test_texts_full_of_symbols_are_learned_from(spark):
    texts = ["plain words only", "| name | size |\n| zebra | 7 |"]
    grams = count_grams(listed(
        spark.createDataFrame([("en", text.encode()) for text in texts], "lang string, text binary")))
    counts = {row.gram: row.n for row in grams.where(f"lang = 'en' and order = {ORDER}").collect()}
    assert counts["zebr"] == 1 and counts[START * (ORDER - 1) + "|"] == 6


def test_rare_characters_stay_in_the_model_of_a_large_corpus(spark):
    parts = spark.createDataFrame([("en", "then", 10**10), ("en", "zebr", 1)], GRAMS)
    own, rest = smoothed(count_grams(parts))
    assert {row.gram for row in own.where(f"lang = 'en' and order = {ORDER}").collect()} == {"then", "zebr"}
    assert rest.where(f"lang = 'en' and context = 'zeb' and order = {ORDER}").count() == 1


def test_perplexity_is_the_mean_surprise_of_all_characters(spark):
    docs = [(1, "the theme of the bath", "en"), (2, "der das die bad", "de"), (3, "bath the\n  that", "en"), (4, " ", "en")]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    words = {key: [f"{START * (ORDER - 1)}{word}{END}" for word in text.split()] for key, text, _ in docs}
    grams = {key: [[word[i:i + ORDER] for i in range(len(word) - ORDER + 1)] for word in own] for key, own in words.items()}
    model = smoothed(count_grams(listed(table.selectExpr("lang", "cast(text as binary) text"))))
    every = spark.createDataFrame([(lang, gram) for key, _, own in docs for word in grams[key] for gram in word
                                   for lang in (own, EVERY)], "lang string, gram string").distinct()
    chance = {(row.lang, row.gram): row.chance for row in chances(every, *model).collect()}
    got = {row.doc_id: row.log_perplexity for row in assess(table).collect()}
    assert got.pop(4) is None
    for key, _, lang in docs[:3]:
        surprise = -sum(math.log(sum(math.prod(chance[of, gram] for gram in word) for of in (lang, EVERY)) / 2)
                        for word in grams[key])
        assert math.isclose(got[key], surprise / sum(map(len, grams[key])), rel_tol=1e-5)
