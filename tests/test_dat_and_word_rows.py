"""Raw line parsing, word rows and letter substitution."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinelex.functions.text import change_letter
from cinelex.sources import dat_files as D
from cinelex.sources import word_rows as W
from cinelex.plans import text_jobs


def _lines(spark, rows):
    return spark.createDataFrame(rows, "line_id long, file_name string, line string")


def test_scan_and_validate_cases(spark):
    # Made-up raw lines covering the defects the parser must flag.
    rows = [
        (1, "users.dat", "﻿1::F::1::4::00501"),
        (2, "users.dat", "2::M::25::12::10001\r"),
        (3, "users.dat", "3::f::25::2::94110-1234"),
        (4, "users.dat", "4::M::30::13::60601"),
        (5, "users.dat", "5::F::35::4::73301 "),
        (6, "users.dat", ""),
        (7, "movies.dat", "10::Alpha: The \"First\" (1990)::Horror|Sci-Fi"),
        (8, "movies.dat", "20::::Documentary"),
        (9, "movies.dat", "x30::Gamma (1992)::Comedy"),
        (10, "ratings.dat", "1::10::5::1000"),
        (11, "ratings.dat", "2::10::6::1001"),
        (12, "ratings.dat", "3:10::3::1003"),
        (13, "ratings.dat", "4 :: 20::4::1005"),
        (14, "ratings.dat", "5::30::1::99999999999999999999"),
        (15, "ratings.dat", "6::30::1::1006\r\r"),
    ]
    lines = _lines(spark, rows)
    valid = {r.line_id: r.valid for r in D.validate_lines(lines).collect()}
    assert valid == {1: True, 2: True, 3: False, 4: False, 5: False, 6: False, 7: True, 8: False,
                     9: False, 10: True, 11: False, 12: False, 13: False, 14: False, 15: False}
    users = {r.line_id: r for r in D.scan_users(lines).collect()}
    assert users[1].user_id == 1 and not users[1].malformed
    assert users[3].gender == "f" and not users[3].malformed
    assert users[4].age == 30 and not users[4].malformed
    assert users[6].malformed and users[6].user_id is None
    movies = {r.line_id: r for r in D.scan_movies(lines).collect()}
    assert movies[7].title == 'Alpha: The "First" (1990)' and not movies[7].malformed
    assert movies[8].malformed and movies[9].movie_id is None
    ratings = {r.line_id: r for r in D.scan_ratings(lines).collect()}
    assert ratings[11].rating == 6 and not ratings[11].malformed
    assert ratings[12].malformed and ratings[13].malformed
    assert ratings[14].ts is None and ratings[14].malformed
    assert ratings[15].malformed


def test_typed_tables_and_quarantine(spark):
    lines = _lines(spark, [(1, "users.dat", "1::F::1::4::00501"), (2, "ratings.dat", "bad")])
    validated = D.validate_lines(lines)
    assert D.typed_rows(validated, D.USERS_FILE).schema == D.USERS_SCHEMA
    assert [r.line for r in D.quarantine_rows(validated).collect()] == ["bad"]
    counts = {r.file_name: (r.valid_lines, r.invalid_lines) for r in D.line_counts(validated).collect()}
    assert counts == {"users.dat": (1, 0), "ratings.dat": (0, 1)}


def test_scan_word_rows_cases(spark):
    lines = spark.createDataFrame([(1, "one;two;;four;;"), (2, ""), (3, ";;;"), (4, " A;b ")],
                                  "line_id long, line string")
    got = {r.line_id: (r.words, r.n_words) for r in W.scan_word_rows(lines).collect()}
    assert got == {1: (["one", "two", "", "four"], 4), 2: ([""], 1), 3: ([""], 1), 4: ([" A", "b "], 2)}


def test_roundtrip_keeps_rows(spark, sf001, scratch):
    rows = text_jobs.scan_word_rows(spark, sf001).select("line_id", "words")
    back = W.roundtrip(rows, f"{scratch}/rows")
    assert W.fingerprint(back) == W.fingerprint(rows)
    assert sorted(back.collect()) == sorted(rows.collect())


def test_change_letter_laws(spark, sf001):
    rows = text_jobs.scan_word_rows(spark, sf001).select("line_id", "words")
    out = rows.select("line_id", "words", change_letter(F.col("words"), F.col("line_id"), "e", 0).alias("new"))
    again = rows.repartition(7).select(
        "line_id", change_letter(F.col("words"), F.col("line_id"), "e", 0).alias("new"))
    assert sorted(out.select("line_id", "new").collect()) == sorted(again.collect())
    for r in out.collect():
        assert len(r.words) == len(r.new)
        for w, n in zip(r.words, r.new):
            assert len(w) == len(n)
            if not w:
                assert n == ""
                continue
            changed = {a for a, b in zip(w, n) if a != b}
            assert len(changed) <= 1
            assert all(b == "e" for a, b in zip(w, n) if a != b)
            if changed:
                (c,) = changed
                assert c not in n


def test_change_letter_banana(spark):
    df = spark.createDataFrame([(i, ["banana"]) for i in range(40)], "line_id long, words array<string>")
    got = {r.w[0] for r in df.select(change_letter(F.col("words"), F.col("line_id"), "e").alias("w")).collect()}
    assert got <= {"eanana", "benene", "baeaea"} and len(got) > 1


def test_substitute_and_save_gives_three_letters(spark, sf0001, scratch):
    out = text_jobs.word_rows_substitute_and_save(spark, sf0001, f"{scratch}/saved")
    n_rows = spark.read.parquet(f"{sf0001}/word_lines.parquet").count()
    assert out.count() == 3 * n_rows
    assert spark.read.parquet(f"{scratch}/saved").count() == n_rows


def test_word_rows_and_vocabulary_match_python(spark, odd_dir):
    import collections
    import re
    lines = {r.line_id: r.line for r in spark.read.parquet(f"{odd_dir}/word_lines.parquet").collect()}
    want = {i: re.sub(r";+\Z", "", ln).split(";") for i, ln in lines.items()}
    got = {r.line_id: (r.words, r.n_words) for r in text_jobs.scan_word_rows(spark, odd_dir).collect()}
    assert got == {i: (w, len(w)) for i, w in want.items()}
    counts = collections.Counter(w for ws in want.values() for w in ws if w)
    assert {r.word: r.freq for r in text_jobs.word_rows_vocabulary(spark, odd_dir).collect()} == dict(counts)


def test_numbers_too_large_for_their_column_are_quarantined(spark):
    lines = spark.createDataFrame(
        [(1, "ratings.dat", "1::2::99999999999::978300760"), (2, "users.dat", "1::F::99999999999::10::48067"),
         (3, "users.dat", "1::F::1::99999999999::48067"), (4, "ratings.dat", "1::2::5::978300760")],
        "line_id long, file_name string, line string")
    rows = {row.line_id: row.valid for row in D.validate_lines(lines).collect()}
    assert rows == {1: False, 2: False, 3: False, 4: True}
    assert D.quarantine_rows(D.validate_lines(lines)).count() == 3
